"""Array-of-double vector expressions.

With a known dimension the arithmetic is unrolled into plain element
expressions, which whole-stage codegen compiles; without one it falls back
to higher-order functions (``zip_with``/``aggregate``), which Spark
evaluates interpreted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _add(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _at(v: Column, i: int) -> Column:
    """Element ``i`` (0-based), null when the array is shorter; filters may
    be evaluated in any order, so an invalid row must not raise here."""
    return F.get(v, i)


def dot(v: Column, w: Column, dim: int | None = None) -> Column:
    """Dot product of two equal-length arrays."""
    if dim:
        return _add([_at(v, i) * _at(w, i) for i in range(dim)])
    return _sum(F.zip_with(v, w, lambda a, b: a * b))


def norm(v: Column, dim: int | None = None) -> Column:
    """Euclidean length."""
    if dim:
        return F.sqrt(_add([_at(v, i) * _at(v, i) for i in range(dim)]))
    return F.sqrt(_sum(F.transform(v, lambda x: x * x)))


def squared_distance(v: Column, w: Column, dim: int | None = None) -> Column:
    """Sum of squared coordinate differences of two equal-length arrays."""
    if dim:
        return _add([(_at(v, i) - _at(w, i)) * (_at(v, i) - _at(w, i)) for i in range(dim)])
    return _sum(F.zip_with(v, w, lambda a, b: (a - b) * (a - b)))


def cosine(v: Column, w: Column, dim: int | None = None) -> Column:
    """Cosine similarity in double precision."""
    return dot(v, w, dim) / (norm(v, dim) * norm(w, dim))


def literal_vector(values) -> Column:
    """A constant array<double> column."""
    return F.array(*[F.lit(float(x)) for x in values])


def all_finite(v: Column) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))
