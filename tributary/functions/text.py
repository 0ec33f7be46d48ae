"""String expressions with the splitting rules of the line formats.

The line formats read here follow JVM ``split`` semantics, which drop
trailing empty fields. Spark's ``split`` keeps them, so the helpers below
strip trailing separators first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as in a JVM regex ``\s``: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# Patterns here anchor with \z, the very end of the text: a JVM ``$`` would
# also match before a final line terminator.


def split_drop_trailing(text: Column, sep_regex: str, sep_run_regex: str) -> Column:
    """Split ``text`` at ``sep_regex``, dropping trailing empty fields.

    ``sep_run_regex`` matches a run of separators and is stripped from the end
    first. A text made only of separators yields an empty array; an empty
    text yields one empty field, as a JVM ``split`` does.
    """
    stripped = F.regexp_replace(text, f"(?:{sep_run_regex})\\z", "")
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex, -1)))


def split_on_space(text: Column) -> Column:
    """Tokens of ``text`` split at every U+0020, trailing empty tokens dropped."""
    return split_drop_trailing(text, " ", " +")


def split_on_comma(text: Column) -> Column:
    """Fields of ``text`` split at every comma, trailing empty fields dropped."""
    return split_drop_trailing(text, ",", ",+")


def plain_decimal(x: Column, scale: int) -> Column:
    """``x`` rounded half away from zero to ``scale`` places and printed in
    plain decimal with trailing zeros removed, keeping one digit after the
    point (``0.0``, ``-0.183``, ``91.18``)."""
    fixed = F.round(x, scale).cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.regexp_replace(trimmed, "\\.$", ".0")


def fixed_decimal(x: Column, scale: int) -> Column:
    """``x`` rounded half away from zero and printed with exactly ``scale``
    decimals."""
    return F.round(x, scale).cast(f"decimal(38,{scale})").cast("string")
