"""Time-bucket expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``.

    Windows are aligned to the epoch, ``[s, s + seconds)`` for ``s``
    divisible by ``seconds``; computed on epoch microseconds, so the result
    is exact and time-zone free.
    """
    micros = F.unix_micros(ts)
    size = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * 1_000_000))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
