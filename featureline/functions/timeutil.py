"""Exact integer time arithmetic on epoch-millisecond columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureline.schemas import DAY_MS


def floor_to(ms: Column, size: int) -> Column:
    """Start of the ``size``-long tumbling bucket holding ``ms``, rounding down
    for negative times too (``pmod`` is never negative)."""
    return ms - F.pmod(ms, F.lit(size).cast("bigint"))


def floor_div(ms: Column, size: int) -> Column:
    """``floor(ms / size)`` in exact integer arithmetic."""
    return ((ms - F.pmod(ms, F.lit(size).cast("bigint"))) / F.lit(size)).cast("bigint")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the
    session time zone (1969-12-31 for -1)."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounding microseconds down."""
    return floor_div(F.unix_micros(ts), 1000)
