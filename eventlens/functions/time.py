"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch milliseconds whose microseconds fit in 64 bits.
MAX_MILLIS = 9_223_372_036_854_775


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant); null if unrepresentable."""
    return F.when(ms.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(ms))


def seconds_ts_from_millis(ms: Column) -> Column:
    """Epoch milliseconds truncated toward zero to whole seconds, as a timestamp."""
    return millis_to_ts(ms - ms % F.lit(1000))


def ts_to_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def utc_day(ms: Column) -> Column:
    """The UTC date of epoch milliseconds."""
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(86_400_000))) / F.lit(86_400_000)).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """The UTC hour (0-23) of a timestamp, as a long."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("long")


def utc_text(ms: Column, fmt: str) -> Column:
    """Render epoch milliseconds as UTC wall-clock text in a datetime pattern.

    The instant is moved onto a zone-less timestamp first, so the text is the
    same whatever the session time zone is.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("MILLISECOND", ms, epoch), fmt)
