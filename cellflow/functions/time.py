"""UTC time buckets computed from epoch arithmetic.

Buckets are derived from the instant's epoch seconds rather than from ``date_trunc`` so that
they are UTC regardless of the session time zone and never shift on daylight-saving days.
Both ``timestamp`` and ``timestamp_ntz`` inputs are accepted; an NTZ value is read as UTC
wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _epoch_seconds(ts: Column, ntz: bool = False) -> Column:
    if ntz:
        # An NTZ value carries UTC wall-clock fields. They are read one by one: a cast to an instant would
        # go through the session's time zone, whose daylight-saving gap has no such times.
        return (F.unix_date(ts.cast("date")).cast("long") * SECONDS_PER_DAY + F.hour(ts) * SECONDS_PER_HOUR
                + F.minute(ts) * 60 + F.second(ts))
    return F.unix_seconds(ts)


def hour_bucket(ts: Column, ntz: bool = False) -> Column:
    """Start of the UTC hour holding ``ts`` as a ``timestamp``; NULL stays NULL."""
    secs = _epoch_seconds(ts, ntz)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def utc_date(ts: Column, ntz: bool = False) -> Column:
    """Calendar date of ``ts`` in UTC."""
    secs = _epoch_seconds(ts, ntz)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column, ntz: bool = False) -> Column:
    """Hour of day 0..23 of ``ts`` in UTC, as an int."""
    secs = _epoch_seconds(ts, ntz)
    return (F.pmod(secs, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def is_ntz(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, TimestampNTZType)


def with_time_buckets(df: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """Append ``hour`` (UTC hour start) and ``date`` (UTC calendar date) derived from ``ts_col``."""
    ntz = is_ntz(df, ts_col)
    c = F.col(ts_col)
    return df.withColumns({"hour": hour_bucket(c, ntz), "date": utc_date(c, ntz)})
