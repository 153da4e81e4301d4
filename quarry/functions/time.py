"""Time functions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def millis_to_timestamp_ntz(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp without zone, read in UTC.

    The value is built from whole days plus the time of day, so neither the
    session zone nor daylight saving can shift it.
    """
    days = F.floor(millis / F.lit(86_400_000)).cast("int")
    rest = millis - days.cast("bigint") * 86_400_000
    day_start = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
    return day_start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest / F.lit(1000.0))


def time_parts(df: DataFrame, millis_col: str, date_col: str | None = None) -> DataFrame:
    """Event time, year, month, day and ``yyyy-MM-dd HH:mm`` text of an epoch-millis column.

    With ``date_col``, ``dt_matches`` tells whether that text date equals the
    event time's date.
    """
    event = millis_to_timestamp_ntz(F.col(millis_col))
    cols = [
        F.col(millis_col),
        event.alias("event_time"),
        F.year(event).alias("year"),
        F.month(event).alias("month"),
        F.dayofmonth(event).alias("day"),
        event.cast("string").substr(1, 16).alias("minute_text"),
    ]
    if date_col:
        matches = F.coalesce(F.col(date_col) == event.cast("string").substr(1, 10), F.lit(False))
        cols += [F.col(date_col), matches.alias("dt_matches")]
    return df.select(*cols)


def parse_time(col: Column, fmt: str = "yyyyMMddHHmm") -> Column:
    """Timestamp without zone from text in ``fmt`` (ISO 8601 when ``fmt`` is None); null if it does not parse."""
    if fmt is None:
        return col.try_cast("timestamp_ntz")
    # Read as UTC, since the session's zone may skip an hour.
    utc = F.try_to_timestamp(F.concat(col, F.lit(" UTC")), F.lit(f"{fmt} VV"))
    return millis_to_timestamp_ntz(F.unix_millis(utc))
