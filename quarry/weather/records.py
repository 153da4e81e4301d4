"""Parsers for the weather inputs, as Column expressions over text lines.

All three layouts are fixed width, so a parser is a projection of
``substring`` calls; it stays inside whole-stage code generation and needs no
Python on the executors. Positions count from 1, as Spark's ``substring`` does.

* hourly readings (one reading per line, 105 characters when complete)
* the station history listing
* monthly climate tables
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trim_control

# Quality codes of a trustworthy temperature reading.
GOOD_QUALITY_CODES = ("0", "1", "4", "5", "9")
# The reading layout writes a missing temperature as this value.
MISSING_TEMPERATURE = "+9999"
# Shortest line that holds the temperature and its quality code.
READING_MIN_LENGTH = 93
# Shortest station listing line that holds the whole name field.
STATION_MIN_LENGTH = 42


def is_good_quality(quality: Column) -> Column:
    """True for quality codes 0, 1, 4, 5 and 9; null or any other code is False."""
    return F.coalesce(quality.isin(*GOOD_QUALITY_CODES), F.lit(False))


def _cut(line: Column, start: int, length: int) -> Column:
    return F.substring(line, start, length)


def observation_time(line: Column) -> Column:
    """Positions 16-27 (``yyyyMMddHHmm``) as a timestamp without zone; null if impossible.

    Built from its parts, so the result never depends on the session time zone.
    """
    text = _cut(line, 16, 12)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(
        text.rlike(r"^[0-9]{12}$"),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0)),
    )


def epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a timestamp without zone, read as UTC."""
    return (
        F.unix_date(ts_ntz.cast("date")).cast("bigint") * 86_400_000
        + F.hour(ts_ntz).cast("bigint") * 3_600_000
        + F.minute(ts_ntz).cast("bigint") * 60_000
        + F.second(ts_ntz).cast("bigint") * 1000
    )


def observation_date(line: Column) -> Column:
    """Positions 16-23 (``yyyyMMdd``) as a date; null if the calendar has no such day."""
    text = _cut(line, 16, 8)
    dashed = F.concat_ws("-", _cut(text, 1, 4), _cut(text, 5, 2), _cut(text, 7, 2))
    # The calendar has no year 0, but Spark's does.
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}$"), dashed.try_cast("date"))


def reading_columns(line: Column) -> dict[str, Column]:
    """Fields of one hourly reading line, keyed by column name.

    ``temperature`` is set only when positions 88-92 hold a sign and four
    digits; ``status`` is the first that applies of malformed, missing,
    bad_quality and valid.
    """
    size = F.length(line)
    usaf = _cut(line, 5, 6)
    wban = _cut(line, 11, 5)
    year_text = _cut(line, 16, 4)
    temp_text = _cut(line, 88, 5)
    well_formed = (size >= READING_MIN_LENGTH) & temp_text.rlike(r"^[+-][0-9]{4}$")
    quality = F.when(size >= READING_MIN_LENGTH, _cut(line, 93, 1))
    temperature = F.when(well_formed, temp_text.try_cast("int"))
    status = (
        F.when(~well_formed, F.lit("malformed"))
        .when(temp_text == MISSING_TEMPERATURE, F.lit("missing"))
        .when(~is_good_quality(quality), F.lit("bad_quality"))
        .otherwise(F.lit("valid"))
    )
    return {
        "usaf": F.when(size >= 10, usaf),
        "wban": F.when(size >= 15, wban),
        "station_id": F.when(size >= 15, F.concat(usaf, F.lit("-"), wban)),
        "year": F.when(year_text.rlike(r"^[0-9]{4}$"), year_text.try_cast("int")),
        "obs_ts": observation_time(line),
        "temperature": temperature,
        "quality": quality,
        "status": status,
    }


def parse_readings(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line",)) -> DataFrame:
    """Parse hourly reading lines into typed columns, keeping ``keep`` as they are.

    Output columns: the kept columns, usaf, wban, station_id, year, obs_ts,
    temperature (tenths of a degree), quality and status.
    """
    cols = reading_columns(F.col(line_col))
    return lines.select(*keep, *[c.alias(name) for name, c in cols.items()])


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings that are well formed, not missing and of good quality."""
    return readings.where(F.col("status") == "valid")


def station_columns(line: Column) -> dict[str, Column]:
    """Fields of a station listing line: usaf 1-6, wban 8-12, name 14-42."""
    usaf = _cut(line, 1, 6)
    wban = _cut(line, 8, 5)
    return {
        "usaf": usaf,
        "wban": wban,
        "station_id": F.concat(usaf, F.lit("-"), wban),
        "station_name": _cut(line, 14, 29),
    }


def parse_stations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Station id and 29-character padded name of each listing line.

    Headers, blank lines, lines under 42 characters and ids that are not six
    digits are skipped; repeated lines stay repeated.
    """
    line = F.col(line_col)
    cols = station_columns(line)
    return lines.where(
        (F.length(line) >= STATION_MIN_LENGTH) & _cut(line, 1, 6).rlike(r"^[0-9]{6}$")
    ).select(cols["station_id"].alias("station_id"), cols["station_name"].alias("station_name"))


def parse_stations_trimmed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Like ``parse_stations`` but with usaf and wban apart and the name trimmed."""
    line = F.col(line_col)
    cols = station_columns(line)
    return lines.where(
        (F.length(line) >= STATION_MIN_LENGTH) & _cut(line, 1, 6).rlike(r"^[0-9]{6}$")
    ).select(
        cols["usaf"].alias("usaf"),
        cols["wban"].alias("wban"),
        trim_control(cols["station_name"]).alias("station_name"),
    )


def parse_monthly_climate(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Year, month and monthly maximum (tenths of a degree) of climate table rows.

    A row counts when positions 4-7 are a year and 14-18, trimmed of spaces,
    are a decimal number; each row stands alone, so headers, notes and ``---``
    give no row and never repeat a neighbour's value.
    """
    line = F.regexp_replace(F.col(line_col), r"\r$", "")
    year_text = _cut(line, 4, 4)
    tmax_text = F.trim(_cut(line, 14, 5))
    month_text = F.trim(_cut(line, 10, 2))
    return lines.where(
        year_text.rlike(r"^[0-9]{4}$") & tmax_text.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    ).select(
        *keep,
        year_text.cast("int").alias("year"),
        F.when(month_text.rlike(r"^[0-9]+$"), month_text.try_cast("int")).alias("month"),
        (tmax_text.cast("decimal(10,3)") * 10).cast("int").alias("tmax_tenths"),  # more decimals are cut off
    )
