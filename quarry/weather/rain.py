"""Rain measurements in the additional data of reading lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.custom import flat_map
from quarry.weather.records import observation_time

# Additional data follows this mark at positions 106 to 108.
MARK, MARK_AT, DATA_AT = "ADD", 106, 109
RAIN = "position int, period_hours int, depth int, quality string"


def rain_pattern() -> re.Pattern:
    """Section, period in hours, depth in tenths of a millimetre, condition and quality."""
    return re.compile("AA[1-4]([0-9]{2})([0-9]{4}).(.)", re.S)


def rain_groups(pattern: re.Pattern, data: str) -> Iterator[tuple]:
    """The measurements at the start of the data, one right after the other; 99 hours and a depth of 9999 are missing."""
    at, position = 0, 1
    while found := pattern.match(data, at):
        hours, depth, quality = int(found[1]), int(found[2]), found[3]
        yield position, None if hours == 99 else hours, None if depth == 9999 else depth, quality
        at, position = found.end(), position + 1


def precipitation_reports(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row for each rain measurement of each line; lines may hold none, one or many."""
    line = F.col(line_col)
    marked = lines.where(F.substring(line, MARK_AT, len(MARK)) == MARK).select(
        F.concat(F.substring(line, 5, 6), F.lit("-"), F.substring(line, 11, 5)).alias("station_id"),
        observation_time(line).alias("obs_ts"),
        F.substring(line, DATA_AT, 1 << 30).alias("data"),
    )
    return flat_map(marked, rain_groups, ["data"], RAIN, setup=rain_pattern).drop("data")
