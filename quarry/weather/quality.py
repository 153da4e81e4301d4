"""Data-quality reports over weather lines, returned as tables.

The counts a batch job would keep in counters are plain aggregations here, so
they run distributed with partial aggregation and can be stored or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reading_status_counts(readings: DataFrame) -> DataFrame:
    """Rows per status: malformed, missing, bad_quality or valid."""
    return readings.groupBy("status").agg(F.count("*").alias("n"))


def quality_code_counts(readings: DataFrame) -> DataFrame:
    """Rows per quality code over every line long enough to hold one."""
    return readings.where(F.col("quality").isNotNull()).groupBy("quality").agg(F.count("*").alias("n"))


def missing_percentage(readings: DataFrame) -> DataFrame:
    """All input rows, rows whose temperature is ``+9999``, and their share in percent."""
    missing = (F.length("line") >= 93) & (F.substring("line", 88, 5) == "+9999")
    return readings.agg(
        F.count("*").alias("input_rows"),
        F.count_if(missing).alias("missing_rows"),
    ).select(
        "input_rows",
        "missing_rows",
        F.when(F.col("input_rows") > 0, F.col("missing_rows") * 100.0 / F.col("input_rows")).cast("double").alias("missing_pct"),
    )


def unparsable_value_counts(lines: DataFrame, columns: dict[str, tuple[int, int]], line_col: str = "line") -> DataFrame:
    """Rows per column and distinct text that is not an integer, for columns at character ranges.

    ``columns`` gives the first and last position of each column, from 1. An integer is
    written in digits with at most one sign before them. A line that ends before a column
    does counts under a null value. Values that parse are dropped before the shuffle.
    """
    line = F.col(line_col)
    values = []
    for name, (start, end) in columns.items():
        text = F.when(F.length(line) >= end, F.substring(line, start, end - start + 1))
        values.append(F.struct(F.lit(name).alias("column_name"), text.alias("raw_value")))
    return (
        lines.select(F.inline(F.array(*values)))
        .where(~F.coalesce(F.col("raw_value").rlike(r"^[+-]?[0-9]+\z"), F.lit(False)))
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n"))
    )
