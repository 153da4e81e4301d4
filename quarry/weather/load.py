"""Loading raw weather files: valid readings to a table, all other lines to a quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.weather.records import parse_readings

STATUSES = ("valid", "malformed", "missing", "bad_quality")
READING_FIELDS = ("path", "station_id", "year", "obs_ts", "temperature", "quality", "line")


class Load(NamedTuple):
    """What a load stored, and its counts per file."""

    readings: DataFrame
    quarantine: DataFrame
    report: DataFrame


def load_readings(lines: DataFrame, location: str) -> Load:
    """Store the lines (path, line) under ``location``, each exactly once, in a single pass.

    One write sends valid readings, typed, to the folder ``valid=true`` and all other
    lines with their status to ``valid=false``. The report counts the stored rows by the
    two small columns path and status, so the raw lines are read and parsed only once.
    """
    parsed = parse_readings(lines, keep=("path", "line"))
    parsed.withColumn("valid", F.col("status") == "valid").write.partitionBy("valid").parquet(location)
    stored = lines.sparkSession.read.schema(f"{_ddl(parsed)}, valid boolean").parquet(location)
    counts = [F.count_if(F.col("status") == status).alias(f"n_{status}") for status in STATUSES]
    return Load(
        stored.where("valid").select(*READING_FIELDS),
        stored.where("NOT valid").select("path", "line", "status"),
        stored.groupBy("path").agg(F.count("*").alias("n_lines"), *counts),
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)
