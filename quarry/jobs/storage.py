"""Storage jobs: formats, table layouts, guarded saves and reuse of saved stages.

Each takes (spark, root) and returns what it stored, read back.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.reuse import reuse_or_build, save
from quarry.session import checkpoint_root, scratch_path, table
from quarry.sources.formats import avro_schema_of, evolve_avro_schema, read_avro, write_avro
from quarry.tables import catalog, layout
from quarry.weather import jobs as wj
from quarry.weather.records import parse_readings

log = logging.getLogger(__name__)

WIDGET_COLUMNS = "id, widget_name, price, design_date, version, design_comment"


def widgets(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "widget_rows")


WIDGETS_SQL = f"SELECT {WIDGET_COLUMNS} FROM widget_rows"


def parquet_to_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every widget as one JSON object per text line (nulls as JSON null), read back."""
    out = scratch_path(spark, "widgets-json")
    rows = widgets(spark, root)
    rows.select(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("json")).write.text(out)
    lines = spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "json")
    return lines.select(F.get_json_object("json", "$.id").cast("bigint").alias("id"), "json")


def write_widgets_avro(spark: SparkSession, root: str, codec: str = "deflate") -> tuple[str, dict]:
    """Store the widget table as Avro with an explicit schema; returns (path, schema)."""
    rows = widgets(spark, root)
    schema = avro_schema_of(rows.schema, "Widget")
    out = scratch_path(spark, "widgets-avro")
    write_avro(rows, out, codec=codec, schema=json.dumps(schema))
    return out, schema


def avro_round_trip(spark: SparkSession, root: str) -> DataFrame:
    path, _ = write_widgets_avro(spark, root)
    return read_avro(spark, path)


# The newer widget schema: widget_name renamed to name, a currency with a
# default and an optional list of tags.
EVOLVED_RENAMES = {"name": "widget_name"}
EVOLVED_ADDED = [
    {"name": "currency", "type": ["string", "null"], "default": "USD"},
    {"name": "tags", "type": ["null", {"type": "array", "items": "string"}], "default": None},
]


def read_with_evolved_schema(spark: SparkSession, root: str) -> DataFrame:
    """Old Avro widget files read under the newer schema."""
    path, stored = write_widgets_avro(spark, root)
    reader = evolve_avro_schema(stored, EVOLVED_RENAMES, EVOLVED_ADDED)
    return read_avro(spark, path, reader).select(
        "id", "name", "price", "design_date", "version", "design_comment", "currency", "tags"
    )


EVOLVED_SQL = """
SELECT id, widget_name AS name, price, design_date, version, design_comment, 'USD' AS currency, NULL::VARCHAR[] AS tags
FROM widget_rows
"""


def write_bucketed_widgets(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The widget table stored in ``n`` buckets by id, each sorted by id, read back."""
    name = f"widgets_bucketed_{uuid.uuid4().hex[:8]}"
    layout.write_bucketed(widgets(spark, root), name, n, ["id"], ["id"], scratch_path(spark, "widgets-bucketed"))
    return spark.table(name).select(*[c.strip() for c in WIDGET_COLUMNS.split(",")])


def load_log_partitions(spark: SparkSession, root: str, name: str | None = None, location: str | None = None) -> DataFrame:
    """Append all logs to the table ``name``, a partition for each (dt, country), and return the table.

    Loading the same rows again doubles them. Without a name, a new table is made.
    """
    name = name or f"log_partitions_{uuid.uuid4().hex[:8]}"
    logs = table(spark, root, "log_records").select("ts", "line", "dt", "country")
    catalog.append_partitions(logs, name, ["dt", "country"], location or scratch_path(spark, "log-table"))
    return spark.table(name).select("ts", "line", "dt", "country")


LOG_ROWS_SQL = "SELECT ts, line, dt, country FROM log_records"


def scan_log_partitions(
    spark: SparkSession, root: str, country: str = "GB", first: str = "2024-03-05", last: str = "2024-03-12", name: str | None = None
) -> DataFrame:
    """Rows of one country's partitions within a date range; other partitions are not read.

    ``name`` is a partitioned log table; without one, it is loaded first. The
    partitions are listed, and the log says how many of them match.
    """
    if name is None:
        name = f"log_partitions_{uuid.uuid4().hex[:8]}"
        load_log_partitions(spark, root, name)
    keys = [F.regexp_extract("partition", rf"{key}=([^/]*)", 1) for key in ("dt", "country")]
    listed = catalog.list_partitions(spark, name)
    matching = listed.where(keys[0].between(first, last) & (keys[1] == country)).count()
    log.info("%s: %s partitions match", name, matching)
    wanted = (F.col("country") == country) & F.col("dt").between(first, last)
    return catalog.scan_partitions(spark, name, wanted).select("ts", "line", "dt")


SCAN_PARTITIONS_SQL = """
SELECT ts, line, dt FROM log_records WHERE country = 'GB' AND dt BETWEEN '2024-03-05' AND '2024-03-12'
"""


def cluster_logs_by_country(spark: SparkSession, root: str, country: str = "GB") -> DataFrame:
    """Logs stored in one folder per country, then read for one country only."""
    out = scratch_path(spark, "logs-by-country")
    logs = table(spark, root, "log_records")
    layout.cluster_for_filter(logs, out, "country")
    schema = "ts bigint, line string, dt string, received_at timestamp_ntz, country string"
    return layout.read_cluster(spark, out, schema, "country", country).select("ts", "line", "dt", "country", "received_at")


CLUSTER_SQL = "SELECT ts, line, dt, country, received_at FROM log_records WHERE country = 'GB'"


def save_results_guarded(spark: SparkSession, root: str, overwrite: bool = False, target: str | None = None) -> DataFrame:
    """Save the yearly maxima to ``target`` (a new path by default) without replacing earlier output."""
    target = target or scratch_path(spark, "saved-maxima")
    save(wj.max_temperature_by_year(parse_readings(table(spark, root, "weather_lines"))), target, overwrite=overwrite)
    return spark.read.parquet(target)


def cached_year_maxima(spark: SparkSession, root: str) -> DataFrame:
    """The yearly maxima, reused from a saved copy while the weather input is unchanged."""
    lines = table(spark, root, "weather_lines")
    key = hashlib.sha1(root.encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark)}/quarry-cache/year-maxima-{key}"
    return reuse_or_build(spark, path, [f"{root.rstrip('/')}/weather_lines.parquet"], lambda: wj.max_temperature_by_year(parse_readings(lines)))
