"""A web log stream loaded as a typed table of requests.

Each batch is split once: requests go to their table, other lines to a quarantine,
and the day's counts are taken from the same pass. All three are stored by batch, so a
batch that is replayed after a stop replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.ingest import batch_folder_sink, stream_fan_out

# Method, target, protocol, status and size, with single spaces between them.
REQUEST = r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]{1,12})\z"
REQUESTS = "ts long, country string, method string, target string, protocol string, status int, size long"
COUNTED = ("n_events", "n_rejected", "n_client_errors", "n_server_errors", "bytes_sent")


def parse_requests(events: DataFrame) -> DataFrame:
    """Events with their ``day`` (UTC) and ``request``, which is null for a line that is none."""
    part = lambda number: F.regexp_extract("line", REQUEST, number)
    fields = F.struct(
        "ts", "country", part(1).alias("method"), part(2).alias("target"), part(3).alias("protocol"),
        part(4).try_cast("int").alias("status"), part(5).try_cast("long").alias("size"),
    )
    day = F.date_from_unix_date(F.expr("cast(floor(ts / 86400000) as int)"))
    return events.select("ts", "line", day.alias("day"), F.when(F.col("line").rlike(REQUEST), fields).alias("request"))


def count_by_day(parsed: DataFrame) -> DataFrame:
    status = F.col("request.status")
    return parsed.groupBy("day").agg(
        F.count("*").alias("n_events"), F.count_if(F.col("request").isNull()).alias("n_rejected"),
        F.count_if(status.between(400, 499)).alias("n_client_errors"), F.count_if(status.between(500, 599)).alias("n_server_errors"),
        F.coalesce(F.sum("request.size"), F.lit(0)).alias("bytes_sent"),
    )


def load_requests(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load events (``ts``, ``line``, ``country``) into ``requests``, ``quarantine`` and ``counts`` under ``path``."""

    def part(name: str, choose: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        store = batch_folder_sink(f"{path}/{name}")
        return lambda batch, batch_id: store(choose(batch), batch_id)

    sinks = {
        "requests": part("requests", lambda parsed: parsed.where("request is not null").select("request.*")),
        "quarantine": part("quarantine", lambda parsed: parsed.where("request is null").select("ts", "line")),
        "counts": part("counts", count_by_day),
    }
    return stream_fan_out(parse_requests(stream), sinks, {}, checkpoint, available_now)


def daily_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Events, rejected lines, errors and bytes of each day, added up over the batches."""
    counts = spark.read.schema("day date, " + ", ".join(f"{name} long" for name in COUNTED)).parquet(f"{path}/counts")
    return counts.groupBy("day").agg(*(F.sum(name).alias(name) for name in COUNTED))
