"""Hourly traffic from a stream of log events that may arrive late and more than once.

The stream delivers events to a store exactly once per delivery; the report removes
repeated deliveries and counts. No event is ever too late, and the stream needs no
state that grows with the events seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.time import millis_to_timestamp_ntz

LOG_FIELDS = "ts bigint, line string, dt string, country string, received_at timestamp_ntz"
HOUR_MS = 3_600_000


def store_events(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Deliver log events to Parquet files under ``event_date=`` folders, keeping progress in ``checkpoint``."""
    dated = stream.withColumn("event_date", millis_to_timestamp_ntz(F.col("ts")).cast("date"))
    writer = (
        dated.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    """All events that ``store_events`` delivered; filters on ``event_date`` skip whole folders."""
    return spark.read.schema(f"{LOG_FIELDS}, event_date date").parquet(path)


def traffic_by_hour(events: DataFrame) -> DataFrame:
    """Distinct events per UTC hour and country, and the longest delay until one was received.

    Rows that are equal in all fields of the log are one event.
    """
    received = F.col("received_at")
    received_ms = (
        F.unix_date(received.cast("date")).cast("bigint") * (24 * HOUR_MS)
        + F.hour(received) * HOUR_MS
        + F.minute(received) * 60_000
        + F.floor(F.expr("extract(SECOND FROM received_at)") * 1000)
    )
    hour_start = millis_to_timestamp_ntz(F.col("ts") - F.pmod("ts", F.lit(HOUR_MS)))
    return (
        events.select("ts", "line", "dt", "country", "received_at")
        .distinct()
        .groupBy(hour_start.alias("hour_start"), "country")
        .agg(F.count("*").alias("n_events"), F.max(received_ms - F.col("ts")).cast("bigint").alias("max_delay_ms"))
    )
