"""Streaming ingest of events from files dropped into directories.

Every sink keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off: the file source remembers which files it has
read and the file sink commits each batch in its log, so readers never see
files of an unfinished batch and a replayed batch is not delivered twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.metrics import with_metrics
from quarry.sources.formats import AVRO

log = logging.getLogger(__name__)

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def stream_directory(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Events from every new file in ``path``; each row of a file is one event."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "json", available_now: bool = True) -> StreamingQuery:
    """Deliver each event durably to text files (JSON lines by default)."""
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now)


def stamp_ingest_time(stream: DataFrame, arrival: Column | None = None, name: str = "arrival_time") -> DataFrame:
    """Add each event's arrival time: the clock when it is processed, or a given column."""
    return stream.withColumn(name, arrival if arrival is not None else F.current_timestamp())


def stream_partitioned(stream: DataFrame, path: str, ts_col: str, checkpoint: str, fmt: str = "json", available_now: bool = True) -> StreamingQuery:
    """Write events under ``year=YYYY/month=MM/day=DD`` folders of ``ts_col``."""
    ts = F.col(ts_col)
    dated = stream.withColumn("year", F.year(ts)).withColumn("month", F.month(ts)).withColumn("day", F.dayofmonth(ts))
    writer = (
        dated.writeStream.format(fmt)
        .partitionBy("year", "month", "day")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if fmt == "json":  # whose default cuts times to milliseconds
        writer = writer.option("timestampNTZFormat", MICROS).option("timestampFormat", f"{MICROS}XXX")
    return _start(writer, available_now)


def stream_to_avro(stream: DataFrame, path: str, checkpoint: str, codec: str = "snappy", available_now: bool = True) -> StreamingQuery:
    """Deliver events as Avro files compressed with ``codec``."""
    writer = (
        stream.writeStream.format(AVRO)
        .option("compression", codec)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def stream_fan_out(
    stream: DataFrame,
    required: dict[str, Callable[[DataFrame, int], None]],
    optional: dict[str, Callable[[DataFrame, int], None]],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Copy every micro-batch to several sinks.

    Each sink is a function of (batch, batch_id) that must be safe to repeat
    for the same batch id, as a batch is replayed after a failure. A failing
    required sink fails the batch (and the stream); a failing optional sink is
    logged and skipped. The batch is persisted while the sinks run, so it is
    computed once.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for sink in required.values():
                sink(batch, batch_id)
            for name, sink in optional.items():
                try:
                    sink(batch, batch_id)
                except Exception as exc:  # an optional sink must not stop the stream
                    log.warning("optional sink %s failed on batch %s: %s", name, batch_id, exc)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def batch_folder_sink(path: str, fmt: str = "parquet", **options) -> Callable[[DataFrame, int], None]:
    """A sink that writes each batch to ``<path>/batch_id=<id>``, replacing that folder on a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format(fmt)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(f"{path}/batch_id={batch_id}")

    return write


def log_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A sink that logs every event of a batch as a JSON text line under ``<path>/batch_id=<id>``.

    The lines are written by the tasks that hold the events.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
        events.write.mode("overwrite").text(f"{path}/batch_id={batch_id}")

    return write


def counted_sink(sink: Callable[[DataFrame, int], None], path: str, **metrics: Column) -> Callable[[DataFrame, int], None]:
    """``sink``, with named aggregates of each batch stored under ``<path>/batch_id=<id>``.

    They are gathered while the sink writes the batch, and replaced if it is replayed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        watched, observation = with_metrics(batch, **metrics)
        sink(watched, batch_id)
        counts = batch.sparkSession.createDataFrame([observation.get])
        counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def stream_to_log(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log every event as a JSON text line under ``path``, for inspection while the stream runs.

    The tasks write the lines, so the driver holds none of them, however long the stream runs.
    """
    writer = stream.writeStream.foreachBatch(log_sink(path)).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def stream_consolidate(streams: list[DataFrame], path: str, n: int, checkpoint: str, fmt: str = "json", available_now: bool = True) -> StreamingQuery:
    """Gather several feeds into one store through ``n`` parallel writers, each event once."""
    merged = streams[0]
    for other in streams[1:]:
        merged = merged.unionByName(other)
    writer = (
        merged.repartition(n).writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _start(writer, available_now)
