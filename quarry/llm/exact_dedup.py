"""Exact deduplication with state that outlives a run.

A stream of digests updates a keyed state on disk (RocksDB, written to the
shared folder with every batch). Entries never expire. For each digest the state
keeps the largest document id, which is the document that stays, the file that
holds its text, and the number of copies. A digest that was met more than once
is not trusted: the whole texts behind it are compared, those of earlier runs too,
which are read again from the files that the state names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEED = "doc_id long, digest string, locator string"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Many small stores would each reserve megabytes of disk ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """The text that is compared: A to Z in lower case, null as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), CAPITALS, SMALL)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_state(feed_path: str, state_path: str, docs: DataFrame) -> DataFrame:
    """Take the feed's new files into the state and return every digest's entry.

    A later run with the same paths goes on from the stored state.
    """
    spark = docs.sparkSession
    kept = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        entries = (
            spark.readStream.schema(FEED)
            .parquet(feed_path)
            .groupBy("digest")
            .agg(F.max(F.struct("doc_id", "locator")).alias("stays"), F.count("*").alias("group_size"))
        )
        entries.writeStream.outputMode("update").option("checkpointLocation", f"{state_path}/progress").trigger(
            availableNow=True
        ).foreachBatch(
            lambda batch, number: batch.write.mode("overwrite").parquet(f"{state_path}/entries/batch={number}")
        ).start().awaitTermination()
    finally:
        for key, value in kept.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Both values only ever grow, so the latest entry of a digest is the largest.
    entries = spark.read.schema(f"digest string, stays struct<doc_id: long, locator: string>, group_size long, batch long").parquet(f"{state_path}/entries")
    return entries.groupBy("digest").agg(F.max("stays").alias("stays"), F.max("group_size").alias("group_size"))


def _earlier_texts(feed_path: str, own_feed: DataFrame, digest) -> DataFrame | None:
    """``doc_id`` and ``text`` of earlier runs' rows that share a digest with this run's."""
    spark = own_feed.sparkSession
    before = spark.read.schema(f"{FEED}, run string").parquet(feed_path)
    hits = before.join(own_feed.select("run").distinct(), "run", "left_anti").join(own_feed.select("digest").distinct(), "digest", "left_semi")
    # As many paths as files that hold such texts.
    paths = [row.locator for row in hits.where("locator <> ''").select("locator").distinct().collect()]
    if not paths:
        return None
    texts = spark.read.parquet(*paths).select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    return texts.join(hits.select("doc_id", "digest").distinct(), (texts.doc_id.eqNullSafe(hits.doc_id)) & (digest(texts.text) == hits.digest), "left_semi")


def deduplicate(docs: DataFrame, digest=sha256, state_path: str | None = None) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of texts that are equal but for the case of A to Z, the row with the largest
    ``doc_id`` stays. Empty and null texts are equal. Rows that repeat a
    ``doc_id`` count as members of their own and stay or go together. Texts that
    differ under one digest are told apart by the texts themselves.

    With a ``state_path``, rows are also compared with those of all earlier runs that
    named it, and ``keep_id`` and ``group_size`` cover these. Earlier texts are read from
    the Parquet files they came from, which have to be there still; rows that came
    from no file are compared by digest.
    """
    spark = docs.sparkSession
    folder, run = scratch_path(spark, "exact-dedup"), uuid.uuid4().hex
    state = state_path or f"{folder}/state"
    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    file = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    texts.select("doc_id", digest(F.col("text")).alias("digest"), file.alias("locator")).write.parquet(f"{state}/feed/run={run}")
    feed = spark.read.schema(FEED).parquet(f"{state}/feed/run={run}")
    update_state(f"{state}/feed/*", state, docs).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    compared = texts
    if state_path and (earlier := _earlier_texts(f"{state}/feed", feed.withColumn("run", F.lit(run)), digest)):
        compared = texts.unionByName(earlier)
    hits = groups.where("group_size > 1").select("digest")
    members = feed.join(hits, "digest", "left_semi").select("doc_id", "digest").distinct()
    if compared is texts:
        each = texts.join(members, "doc_id")
    else:
        each = compared.withColumn("digest", digest(F.col("text"))).join(members.select("digest").distinct(), "digest", "left_semi")
    differ = each.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most")
    differ.select("digest").write.parquet(f"{folder}/shared-digests")
    shared = spark.read.parquet(f"{folder}/shared-digests")

    found = feed.join(groups, "digest").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", F.expr("doc_id <=> stays.doc_id").alias("kept"), "digest"
    )
    if shared.isEmpty():
        return found
    under_shared = lambda rows: rows.withColumn("digest", digest(F.col("text"))).join(shared, "digest", "left_semi")
    by_text = under_shared(compared).groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    apart = under_shared(texts)
    told = apart.join(by_text, "text").select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")
    return found.join(shared, "digest", "left_anti").select(told.columns).unionByName(told)
