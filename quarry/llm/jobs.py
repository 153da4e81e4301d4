"""Each operator over a folder of tables; every job takes ``(spark, root)``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontamination, exact_dedup, hard_negatives, language, license_scan, packing, secret_scan, simhash, source_divergence, token_store,
    url_filter, vector_search,
)
from quarry.llm.arrow import batched, rows
from quarry.llm.bpe import automaton
from quarry.llm.words import tokenizer_json
from quarry.session import table

SEQUENCE_IDS = 2048
WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def token_store_contents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as entropy-coded token ids, read it back and report each document."""
    vocabulary = tokenizer_json(tokenizers, WORD_TOKENIZER)
    stored = token_store.stored_documents(table(spark, root, "documents"), vocabulary, end_id=1)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the corpus into as few training sequences as possible."""
    return pack_documents(table(spark, root, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    vocabulary = tokenizer_json(tokenizers, WORD_TOKENIZER)
    return packing.pack_sequences(packing.token_pieces(docs, vocabulary, 0, SEQUENCE_IDS), SEQUENCE_IDS)


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text with the merge automaton and decode it again; fingerprints of both."""
    shipped = spark.sparkContext.broadcast(tokenizer_json(tokenizers, BYTE_TOKENIZER))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = automaton(shipped.value)
        numerals = {i: str(i) for i in bpe.labels}

        def fingerprints() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                ids = bpe.encode(text).tolist()
                written = ",".join(map(numerals.__getitem__, ids))
                yield doc_id, len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

        yield from batched(fingerprints(), schema)

    texts = table(spark, root, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(round_trip, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the number of copies."""
    return exact_dedup.deduplicate(table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Every secret in every document: counts by kind, and where they lie."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    number = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("known_spans", "random_spans"))
    return found.select(
        "row.doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(secret_scan.written(F.col("known_spans")), 256).alias("base_sha256"), secret_scan.written(every).alias("spans"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return url_filter.judge_urls(table(spark, root, "pages"), block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    languages = language.fit_languages(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "text", "held_out"), languages).drop("text")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in every document."""
    return license_scan.find_licenses(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it lies in passages of benchmark items, and of which."""
    found = decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh one is given the next label."""
    vectors = table(spark, root, "embeddings").withColumn("label", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and each source's telling terms."""
    return source_divergence.source_divergence(table(spark, root, "documents"))
