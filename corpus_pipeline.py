"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and all that its predecessor kept;
``run`` writes every stage's rows before the next one reads them. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, jobs, language, secret_scan, simhash
from quarry.session import scratch_path, table

# A text of which less than this share is in any known language is no prose.
FOREIGN_SHARE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in no known language; fill missing labels.

    Both need a score that is two standard errors from ``FOREIGN_SHARE``, so short
    texts stay as they are unless their few n-grams are clear.
    """
    languages = language.fit_languages(docs)
    if not languages.languages:
        return docs  # no label to learn from
    found = language.identify(docs, languages, count=True)
    # N-grams that overlap say the same, so only one in ``GRAM`` counts.
    error = F.sqrt(FOREIGN_SHARE * (1 - FOREIGN_SHARE) * language.GRAM / F.greatest("n_grams", F.lit(1)))
    foreign, known = F.col("score") < FOREIGN_SHARE - 2 * error, F.col("score") > FOREIGN_SHARE + 2 * error
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & ~foreign)
    return kept.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(docs.columns)


def with_keys(docs: DataFrame) -> DataFrame:
    """Each ``row`` under a stored ``key`` of its own, as ids may be missing or repeated."""
    path = scratch_path(docs.sparkSession, "keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def one_of_each(keyed: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The rows without those of each ``group`` of ``key`` that are not its ``best``; other rows stay."""
    spark, folder = keyed.sparkSession, scratch_path(keyed.sparkSession, "groups")
    groups.join(keyed.select("key", F.col("row.doc_id").alias("doc_id")), "key").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    stays = members.groupBy("group").agg(best.alias("best")).select("best.key")
    # Written first, so that its size is known.
    members.join(stays, "key", "left_anti").select("key").write.parquet(f"{folder}/dropped")
    return keyed.join(spark.read.parquet(f"{folder}/dropped"), "key", "left_anti").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep one row with the largest id."""
    keyed = with_keys(docs)
    copies = exact_dedup.deduplicate(keyed.select(F.col("key").alias("doc_id"), "row.text")).where("group_size > 1")
    return one_of_each(keyed, copies.selectExpr("doc_id AS key", "keep_id AS group"), F.max(F.struct("doc_id", "key")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, keep one row with the smallest id."""
    keyed = with_keys(docs)
    near = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))
    return one_of_each(keyed, near.selectExpr("doc_id AS key", "component_id AS group"), smallest)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_near_copy),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the place of every piece in the packed sequences."""
    docs, folder = table(spark, root, "documents"), scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
