"""Judging URLs by rules, and by a model where no rule fits.

A rule names a host and a path; it fits that host, its subdomains and longer
paths. The longest fitting rule decides. URLs that a rule has judged are the
labels from which gradient-boosted trees learn the look of blocked URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIT_ROWS = 20_000
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "suffix_blocked", "suffix_judged"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path; both empty without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), CAPITALS, SMALL), found(2)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (like ``example.com/de/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, below = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(f"/{below}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    total = F.aggregate(counts, F.lit(0.0), lambda sum_, n: sum_ + F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0))
    return F.when(size > 1, F.log2(size.cast("double")) - total / size).otherwise(0.0)


def judge_urls(pages: DataFrame, block: list[str], allow: list[str], fit_rows: int = FIT_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_share`` (the model's) per row.

    The trees are fitted on about ``fit_rows`` of the URLs that rules judge,
    chosen by hash; suffix statistics cover all of them. If rules judged no URL,
    or all alike, that verdict holds for the rest (``allow`` if none). Null URLs
    have an empty host and path.
    """
    spark = pages.sparkSession
    folder = scratch_path(spark, "urls")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = url_parts(url)
    judged = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path")).withColumn(
        "rule", rule_for(F.col("host"), F.col("path"), [*block, *allow])
    )
    judged = judged.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(block).cast("double")))
    judged = judged.withColumn("suffix", F.substring_index("host", ".", -2))
    suffixes = judged.groupBy("suffix").agg(F.count("blocked").alias("judged"), F.sum("blocked").alias("n_blocked"))
    suffixes = suffixes.select(
        "suffix", ((F.coalesce("n_blocked", F.lit(0.0)) + 1) / (F.col("judged") + 2)).alias("suffix_blocked"), F.log1p("judged").alias("suffix_judged")
    )
    size = F.length("url")
    featured = judged.join(suffixes, "suffix").select(
        "page_id", "host", "path", "rule", "blocked", F.xxhash64("url").alias("draw"),
        size.cast("double").alias("length"),
        (F.size(F.split("path", "/")) - 1).cast("double").alias("depth"),
        (F.length(F.regexp_replace("url", "[^0-9]", "")) / F.greatest(size, F.lit(1))).alias("digits"),
        _entropy(F.col("url")).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^=&#]*=")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        "suffix_blocked", "suffix_judged",
    )
    featured.write.parquet(f"{folder}/features")
    featured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.read.parquet(f"{folder}/features"))

    labelled = featured.where("blocked is not null")
    known, n_blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if 0 < n_blocked < known:
        chosen = labelled.where(F.pmod("draw", F.lit(1 << 20)) < (1 << 20) * fit_rows / known)
        # Dealt anew, so that all tasks share the scan and only the sample moves.
        chosen = chosen.select("features", "blocked").repartition(4)
        model = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(chosen)
        share = vector_to_array("probability")[1]
        featured = model.transform(featured)
    else:
        share = F.lit(1.0 if n_blocked else 0.0)
    featured = featured.withColumn("blocked_share", share)
    block_it = F.coalesce("blocked", F.col("blocked_share")) > 0.5
    return featured.select("page_id", "host", "path", "rule", F.when(block_it, "block").otherwise("allow").alias("verdict"), "blocked_share")
