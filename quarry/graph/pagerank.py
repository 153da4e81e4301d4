"""PageRank over an edge list, iterated until the scores settle.

The weighted edges (multiplicity / out-degree) are stored once, in blocks by source:
a page with very many links has several blocks, which different tasks hold. Each
round sends a page's score to its blocks, adds up what arrives at each target and
checkpoints the new scores, so only scores are shuffled, the lineage stays short
and a lost executor costs one round. Only one number per round, the largest
change, reaches the driver; it is gathered as an observed metric of the checkpoint
job itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.session import cut_lineage, cut_lineage_in_place

# Links to different pages that one block holds, on average.
BLOCK_LINKS = 100_000


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    reset: float = 0.5,
    tolerance: float = 0.01,
    max_iter: int = 100,
    partitions: int | None = None,
    block_links: int = BLOCK_LINKS,
) -> tuple[DataFrame, list[float]]:
    """Scores of every node, and the largest absolute change of each round.

    Nodes are every source and every non-null target. Scores start at 1.0;
    each round ``new(v) = reset + (1 - reset) * sum(score(u) / out(u))`` over
    edges ``u -> v``, repeated edges and self links counting each time. A node
    without out-links keeps a score but passes none on. Iteration stops after
    the first round whose largest change is at most ``tolerance``, or after
    ``max_iter`` rounds. Returns ``(url, score, rounds)`` rows and the changes.
    """
    spark = edges.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    real = links.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count("*").alias("k"))
    real = cut_lineage(real)
    pages = real.groupBy("src").agg(F.sum("k").alias("out"), F.ceil(F.count("*") / block_links).alias("blocks"))
    weights = real.join(pages, "src").select(
        "src", F.pmod(F.xxhash64("dst"), "blocks").alias("block"), "dst", (F.col("k") / F.col("out")).alias("w")
    )
    weights = cut_lineage_in_place(weights.repartition(n, "src", "block").sortWithinPartitions("src", "block"))
    listed = links.select(F.col("src").alias("url")).unionByName(real.select(F.col("dst").alias("url"))).distinct()
    nodes = listed.join(pages.select(F.col("src").alias("url"), "blocks"), "url", "left")
    scores = cut_lineage_in_place(nodes.select("url", "blocks", F.lit(1.0).alias("score")).repartition(n, "url").sortWithinPartitions("url"))
    changes: list[float] = []
    for _ in range(max_iter):
        sent = scores.where("blocks > 0").select(F.col("url").alias("src"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "score")
        contributions = weights.join(sent, ["src", "block"]).groupBy("dst").agg(F.sum(F.col("score") * F.col("w")).alias("incoming"))
        updated = scores.join(contributions, scores["url"] == contributions["dst"], "left").select(
            "url",
            "blocks",
            F.col("score").alias("old"),
            (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("incoming"), F.lit(0.0))).alias("score"),
        )
        # The largest change is observed while the round is checkpointed: one job per round.
        observation = Observation(f"pagerank-round-{len(changes) + 1}")
        watched = updated.observe(observation, F.max(F.abs(F.col("score") - F.col("old"))).alias("change"))
        updated = cut_lineage_in_place(watched)
        changes.append(float(observation.get.get("change") or 0.0))
        scores = updated.select("url", "blocks", "score")
        if changes[-1] <= tolerance:
            break
    return scores.select("url", "score", F.lit(len(changes)).alias("rounds")), changes
