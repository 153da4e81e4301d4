"""Routing one input to several outputs in a single pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def branch_column(conditions: dict[str, Column], otherwise: str) -> Column:
    """Array of the names of every branch whose condition is true, else ``[otherwise]``."""
    hits = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in conditions.items()]),
        lambda x: x.isNotNull(),
    )
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(otherwise)))


def split_rows(df: DataFrame, conditions: dict[str, Column], otherwise: str, path: str, fmt: str = "parquet") -> None:
    """Write each row to the folder of every branch it satisfies (``branch=<name>``).

    The input is read once: rows are tagged with their branches and one write
    partitions them by branch, so each branch lands in its own folder.
    """
    tagged = df.select("*", F.explode(branch_column(conditions, otherwise)).alias("branch"))
    tagged.write.mode("errorifexists").partitionBy("branch").format(fmt).save(path)


def write_many(df: DataFrame, targets: dict[str, Callable[[DataFrame], DataFrame]], base: str, fmt: str = "parquet") -> None:
    """Feed several outputs from one source, each with its own filter or projection.

    The source is persisted for the duration of the writes, so it is computed
    once; a lost block is recomputed from its lineage.
    """
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, build in targets.items():
            build(source).write.mode("errorifexists").format(fmt).save(f"{base}/{name}")
    finally:
        source.unpersist()
