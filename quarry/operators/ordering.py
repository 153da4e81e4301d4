"""Sorts, positions and top-k.

A global sort is ``orderBy`` (range partitioning by sampled boundaries, then a
sort inside each partition). Positions across the whole output are computed
without moving every row into one task: the sorted rows are checkpointed,
each partition's row count is gathered (one number per partition), and a
row's position is its partition's offset plus its index inside the
partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


@dataclass(frozen=True)
class SortKey:
    """One sort key: a column or expression, its direction and null placement."""

    expr: Column | str
    descending: bool = False
    nulls_first: bool | None = None  # None: first when ascending, last when descending

    def column(self) -> Column:
        c = F.col(self.expr) if isinstance(self.expr, str) else self.expr
        nulls_first = (not self.descending) if self.nulls_first is None else self.nulls_first
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def order_by(df: DataFrame, *keys: SortKey | str) -> DataFrame:
    """Total order on several keys, each ascending or descending."""
    return df.orderBy(*[(k if isinstance(k, SortKey) else SortKey(k)).column() for k in keys])


def _index_in_partition() -> tuple[Column, Column]:
    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return pid, index


def with_partition_positions(df: DataFrame, part: str = "part", pos: str = "pos") -> DataFrame:
    """Add the partition number and the 0-based index of each row within its partition."""
    pid, index = _index_in_partition()
    return df.select("*", pid.alias(part), index.alias(pos))


def with_global_position(sorted_df: DataFrame, pos: str = "pos", start: int = 0) -> DataFrame:
    """Number the rows of a globally sorted DataFrame ``start, start+1, ...`` in order.

    The sorted rows are checkpointed once so that partition sizes and indexes
    come from one materialisation; only one count per partition reaches the
    driver.
    """
    spark = sorted_df.sparkSession
    pid, index = _index_in_partition()
    numbered = cut_lineage(sorted_df.select("*", pid.alias("_pid"), index.alias("_idx")))
    counts = sorted(numbered.groupBy("_pid").count().collect())
    offsets, running = [], start
    for row in counts:
        offsets.append((row["_pid"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, start)], "_pid int, _offset bigint")
    cols = [c for c in sorted_df.columns]
    return numbered.join(F.broadcast(offset_df), "_pid").select(
        (F.col("_offset") + F.col("_idx")).alias(pos), *cols
    )


def sorted_with_position(df: DataFrame, keys: list[SortKey], pos: str = "pos", start: int = 0) -> DataFrame:
    """``order_by`` followed by ``with_global_position``.

    Rows that tie on all keys are ordered by a hash, so that many of them can fill several parts.
    """
    spread = SortKey(F.xxhash64(*(F.col(name) for name in df.columns)))
    return with_global_position(order_by(df, *keys, spread), pos, start)


def first_n_with_position(df: DataFrame, keys: list[SortKey], n: int, pos: str = "pos", start: int = 1) -> DataFrame:
    """The first ``n`` rows in key order, numbered from ``start``.

    ``orderBy().limit(n)`` plans as a per-task top-n followed by a merge of
    ``n`` rows per task, so the full input is never sorted or gathered.
    """
    cols = [k.column() for k in keys]
    top = df.orderBy(*cols).limit(n)
    return top.select((F.row_number().over(Window.orderBy(*cols)) - 1 + start).cast("bigint").alias(pos), *df.columns)


def top_k(df: DataFrame, col: str, k: int, tie_breakers: list[SortKey] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``col``; ties broken by ``tie_breakers``."""
    return first_n_with_position(df, [SortKey(col, descending=True), *(tie_breakers or [])], k, "rank", 1)


def bottom_k(df: DataFrame, col: str, k: int, tie_breakers: list[SortKey] | None = None) -> DataFrame:
    """The ``k`` rows with the smallest ``col``; ties broken by ``tie_breakers``."""
    return first_n_with_position(df, [SortKey(col), *(tie_breakers or [])], k, "rank", 1)


def total_sort(df: DataFrame, key: str, n: int) -> DataFrame:
    """``n`` parts sorted end to end with sampled boundaries, plus part and in-part position.

    Spark samples the key to draw boundaries (as a total-order partitioner
    does). A hash of the whole row is a second range key, so one very common
    key value can be split across adjacent parts instead of filling one.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ranged = df.repartitionByRange(n, F.col(key), spread).sortWithinPartitions(key)
    return with_partition_positions(ranged)


def distribute_and_sort(df: DataFrame, key: str, n: int) -> DataFrame:
    """Equal keys share one of ``n`` parts and each part is sorted; no global order."""
    return with_partition_positions(df.repartition(n, F.col(key)).sortWithinPartitions(key))


def field_sort_keys(line: Column, spec: list[tuple[int, bool, bool]], sep: str) -> list[SortKey]:
    """Sort keys for a field-based spec: (field from 1, numeric, reversed) per key.

    Text keys compare in binary order; numeric keys by decimal value, where an
    absent or non-numeric field counts as 0.
    """
    import re

    fields = F.split(line, re.escape(sep), -1)
    keys = []
    for field_no, numeric, reverse in spec:
        value = F.get(fields, field_no - 1)
        if numeric:
            # Numbers too long for a decimal sort by their size as a double first.
            exact = value.try_cast("decimal(38,10)")
            rough = F.when(value.rlike(r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"), value.try_cast("double"))
            keys.append(SortKey(F.coalesce(rough, exact.cast("double"), F.lit(0.0)), descending=reverse))
            value = F.coalesce(exact, F.lit(0).cast("decimal(38,10)"))
        else:
            value = F.coalesce(value, F.lit(""))
        keys.append(SortKey(value, descending=reverse))
    return keys


def schema_sort_keys(order: list[tuple[str, str]]) -> list[SortKey]:
    """Sort keys from a record schema's fields: (name, 'ascending'|'descending'|'ignore').

    Nulls sort before any value when ascending and after when descending.
    """
    keys = []
    for name, direction in order:
        if direction == "ignore":
            continue
        if direction not in ("ascending", "descending"):
            raise ValueError(f"unknown order {direction!r} for field {name!r}")
        keys.append(SortKey(name, descending=direction == "descending"))
    return keys
