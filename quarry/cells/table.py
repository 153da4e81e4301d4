"""A sparse wide-column table kept as cells.

A cell is (row_key, family, qualifier); each write adds a version. The current
table keeps the newest version of every cell, which is a single aggregation:
``max(struct(version, value))`` merges partially in every task, so a row key
with very many writes never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]


def apply_cell_puts(puts: DataFrame) -> DataFrame:
    """Current cells: the largest version of each cell with its value (greatest on a tie)."""
    newest = F.max(F.struct(F.col("version"), F.col("value")))
    return puts.groupBy(*CELL).agg(newest.alias("v")).select(*CELL, F.col("v.version").alias("version"), F.col("v.value").alias("value"))


def put_cells(current: DataFrame, puts: DataFrame) -> DataFrame:
    """The table after writing ``puts`` on top of ``current`` (both cell DataFrames)."""
    cols = [*CELL, "version", "value"]
    return apply_cell_puts(current.select(*cols).unionByName(puts.select(*cols)))


def get_rows(current: DataFrame, row_keys: list[str], family: str | None = None) -> DataFrame:
    """One map ``family:qualifier -> value`` per requested row that has cells."""
    cells = current.where(F.col("row_key").isin(list(row_keys)))
    if family is not None:
        cells = cells.where(F.col("family") == family)
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def station_info(current: DataFrame, station_ids: list[str]) -> DataFrame:
    """Name, location and description of the requested stations; an absent cell is ''."""
    info = current.where((F.col("family") == "info") & F.col("row_key").isin(list(station_ids)))

    def pick(q: str):
        return F.coalesce(F.max(F.when(F.col("qualifier") == q, F.col("value"))), F.lit(""))

    return info.groupBy(F.col("row_key").alias("station_id")).agg(
        pick("name").alias("name"), pick("location").alias("location"), pick("description").alias("description")
    )


def count_rows(puts: DataFrame) -> DataFrame:
    """Number of distinct row keys (not cells, not versions)."""
    return puts.agg(F.count_distinct("row_key").alias("n_rows"))


def row_lines(current: DataFrame) -> DataFrame:
    """Each row as (row_key, qualifiers sorted, map qualifier -> value) for text export.

    A map holds a qualifier once, so of families that share one the newest cell is kept;
    of equal versions, that of the last family.
    """
    newest = F.max_by("value", F.struct("version", "family")).alias("value")
    cells = current.groupBy("row_key", "qualifier").agg(newest)
    entry = F.struct(F.col("qualifier").alias("k"), F.col("value").alias("v"))
    return cells.groupBy("row_key").agg(F.array_sort(F.collect_list(entry)).alias("entries")).select(
        "row_key",
        F.transform("entries", lambda e: e["k"]).alias("qualifiers"),
        F.map_from_entries("entries").alias("cells"),
    )
