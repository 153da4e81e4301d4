"""Jobs over the wide-column station table (``cell_puts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.cells import table as cells
from quarry.session import scratch_path, table

# Rows and stations used by the example reads.
EXAMPLE_ROWS = ("010010-23000", "010047-99999", "010084-99999", "no-such-row")
EXAMPLE_STATIONS = ("010010-23000", "010047-99999", "010121-23003", "no-such-station")


def current_table_path(spark: SparkSession, root: str) -> str:
    """Apply every cell write and store the current table at a new location."""
    out = scratch_path(spark, "cells")
    cells.apply_cell_puts(table(spark, root, "cell_puts")).write.mode("errorifexists").parquet(out)
    return out


def apply_cell_puts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_table_path(spark, root))


CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, (version, value)) AS value
FROM cell_puts GROUP BY 1, 2, 3
"""


def stored_cells(spark: SparkSession, root: str, stored_at: str | None) -> DataFrame:
    """The current table at ``stored_at``, or built from all cell writes if no path is given."""
    return spark.read.parquet(stored_at or current_table_path(spark, root))


def get_rows(
    spark: SparkSession, root: str, family: str | None = None, row_keys: tuple[str, ...] = EXAMPLE_ROWS, stored_at: str | None = None
) -> DataFrame:
    return cells.get_rows(stored_cells(spark, root, stored_at), list(row_keys), family)


GET_ROWS_SQL = f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value))) AS cells
FROM ({CURRENT_CELLS_SQL}) c WHERE row_key IN ('010010-23000', '010047-99999', '010084-99999', 'no-such-row') GROUP BY row_key
"""


def station_info(
    spark: SparkSession, root: str, station_ids: tuple[str, ...] = EXAMPLE_STATIONS, stored_at: str | None = None
) -> DataFrame:
    return cells.station_info(stored_cells(spark, root, stored_at), list(station_ids))


STATION_INFO_SQL = f"""
SELECT row_key AS station_id,
  coalesce(max(value) FILTER (WHERE qualifier = 'name'), '') AS name,
  coalesce(max(value) FILTER (WHERE qualifier = 'location'), '') AS location,
  coalesce(max(value) FILTER (WHERE qualifier = 'description'), '') AS description
FROM ({CURRENT_CELLS_SQL}) c
WHERE family = 'info' AND row_key IN ('010010-23000', '010047-99999', '010121-23003', 'no-such-station')
GROUP BY row_key
"""


def count_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return cells.count_rows(table(spark, root, "cell_puts"))


COUNT_ROWS_SQL = "SELECT count(DISTINCT row_key) AS n_rows FROM cell_puts"
