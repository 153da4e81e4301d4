"""Catalog tables: create, load, append partitions and scan with pruning.

Tables are data-source tables whose files live at an explicit location in the
shared checkpoint folder (or wherever the caller points), never in a
machine-local warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.text import read_delimited


def create_table_as(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Store a query result as a Parquet, ORC or Avro table and return the table."""
    df.write.mode("overwrite").format(fmt).option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def load_table(spark: SparkSession, text_path: str, name: str, schema: str, location: str, sep: str = "\t") -> DataFrame:
    """Drop the table, create it again and fill it from delimited text.

    Values are typed by ``schema``; text that does not cast becomes null.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = read_delimited(spark, text_path, schema, sep)
    rows.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def load_partition(df: DataFrame, name: str, spec: dict, location: str) -> None:
    """Append rows to one named partition of a table partitioned by the keys of ``spec``.

    Repeated loads add up; the partition columns come from ``spec``.
    """
    spark = df.sparkSession
    keys = list(spec)
    rows = df.select(*[c for c in df.columns if c not in keys], *[F.lit(v).cast("string").alias(k) for k, v in spec.items()])
    if not spark.catalog.tableExists(name):
        rows.limit(0).write.format("parquet").partitionBy(*keys).option("path", location).saveAsTable(name)
    rows.write.mode("append").format("parquet").partitionBy(*keys).option("path", location).saveAsTable(name)


def append_partitions(df: DataFrame, name: str, keys: list[str], location: str) -> None:
    """Append rows to a partitioned table, every key combination as its own partition."""
    spark = df.sparkSession
    writer = df.hint("rebalance", *keys).write.format("parquet").partitionBy(*keys).option("path", location)
    if spark.catalog.tableExists(name):
        writer.mode("append").saveAsTable(name)
    else:
        writer.mode("errorifexists").saveAsTable(name)


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """The partitions of a table, one ``partition`` string per row (``dt=.../country=...``)."""
    return spark.sql(f"SHOW PARTITIONS {name}")


def scan_partitions(spark: SparkSession, name: str, predicate) -> DataFrame:
    """Rows of the partitions matching ``predicate`` on partition columns; others are not read."""
    return spark.table(name).where(predicate)
