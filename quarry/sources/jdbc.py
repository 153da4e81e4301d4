"""Database tables in and out through JDBC.

A table is read in ``n`` key-range slices in parallel: the key's bounds are
asked of the database first (one small aggregate query), then each task
reads one slice. Rows outside the bounds go to the first and last slices, so
gaps in the key never drop or repeat a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, split_by: str, n: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``n`` parallel slices of ``split_by``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_by,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=n,
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None, batch_size: int = 1000) -> None:
    """Insert the rows of ``df`` into ``table`` (``mode='overwrite'`` replaces it)."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=dict(properties or {}))
