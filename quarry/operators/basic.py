"""Small row-level operators: projections, keys, casts, unions and user functions.

All of them are single Spark expressions or plan steps; they exist to give
common pipeline steps one name and one documented behaviour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def corrupt_rows(df: DataFrame, typed: dict[str, str]) -> DataFrame:
    """Rows where a text field did not cast to its declared type (the text was there, the value is null)."""
    bad = F.lit(False)
    for col, data_type in typed.items():
        bad = bad | (F.col(col).isNotNull() & F.col(col).try_cast(data_type).isNull())
    return df.where(bad)


def key_by(df: DataFrame, expr: Column, name: str = "key") -> DataFrame:
    """Add a computed key column."""
    return df.withColumn(name, expr)


def map_pairs(df: DataFrame, key: str, value: str, swap: bool = False) -> DataFrame:
    """Keep a (key, value) pair of columns, optionally swapped."""
    return df.select(F.col(value).alias("key"), F.col(key).alias("value")) if swap else df.select(
        F.col(key).alias("key"), F.col(value).alias("value")
    )


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Replace a struct column by its fields, removing exactly one level of nesting."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate datasets by column name, keeping duplicates."""
    result = dfs[0]
    for other in dfs[1:]:
        result = result.unionByName(other)
    return result


def lenient_cast(col: Column, data_type: str) -> Column:
    """Cast that turns bad text into null instead of failing.

    Booleans cast to numbers give 0 or 1, timestamps cast to ``bigint`` give
    epoch seconds and numeric text gives its number.
    """
    return col.try_cast(data_type)


def name_value_lines(df: DataFrame) -> DataFrame:
    """Render each record as ``name: value`` text, one field per line, null written as ``null``."""
    parts = [F.concat(F.lit(f"{c}: "), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in df.columns]
    return df.select(F.concat_ws("\n", *parts).alias("value"))


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str) -> Callable:
    """Register a vectorised (pandas) function for SQL and DataFrame use; SQL names ignore case.

    ``fn`` takes and returns pandas Series; rows travel to Python in Arrow
    batches, not one at a time.
    """
    vectorised = F.pandas_udf(fn, return_type)
    spark.udf.register(name, vectorised)
    return vectorised


def register_sql_function(spark: SparkSession, name: str, params: str, return_type: str, body: str) -> None:
    """Define a SQL function that runs inside the JVM, e.g. a quality test."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {return_type} RETURN {body}")


def invoke_jvm(cls: str, method: str, *cols: Column) -> Column:
    """Call a static Java method on column values (null if it throws)."""
    return F.try_reflect(F.lit(cls), F.lit(method), *cols)


def run_template(df: DataFrame, template: Callable[..., DataFrame], **params) -> DataFrame:
    """Apply a reusable pipeline fragment with parameters (``df.transform``)."""
    return df.transform(template, **params)
