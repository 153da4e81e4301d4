"""Relational operators: joins, cogroups, grouping and set operations.

Joins are plain equi-joins and leave the strategy to Spark: adaptive
execution measures each side at run time and broadcasts one only when it is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, otherwise it keeps a
sort-merge join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join(a: DataFrame, b: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join (inner, left, right, full, left_semi or left_anti); null keys never match."""
    return a.join(b, on, how)


def join_cross(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pairing of a row of ``a`` with a row of ``b``."""
    return a.crossJoin(b)


def cogroup(
    a: DataFrame,
    b: DataFrame,
    a_key: str,
    b_key: str,
    a_values: str,
    b_values: str,
    key: str = "key",
    a_out: str | None = None,
    b_out: str | None = None,
) -> DataFrame:
    """One row per key of either side with the sorted bag of each side's values.

    Each side is grouped on its own (collect_list merges partially), then the
    two grouped sides are full-outer-joined; a missing side is an empty bag.
    Null keys match nothing and are dropped. The bags are named ``a_out`` and
    ``b_out`` (by default the value columns' names).
    """

    def bag(df: DataFrame, k: str, v: str, name: str) -> DataFrame:
        # Wrapping each value in a struct keeps null values in the bag; they sort first.
        return df.where(F.col(k).isNotNull()).groupBy(F.col(k).alias(key)).agg(
            F.sort_array(F.collect_list(F.struct(F.col(v).alias("v")))).alias(name)
        )

    joined = bag(a, a_key, a_values, "_left").join(bag(b, b_key, b_values, "_right"), key, "full")
    out = []
    for df, v, internal, name in ((a, a_values, "_left", a_out or a_values), (b, b_values, "_right", b_out or b_values)):
        empty = F.array().cast(f"array<{df.schema[v].dataType.simpleString()}>")
        out.append(F.coalesce(F.transform(internal, lambda s: s["v"]), empty).alias(name))
    return joined.select(key, *out)


def cogroup_inner(cogrouped: DataFrame, required: str) -> DataFrame:
    """A cogroup without the keys whose ``required`` bag is empty."""
    return cogrouped.where(F.size(required) > 0)


def group_collect(df: DataFrame, keys: list[str], values: list[str], bag: str = "bag") -> DataFrame:
    """A sorted bag of (values) structs per key; no keys puts every row in one group."""
    agg = F.sort_array(F.collect_list(F.struct(*values))).alias(bag)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def concat_by(df: DataFrame, keys: list[Column | str], col: str, sep: str, out: str = "joined") -> DataFrame:
    """The group's strings sorted and joined by ``sep``, duplicates kept."""
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list(col)), sep).alias(out))


def global_stats(df: DataFrame, count_as: str = "n_rows", **minmax: str) -> DataFrame:
    """Row count of the whole table plus min and max of named columns (strings too).

    ``minmax`` maps an output suffix to a column: ``name='p_name'`` gives
    ``min_name`` and ``max_name``.
    """
    cols = [F.count("*").alias(count_as)]
    for suffix, col in minmax.items():
        cols += [F.min(col).alias(f"min_{suffix}"), F.max(col).alias(f"max_{suffix}")]
    return df.agg(*cols)


def lookup_map(df: DataFrame, col: str, mapping: dict, out: str) -> DataFrame:
    """Translate ``col`` through a small dictionary carried in the plan as a map literal."""
    if not mapping:
        return df.withColumn(out, F.lit(None).cast("string"))
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out, F.try_element_at(literal, F.col(col)))


def union_ragged(named: dict[str, DataFrame]) -> DataFrame:
    """Union of tables of any widths: each row becomes (source, fields as text)."""
    parts = [
        df.select(F.lit(name).alias("source"), F.array(*[F.col(c).cast("string") for c in df.columns]).alias("fields"))
        for name, df in named.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def flatten_array(df: DataFrame, keys: list[str], col: str, index: str = "idx", value: str = "value") -> DataFrame:
    """One row per array element with its 0-based index; null elements kept, empty arrays none."""
    return df.select(*keys, F.posexplode(col).alias(index, value))


def row_with_max(df: DataFrame, col: str) -> DataFrame:
    """The one row with the largest non-null ``col``; ties go to the smallest remaining columns."""
    others = [F.col(c).asc_nulls_first() for c in df.columns if c != col]
    return df.where(F.col(col).isNotNull()).orderBy(F.col(col).desc(), *others).limit(1)


def sample_bucket(df: DataFrame, col: str, x: int, y: int) -> DataFrame:
    """Bucket ``x`` (from 1) of ``y`` by an integer key: rows whose key mod ``y`` is ``x - 1``."""
    return df.where(F.pmod(F.col(col), F.lit(y)) == x - 1)


def sample_random(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept with probability ``fraction``, as a hash of the seed and its values decides.

    The same rows are chosen however the input is split. Equal rows stay or go together.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1 << 53))
    return df.where(draw < fraction * (1 << 53))
