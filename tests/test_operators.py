"""Joins, cogroups, grouping, sorts and samples on small tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.ordering import (
    SortKey,
    distribute_and_sort,
    field_sort_keys,
    first_n_with_position,
    schema_sort_keys,
    sorted_with_position,
    total_sort,
)
from quarry.operators.routing import split_rows
from quarry.session import scratch_path


@pytest.fixture
def rooms(spark):
    return spark.createDataFrame([(1, "Attic"), (2, "Cellar"), (3, "Kitchen"), (4, "Porch"), (5, "Hall")], "id int, name string")


@pytest.fixture
def guests(spark):
    return spark.createDataFrame([("Mira", 3), ("Tomas", 1), ("Ines", 3), ("Ola", 9), ("Pim", None)], "name string, id int")


def test_join_kinds(rooms, guests):
    assert rel.join(guests, rooms, "id").count() == 3
    assert rel.join(guests, rooms, "id", "left").count() == 5
    assert rel.join(guests, rooms, "id", "right").count() == 6
    assert rel.join(guests, rooms, "id", "full").count() == 8
    assert sorted(r.id for r in rel.join(rooms, guests, "id", "left_semi").collect()) == [1, 3]
    assert rel.join_cross(rooms, guests).count() == 25


def test_cogroup_keeps_empty_bags_and_flattens_to_inner_join(rooms, guests):
    grouped = rel.cogroup(rooms, guests, "id", "id", "name", "name", "key", "rooms", "buyers")
    by_key = {r.key: r for r in grouped.collect()}
    assert sorted(by_key) == [1, 2, 3, 4, 5, 9]
    assert by_key[9].rooms == [] and by_key[2].buyers == []
    assert by_key[3].buyers == ["Ines", "Mira"]
    inner = rel.cogroup_inner(grouped, "buyers")
    pairs = inner.select("key", F.explode("rooms").alias("t"), "buyers").select("key", "t", F.explode("buyers").alias("b"))
    joined = rel.join(guests, rooms, "id").select(F.col("id").alias("key"), rooms["name"].alias("t"), guests["name"].alias("b"))
    assert sorted(pairs.collect()) == sorted(joined.collect())


def test_group_collect_and_concat(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 7), ("a", 5), (None, 2)], "k string, v int")
    sums = {r.k: r[1] for r in df.groupBy("k").agg(F.sum("v")).collect()}
    assert sums == {"a": 9, "b": 7, None: 2}
    bags = {r.k: [x.v for x in r.bag] for r in rel.group_collect(df, ["k"], ["v"]).collect()}
    assert bags == {"a": [1, 3, 5], "b": [7], None: [2]}
    assert [x.v for x in rel.group_collect(df, [], ["v"]).first().bag] == [1, 2, 3, 5, 7]
    names = spark.createDataFrame([("cherry",), ("apple",), ("banana",), (None,)], "n string")
    joined = dict(rel.concat_by(names, [F.length("n").alias("len")], "n", ";").collect())
    assert joined == {5: "apple", 6: "banana;cherry"}


def test_global_stats_of_strings_and_empty_input(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", None), (None, 1.0)], "s string, x double")
    row = rel.global_stats(df, s="s", x="x").first()
    assert tuple(row) == (3, "a", "b", 1.0, 2.0)
    empty = rel.global_stats(df.limit(0), s="s").first()
    assert tuple(empty) == (0, None, None)


def test_lookup_map_and_ragged_union(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "code string")
    assert [r.label for r in rel.lookup_map(df, "code", {"x": "ex"}, "label").collect()] == ["ex", None, None]
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, None, 3)], "k int, v string, w int")
    fields = sorted(tuple(r.fields) for r in rel.union_ragged({"a": a, "b": b}).collect())
    assert fields == [("1", "a"), ("2", None, "3")]


def test_integer_pairs_sort_first_up_second_down(spark):
    pairs = spark.createDataFrame([(7, 10), (7, 31), (-4, 5), (7, 10), (0, 8)], "a int, b int")
    ordered = first_n_with_position(pairs, [SortKey("a"), SortKey("b", descending=True)], 10)
    assert [(r.a, r.b) for r in ordered.orderBy("pos").collect()] == [(-4, 5), (0, 8), (7, 31), (7, 10), (7, 10)]


def test_field_sort_text_against_numeric(spark):
    lines = spark.createDataFrame([("2\tx",), ("10\ty",)], "line string")
    text_order = sorted_with_position(lines, field_sort_keys(F.col("line"), [(1, False, False)], "\t")).orderBy("pos")
    num_order = sorted_with_position(lines, field_sort_keys(F.col("line"), [(1, True, False)], "\t")).orderBy("pos")
    assert [r.line for r in text_order.collect()] == ["10\ty", "2\tx"]
    assert [r.line for r in num_order.collect()] == ["2\tx", "10\ty"]


def test_global_position_is_dense_over_many_partitions(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k")).repartition(5)
    positioned = sorted_with_position(df, [SortKey("k")]).collect()
    assert sorted(r.pos for r in positioned) == list(range(1000))
    assert all(r.pos == r.k for r in positioned)


def test_schema_sort_order_with_nulls(spark):
    links = spark.createDataFrame([("a", None), ("a", "x"), ("b", "y"), ("a", "z")], "src string, dst string")
    ordered = sorted_with_position(links, schema_sort_keys([("src", "ascending"), ("dst", "descending")])).orderBy("pos")
    assert [(r.src, r.dst) for r in ordered.collect()] == [("a", "z"), ("a", "x"), ("a", None), ("b", "y")]
    with pytest.raises(ValueError):
        schema_sort_keys([("src", "sideways")])


def test_total_sort_laws_and_balance(spark):
    # One hot value holds a third of all keys.
    df = spark.range(0, 6000).select(F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") % 1000).alias("k"))
    parts = total_sort(df, "k", 4).collect()
    by_part = {}
    for r in parts:
        by_part.setdefault(r.part, []).append((r.pos, r.k))
    ranges = []
    for p in sorted(by_part):
        rows = sorted(by_part[p])
        assert [pos for pos, _ in rows] == list(range(len(rows)))
        keys = [k for _, k in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    assert all(ranges[i][1] <= ranges[i + 1][0] for i in range(len(ranges) - 1))
    assert len(parts) == 6000


def test_distribute_keeps_equal_keys_together(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), "id")
    rows = distribute_and_sort(df, "k", 4).collect()
    parts_of_key = {}
    for r in rows:
        parts_of_key.setdefault(r.k, set()).add(r.part)
    assert all(len(p) == 1 for p in parts_of_key.values())


def test_bucket_samples_partition_the_table(spark):
    df = spark.range(-50, 50).select(F.col("id"))
    sizes = [rel.sample_bucket(df, "id", x, 4).count() for x in range(1, 5)]
    assert sum(sizes) == 100
    ids = set()
    for x in range(1, 5):
        part = {r.id for r in rel.sample_bucket(df, "id", x, 4).collect()}
        assert not ids & part
        ids |= part


def test_random_sample_bounds_and_repeatability(spark):
    df = spark.range(0, 20000)
    n, f = 20000, 0.1
    first = rel.sample_random(df, f, 7)
    count = first.count()
    assert abs(count - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in rel.sample_random(df, f, 7).collect())


def test_row_with_max_skips_nulls_and_empty(spark):
    df = spark.createDataFrame([(None, "n"), (3, "c"), (9, "z"), (1, "a")], "id int, v string")
    assert rel.row_with_max(df, "id").collect()[0].v == "z"
    assert rel.row_with_max(df.where("id is null"), "id").count() == 0


def test_split_rows_routes_to_every_true_branch(spark):
    df = spark.createDataFrame([(1,), (None,), (15,)], "t int")
    out = scratch_path(spark, "split-test")
    split_rows(df, {"good": F.col("t").isNotNull(), "hot": F.col("t") > 10}, "bad", out)
    got = sorted((r.branch, r.t) for r in spark.read.parquet(out).collect())
    assert got == [("bad", None), ("good", 1), ("good", 15), ("hot", 15)]
