"""Row-level operators and user-function hooks."""

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators import basic, custom


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, ("a", 2), "7"), (2, ("b", None), "x")], "id int, s struct<n:string,v:int>, t string")
    assert basic.flatten_struct(df, "s").columns == ["id", "t", "n", "v"]
    assert [r.id for r in basic.corrupt_rows(df, {"t": "int"}).collect()] == [2]
    assert basic.map_pairs(df, "id", "t", swap=True).first().asDict() == {"key": "7", "value": 1}
    assert basic.key_by(df, F.col("id") * 10).first().key == 10
    assert basic.union_all(df, df).count() == 4


def test_lenient_cast(spark):
    df = spark.createDataFrame([("12", True, "2024-03-01 00:00:00"), ("1.0x", False, None)], "s string, b boolean, t string")
    got = df.select(
        basic.lenient_cast(F.col("s"), "int").alias("s"),
        basic.lenient_cast(F.col("b"), "int").alias("b"),
        basic.lenient_cast(F.col("t").cast("timestamp"), "bigint").alias("t"),
    ).collect()
    assert tuple(got[0]) == (12, 1, 1709251200) and tuple(got[1]) == (None, 0, None)


def test_name_value_lines(spark):
    df = spark.createDataFrame([(1, None)], "id int, name string")
    assert basic.name_value_lines(df).first().value == "id: 1\nname: null"


def test_user_functions_match_built_ins(spark):
    df = spark.createDataFrame([("1",), ("4",), ("2",), (None,)], "q string")
    basic.register_sql_function(spark, "good_quality", "q STRING", "BOOLEAN", "coalesce(q IN ('0', '1', '4', '5', '9'), false)")
    basic.register_scalar(spark, "is_good_vectorised", lambda s: s.isin(["0", "1", "4", "5", "9"]), "boolean")
    df.createOrReplaceTempView("qualities")
    rows = spark.sql("SELECT q, GOOD_QUALITY(q) AS a, is_good_vectorised(q) AS b FROM qualities").collect()
    assert [(r.a, r.b) for r in rows] == [(True, True), (True, True), (False, False), (False, False)]
    upper = df.select(basic.invoke_jvm("java.lang.String", "valueOf", F.col("q")).alias("v")).collect()
    assert [r.v for r in upper][:3] == ["1", "4", "2"]
    assert basic.run_template(df, lambda d, n: d.limit(n), n=2).count() == 2


def test_custom_two_phase_aggregate_equals_built_in(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 5.0), ("b", 1.0), ("a", None)] * 50, "k string, v double").repartition(5)

    def partial(batch: pd.DataFrame) -> pd.DataFrame:
        g = batch.groupby("k")["v"]
        return pd.DataFrame({"k": g.sum().index, "total": g.sum().values, "n": g.count().values})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        n = pdf["n"].sum()
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "mean": [pdf["total"].sum() / n if n else None]})

    mine = custom.aggregate_custom(df, ["k"], partial, merge, "k string, total double, n long", "k string, mean double")
    built_in = df.groupBy("k").agg(F.avg("v").alias("mean"))
    assert sorted(mine.collect()) == sorted(built_in.collect())


def test_custom_aggregate_merges_many_keys_in_one_call(spark, monkeypatch):
    # One key fills many batches, 2,000 others have a row each, and one is null.
    df = spark.range(22_000).selectExpr("if(id < 20000, 'a', if(id = 20000, null, concat('k', id))) AS k", "id AS v").repartition(5)
    monkeypatch.setattr(custom, "ROWS_HELD", 10)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.groupby("k", as_index=False, dropna=False)["v"].sum()

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        return add(states).assign(together=states["k"].nunique())

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        mine = custom.aggregate_custom(df, ["k"], add, merge, "k string, v long", "k string, v long, together long", combine=add, merge_many=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    built_in = df.groupBy("k").agg(F.sum("v")).collect()
    assert sorted((str(r.k), r.v) for r in mine) == sorted((str(k), v) for k, v in built_in)
    assert max(r.together for r in mine) > 50


def test_reduce_groups_streams_each_group_in_order(spark):
    # One key holds most rows, in many more batches than one; another is null.
    df = spark.range(50_000).selectExpr("if(id % 10 = 0, if(id % 20 = 0, null, 'b'), 'a') AS k", "id * 7919 % 50000 AS v")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")

    def rises(key, parts):
        last, steps, sizes = -1, 0, []
        for part in parts:
            assert part["v"].is_monotonic_increasing and part["v"].iloc[0] >= last
            last, steps = part["v"].iloc[-1], steps + len(part)
            sizes.append(len(part))
        yield pd.DataFrame([(*key, steps, max(sizes))], columns=["k", "n", "largest"])

    try:
        got = custom.reduce_groups(df, ["k"], rises, "k string, n long, largest long", order=["v"]).collect()
        first = lambda key, parts: [next(parts).head(1)]  # the rest of each group is skipped
        firsts = custom.reduce_groups(df, ["k"], first, "k string, v long", order=[F.desc("v")]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.k, r.n) for r in got} == {("a", 45_000), ("b", 2_500), (None, 2_500)} and max(r.largest for r in got) <= 1000
    assert {tuple(r) for r in firsts} == {tuple(r) for r in df.groupBy("k").agg(F.max("v")).collect()}
    assert custom.reduce_groups(df.limit(0), ["k"], rises, "k string, n long, largest long").count() == 0


def test_flat_map_and_table_functions(spark):
    df = spark.createDataFrame([("a b", 1), ("", 2), (None, 3), ("c", 4)], "text string, n int")
    words = lambda sep, text: ((word, len(word)) for word in (text or "").split(sep) if word)
    got = custom.flat_map(df, words, ["text"], "word string, size int", setup=lambda: " ")
    assert sorted(tuple(r) for r in got.collect()) == [("a b", 1, "a", 1), ("a b", 1, "b", 1), ("c", 4, "c", 1)]
    spark.udtf.register("words_of", custom.table_function(words, "word string, size int", setup=lambda: " "))
    assert [r.word for r in spark.sql("SELECT word FROM VALUES ('x y'), ('z') t(text), LATERAL words_of(text) ORDER BY word").collect()] == ["x", "y", "z"]
