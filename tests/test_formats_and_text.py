"""Format round trips, schema evolution, guarded saves, reuse, and text functions."""

import json
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import code_point_count, strip_chars, trim_control, utf8_byte_position, utf8_length
from quarry.operators import text as txt
from quarry.plans.reuse import reuse_or_build, save
from quarry.session import scratch_path
from quarry.sources import files as fs
from quarry.sources import formats
from quarry.sources.text import (
    format_nested_delimited,
    parse_delimited,
    parse_fixed_width,
    parse_key_value,
    parse_nested_delimited,
    parse_ranges,
    parse_regex,
    parse_tuple_text,
)
from tests.helpers import lines_df


def test_utf8_profile_counts_bytes_and_code_points(spark):
    df = spark.createDataFrame([("Aß東\U00010400",), (None,)], "t string")
    row = df.select(
        utf8_length(F.col("t")).alias("b"),
        code_point_count(F.col("t")).alias("c"),
        utf8_byte_position(F.col("t"), "\U00010400").alias("p"),
        utf8_byte_position(F.col("t"), "zz").alias("q"),
        utf8_byte_position(F.col("t"), "").alias("e"),
    ).collect()
    assert tuple(row[0]) == (10, 4, 6, -1, 0)
    assert tuple(row[1]) == (None, None, None, None, None)


def test_trim_and_strip(spark):
    df = spark.createDataFrame([("\t banana \r",), (None,)], "s string")
    row = df.select(trim_control(F.col("s")).alias("t"), strip_chars(trim_control(F.col("s")), "ab").alias("u")).collect()
    assert tuple(row[0]) == ("banana", "nan")
    assert tuple(row[1]) == (None, None)


def test_word_count_and_line_histogram(spark):
    docs = spark.createDataFrame([("a b  a\r\nB a.\n",), ("x\ty\rz\n\nA B",), (None,)], "text string")
    counts = dict(txt.word_count(docs, "text").collect())
    assert counts == {"a": 2, "b": 1, "B": 2, "a.": 1, "x\ty\rz": 1, "A": 1}
    hist = dict(txt.frequency_histogram(docs, "text").collect())
    # lines: "a b  a", "b a.", "x\ty", "z", "", "a b" -> all distinct once
    assert hist == {1: 6}


def test_key_value_and_delimited_parsing(spark):
    lines = lines_df(spark, ["1000 7 1 0 0", " lead", "solo"])
    kv = [tuple(r) for r in parse_key_value(lines, " ").collect()]
    assert kv == [("1000", "7 1 0 0"), ("", "lead"), ("solo", "")]
    dump = lines_df(spark, ["1,null,1.50,2020-01-02,3", "2,,x,bad,", "3, spaced ,2.00,2020-02-30,4"])
    schema = "id bigint, name string, price decimal(10,2), d date, v int"
    got = [tuple(r) for r in parse_delimited(dump, schema, ",", "null").collect()]
    assert got[0][1] is None and str(got[0][2]) == "1.50" and str(got[0][3]) == "2020-01-02"
    assert got[1][1:] == ("", None, None, None)
    assert got[2][1] == " spaced " and got[2][3] is None


def test_fixed_width_ranges(spark):
    lines = lines_df(spark, ["abcdefghij", "abc"])
    got = [tuple(r) for r in parse_fixed_width(lines, "1-3,5,8-10", "a string, b string, c string").collect()]
    assert got == [("abc", "e", "hij"), ("abc", None, None)]
    assert parse_ranges("16-19,88-92") == [(16, 19), (88, 92)]
    with pytest.raises(ValueError):
        parse_ranges("5-2")


def test_regex_nested_and_tuple_text(spark):
    lines = lines_df(spark, ["010010 99999 " + "JAN MAYEN".ljust(29) + "NO", "too short"])
    got = [tuple(r)[1:] for r in parse_regex(lines, r"(?s)^(\d{6}) (\d{5}) (.{29}).*$", ["u", "w", "n"]).collect()]
    assert got == [("010010", "99999", "JAN MAYEN".ljust(29)), (None, None, None)]
    schema = "k string, xs array<int>, m map<string,int>, s struct<a:string,b:int>"
    df = spark.createDataFrame([("r", [1, 2], {"b": 2, "a": 1}, ("a", 1)), ("e", [], {}, ("z", None))], schema)
    back = parse_nested_delimited(format_nested_delimited(df), schema)
    assert sorted(back.collect()) == sorted(df.collect())
    tuples = lines_df(spark, ["(1,a,(2,b))", "(x,a,(2,b))", "junk"])
    parsed = parse_tuple_text(tuples, "f0 int, f1 string, inner struct<g0:int, g1:string>").collect()
    assert parsed[0].f0 == 1 and parsed[0].inner.g1 == "b"
    assert parsed[1].f0 is None and parsed[1].f1 == "a"
    assert parsed[2].f1 is None


def test_avro_round_trip_and_evolution(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "x")], "id bigint, widget_name string, note string")
    schema = formats.avro_schema_of(df.schema, "Thing")
    path = scratch_path(spark, "avro-test")
    formats.write_avro(df, path, codec="deflate", schema=json.dumps(schema))
    assert sorted(formats.read_avro(spark, path).collect()) == sorted(df.collect())
    reader = formats.evolve_avro_schema(
        schema, {"name": "widget_name"}, [{"name": "currency", "type": ["string", "null"], "default": "USD"}]
    )
    evolved = {r.id: r for r in formats.read_avro(spark, path, reader).collect()}
    assert evolved[1].name == "a" and evolved[2].name is None and evolved[2].currency == "USD"
    bad = json.dumps({**schema, "fields": [{"name": "id", "type": "int"}]})
    with pytest.raises(Exception):
        formats.read_avro(spark, path, bad).collect()


def test_parquet_evolution_and_projection(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, widget_name string")
    path = scratch_path(spark, "pq-test")
    df.write.parquet(path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("currency", T.StringType())])
    got = sorted(formats.read_evolved_parquet(spark, path, schema, {"name": "widget_name"}, {"currency": "USD"}).collect())
    assert got == [(1, "a", "USD"), (2, None, "USD")]
    wrong = T.StructType([T.StructField("widget_name", T.IntegerType())])
    with pytest.raises(TypeError):
        formats.read_evolved_parquet(spark, path, wrong, {}, {})
    assert formats.project_to_schema(df, "id bigint").columns == ["id"]
    with pytest.raises(ValueError):
        formats.project_to_schema(df, "nope int")


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([(100 - i, f"value {i % 5}") for i in range(100)], "k int, v string")
    path = scratch_path(spark, "seq-test")
    formats.write_sequence_file(df, path, "k", "v", codec="deflate")
    back = formats.read_sequence_file(spark, path, "int", "string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_guarded_save_leaves_existing_output(spark):
    target = scratch_path(spark, "guarded")
    save(spark.range(3), target)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        save(spark.range(5), target)
    assert sorted(os.listdir(target)) == before and spark.read.parquet(target).count() == 3
    save(spark.range(5), target, overwrite=True)
    assert spark.read.parquet(target).count() == 5


def test_reuse_or_build_rebuilds_only_when_inputs_change(spark):
    source = scratch_path(spark, "reuse-input")
    spark.range(4).write.parquet(source)
    cache = scratch_path(spark, "reuse-cache")
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(source).selectExpr("sum(id) AS total")

    inputs = spark.read.parquet(source).inputFiles()
    assert reuse_or_build(spark, cache, inputs, build).first().total == 6
    assert reuse_or_build(spark, cache, inputs, build).first().total == 6
    assert len(calls) == 1
    time.sleep(1.1)
    spark.range(10).write.mode("overwrite").parquet(source)
    inputs = spark.read.parquet(source).inputFiles()
    assert reuse_or_build(spark, cache, inputs, build).first().total == 45
    assert len(calls) == 2


def test_offsets_of_lines(spark):
    # Lines cherry, apple, banana: offsets 0, 7, 13; a CRLF line end and multi-byte text.
    files = spark.createDataFrame(
        [("a.txt", b"cherry\napple\nbanana\n"), ("b.txt", "x\r\né\ny".encode()), ("c.txt", b"")],
        "path string, content binary",
    )
    got = sorted(tuple(r) for r in fs.lines_with_offsets(files).collect())
    assert got == [("a.txt", 0, "cherry"), ("a.txt", 7, "apple"), ("a.txt", 13, "banana"), ("b.txt", 0, "x"), ("b.txt", 3, "é"), ("b.txt", 6, "y")]


def test_offsets_count_bytes_that_are_not_utf8(spark):
    # Made-up damaged text: a byte that UTF-8 doesn't have, and only line ends.
    files = spark.createDataFrame([("a", b"\xff\r\n\nz\r"), ("b", b"\n\r\n"), ("c", None)], "path string, content binary")
    got = sorted(tuple(r) for r in fs.lines_with_offsets(files).collect())
    assert got == [("a", 0, "\ufffd"), ("a", 3, ""), ("a", 4, "z\r"), ("b", 0, ""), ("b", 1, "")]


def test_lines_of_many_small_files_share_batches():
    contents = [b"one\r\ntwo", b"", None, b"\n", b"three\r"] * 200
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(1000)], "content": pa.array(contents, pa.binary())})
    (found,) = fs._offsets(iter([batch]))
    assert found.num_rows == 800
    assert list(zip(*found.slice(0, 4).to_pydict().values())) == [("0", 0, "one"), ("0", 5, "two"), ("3", 0, ""), ("4", 0, "three\r")]
