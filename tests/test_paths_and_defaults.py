"""File paths with unusual characters, sinks and layouts that keep every row, and time zones."""

import datetime
import glob
import io
import json
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import parse_time, time_parts
from quarry.jobs import relational, storage
from quarry.operators import relational as rel
from quarry.operators.ordering import field_sort_keys, order_by
from quarry.plans.reuse import reuse_or_build
from quarry.sources import files
from quarry.streaming import ingest
from quarry.tables import catalog


def test_paths_with_spaces(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "x y.txt").write_text("one\r\ntwo\r")
    (tmp_path / "a b+c" / "empty.txt").write_text("")
    root = str(tmp_path)
    whole = {r.path: r.length for r in files.read_whole_files(spark, root).collect()}
    assert whole == {"a b+c/x y.txt": 9, "a b+c/empty.txt": 0}
    assert files.read_path_regex(spark, root, r"a b\+c/x y\.txt").count() == 2
    offsets = files.read_lines_with_offsets(spark, root).collect()
    assert sorted((r.offset, r.line) for r in offsets) == [(0, "one"), (5, "two\r")]


def test_many_small_files_share_few_tasks(spark, tmp_path, monkeypatch):
    for i in range(300):
        folder = tmp_path / "in put" / f"{i % 3}" / "x=%41"
        folder.mkdir(exist_ok=True, parents=True)
        (folder / f"{i}.txt").write_text(f"first {i}\nsecond\n")
    (folder / ".hidden").write_text("left out")
    (folder / "_hidden").write_text("left out")
    expected = sorted((f"{i % 3}/x=%41/{i}.txt", *line) for i in range(300) for line in ((0, f"first {i}"), (7 + len(str(i)), "second")))
    found = files.read_lines_with_offsets(spark, f"{tmp_path}/in put")
    assert sorted(map(tuple, found.collect())) == expected
    assert found.rdd.getNumPartitions() == 1
    monkeypatch.setattr(files, "SHARE_FILES", 7)
    assert sorted(map(tuple, files.read_lines_with_offsets(spark, f"file:{tmp_path}/in put/").collect())) == expected
    by_glob = files.read_lines_with_offsets(spark, f"{tmp_path}/in*/0")
    assert by_glob.count() == 200


def test_glob_matches_whole_paths(spark, tmp_path):
    for name in ("logs/a1", "logs/b1", "logs/day/a1"):
        (tmp_path / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / name).write_text(name + "\n")
    found = lambda pattern: sorted(r.line for r in files.read_glob(spark, str(tmp_path), pattern).collect())
    assert found("logs/*") == ["logs/a1", "logs/b1"]
    assert found("{logs,other}/[^b]?") == ["logs/a1"]


def test_reuse_notices_changed_inputs_with_spaces(spark, tmp_path):
    source, saved = f"{tmp_path}/in put", f"{tmp_path}/saved"

    def maximum():
        rows = spark.read.parquet(source)
        return reuse_or_build(spark, saved, rows.inputFiles(), lambda: rows.agg(F.max("id").alias("m"))).first().m

    spark.range(4).write.parquet(source)
    assert maximum() == 3 and maximum() == 3
    spark.range(46).write.mode("overwrite").parquet(source)
    assert maximum() == 45


def test_log_sink_keeps_every_event(spark, tmp_path):
    ingest.log_sink(f"{tmp_path}/log")(spark.range(75), 0)
    lines = spark.read.text(f"{tmp_path}/log").collect()
    assert sorted(json.loads(r.value)["id"] for r in lines) == list(range(75))


def test_random_sample_does_not_depend_on_splits(spark):
    rows = spark.range(0, 20_000, numPartitions=1)
    one, many = (sorted(r.id for r in rel.sample_random(df, 0.1, 42).collect()) for df in (rows, rows.repartition(9)))
    assert one == many


def test_repeated_loads_add_up(spark, small_dir, tmp_path):
    load = lambda: storage.load_log_partitions(spark, small_dir, "repeated_loads", f"{tmp_path}/logs").count()
    assert 2 * load() == load()
    scanned = storage.scan_log_partitions(spark, small_dir, name="repeated_loads").count()
    assert scanned == 2 * storage.scan_log_partitions(spark, small_dir).count() > 0
    assert catalog.list_partitions(spark, "repeated_loads").count() > 1


def test_times_in_a_zone_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1710037800000, "202403100230")], "ts long, text string")
        assert time_parts(times, "ts").first().minute_text == "2024-03-10 02:30"
        assert times.select(parse_time(F.col("text"))).first()[0] == datetime.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_numbers_sort_by_value(spark):
    numbers = ["9" * 30, "7", "-" + "8" * 31, "x", "1" + "0" * 30]
    lines = spark.createDataFrame([(n,) for n in numbers], "line string")
    got = [r.line for r in order_by(lines, *field_sort_keys(F.col("line"), [(1, True, False)], " ")).collect()]
    assert got == ["-" + "8" * 31, "x", "7", "9" * 30, "1" + "0" * 30]


def test_json_lines_hold_every_widget(spark, small_dir):
    parsed = {r.id: json.loads(r.json) for r in storage.parquet_to_json_lines(spark, small_dir).collect()}
    rows = storage.widgets(spark, small_dir).collect()
    assert len(parsed) == len(rows) and all(parsed[r.id]["widget_name"] == r.widget_name for r in rows)


def test_every_region_meets_every_nation(spark, small_dir):
    assert relational.cross_regions_nations(spark, small_dir).count() == 5 * 25
