"""Operators built for files, groups and key lists that are larger than a task's memory."""

import bz2
import gzip
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from quarry import session
from quarry.graph import pagerank as ranks
from quarry.operators.lookup import lookup_all
from quarry.plans.reuse import reuse_or_build
from quarry.streaming import ingest, requests


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Files of every codec, whole and damaged, and their work list."""
    lines = "\n".join(f"line {i} é" for i in range(60_000)).encode()
    several = gzip.compress(lines[:1000]) + gzip.compress(lines[1000:])
    files = {
        "a.gz": several, "b.BZ2": bz2.compress(lines) + bz2.compress(b"\n\nend\n"), "c.deflate": zlib.compress(lines), "d.txt": lines, "e.txt": b"", "f.gz": gzip.compress(b""),
        "cut.gz": several[:-9], "more.gz": several + b"x", "empty.bz2": b"", "two.deflate": zlib.compress(b"a") * 2, "wrong.bz2": lines, "zeros.gz": gzip.compress(bytes(30_000_000)),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    work = spark.createDataFrame([(name, f"file://{tmp_path}/{name}") for name in files], "path string, location string")
    return lines, files, work


def test_lookup_filters_before_the_shuffle(spark):
    stored = spark.range(400_000).selectExpr("id % 200001 AS k", "cast(id % 3 AS string) AS s", "id")
    keys = spark.range(1_000_000).selectExpr("id * 4 AS k", "'1' AS s").unionAll(spark.createDataFrame([(None, "1"), (4, "1")], "k long, s string"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup_all(stored, keys)
        text = plan(found)
        assert found.count() == stored.where("k % 4 = 0 and s = '1'").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = text[text.index("SortMergeJoin") :]
    assert 0 < join.index("Exchange") < join.index("getbit")  # children come after their parents
    assert lookup_all(stored, keys.limit(0)).count() == 0


def test_hub_pages_are_split_and_edges_stay_in_place(spark, monkeypatch):
    pick = random.Random(1)
    links = [("hub", f"p{i}") for i in range(300)] + [(f"p{i}", pick.choice(["hub", f"p{i // 2}", None])) for i in range(300)] + [("p1", "p2")] * 3
    edges = spark.createDataFrame(links, "src string, dst string")
    plans, cut = [], session.cut_lineage
    monkeypatch.setattr(session, "cut_lineage", lambda df: plans.append((df.columns, plan(df))) or cut(df))
    split, changes = ranks.pagerank(edges, block_links=20)
    rounds = [text for columns, text in plans if columns[:3] == ["url", "blocks", "old"]]
    assert len(rounds) == len(changes) > 2
    for text in rounds:
        lines = text.splitlines()
        [at] = [i for i, line in enumerate(lines) if re.search(r"Scan ExistingRDD\[src", line)]
        above = lines[at]
        depth = lines[at].index("Scan")
        for line in reversed(lines[:at]):  # up to the join that reads the edges
            here = re.search(r"[A-Z]", line).start()
            if here < depth:
                depth, above = here, line
                assert "Exchange" not in line
                if "Join" in line:
                    break
        assert "Join" in above
    whole, _ = ranks.pagerank(edges)
    a, b = ({r.url: r.score for r in scores.collect()} for scores in (split, whole))
    assert a.keys() == b.keys() and all(abs(a[url] - b[url]) < 1e-9 for url in a)


def test_saved_results_follow_added_and_removed_files(spark, tmp_path):
    source, saved, built = f"{tmp_path}/in", f"{tmp_path}/saved", []
    build = lambda: built.append(1) or spark.read.parquet(source).selectExpr("count(*) AS n")
    count = lambda: (reuse_or_build(spark, saved, [source], build).first().n, len(built))
    spark.range(5).coalesce(1).write.parquet(source)
    assert count() == (5, 1) and count() == (5, 1)
    spark.range(3).coalesce(1).write.mode("append").parquet(source)
    assert count() == (8, 2) and count() == (8, 2)
    added = max((tmp_path / "in").glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    added.rename(tmp_path / "elsewhere")
    assert count() == (5, 3) and count() == (5, 3)


def test_each_batch_keeps_its_counts(spark, tmp_path):
    stream = lambda: ingest.stream_directory(spark, f"{tmp_path}/in/*", "ts long, line string, country string")
    sink = ingest.counted_sink(ingest.batch_folder_sink(f"{tmp_path}/out"), f"{tmp_path}/counts", n=F.count("*"), longest=F.max(F.length("line")))
    # Made-up log lines: two requests, a size that is too long, a final newline, and double and missing spaces.
    lines = ["GET /a HTTP/1.1 200 5", "PUT /é x 503 7", "GET /a HTTP/1.1 200 1234567890123", "GET /a HTTP/1.1 200 5\n", "GET  /a x 404 1", "", "GET /a x 404 1"]
    for wave in (lines[:3], lines[3:]):
        spark.createDataFrame([(86_400_000 * (i % 2) - 1, line, None) for i, line in enumerate(wave)], "ts long, line string, country string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{len(wave)}")
        ingest.stream_fan_out(stream(), {"out": sink}, {}, f"{tmp_path}/progress").awaitTermination()
        requests.load_requests(stream(), f"{tmp_path}/requests", f"{tmp_path}/requests-progress").awaitTermination()
    counts = spark.read.parquet(f"{tmp_path}/counts").orderBy("batch_id").collect()
    assert [(r.n, r.longest) for r in counts] == [(3, 33), (4, 22)]
    days = {str(r.day): tuple(r)[1:] for r in requests.daily_traffic(spark, f"{tmp_path}/requests").collect()}
    assert days == {"1969-12-31": (4, 3, 0, 0, 5), "1970-01-01": (3, 1, 1, 1, 8)}
    stored = spark.read.parquet(f"{tmp_path}/requests/requests").count(), spark.read.parquet(f"{tmp_path}/requests/quarantine").count()
    assert stored == (3, 4)
