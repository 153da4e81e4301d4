"""PageRank against a direct computation, stream restarts, listening rules and plan shapes."""

import pytest
from pyspark.sql import functions as F

from quarry.graph.pagerank import pagerank
from quarry.listening import tracks
from quarry.session import scratch_path
from quarry.streaming import ingest
from quarry.weather import observations as obs
from quarry.weather.records import parse_readings
from tests.helpers import lines_df, reading

# A ring of three pages around a hub that links to itself, a page with a
# repeated link, one with no out-links (end) and a row with no target.
LINKS = [
    ("u", "v"), ("v", "w"), ("w", "u"), ("u", "hub"), ("v", "hub"), ("w", "hub"), ("hub", "u"), ("hub", "hub"),
    ("x", "hub"), ("x", "hub"), ("x", "end"), ("y", None),
]


def direct_pagerank(links, reset=0.5, tol=0.01, max_iter=100):
    nodes = {s for s, _ in links} | {d for _, d in links if d is not None}
    edges = [(s, d) for s, d in links if d is not None]
    out = {n: sum(1 for s, _ in edges if s == n) for n in nodes}
    scores = {n: 1.0 for n in nodes}
    rounds = 0
    for _ in range(max_iter):
        incoming = {n: 0.0 for n in nodes}
        for s, d in edges:
            incoming[d] += scores[s] / out[s]
        new = {n: reset + (1 - reset) * incoming[n] for n in nodes}
        change = max(abs(new[n] - scores[n]) for n in nodes)
        scores, rounds = new, rounds + 1
        if change <= tol:
            break
    return scores, rounds


def test_pagerank_matches_direct_computation(spark):
    edges = spark.createDataFrame(LINKS, "src string, dst string")
    result, changes = pagerank(edges, "src", "dst")
    want, rounds = direct_pagerank(LINKS)
    got = {r.url: (r.score, r.rounds) for r in result.collect()}
    assert set(got) == set(want)
    assert all(abs(got[n][0] - want[n]) < 1e-9 and got[n][1] == rounds for n in want)
    assert len(changes) == rounds and changes[-1] <= 0.01


def test_pagerank_stops_at_max_iter(spark):
    edges = spark.createDataFrame(LINKS, "src string, dst string")
    result, changes = pagerank(edges, "src", "dst", max_iter=2)
    assert len(changes) == 2 and {r.rounds for r in result.collect()} == {2}


def test_stream_restart_delivers_each_event_once(spark):
    schema = "ts bigint, line string"
    inbox, out, ckpt = scratch_path(spark, "t-inbox"), scratch_path(spark, "t-out"), scratch_path(spark, "t-ckpt")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], schema)
    second = spark.createDataFrame([(3, "c")], schema)
    first.write.parquet(f"{inbox}/w0")
    ingest.stream_to_files(ingest.stream_directory(spark, f"{inbox}/*", schema), out, ckpt).awaitTermination()
    # A restart with nothing new delivers nothing again.
    ingest.stream_to_files(ingest.stream_directory(spark, f"{inbox}/*", schema), out, ckpt).awaitTermination()
    second.write.parquet(f"{inbox}/w1")
    ingest.stream_to_files(ingest.stream_directory(spark, f"{inbox}/*", schema), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(schema).json(out).collect())
    assert got == [(1, "a"), (2, "b"), (2, "b"), (3, "c")]


def test_fan_out_survives_failing_optional_sink(spark):
    schema = "ts bigint, line string"
    inbox, ckpt, files = scratch_path(spark, "f-inbox"), scratch_path(spark, "f-ckpt"), scratch_path(spark, "f-files")
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(f"{inbox}/w0")

    def broken(batch, batch_id):
        raise RuntimeError("made-up sink failure for the test")

    sink = ingest.batch_folder_sink(files, "json")
    query = ingest.stream_fan_out(ingest.stream_directory(spark, f"{inbox}/*", schema), {"files": sink}, {"broken": broken}, ckpt)
    query.awaitTermination()
    # Replaying a batch rewrites the same folder, so nothing is doubled.
    sink(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    assert sorted(tuple(r) for r in spark.read.json(files).select("ts", "line").collect()) == [(1, "a"), (2, "b")]


def test_listen_rules(spark):
    # Made-up listen lines, including malformed ones.
    lines = lines_df(spark, ["1 7 1 0 0", "2 7 0 1 1", "3 7 0 0 1", "x 7 1 0 0", "4 8 1.0 0 0", "", "5\t9 1 0 0", "6 9 1 0", "7 9 1 0 0 extra"])
    parsed = tracks.parse_listens(lines)
    stats = {r.track_id: tuple(r)[1:] for r in tracks.track_statistics(parsed).collect()}
    # track 7: listeners 1, 2 (3 has no play, x fails rule L but passes T)
    assert stats[7] == (2, 3, 2, 1, 2)
    assert stats[9] == (2, 1, 1, 0, 0)
    rejects = tuple(tracks.listen_reject_counts(parsed).first())
    assert rejects == (9, 5, 1)


def test_plans_push_filters_and_stay_in_the_jvm(spark):
    lines = lines_df(spark, [reading(ts="195005150700", temp="+0010"), reading(ts="195005151200", temp="+0020")])
    path = scratch_path(spark, "plan-obs")
    obs.write_keyed_table(obs.import_observations(parse_readings(lines)), path, "row_key", 2)
    latest = obs.latest_observations(spark.read.parquet(path), ["011990-99999"], "1950-05-15 10:00:00", 1)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "station_id" in plan
    assert [r.temperature for r in latest.collect()] == [10]
    parsed_plan = parse_readings(lines).where("status = 'valid'")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in parsed_plan and "ArrowEvalPython" not in parsed_plan


def test_pagerank_job_matches_direct_computation_on_table(spark, small_dir):
    import duckdb

    from quarry.jobs import text as text_jobs

    links = duckdb.sql(f"SELECT src_url, dst_url FROM '{small_dir}/page_links.parquet'").fetchall()
    want, rounds = direct_pagerank(links)
    got = {r.url: (r.score, r.rounds) for r in text_jobs.pagerank(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[u][0] - want[u]) < 1e-6 and got[u][1] == rounds for u in want)


def test_random_sample_job_bounds(spark, small_dir):
    import math

    from quarry.jobs import relational

    n = spark.read.parquet(f"{small_dir}/widget_rows.parquet").count()
    first = sorted(r.id for r in relational.random_sample(spark, small_dir).collect())
    assert abs(len(first) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert first == sorted(r.id for r in relational.random_sample(spark, small_dir).collect())
