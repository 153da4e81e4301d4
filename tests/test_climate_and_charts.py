"""Climate series, raw loads, listening charts and late log events on small made-up rows."""

import datetime

import pytest

from quarry.jobs import climate as jobs
from quarry.listening import tracks
from quarry.streaming import ingest, traffic
from quarry.session import scratch_path
from quarry.weather import climate, load
from quarry.weather.records import parse_readings
from tests.helpers import lines_df, reading, rows


def dated(spark, lines):
    return climate.with_day(parse_readings(lines_df(spark, lines)))


def test_percentile_is_a_reading_however_rows_are_spread(spark):
    lines = [reading(ts="197003010000", temp=f"+{t:04d}") for t in (40, 10, 30, 20)]
    expected = [("011990-99999", 3, 4, 10, 20, 40)]
    assert rows(climate.monthly_percentiles(dated(spark, lines).coalesce(1))) == expected
    assert rows(climate.monthly_percentiles(dated(spark, lines).repartition(4))) == expected


def test_gap_counts_days_strictly_between(spark):
    days = ["20010101", "20010103", "20010103", "20010110", "20010230"]
    found = climate.reporting_gaps(dated(spark, [reading(ts=f"{day}0000") for day in days]), min_days=1)
    assert rows(found.select("last_day", "missing_days")) == [("2001-01-01", 1), ("2001-01-03", 6)]


def test_anomaly_needs_a_baseline_month(spark):
    lines = [
        reading(ts="197001010000", temp="+0100"),
        reading(ts="197001010600", temp="+0200"),
        reading(ts="200001010000", temp="+0250"),
        reading(ts="200002010000", temp="+0300"),
    ]
    found = climate.monthly_anomalies(dated(spark, lines)).select("year", "month", "anomaly", "n_baseline_years")
    assert rows(found) == [(1970, 1, 0.0, 1), (2000, 1, 50.0, 1)]


def test_load_keeps_every_line_once(spark):
    lines = [reading(), reading(), reading(temp="+9999"), reading(quality="2"), "short", ""]
    loaded = load.load_readings(lines_df(spark, lines, "a file"), scratch_path(spark, "load"))
    kept = [r.line for r in loaded.readings.collect()] + [r.line for r in loaded.quarantine.collect()]
    assert sorted(kept) == sorted(lines)
    assert rows(loaded.report.select("n_lines", "n_valid", "n_malformed", "n_missing", "n_bad_quality")) == [(6, 2, 2, 1, 1)]


def test_inventory_replaces_its_tables(spark, small_dir):
    first = rows(jobs.observation_inventory(spark, small_dir, "inventory_test"))
    assert rows(jobs.observation_inventory(spark, small_dir, "inventory_test")) == first
    assert spark.table("inventory_test_orc").count() * 3 == len(first)


def test_station_columns_need_ranges(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.station_locations(spark, small_dir, (("usaf", "string", "1"),))
    with pytest.raises(ValueError):
        jobs.station_locations(spark, small_dir, (("usaf", "string", "a-6"),))


def test_chart_history(spark):
    plays = [("2009-01-05", 1, 5), ("2009-01-11", 2, 9), ("2009-01-12", 1, 3), ("2009-01-12", 2, 3), ("2009-01-26", 2, 1), ("2009-01-26", 3, 0)]
    lines = spark.createDataFrame([(f"listens/{day}/part-0", f"u {track} {n} 0 0") for day, track, n in plays], "path string, line string")
    assert rows(tracks.weekly_chart(lines)) == [
        ("2009-01-05", 1, 2, 9, None, 1),
        ("2009-01-05", 2, 1, 5, None, 1),
        ("2009-01-12", 1, 1, 3, 2, 2),
        ("2009-01-12", 2, 2, 3, 1, 2),
        ("2009-01-26", 1, 2, 1, None, 3),
    ]
    assert tracks.weekly_chart(lines, k=1).count() == 3


def test_events_delivered_again_after_a_restart_count_once(spark):
    inbox, store, checkpoint = (scratch_path(spark, name) for name in ("inbox", "store", "progress"))
    received = datetime.datetime(1970, 1, 1, 2, 0, 0, 1500)
    first, late = (3_600_000, "GET /", "1970-01-01", "GB", received), (3_600_001, "GET /", "1970-01-01", "gb", received)
    for number, batch in enumerate([[first], [first, late]]):
        spark.createDataFrame(batch, traffic.LOG_FIELDS).write.parquet(f"{inbox}/{number}")
        traffic.store_events(ingest.stream_directory(spark, f"{inbox}/*", traffic.LOG_FIELDS), store, checkpoint).awaitTermination()
    assert rows(traffic.traffic_by_hour(traffic.stored_events(spark, store))) == [
        ("1970-01-01 01:00:00", "GB", 1, 3_600_001),
        ("1970-01-01 01:00:00", "gb", 1, 3_600_000),
    ]
