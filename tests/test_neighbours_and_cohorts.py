"""Neighbours of stations on a globe, readings around suspect ones, and returning listeners.

All lines and positions are made up for the tests.
"""

import random
from datetime import date, datetime, timedelta
from math import asin, cos, radians, sin, sqrt

from quarry.listening.tracks import retention
from quarry.weather.climate import suspect_context
from quarry.weather.neighbours import nearest_stations
from quarry.weather.records import parse_readings
from tests.helpers import lines_df, reading


def _kilometres(a, b):
    (north_a, east_a), (north_b, east_b) = ([radians(v / 1000) for v in p] for p in (a, b))
    part = sin((north_a - north_b) / 2) ** 2 + cos(north_a) * cos(north_b) * sin((east_a - east_b) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(part)))


def _nearest(spark, positions, k):
    rows = [(name, *position) for name, position in positions.items()]
    found = nearest_stations(spark.createDataFrame(rows, "station_id string, latitude int, longitude int"), k).collect()
    assert all(abs(r.distance_km - _kilometres(positions[r.station_id], positions[r.neighbour_id])) < 1e-3 for r in found)
    return {(r.station_id, r.rank): r.neighbour_id for r in found}


def _all_pairs(positions, k):
    return {
        (name, rank): other
        for name, place in positions.items()
        for rank, (_, other) in enumerate(sorted((round(_kilometres(place, p), 5), o) for o, p in positions.items() if o != name)[:k], 1)
    }


def test_nearest_stations_equal_all_pairs_in_towns_on_oceans_and_at_the_edges(spark):
    draw = random.Random(5)
    places = [(draw.randint(-90_000, 90_000), draw.randint(-180_000, 180_000)) for _ in range(150)]
    places += [(50_000 + draw.randint(0, 300), 8_000 + draw.randint(0, 300)) for _ in range(250)]  # a town
    places += [(draw.choice((-1, 1)) * (90_000 - draw.randint(0, 40)), draw.randint(-180_000, 180_000)) for _ in range(60)]
    places += [(draw.randint(-200, 200), draw.choice((-1, 1)) * (180_000 - draw.randint(0, 200))) for _ in range(60)]
    positions = {f"s{i:04d}": place for i, place in enumerate(places)}
    for k in (1, 5):
        assert _nearest(spark, positions, k) == _all_pairs(positions, k)


def test_many_stations_at_one_place_and_the_names_of_a_place(spark):
    positions = {f"s{i:03d}": (10_000, 20_000) for i in range(300)} | {"near": (10_001, 20_000), "pole a": (90_000, 5), "pole b": (90_000, -170_000)}
    found = _nearest(spark, positions, 2)
    assert (found["s000", 1], found["s000", 2]) == ("s001", "s002")
    assert (found["s299", 1], found["s299", 2]) == ("s000", "s001")
    assert (found["near", 1], found["near", 2]) == ("s000", "s001")
    assert (found["pole a", 1], found["pole b", 1]) == ("pole b", "pole a")
    assert len(found) == 2 * len(positions)


def test_few_stations_have_all_others_as_neighbours(spark):
    assert _nearest(spark, {"a": (0, 180_000), "b": (0, -179_000), "c": (0, 0)}, 5) == {
        ("a", 1): "b", ("a", 2): "c", ("b", 1): "a", ("b", 2): "c", ("c", 1): "b", ("c", 2): "a"
    }
    assert _nearest(spark, {"a": (1, 1)}, 5) == {}
    assert nearest_stations(spark.createDataFrame([], "station_id string, latitude int, longitude int")).collect() == []


def test_suspect_readings_find_their_neighbours_in_other_months(spark):
    lines = [
        reading(ts="195001312300", temp="+0010"),
        reading(ts="195003010000", temp="+1500"),
        reading(ts="195003010000", temp="+0020"),  # same time: the hotter one counts
        reading(ts="195003010100", temp="+1600"),
        reading(ts="195003010100", temp="+1600"),
        reading(ts="195003010200", temp="+0030", quality="2"),  # not valid
        reading(ts="196012010000", temp="+1000"),
        reading(usaf="000001", ts="195003010030", temp="+0040"),
        reading(usaf="000002", ts="195003010030", temp="+1001"),
    ]
    before, after = (datetime(1950, 1, 31, 23), 10), (datetime(1960, 12, 1), 1000)
    assert sorted(map(tuple, suspect_context(parse_readings(lines_df(spark, lines))).collect())) == [
        ("000002-99999", datetime(1950, 3, 1, 0, 30), 1001, None, None, None, None),
        ("011990-99999", datetime(1950, 3, 1, 0), 1500, *before, *after),
        ("011990-99999", datetime(1950, 3, 1, 1), 1600, *before, *after),
    ]


def _suspects_by_scan(rows, limit):
    hottest = {}
    for station, ts, temperature, status in rows:
        if status == "valid" and None not in (station, ts, temperature):
            hottest[station, ts] = max(temperature, hottest.get((station, ts), temperature))
    found = set()
    for (station, ts), temperature in hottest.items():
        if temperature > limit:
            usual = [(t, v) for (s, t), v in hottest.items() if s == station and v <= limit]
            before = max((u for u in usual if u[0] < ts), default=(None, None))
            after = min((u for u in usual if u[0] > ts), default=(None, None))
            found.add((station, ts, temperature, *before, *after))
    return found


def test_suspect_readings_among_repeated_and_incomplete_rows(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(1500):
        station = draw.choice(["a", "a", "a", "b", "c", "", None])
        ts = draw.choice([datetime(1999, 12, 31, 22), datetime(2003, 1, 1), datetime(2003, 6, 1), datetime(2010, 1, 1)]) + timedelta(hours=draw.randrange(90))
        if station == "b":
            ts = ts.replace(year=1960 + draw.randrange(60))  # few readings a year
        hot = station == "c" or ts.year == 2003 and ts.month == 6  # nothing usual for long
        rows.append((station, draw.choice([ts] * 9 + [None]), draw.choice([None, 2000, 1001] + [1500 if hot else draw.randrange(-300, 1001)] * 6), draw.choice(["valid"] * 5 + ["missing"])))
    rows += rows[:200]
    found = suspect_context(spark.createDataFrame(rows, "station_id string, obs_ts timestamp_ntz, temperature int, status string")).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == _suspects_by_scan(rows, 1000)


def test_suspect_readings_shuffle_the_readings_once(spark):
    plan = suspect_context(parse_readings(lines_df(spark, [reading()])))._jdf.queryExecution().executedPlan().toString()
    # All readings by station and year, then the few that other years can need.
    assert plan.count("Exchange") == 2
    assert "Join" not in plan


def test_retention_has_a_row_for_weeks_without_listeners(spark):
    lines = [
        ("listens/2024-01-01/a", "1 7 1 0 0"),
        ("listens/2024-01-07/a", "01 7 0 2 0"),  # the same user and week
        ("listens/2024-01-02/a", "2 7 1 0"),
        ("listens/2024-01-09/a", "2 7 0 0 1"),  # nothing was played
        ("listens/2024-01-09/a", "x 7 1 0 0"),
        ("listens/2024-13-09/a", "4 7 1 0 0"),
        ("listens/2024-01-15/a", "1 7 1 0 0"),
        ("listens/2024-01-21/a", "3 7 1 0 0"),
    ]
    first, third = date(2024, 1, 1), date(2024, 1, 15)
    schema = "path string, line string"
    assert sorted(map(tuple, retention(spark.createDataFrame(lines, schema)).collect())) == [
        (first, 0, 2, 2), (first, 1, 2, 0), (first, 2, 2, 1), (third, 0, 1, 1)
    ]
    assert retention(spark.createDataFrame([], schema)).collect() == []
