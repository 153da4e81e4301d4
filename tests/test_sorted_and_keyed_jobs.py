"""Jobs without an SQL statement, checked against direct Python computations
over the small tables: sorted outputs, total sorts and the observation table."""

import datetime

import duckdb

from quarry.cells.table import row_lines
from quarry.jobs import listening, text, weather


def _valid(line):
    if len(line) < 93:
        return None
    temp, quality = line[87:92], line[92]
    if temp[0] not in "+-" or not temp[1:].isdigit() or temp == "+9999" or quality not in "01459":
        return None
    return int(temp)


def _table(small_dir, name, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{small_dir}/{name}.parquet'").fetchall()


def test_field_sorted_lines_are_dense_and_ordered(spark, small_dir):
    got = sorted((r.pos, r.line) for r in listening.sort_lines_by_fields(spark, small_dir).collect())
    lines = [line for (line,) in _table(small_dir, "listen_lines", "line")]
    assert [p for p, _ in got] == list(range(len(lines)))
    assert sorted(line for _, line in got) == sorted(lines)

    def key(line):
        fields = line.split(" ")
        try:
            track = float(fields[1]) if len(fields) > 1 else 0.0
        except ValueError:
            track = 0.0
        return (-track, fields[0].encode())

    keys = [key(line) for _, line in got]
    assert keys == sorted(keys)


def test_schema_sorted_links(spark, small_dir):
    got = sorted((r.pos, r.src_url, r.dst_url) for r in text.sort_links_by_schema(spark, small_dir).collect())
    assert [p for p, _, _ in got] == list(range(len(got)))
    for (_, s1, d1), (_, s2, d2) in zip(got, got[1:]):
        assert s1.encode() <= s2.encode()
        if s1 == s2 and d1 is not None:
            assert d2 is None or d1.encode() >= d2.encode()


def test_total_sort_and_distribution_laws(spark, small_dir):
    clean = sorted((_valid(line), line) for (line,) in _table(small_dir, "weather_lines", "line") if _valid(line) is not None)
    rows = weather.total_sort_by_temperature(spark, small_dir, 4).collect()
    assert sorted((r.temperature, r.line) for r in rows) == clean
    parts = {}
    for r in rows:
        parts.setdefault(r.part, []).append((r.pos, r.temperature))
    bounds = []
    for p in sorted(parts):
        ordered = sorted(parts[p])
        assert [pos for pos, _ in ordered] == list(range(len(ordered)))
        temps = [t for _, t in ordered]
        assert temps == sorted(temps)
        bounds.append((temps[0], temps[-1]))
    assert all(a[1] <= b[0] for a, b in zip(bounds, bounds[1:]))
    spread = weather.distribute_and_sort_readings(spark, small_dir, 4).collect()
    part_of = {}
    for r in spread:
        part_of.setdefault(r.temperature, set()).add(r.part)
    assert all(len(p) == 1 for p in part_of.values())


def _observations(small_dir):
    table = {}
    for (line,) in _table(small_dir, "weather_lines", "line"):
        temp = _valid(line)
        if temp is None:
            continue
        try:
            ts = datetime.datetime.strptime(line[15:27], "%Y%m%d%H%M")
        except ValueError:
            continue
        key = (line[4:10] + "-" + line[10:15], ts)
        table[key] = max(temp, table.get(key, temp))
    return table


def test_import_and_latest_observations(spark, small_dir):
    want = _observations(small_dir)
    stored = {(r.station_id, r.obs_ts): (r.temperature, bytes(r.row_key)) for r in weather.import_observations(spark, small_dir).collect()}
    assert {k: v[0] for k, v in stored.items()} == want
    epoch = datetime.datetime(1970, 1, 1)
    for (station, ts), (_, key) in stored.items():
        millis = int((ts - epoch).total_seconds() * 1000)
        assert key == station.encode() + (0x7FFFFFFFFFFFFFFF ^ millis).to_bytes(8, "big", signed=True)
    as_of = datetime.datetime.fromisoformat(weather.LATEST_AS_OF)
    expected = []
    for station in weather.LATEST_STATIONS:
        times = sorted((ts for (s, ts) in want if s == station and ts <= as_of), reverse=True)[:10]
        expected += [(station, i + 1, ts, want[(station, ts)]) for i, ts in enumerate(times)]
    got = sorted(tuple(r) for r in weather.latest_observations(spark, small_dir).collect())
    assert got == sorted(expected)


def test_scan_from_key(spark, small_dir):
    want = _observations(small_dir)
    epoch = datetime.datetime(1970, 1, 1)
    keys = sorted(
        (station.encode() + (0x7FFFFFFFFFFFFFFF ^ int((ts - epoch).total_seconds() * 1000)).to_bytes(8, "big", signed=True), station, ts)
        for station, ts in want
    )
    start = b"029070-99999"
    expected = [k for k in keys if k[0] >= start][:1000]
    got = sorted((r.pos, bytes(r.row_key), r.station_id, r.obs_ts) for r in weather.scan_observations_from_key(spark, small_dir, start, 1000).collect())
    assert [(k, s, t) for _, k, s, t in got] == expected
    assert [p for p, _, _, _ in got] == list(range(len(expected)))
    stored = weather.import_observations_table(spark, small_dir)
    everything = weather.scan_observations_from_key(spark, "no such folder", stored_at=stored).collect()
    assert [bytes(r.row_key) for r in sorted(everything)] == [k for k, _, _ in keys]


def test_lookups_read_a_stored_table(spark, small_dir):
    stored = weather.build_lookup_table(spark, small_dir)
    want = sorted(weather.lookup_all_by_temperature(spark, small_dir).collect())
    assert want and sorted(weather.lookup_all_by_temperature(spark, "no such folder", stored_at=stored).collect()) == want
    assert weather.lookup_first_by_temperature(spark, "no such folder", stored_at=stored).count() == 1


def test_exported_rows_keep_one_cell_of_a_shared_qualifier(spark):
    cells = [("r", "a", "q", 2, "new"), ("r", "b", "q", 1, "old"), ("r", "b", "p", 1, "x")]
    current = spark.createDataFrame(cells, "row_key string, family string, qualifier string, version long, value string")
    row = row_lines(current).first()
    assert row.qualifiers == ["p", "q"] and row.cells == {"p": "x", "q": "new"}
