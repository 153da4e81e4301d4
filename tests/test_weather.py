"""Weather parsing and analytics on rows built here, odd rows included."""

from pyspark.sql import functions as F

from quarry.weather import jobs as wj
from quarry.weather import quality as wq
from quarry.weather.observations import observation_row_keys
from quarry.weather.records import parse_monthly_climate, parse_readings, parse_stations
from tests.helpers import lines_df, reading

# The five classic sample readings: two stations, 1949 and 1950.
SAMPLE = [
    reading("210450", "12001", "196207010600", "+0153"),
    reading("210450", "12001", "196211190000", "-0041"),
    reading("210450", "12001", "196208232100", "+0208"),
    reading("330120", "99999", "198702031500", "-0175"),
    reading("330120", "99999", "198704301800", "+0093"),
]


def test_yearly_maximum_of_sample(spark):
    result = wj.max_temperature_by_year(parse_readings(lines_df(spark, SAMPLE)))
    assert sorted(result.collect()) == [(1962, 208), (1987, 93)]


def test_status_first_rule_that_applies(spark):
    lines = [
        reading(temp="+9999"),  # missing
        reading(temp="01957"),  # no sign: malformed
        reading(temp="+00x1"),  # letter: malformed
        reading(temp="+0010", quality="2"),  # bad quality
        reading(temp="+0010", quality="9"),  # valid
        reading(length=92),  # short: malformed
        "",  # empty: malformed
        reading(temp="+9999", quality="2"),  # missing wins over bad quality
    ]
    parsed = parse_readings(lines_df(spark, lines))
    assert [r.status for r in parsed.collect()] == [
        "missing", "malformed", "malformed", "bad_quality", "valid", "malformed", "malformed", "missing"
    ]
    counts = dict((r.status, r.n) for r in wq.reading_status_counts(parsed).collect())
    assert counts == {"missing": 2, "malformed": 4, "bad_quality": 1, "valid": 1}


def test_all_negative_year_and_hot_values_count(spark):
    lines = [reading(ts="190101010000", temp="-0050"), reading(ts="190101020000", temp="-0020"), reading(ts="190201010000", temp="+1200")]
    result = dict(wj.max_temperature_by_year(parse_readings(lines_df(spark, lines))).collect())
    assert result == {1901: -20, 1902: 1200}
    suspects = wj.suspect_readings(parse_readings(lines_df(spark, lines)), 1000).collect()
    assert [r.temperature for r in suspects] == [1200]


def test_distribution_rounds_toward_zero(spark):
    temps = ["-0011", "+0000", "+0022", "+0078", "+0111", "-0009", "+0009"]
    lines = [reading(temp=t) for t in temps]
    result = dict(wj.temperature_distribution(parse_readings(lines_df(spark, lines))).collect())
    assert result == {-1: 1, 0: 3, 2: 1, 7: 1, 11: 1}


def test_mean_of_daily_maxima_rounds_down(spark):
    lines = [reading(ts="200001010000", temp="-0001"), reading(ts="200101010000", temp="-0002")]
    result = wj.mean_max_daily_temperature(parse_readings(lines_df(spark, lines))).collect()
    assert [(r.month_day, r.mean_max_temperature, r.n_years) for r in result] == [("0101", -2, 2)]


def test_impossible_dates_are_dropped_from_daily_maxima(spark):
    lines = [reading(ts="200013010000", temp="+0010"), reading(ts="200000010000", temp="+0010"), reading(ts="200002290000", temp="+0010")]
    result = wj.daily_maxima(parse_readings(lines_df(spark, lines))).collect()
    assert [str(r.obs_date) for r in result] == ["2000-02-29"]


def test_hottest_record_tie_goes_to_smallest_station(spark):
    lines = [reading("222222", ts="195001010000", temp="+0100"), reading("111111", ts="195001020000", temp="+0100")]
    result = wj.hottest_record_by_year(parse_readings(lines_df(spark, lines))).collect()
    assert [(r.year, r.temperature, r.station_id) for r in result] == [(1950, 100, "111111-99999")]


def test_year_stats_counts_usaf_and_good_quality_including_missing(spark):
    lines = [reading("011990", "11111", temp="+9999"), reading("011990", "22222"), reading("012650", quality="3")]
    result = wj.year_stats(parse_readings(lines_df(spark, lines))).collect()
    assert [(r.n_stations, r.n_good, r.n_total) for r in result] == [(2, 2, 3)]


def test_station_listing_skips_headers_and_short_lines(spark):
    lines = [
        "USAF   WBAN  STATION NAME",
        "",
        "010010 99999 JAN MAYEN                     NO    ",
        "XX0001 99999 NOT A STATION                 NO    ",
        "010020 99999 SHORT",
    ]
    result = parse_stations(lines_df(spark, lines)).collect()
    assert [(r.station_id, r.station_name) for r in result] == [("010010-99999", "JAN MAYEN".ljust(29))]


def test_climate_rows_stand_alone(spark):
    lines = [
        "Braemar",
        "   yyyy  mm   tmax    tmin      af    rain     sun",
        "   1959   1    7.5    -1.1       9   126.7      ---",
        "   1959   2    ---    -1.1       9   126.7      ---",
        "   1959   3  -17.5*   -1.1       9   126.7      ---  Provisional",
        "   1959   4   10.2    -1.1       9   126.7      ---\r",
        "   1959   5   7.55    -1.1       9   126.7      ---",
        "   1959   6  -0.19    -1.1       9   126.7      ---",
    ]
    result = parse_monthly_climate(lines_df(spark, lines)).collect()
    assert [(r.year, r.month, r.tmax_tenths) for r in result] == [(1959, 1, 75), (1959, 3, -175), (1959, 4, 102), (1959, 5, 75), (1959, 6, -1)]


def test_row_keys_sort_newest_first_also_before_1970(spark):
    lines = [reading(ts=ts) for ts in ("196912312300", "197001010000", "195005150700")]
    keys = observation_row_keys(parse_readings(lines_df(spark, lines))).orderBy("row_key").collect()
    assert [str(r.obs_ts) for r in keys] == ["1970-01-01 00:00:00", "1969-12-31 23:00:00", "1950-05-15 07:00:00"]
    assert all(len(r.row_key) == 20 and bytes(r.row_key[:12]) == b"011990-99999" for r in keys)


def test_a_damaged_station_id_still_gets_a_row_key(spark):
    key = observation_row_keys(parse_readings(lines_df(spark, [reading(usaf="01199é")]))).first()
    assert bytes(key.row_key[:-8]).decode() == key.station_id == "01199é-99999"


def test_parse_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keys = observation_row_keys(parse_readings(lines_df(spark, [reading(ts="202403100230")]))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 2024-03-10 02:30 does not exist in New York; read as UTC it is a real time.
    assert str(keys[0].obs_ts) == "2024-03-10 02:30:00"
    millis = 1710037800000
    assert int.from_bytes(bytes(keys[0].row_key[12:]), "big", signed=True) == (0x7FFFFFFFFFFFFFFF ^ millis)


def test_missing_percentage_of_empty_input_is_null(spark):
    empty = spark.createDataFrame([], "path string, line string")
    row = wq.missing_percentage(empty).first()
    assert (row.input_rows, row.missing_rows, row.missing_pct) == (0, 0, None)


def test_results_do_not_depend_on_partitioning(spark):
    lines = lines_df(spark, SAMPLE * 3)
    one = sorted(wj.max_temperature_by_year(parse_readings(lines.coalesce(1))).collect())
    many = sorted(wj.max_temperature_by_year(parse_readings(lines.repartition(7))).collect())
    assert one == many


def test_secondary_sort_agrees_with_yearly_maximum(spark):
    parsed = parse_readings(lines_df(spark, SAMPLE))
    hottest = wj.hottest_reading_per_station_year(parsed).groupBy("year").agg(F.max("temperature")).collect()
    assert sorted(hottest) == sorted(wj.max_temperature_by_year(parsed).collect())
