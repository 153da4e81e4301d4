"""Climate jobs over ``weather_lines`` and ``station_lines``: each takes (spark, root) and returns a DataFrame.

Each ``*_SQL`` constant states the same result in plain SQL over the same tables
and is used by the tests as an independent check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lookup import lookup_all
from quarry.session import scratch_path, table
from quarry.sources.formats import AVRO
from quarry.sources.text import parse_fixed_width
from quarry.tables.catalog import create_table_as
from quarry.weather import climate, load, neighbours, quality, rain
from quarry.weather.records import parse_readings, valid_readings

INVENTORY_FORMATS = {"parquet": "parquet", "orc": "orc", "avro": AVRO}
# Integer columns of a reading line, by first and last position.
READING_INTEGERS = {"year": (16, 19), "temperature": (88, 92), "quality": (93, 93)}
# Columns of the station listing: name, type, first and last position.
STATION_COLUMNS = (
    ("usaf", "string", "1-6"),
    ("wban", "string", "8-12"),
    ("name", "string", "14-42"),
    ("country", "string", "44-45"),
    ("call_sign", "string", "50-53"),
    ("latitude", "int", "56-61"),
    ("longitude", "int", "63-69"),
    ("elevation", "int", "71-76"),
)


def dated_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parsed hourly readings that have a real date."""
    return climate.with_day(parse_readings(table(spark, root, "weather_lines")))


def monthly_temperature_anomalies(spark: SparkSession, root: str, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """How much warmer each station's month was than that month in the baseline years."""
    return climate.monthly_anomalies(dated_readings(spark, root), first_year, last_year)


def monthly_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical low, middle and high temperatures of each station and calendar month."""
    return climate.monthly_percentiles(dated_readings(spark, root))


def station_reporting_gaps(spark: SparkSession, root: str, min_days: int = 31) -> DataFrame:
    """Periods in which a station stopped reporting."""
    return climate.reporting_gaps(dated_readings(spark, root), min_days)


def observation_inventory(spark: SparkSession, root: str, name: str = "observation_inventory") -> DataFrame:
    """Store the inventory as tables ``<name>_parquet``, ``_orc`` and ``_avro``; the rows of all three.

    The lines are counted once; the other formats are written from the Parquet table.
    """
    rows, stored = climate.observation_inventory(dated_readings(spark, root)), []
    for label, fmt in INVENTORY_FORMATS.items():
        stored.append(create_table_as(rows, f"{name}_{label}", scratch_path(spark, f"inventory-{label}"), fmt))
        rows = stored[0]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(label).alias("format"), "*") for label, rows in zip(INVENTORY_FORMATS, stored)])


def station_locations(spark: SparkSession, root: str, columns: tuple[tuple[str, str, str], ...] = STATION_COLUMNS) -> DataFrame:
    """Names, countries, coordinates and elevations cut from the station listing by character ranges."""
    for name, _, span in columns:
        if "-" not in span:
            raise ValueError(f"column {name}: {span!r} is not a range such as '1-6'")
    listed = table(spark, root, "station_lines").where(F.substring("line", 1, 6).rlike("^[0-9]{6}$"))
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type, _ in columns)
    return parse_fixed_width(listed, ",".join(span for _, _, span in columns), schema)


def unparsable_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Values of weather lines that are not the integers their columns should hold."""
    return quality.unparsable_value_counts(table(spark, root, "weather_lines"), READING_INTEGERS)


def load_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Load raw weather lines into a readings table and a quarantine; counts per file."""
    lines = table(spark, root, "weather_lines").select("path", "line")
    report = load.load_readings(lines, scratch_path(spark, "loaded-readings")).report
    return report.select("path", "n_lines", "n_valid", "n_malformed", "n_missing", "n_bad_quality")


DATED_SQL = """
SELECT *, substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station_id,
  length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}') AND substring(line, 88, 5) <> '+9999'
    AND substring(line, 93, 1) IN ('0', '1', '4', '5', '9') AS valid,
  TRY_CAST(substring(line, 88, 5) AS INTEGER) AS temperature
FROM (
  SELECT line, CASE WHEN regexp_full_match(substring(line, 16, 8), '[0-9]{8}') AND substring(line, 16, 4) <> '0000' THEN
    TRY_CAST(substring(line, 16, 4) || '-' || substring(line, 20, 2) || '-' || substring(line, 22, 2) AS DATE) END AS day
  FROM weather_lines) x
WHERE day IS NOT NULL
"""

ANOMALIES_SQL = f"""
WITH daily AS (SELECT station_id, day, max(temperature) AS t FROM ({DATED_SQL}) r WHERE valid GROUP BY ALL),
monthly AS (
  SELECT station_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, avg(t) AS monthly_mean, count(*) AS n_days
  FROM daily GROUP BY ALL),
baseline AS (
  SELECT station_id, month, avg(monthly_mean) AS baseline_mean, count(*) AS n_baseline_years
  FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL)
SELECT station_id, year, month, monthly_mean, n_days, baseline_mean, n_baseline_years, monthly_mean - baseline_mean AS anomaly
FROM monthly JOIN baseline USING (station_id, month)
"""

PERCENTILES_SQL = f"""
SELECT station_id, CAST(month(day) AS INTEGER) AS month, count(*) AS n, quantile_disc(temperature, 0.1) AS p10,
  quantile_disc(temperature, 0.5) AS p50, quantile_disc(temperature, 0.9) AS p90
FROM ({DATED_SQL}) r WHERE valid GROUP BY ALL
"""

GAPS_SQL = f"""
SELECT station_id, last_day, next_day, CAST(next_day - last_day - 1 AS INTEGER) AS missing_days FROM (
  SELECT station_id, day AS last_day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS next_day
  FROM (SELECT DISTINCT station_id, day FROM ({DATED_SQL}) r WHERE valid) d) g
WHERE next_day - last_day - 1 >= 31
"""

INVENTORY_SQL = f"""
SELECT format, station_id, CAST(year(day) AS INTEGER) AS year,
  [{", ".join(f"count(*) FILTER (month(day) = {month})" for month in range(1, 13))}] AS month_counts, count(*) AS n_rows
FROM ({DATED_SQL}) r, (VALUES ('parquet'), ('orc'), ('avro')) f(format) GROUP BY ALL
"""

_CUTS = {name: [int(end) for end in span.split("-")] for name, _, span in STATION_COLUMNS}
_CUT_SQL = {name: f"CASE WHEN length(line) >= {end} THEN substring(line, {start}, {end - start + 1}) END" for name, (start, end) in _CUTS.items()}
LOCATIONS_SQL = f"""
SELECT {", ".join(
    f"{_CUT_SQL[name]} AS {name}" if data_type == "string"
    else f"CASE WHEN regexp_full_match({_CUT_SQL[name]}, '[+-]?[0-9]+') THEN TRY_CAST({_CUT_SQL[name]} AS INTEGER) END AS {name}"
    for name, data_type, _ in STATION_COLUMNS)}
FROM station_lines WHERE regexp_full_match(substring(line, 1, 6), '[0-9]{{6}}')
"""

UNPARSABLE_SQL = """
SELECT column_name, raw_value, count(*) AS n FROM (
  SELECT 'year' AS column_name, CASE WHEN length(line) >= 19 THEN substring(line, 16, 4) END AS raw_value FROM weather_lines
  UNION ALL SELECT 'temperature', CASE WHEN length(line) >= 92 THEN substring(line, 88, 5) END FROM weather_lines
  UNION ALL SELECT 'quality', CASE WHEN length(line) >= 93 THEN substring(line, 93, 1) END FROM weather_lines) v
WHERE raw_value IS NULL OR NOT regexp_full_match(raw_value, '[+-]?[0-9]+') GROUP BY ALL
"""

LOAD_REPORT_SQL = """
SELECT path, count(*) AS n_lines, count(*) FILTER (status = 'valid') AS n_valid, count(*) FILTER (status = 'malformed') AS n_malformed,
  count(*) FILTER (status = 'missing') AS n_missing, count(*) FILTER (status = 'bad_quality') AS n_bad_quality
FROM (
  SELECT path, CASE WHEN length(line) < 93 OR NOT regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}') THEN 'malformed'
    WHEN substring(line, 88, 5) = '+9999' THEN 'missing'
    WHEN substring(line, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality' ELSE 'valid' END AS status
  FROM weather_lines) s GROUP BY path
"""


def longest_warm_spells(spark: SparkSession, root: str, threshold: int = 250) -> DataFrame:
    """Each station's longest unbroken run of warm days."""
    return climate.longest_warm_spells(dated_readings(spark, root), threshold)


def station_temperature_trends(spark: SparkSession, root: str) -> DataFrame:
    """How fast each station has warmed or cooled over its record."""
    return climate.temperature_trends(dated_readings(spark, root))


def precipitation_reports(spark: SparkSession, root: str) -> DataFrame:
    """The rain measurements of all reading lines."""
    return rain.precipitation_reports(table(spark, root, "weather_lines"))


def readings_at_suspect_times(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """What all stations reported at the times at which one of them was implausibly hot.

    A reviewer can tell from them whether it was hot elsewhere too.
    """
    valid = valid_readings(parse_readings(table(spark, root, "weather_lines"))).where("obs_ts is not null").select("obs_ts", "station_id", "temperature")
    return lookup_all(valid, valid.where(F.col("temperature") > limit).select("obs_ts"))


def suspect_reading_context(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """What each station reported just before and after an implausibly hot reading."""
    return climate.suspect_context(parse_readings(table(spark, root, "weather_lines")), limit)


def nearest_stations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The nearest other stations of each station whose position is listed."""
    placed = station_locations(spark, root).where("abs(latitude) <= 90000 AND abs(longitude) <= 180000")
    return neighbours.nearest_stations(placed.withColumn("station_id", F.concat_ws("-", "usaf", "wban")), k)


# Highest valid temperature of each station and real day.
DAILY_SQL = """
SELECT substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station_id, TRY_CAST(TRY_STRPTIME(substring(line, 16, 8), '%Y%m%d') AS DATE) AS day,
  max(CAST(substring(line, 88, 5) AS INTEGER)) AS highest
FROM weather_lines
WHERE length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}') AND substring(line, 88, 5) <> '+9999'
  AND substring(line, 93, 1) IN ('0', '1', '4', '5', '9') AND regexp_full_match(substring(line, 16, 8), '[0-9]{8}')
  AND TRY_STRPTIME(substring(line, 16, 8), '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""

WARM_SPELLS_SQL = f"""
WITH warm AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM ({DAILY_SQL}) d WHERE highest >= 250),
runs AS (SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, max(highest) AS max_temperature FROM warm GROUP BY station_id, run)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n_days DESC, first_day) = 1
"""

TRENDS_SQL = f"""
WITH monthly AS (SELECT station_id, year(day) AS y, month(day) AS m, avg(highest) AS mean FROM ({DAILY_SQL}) d GROUP BY ALL),
points AS (SELECT station_id, y - 1970 + (m - 1) / 12.0 AS time, mean - avg(mean) OVER (PARTITION BY station_id, m) AS anomaly FROM monthly)
SELECT station_id, count(*) AS n_months, regr_slope(anomaly, time) AS trend FROM points GROUP BY station_id HAVING count(*) > 1
"""

PRECIPITATION_SQL = """
WITH marked AS (
  SELECT substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station_id, substring(line, 109) AS data,
    CASE WHEN regexp_full_match(substring(line, 16, 12), '[0-9]{12}') THEN TRY_STRPTIME(substring(line, 16, 12), '%Y%m%d%H%M') END AS obs_ts
  FROM weather_lines WHERE substring(line, 106, 3) = 'ADD'),
counted AS (SELECT *, length(regexp_extract(data, '^(AA[1-4][0-9]{6}..)*', 0, 's')) // 11 AS n FROM marked),
groups AS (SELECT station_id, obs_ts, data, unnest(range(1, n + 1)) AS position FROM counted)
SELECT station_id, obs_ts, CAST(position AS INTEGER) AS position,
  nullif(CAST(substring(data, 11 * position - 7, 2) AS INTEGER), 99) AS period_hours,
  nullif(CAST(substring(data, 11 * position - 5, 4) AS INTEGER), 9999) AS depth, substring(data, 11 * position, 1) AS quality
FROM groups
"""

# Valid readings, with their time or null.
TIMED_SQL = """
SELECT TRY_STRPTIME(substring(line, 16, 12), '%Y%m%d%H%M') AS obs_ts, substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station_id,
  CAST(substring(line, 88, 5) AS INTEGER) AS temperature
FROM weather_lines
WHERE length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}') AND substring(line, 88, 5) <> '+9999'
  AND substring(line, 93, 1) IN ('0', '1', '4', '5', '9') AND regexp_full_match(substring(line, 16, 12), '[0-9]{12}')
"""

SUSPECT_TIMES_SQL = f"""
WITH valid AS ({TIMED_SQL})
SELECT * FROM valid WHERE obs_ts IN (SELECT obs_ts FROM valid WHERE temperature > 1000)
"""

SUSPECT_CONTEXT_SQL = f"""
WITH times AS (SELECT station_id, obs_ts, max(temperature) AS temperature FROM ({TIMED_SQL}) v WHERE obs_ts IS NOT NULL GROUP BY ALL),
usual AS (SELECT * FROM times WHERE temperature <= 1000)
SELECT s.station_id, s.obs_ts, s.temperature, b.obs_ts AS previous_ts, b.temperature AS previous_temperature,
  a.obs_ts AS next_ts, a.temperature AS next_temperature
FROM times s ASOF LEFT JOIN usual b ON b.station_id = s.station_id AND s.obs_ts > b.obs_ts
  ASOF LEFT JOIN usual a ON a.station_id = s.station_id AND s.obs_ts < a.obs_ts
WHERE s.temperature > 1000
"""

# All pairs of stations, for which distances come from the haversine formula.
NEAREST_STATIONS_SQL = """
WITH stations AS (
  SELECT substring(line, 1, 6) || '-' || substring(line, 8, 5) AS station_id,
    max((CAST(substring(line, 56, 6) AS INTEGER), CAST(substring(line, 63, 7) AS INTEGER))) AS place
  FROM station_lines
  WHERE length(line) >= 69 AND regexp_full_match(substring(line, 1, 6), '[0-9]{6}') AND regexp_full_match(substring(line, 56, 6), '[+-]?[0-9]+')
    AND regexp_full_match(substring(line, 63, 7), '[+-]?[0-9]+')
    AND abs(TRY_CAST(substring(line, 56, 6) AS INTEGER)) <= 90000 AND abs(TRY_CAST(substring(line, 63, 7) AS INTEGER)) <= 180000
  GROUP BY ALL),
points AS (SELECT station_id, radians(place[1] / 1000.0) AS north, radians(place[2] / 1000.0) AS east FROM stations),
pairs AS (
  SELECT a.station_id, b.station_id AS neighbour_id, 2 * 6371 * asin(least(1, sqrt(
    sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) AS distance_km
  FROM points a JOIN points b ON a.station_id <> b.station_id)
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id) AS INTEGER) AS rank,
  neighbour_id, distance_km
FROM pairs QUALIFY rank <= 5
"""
