"""Weather jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

Inputs are ``weather_lines``, ``station_lines`` and ``climate_lines`` (one
text line per row with the path it came from). Jobs that write output write
it under the session's checkpoint folder and return what was written, read
back. Each ``*_SQL`` constant states the same result in plain SQL over the
same tables and is used by the tests as an independent check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import custom
from quarry.operators.ordering import distribute_and_sort, total_sort
from quarry.session import scratch_path, table
from quarry.sinks.files import write_delimited
from quarry.sources.formats import AVRO, read_sequence_file, write_avro, write_sequence_file
from quarry.sources.text import parse_delimited
from quarry.weather import jobs as wj
from quarry.weather import observations as obs
from quarry.weather import quality as wq
from quarry.weather import stations as ws
from quarry.weather.records import parse_monthly_climate, parse_readings, parse_stations, parse_stations_trimmed, valid_readings


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Parsed hourly readings of ``weather_lines``."""
    return parse_readings(table(spark, root, "weather_lines"))


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of ``station_lines``: station_id and padded station_name."""
    return parse_stations(table(spark, root, "station_lines"))


# Parsing of weather lines in SQL, shared by the checks below.
READINGS_SQL = """
SELECT line,
  substring(line, 5, 6) AS usaf,
  substring(line, 11, 5) AS wban,
  CASE WHEN length(line) >= 15 THEN substring(line, 5, 6) || '-' || substring(line, 11, 5) END AS station_id,
  CASE WHEN regexp_full_match(substring(line, 16, 4), '[0-9]{4}') THEN CAST(substring(line, 16, 4) AS INTEGER) END AS year,
  CASE WHEN length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}')
       THEN CAST(substring(line, 88, 5) AS INTEGER) END AS temperature,
  CASE WHEN length(line) >= 93 THEN substring(line, 93, 1) END AS quality,
  CASE WHEN NOT (length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}')) THEN 'malformed'
       WHEN substring(line, 88, 5) = '+9999' THEN 'missing'
       WHEN substring(line, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
       ELSE 'valid' END AS status
FROM weather_lines
"""

STATIONS_SQL = """
SELECT substring(line, 1, 6) || '-' || substring(line, 8, 5) AS station_id, substring(line, 14, 29) AS station_name
FROM station_lines
WHERE length(line) >= 42 AND regexp_full_match(substring(line, 1, 6), '[0-9]{6}')
"""


def max_temperature_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Highest valid temperature per year, written as tab-separated text and read back."""
    out = scratch_path(spark, "yearly-max")
    write_delimited(wj.max_temperature_by_year(readings(spark, root)), out)
    return parse_delimited(spark.read.text(out).withColumnRenamed("value", "line"), "year int, max_temperature int")


YEARLY_MAXIMUM_SQL = f"""
SELECT year, max(temperature) AS max_temperature
FROM ({READINGS_SQL}) r WHERE status = 'valid' AND year IS NOT NULL GROUP BY year
"""


def reading_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return wq.reading_status_counts(readings(spark, root))


STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({READINGS_SQL}) r GROUP BY status"


def quality_code_counts(spark: SparkSession, root: str) -> DataFrame:
    return wq.quality_code_counts(readings(spark, root))


QUALITY_COUNTS_SQL = f"SELECT quality, count(*) AS n FROM ({READINGS_SQL}) r WHERE quality IS NOT NULL GROUP BY quality"


def missing_percentage(spark: SparkSession, root: str) -> DataFrame:
    return wq.missing_percentage(table(spark, root, "weather_lines"))


MISSING_SHARE_SQL = """
SELECT count(*) AS input_rows,
  count(*) FILTER (WHERE length(line) >= 93 AND substring(line, 88, 5) = '+9999') AS missing_rows,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE length(line) >= 93 AND substring(line, 88, 5) = '+9999') / count(*) END AS missing_pct
FROM weather_lines
"""


def suspect_readings(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    return wj.suspect_readings(readings(spark, root), limit)


SUSPECT_READINGS_SQL = f"""
SELECT station_id, year, temperature, line FROM ({READINGS_SQL}) r WHERE status = 'valid' AND temperature > 1000
"""


def hottest_record_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The hottest valid record of each year, written as Avro weather records and read back."""
    out = scratch_path(spark, "hottest-by-year")
    records = wj.hottest_record_by_year(readings(spark, root)).select(
        "year", "temperature", F.col("station_id").alias("stationId")
    )
    schema = (
        '{"type": "record", "name": "WeatherRecord", "fields": ['
        '{"name": "year", "type": "int"}, {"name": "temperature", "type": "int"}, '
        '{"name": "stationId", "type": "string"}]}'
    )
    write_avro(records, out, codec="snappy", schema=schema)
    return spark.read.format(AVRO).load(out).select("year", "temperature", F.col("stationId").alias("station_id"))


HOTTEST_RECORD_SQL = f"""
SELECT year, max(temperature) AS temperature, arg_min(station_id, (-temperature, station_id)) AS station_id
FROM ({READINGS_SQL}) r WHERE status = 'valid' AND year IS NOT NULL GROUP BY year
"""


def max_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    return wj.daily_maxima(readings(spark, root))


DAILY_MAXIMUM_SQL = f"""
SELECT station_id, try_strptime(substring(line, 16, 8), '%Y%m%d')::DATE AS obs_date, max(temperature) AS max_temperature
FROM ({READINGS_SQL}) r
WHERE status = 'valid' AND regexp_full_match(substring(line, 16, 8), '[0-9]{{8}}')
  AND try_strptime(substring(line, 16, 8), '%Y%m%d') IS NOT NULL
GROUP BY 1, 2
"""


def mean_max_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    return wj.mean_max_daily_temperature(readings(spark, root))


MEAN_DAILY_MAXIMUM_SQL = f"""
SELECT station_id, strftime(obs_date, '%m%d') AS month_day,
  CAST(floor(sum(max_temperature) / count(*)) AS INTEGER) AS mean_max_temperature, count(*) AS n_years
FROM ({DAILY_MAXIMUM_SQL}) d GROUP BY 1, 2
"""


def temperature_distribution(spark: SparkSession, root: str) -> DataFrame:
    return wj.temperature_distribution(readings(spark, root))


DISTRIBUTION_SQL = f"""
SELECT CAST(trunc(temperature / 10) AS INTEGER) AS bucket, count(*) AS n
FROM ({READINGS_SQL}) r WHERE status = 'valid' GROUP BY 1
"""


def year_stats(spark: SparkSession, root: str) -> DataFrame:
    return wj.year_stats(readings(spark, root))


YEAR_STATS_SQL = f"""
SELECT year, count(DISTINCT usaf) AS n_stations,
  count(*) FILTER (WHERE quality IN ('0', '1', '4', '5', '9')) AS n_good, count(*) AS n_total
FROM ({READINGS_SQL}) r WHERE length(line) >= 93 AND year IS NOT NULL GROUP BY year
"""


def monthly_climate(spark: SparkSession, root: str) -> DataFrame:
    return parse_monthly_climate(table(spark, root, "climate_lines"))


CLIMATE_SQL = """
SELECT path, CAST(substring(l, 4, 4) AS INTEGER) AS year,
  CASE WHEN regexp_full_match(trim(substring(l, 10, 2)), '[0-9]+') THEN CAST(trim(substring(l, 10, 2)) AS INTEGER) END AS month,
  CAST(trunc(CAST(trim(substring(l, 14, 5)) AS DECIMAL(10, 3)) * 10) AS INTEGER) AS tmax_tenths
FROM (SELECT path, regexp_replace(line, '\\r$', '') AS l FROM climate_lines) c
WHERE regexp_full_match(substring(l, 4, 4), '[0-9]{4}')
  AND regexp_full_match(trim(substring(l, 14, 5)), '-?[0-9]+(\\.[0-9]+)?')
"""


def max_temperature_across_sources(spark: SparkSession, root: str) -> DataFrame:
    return wj.max_across_sources(readings(spark, root), monthly_climate(spark, root))


ACROSS_SOURCES_SQL = f"""
SELECT year, max(t) AS max_temperature FROM (
  SELECT year, temperature AS t FROM ({READINGS_SQL}) r WHERE status = 'valid' AND year IS NOT NULL
  UNION ALL SELECT year, tmax_tenths FROM ({CLIMATE_SQL}) c
) u GROUP BY year
"""


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    return stations(spark, root)


def readings_with_station_name(spark: SparkSession, root: str) -> DataFrame:
    return ws.readings_with_station(readings(spark, root), stations(spark, root))


READINGS_WITH_STATION_SQL = f"""
SELECT r.station_id, s.station_name, r.line FROM ({READINGS_SQL}) r JOIN ({STATIONS_SQL}) s USING (station_id)
"""


def max_by_station_name(spark: SparkSession, root: str) -> DataFrame:
    return ws.max_by_station_name(readings(spark, root), stations(spark, root))


MAX_BY_STATION_NAME_SQL = f"""
SELECT m.station_id,
  CASE WHEN n.station_name IS NULL OR trim(n.station_name) = '' THEN m.station_id ELSE n.station_name END AS station_label,
  m.max_temperature
FROM (SELECT station_id, max(temperature) AS max_temperature FROM ({READINGS_SQL}) r WHERE status = 'valid' GROUP BY 1) m
LEFT JOIN (SELECT station_id, max(station_name) AS station_name FROM ({STATIONS_SQL}) s GROUP BY 1) n USING (station_id)
"""


def station_max_report(spark: SparkSession, root: str) -> DataFrame:
    return ws.station_max_report(readings(spark, root), parse_stations_trimmed(table(spark, root, "station_lines")))


STATION_MAX_REPORT_SQL = f"""
SELECT m.usaf, m.wban, s.station_name, m.max_temperature
FROM (SELECT usaf, wban, max(temperature) AS max_temperature FROM ({READINGS_SQL}) r WHERE status = 'valid' GROUP BY 1, 2) m
JOIN (SELECT substring(line, 1, 6) AS usaf, substring(line, 8, 5) AS wban,
        regexp_replace(substring(line, 14, 29), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS station_name
      FROM station_lines WHERE length(line) >= 42 AND regexp_full_match(substring(line, 1, 6), '[0-9]{{6}}')) s
  ON m.usaf = s.usaf AND m.wban = s.wban
"""


def hottest_reading_per_station_year(spark: SparkSession, root: str) -> DataFrame:
    return wj.hottest_reading_per_station_year(readings(spark, root))


HOTTEST_PER_STATION_YEAR_SQL = f"""
SELECT station_id, year, max(temperature) AS temperature, arg_min(line, (-temperature, line)) AS line
FROM ({READINGS_SQL}) r WHERE status = 'valid' AND year IS NOT NULL GROUP BY 1, 2
"""


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ws.station_coverage(readings(spark, root), stations(spark, root))


STATION_COVERAGE_SQL = f"""
SELECT coalesce(l.station_id, s.station_id) AS station_id, l.station_id IS NOT NULL AS listed, coalesce(s.n, 0) AS n_lines
FROM (SELECT DISTINCT station_id FROM ({STATIONS_SQL}) x) l
FULL JOIN (SELECT station_id, count(*) AS n FROM ({READINGS_SQL}) r WHERE station_id IS NOT NULL GROUP BY 1) s
  ON l.station_id = s.station_id
"""


def stations_with_readings(spark: SparkSession, root: str) -> DataFrame:
    return ws.stations_with_readings(readings(spark, root), stations(spark, root))


STATIONS_WITH_READINGS_SQL = f"""
SELECT station_id, station_name FROM ({STATIONS_SQL}) s
WHERE station_id IN (SELECT station_id FROM ({READINGS_SQL}) r WHERE station_id IS NOT NULL)
"""


def import_stations(spark: SparkSession, root: str) -> DataFrame:
    """One row per station id, stored sorted by id, read back."""
    out = scratch_path(spark, "stations")
    obs.write_keyed_table(ws.import_stations(stations(spark, root)), out, "station_id")
    return spark.read.parquet(out)


IMPORT_STATIONS_SQL = f"""
SELECT station_id, max(station_name) AS name, '(unknown)' AS location, '(unknown)' AS description
FROM ({STATIONS_SQL}) s GROUP BY station_id
"""


def mean_temperature_by_station(spark: SparkSession, root: str) -> DataFrame:
    return wj.mean_temperature_by_station(readings(spark, root))


MEAN_BY_STATION_SQL = f"""
SELECT station_id, avg(temperature)::DOUBLE AS mean_temperature, count(*) AS n
FROM ({READINGS_SQL}) r WHERE status = 'valid' GROUP BY station_id
"""


def split_readings_by_validity(spark: SparkSession, root: str) -> DataFrame:
    """Route each line to 'good' or 'bad' in one pass, one folder per branch, read back."""
    from quarry.operators.routing import split_rows

    lines = table(spark, root, "weather_lines")
    temp_text = F.substring("line", 88, 5)
    parsed = lines.select(
        F.substring("line", 16, 4).alias("year"),
        F.when(
            (F.length("line") >= 92) & temp_text.rlike(r"^[+-]?[0-9]+$"), temp_text.try_cast("int")
        ).alias("temperature"),
        "line",
    )
    out = scratch_path(spark, "split")
    split_rows(parsed, {"good": F.col("temperature").isNotNull()}, "bad", out)
    return spark.read.schema("year string, temperature int, line string, branch string").parquet(out).select(
        "branch", "year", "temperature", "line"
    )


SPLIT_BY_VALIDITY_SQL = """
SELECT CASE WHEN t IS NULL THEN 'bad' ELSE 'good' END AS branch, year, t AS temperature, line FROM (
  SELECT line, substring(line, 16, 4) AS year,
    CASE WHEN length(line) >= 92 AND regexp_full_match(substring(line, 88, 5), '[+-]?[0-9]+')
         THEN TRY_CAST(substring(line, 88, 5) AS INTEGER) END AS t
  FROM weather_lines) x
"""


def yearly_summary_tables(spark: SparkSession, root: str) -> DataFrame:
    """One pass fills three yearly tables, which are written and then joined by year."""
    from quarry.operators.routing import write_many

    good = (
        (F.length("line") >= 93)
        & F.substring("line", 88, 5).rlike(r"^[+-][0-9]{4}$")
        & (F.substring("line", 88, 5) != "+9999")
        & F.substring("line", 93, 1).isin("0", "1", "4", "5", "9")
    )
    per_year = (
        readings(spark, root)
        .where((F.length("line") >= 93) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            F.count("*").alias("n_records"),
            F.count_if(good).alias("n_good"),
        )
    )
    base = scratch_path(spark, "yearly-tables")
    targets = {
        "stations": lambda df: df.select("year", "n_stations"),
        "records": lambda df: df.select("year", "n_records"),
        "good": lambda df: df.where(F.col("n_good") > 0).select("year", "n_good"),
    }
    write_many(per_year, targets, base)
    read = {name: spark.read.parquet(f"{base}/{name}") for name in targets}
    return read["stations"].join(read["records"], "year").join(read["good"], "year").select(
        "year", "n_stations", "n_records", "n_good"
    )


YEARLY_SUMMARY_SQL = f"""
SELECT year, count(DISTINCT station_id) AS n_stations, count(*) AS n_records,
  count(*) FILTER (WHERE status = 'valid') AS n_good
FROM ({READINGS_SQL}) r WHERE length(line) >= 93 AND year IS NOT NULL
GROUP BY year HAVING count(*) FILTER (WHERE status = 'valid') > 0
"""


def partition_readings_by_station_year(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines written as text into one folder per station and year, read back."""
    from quarry.tables.layout import read_partitioned_text, write_partitioned_text

    lines = table(spark, root, "weather_lines").where(F.length("line") >= 19).select(
        F.concat(F.substring("line", 5, 6), F.lit("-"), F.substring("line", 11, 5)).alias("station_id"),
        F.substring("line", 16, 4).alias("year"),
        "line",
    )
    out = scratch_path(spark, "by-station-year")
    write_partitioned_text(lines, out, ["station_id", "year"], "line")
    return read_partitioned_text(spark, out, ["station_id", "year"])


PARTITION_BY_STATION_YEAR_SQL = """
SELECT substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station_id, substring(line, 16, 4) AS year, line
FROM weather_lines WHERE length(line) >= 19
"""


def max_temperature_external_scripts(spark: SparkSession, root: str) -> DataFrame:
    """The yearly maximum computed by external mapper and reducer programs."""
    here = os.path.join(os.path.dirname(__file__), "..", "weather", "scripts")
    mapper = custom.ship_program(spark, os.path.abspath(os.path.join(here, "max_temperature_map.py")))
    reducer = custom.ship_program(spark, os.path.abspath(os.path.join(here, "max_temperature_reduce.py")))
    lines = table(spark, root, "weather_lines").select("line")
    result = custom.pipe_map_reduce(
        lines,
        custom.python_command(mapper),
        "year STRING, temperature STRING",
        custom.python_command(reducer),
        "year STRING, max_temperature STRING",
        key="year",
        combiner=custom.python_command(reducer),  # the maximum of maxima is the maximum
    )
    return result.select(F.col("year").cast("int").alias("year"), F.col("max_temperature").cast("int").alias("max_temperature"))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings as (temperature, raw line): the input of sorts and lookups."""
    return valid_readings(readings(spark, root)).select("temperature", "line")


CLEAN_READINGS_SQL = f"SELECT temperature, line FROM ({READINGS_SQL}) r WHERE status = 'valid'"


def clean_readings_for_sort(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings written as a block-compressed SequenceFile (no shuffle), read back."""
    out = scratch_path(spark, "clean-seq")
    write_sequence_file(clean_readings(spark, root), out, "temperature", "line", codec="deflate")
    return read_sequence_file(spark, out, "int", "string").select(
        F.col("key").alias("temperature"), F.col("value").alias("line")
    )


def sequence_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings written as a block-compressed key/value container and read back."""
    out = scratch_path(spark, "seq-round-trip")
    write_sequence_file(clean_readings(spark, root), out, "temperature", "line", codec="deflate")
    return read_sequence_file(spark, out, "int", "string")


SEQUENCE_ROUND_TRIP_SQL = f"SELECT temperature AS key, line AS value FROM ({READINGS_SQL}) r WHERE status = 'valid'"


def total_sort_by_temperature(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Valid readings in ``n`` parts sorted end to end, written as ``n`` files and read back."""
    out = scratch_path(spark, "total-sort")
    parts = total_sort(clean_readings(spark, root), "temperature", n)
    parts.write.parquet(out)
    return spark.read.parquet(out).select(F.col("part").cast("int"), "pos", "temperature", "line")


def distribute_and_sort_readings(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Equal temperatures share a part and each part is sorted, without a global order."""
    return distribute_and_sort(clean_readings(spark, root), "temperature", n).select(
        F.col("part").cast("int"), "pos", "temperature", "line"
    )


def build_lookup_table(spark: SparkSession, root: str, n: int | None = None) -> str:
    """Write valid readings range-partitioned and sorted by temperature; returns the path."""
    out = scratch_path(spark, "lookup")
    obs.write_keyed_table(clean_readings(spark, root), out, "temperature", n)
    return out


def write_temperature_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(build_lookup_table(spark, root))


def lookup_first_by_temperature(spark: SparkSession, root: str, key: int = -100, stored_at: str | None = None) -> DataFrame:
    """Station and year of one stored reading with temperature ``key`` (smallest station, then year).

    ``stored_at`` is the path of a lookup table; without one, it is built first.
    """
    stored = spark.read.parquet(stored_at or build_lookup_table(spark, root))
    hits = stored.where(F.col("temperature") == key).select(
        F.concat(F.substring("line", 5, 6), F.lit("-"), F.substring("line", 11, 5)).alias("station_id"),
        F.substring("line", 16, 4).try_cast("int").alias("year"),
    )
    return hits.orderBy("station_id", "year").limit(1)


LOOKUP_FIRST_SQL = f"""
SELECT station_id, year FROM ({READINGS_SQL}) r WHERE status = 'valid' AND temperature = -100
ORDER BY station_id, year LIMIT 1
"""

LOOKUP_KEYS = (-100, 0, 111, 250)


def lookup_all_by_temperature(spark: SparkSession, root: str, keys: tuple[int, ...] = LOOKUP_KEYS, stored_at: str | None = None) -> DataFrame:
    """Every stored reading whose temperature is one of ``keys``; ``stored_at`` as in the first lookup."""
    stored = spark.read.parquet(stored_at or build_lookup_table(spark, root))
    return stored.where(F.col("temperature").isin(sorted(set(keys)))).select(
        "temperature",
        F.concat(F.substring("line", 5, 6), F.lit("-"), F.substring("line", 11, 5)).alias("station_id"),
        F.substring("line", 16, 4).try_cast("int").alias("year"),
        "line",
    )


LOOKUP_ALL_SQL = f"""
SELECT temperature, substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station_id,
  TRY_CAST(substring(line, 16, 4) AS INTEGER) AS year, line
FROM ({READINGS_SQL}) r WHERE status = 'valid' AND temperature IN (-100, 0, 111, 250)
"""


def observation_row_keys(spark: SparkSession, root: str) -> DataFrame:
    return obs.observation_row_keys(readings(spark, root))


def import_observations_table(spark: SparkSession, root: str) -> str:
    """Write the observation table sorted by row key; returns its path."""
    out = scratch_path(spark, "observations")
    obs.write_keyed_table(obs.import_observations(readings(spark, root)), out, "row_key")
    return out


def import_observations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(import_observations_table(spark, root))


# Stations and times used by the example reads of the observation table.
LATEST_STATIONS = ("029070-99999", "100000-99999", "100001-27370", "999999-99999")
LATEST_AS_OF = "1990-06-30 12:00:00"


def scan_observations_from_key(
    spark: SparkSession, root: str, start: bytes | None = None, limit: int | None = None, stored_at: str | None = None
) -> DataFrame:
    """Rows of the observation table in key order, from ``start`` on and up to ``limit`` (default: all).

    ``stored_at`` is the path of an observation table; without one, it is built first.
    """
    stored = spark.read.parquet(stored_at or import_observations_table(spark, root))
    return obs.scan_from(stored, "row_key", start, limit).select("pos", "row_key", "station_id", "obs_ts", "temperature")


def latest_observations(
    spark: SparkSession, root: str, n: int = 10, station_ids: tuple[str, ...] = LATEST_STATIONS, as_of: str = LATEST_AS_OF, stored_at: str | None = None
) -> DataFrame:
    """The ``n`` newest observations of each station at or before ``as_of``; ``stored_at`` as in the scan."""
    stored = spark.read.parquet(stored_at or import_observations_table(spark, root))
    return obs.latest_observations(stored, list(station_ids), as_of, n)
