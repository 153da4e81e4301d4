"""Listening jobs over ``listen_lines``: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.listening import tracks
from quarry.operators import custom
from quarry.operators.ordering import SortKey, bottom_k, field_sort_keys, sorted_with_position, top_k
from quarry.session import scratch_path, table
from quarry.sinks.files import write_delimited
from quarry.sources.text import filter_arity, parse_delimited, parse_key_value, parse_ragged


def listens(spark: SparkSession, root: str) -> DataFrame:
    return tracks.parse_listens(table(spark, root, "listen_lines"))


REPORT_SCHEMA = "track_id bigint, listeners bigint, plays bigint, scrobbles bigint, radio bigint, skips bigint"


def track_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The per-track report, written as tab-separated text and read back."""
    out = scratch_path(spark, "track-stats")
    write_delimited(tracks.track_statistics(listens(spark, root)), out)
    return parse_delimited(spark.read.text(out).withColumnRenamed("value", "line"), REPORT_SCHEMA)


# Listen-line fields in SQL: f0..f4 as BIGINT when they are integers.
LISTENS_SQL = """
SELECT *, (f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL) AS rule_l,
  (f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL) AS rule_t
FROM (
  SELECT
    CASE WHEN regexp_full_match(s[1], '[+-]?[0-9]+') THEN TRY_CAST(s[1] AS BIGINT) END AS f0,
    CASE WHEN regexp_full_match(s[2], '[+-]?[0-9]+') THEN TRY_CAST(s[2] AS BIGINT) END AS f1,
    CASE WHEN regexp_full_match(s[3], '[+-]?[0-9]+') THEN TRY_CAST(s[3] AS BIGINT) END AS f2,
    CASE WHEN regexp_full_match(s[4], '[+-]?[0-9]+') THEN TRY_CAST(s[4] AS BIGINT) END AS f3,
    CASE WHEN regexp_full_match(s[5], '[+-]?[0-9]+') THEN TRY_CAST(s[5] AS BIGINT) END AS f4
  FROM (SELECT string_split(line, ' ') AS s FROM listen_lines) x
) y
"""

TRACK_STATISTICS_SQL = f"""
SELECT f1 AS track_id,
  count(DISTINCT CASE WHEN rule_l AND (f2 > 0 OR f3 > 0) THEN f0 END) AS listeners,
  CAST(coalesce(sum(CASE WHEN rule_t THEN f2 END), 0) + coalesce(sum(CASE WHEN rule_t THEN f3 END), 0) AS BIGINT) AS plays,
  CAST(coalesce(sum(CASE WHEN rule_t THEN f2 END), 0) AS BIGINT) AS scrobbles,
  CAST(coalesce(sum(CASE WHEN rule_t THEN f3 END), 0) AS BIGINT) AS radio,
  CAST(coalesce(sum(CASE WHEN rule_t THEN f4 END), 0) AS BIGINT) AS skips
FROM ({LISTENS_SQL}) l WHERE rule_l OR rule_t GROUP BY f1
"""


def unique_listeners(spark: SparkSession, root: str) -> DataFrame:
    return tracks.unique_listeners(listens(spark, root))


UNIQUE_LISTENERS_SQL = f"""
SELECT f1 AS track_id, count(DISTINCT f0) AS listeners FROM ({LISTENS_SQL}) l
WHERE rule_l AND (f2 > 0 OR f3 > 0) GROUP BY f1
"""


def track_totals(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_totals(listens(spark, root))


TRACK_TOTALS_SQL = f"""
SELECT f1 AS track_id, CAST(sum(f2) + sum(f3) AS BIGINT) AS plays, CAST(sum(f2) AS BIGINT) AS scrobbles,
  CAST(sum(f3) AS BIGINT) AS radio, CAST(sum(f4) AS BIGINT) AS skips
FROM ({LISTENS_SQL}) l WHERE rule_t GROUP BY f1
"""


def listen_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return tracks.listen_reject_counts(listens(spark, root))


REJECT_COUNTS_SQL = f"""
SELECT count(*) AS n_lines, count(*) FILTER (WHERE NOT (rule_l AND rule_t)) AS n_invalid,
  count(*) FILTER (WHERE rule_l AND f2 <= 0 AND f3 <= 0) AS n_no_play
FROM ({LISTENS_SQL}) l
"""


def top_k_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most and the k least played tracks of the report (ties: smaller track id)."""
    report = tracks.track_statistics(listens(spark, root)).select("track_id", "plays")
    tie = [SortKey("track_id")]
    top = top_k(report, "plays", k, tie).select(F.lit("top").alias("side"), F.col("rank").cast("int"), "track_id", "plays")
    bottom = bottom_k(report, "plays", k, tie).select(F.lit("bottom").alias("side"), F.col("rank").cast("int"), "track_id", "plays")
    return top.unionByName(bottom)


TOP_K_TRACKS_SQL = f"""
WITH r AS (SELECT track_id, plays FROM ({TRACK_STATISTICS_SQL}) t)
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY plays DESC, track_id) AS INTEGER) AS rank, track_id, plays
FROM r QUALIFY rank <= 10
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY plays, track_id) AS INTEGER), track_id, plays
FROM r QUALIFY row_number() OVER (ORDER BY plays, track_id) <= 10
"""


def key_value_lines(spark: SparkSession, root: str, sep: str = "\t") -> DataFrame:
    """Key and value of each line, split at the first ``sep``."""
    return parse_key_value(table(spark, root, "listen_lines"), sep, keep=("path",))


KEY_VALUE_SQL = """
SELECT path,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substring(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substring(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM listen_lines
"""


def listen_fields_min_arity(spark: SparkSession, root: str, min_fields: int = 5) -> DataFrame:
    return filter_arity(parse_ragged(table(spark, root, "listen_lines"), " ", keep=("path",)), min_fields)


MIN_ARITY_SQL = """
SELECT path, string_split(line, ' ') AS fields, CAST(len(string_split(line, ' ')) AS INTEGER) AS n_fields
FROM listen_lines WHERE len(string_split(line, ' ')) >= 5
"""

# Field-based sort of listen lines: track (field 2) as a number, largest
# first, then the user (field 1) as text.
LINE_SORT_SPEC = [(2, True, True), (1, False, False)]


def sort_lines_by_fields(
    spark: SparkSession, root: str, sep: str = " ", spec: list[tuple[int, bool, bool]] = LINE_SORT_SPEC
) -> DataFrame:
    """Listen lines sorted by a field spec (field from 1, numeric, reversed), numbered by output position."""
    lines = table(spark, root, "listen_lines").select("line")
    keys = field_sort_keys(F.col("line"), spec, sep)
    return sorted_with_position(lines, keys).select("pos", "line")


def weekly_track_chart(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Weekly chart of the most played tracks, with last week's position and weeks on the chart."""
    return tracks.weekly_chart(table(spark, root, "listen_lines"), k)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the listeners who began in a week come back in each later week."""
    return tracks.retention(table(spark, root, "listen_lines"))


def daily_listens_external_programs(spark: SparkSession, root: str) -> DataFrame:
    """Plays and skips per day, computed by external mapper, combiner and reducer programs."""
    scripts = os.path.join(os.path.dirname(os.path.abspath(tracks.__file__)), "scripts")
    mapper, adder = (
        custom.python_command(custom.ship_program(spark, os.path.join(scripts, name)))
        for name in ("daily_listens_map.py", "daily_listens_sum.py")
    )
    # The programs exchange lines, so a tab in a path or a line break in a text must not pass for a separator.
    lines = table(spark, root, "listen_lines").select(
        F.translate("path", "\t\n", "  ").alias("path"), F.translate("line", "\n", "\r").alias("line")
    )
    columns = "date STRING, plays STRING, skips STRING"
    totals = custom.pipe_map_reduce(lines, mapper, columns, adder, columns, key="date", combiner=adder)
    return totals.select(F.col("date").cast("date"), F.col("plays").cast("bigint"), F.col("skips").cast("bigint"))


# Lines with integer counts and a real date in their path.
DATED_LISTENS_SQL = f"""
SELECT day, TRY_CAST(s[2] AS BIGINT) AS track_id, TRY_CAST(s[3] AS BIGINT) + TRY_CAST(s[4] AS BIGINT) AS plays,
  TRY_CAST(s[5] AS BIGINT) AS skips
FROM (
  SELECT string_split(line, ' ') AS s,
    TRY_CAST(nullif(regexp_extract(path, '(^|/)listens/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), '') AS DATE) AS day
  FROM listen_lines) x
WHERE day IS NOT NULL AND len(s) >= 5 AND {" AND ".join(f"regexp_full_match(s[{i}], '-?[0-9]+')" for i in range(2, 6))}
"""

DAILY_LISTENS_SQL = f"""
SELECT day AS date, CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(skips) AS BIGINT) AS skips FROM ({DATED_LISTENS_SQL}) d GROUP BY day
"""

WEEKLY_CHART_SQL = f"""
WITH weekly AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, track_id, CAST(sum(plays) AS BIGINT) AS plays
  FROM ({DATED_LISTENS_SQL}) d GROUP BY ALL HAVING sum(plays) > 0),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS INTEGER) AS position
  FROM weekly QUALIFY position <= 100)
SELECT c.week_start, c.position, c.track_id, c.plays, before.position AS previous_position,
  (SELECT count(*) FROM chart o WHERE o.track_id = c.track_id AND o.week_start <= c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN chart before ON before.track_id = c.track_id AND before.week_start = c.week_start - 7
"""

RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT TRY_CAST(s[1] AS BIGINT) AS user_id, CAST(date_trunc('week', day) AS DATE) AS week
  FROM (
    SELECT string_split(line, ' ') AS s,
      TRY_CAST(nullif(regexp_extract(path, '(^|/)listens/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '') AS DATE) AS day
    FROM listen_lines) x
  WHERE day IS NOT NULL AND len(s) >= 4 AND len(list_filter(s[1:4], lambda f: regexp_full_match(f, '-?[0-9]+'))) = 4
    AND (TRY_CAST(s[3] AS BIGINT) > 0 OR TRY_CAST(s[4] AS BIGINT) > 0)),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
grid AS (
  SELECT *, unnest(range(0, (SELECT max(week) FROM active) - cohort_week + 1, 7)) // 7 AS weeks_later FROM sizes)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size,
  (SELECT count(*) FROM active JOIN cohorts c USING (user_id)
   WHERE c.cohort_week = grid.cohort_week AND week = grid.cohort_week + CAST(7 * weeks_later AS INTEGER)) AS n_listeners
FROM grid
"""
