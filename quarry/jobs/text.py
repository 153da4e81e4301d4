"""Document, station-name and link jobs. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import code_point_count, strip_chars, trim_control, utf8_byte_position, utf8_length
from quarry.graph.pagerank import pagerank as run_pagerank
from quarry.operators import text as txt
from quarry.operators.ordering import schema_sort_keys, sorted_with_position
from quarry.session import table
from quarry.sources.text import parse_regex
from quarry.weather.records import parse_stations

log = logging.getLogger(__name__)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return txt.word_count(table(spark, root, "documents"), "text")


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(replace(text, chr(13) || chr(10), chr(10)), '[ \\n]')) AS word FROM documents
) w WHERE word <> '' GROUP BY word
"""


def line_frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return txt.frequency_histogram(table(spark, root, "documents"), "text")


LINE_HISTOGRAM_SQL = """
WITH pieces AS (SELECT regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS p FROM documents WHERE text IS NOT NULL),
lines AS (
  SELECT unnest(CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END) AS line FROM pieces
),
per_value AS (SELECT lower(line) AS v, count(*) AS k FROM lines GROUP BY 1)
SELECT k AS occurrences, count(*) AS n_values FROM per_value GROUP BY k
"""

# Substring located by the UTF-8 profile.
PROFILE_NEEDLE = "the"


def utf8_profile(spark: SparkSession, root: str, needle: str = PROFILE_NEEDLE) -> DataFrame:
    docs = table(spark, root, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id",
        utf8_length(F.col("text")).cast("bigint").alias("n_bytes"),
        code_point_count(F.col("text")).cast("bigint").alias("n_code_points"),
        utf8_byte_position(F.col("text"), needle).alias("needle_byte_pos"),
    )


UTF8_PROFILE_SQL = """
SELECT doc_id, octet_length(encode(text)) AS n_bytes, length(text) AS n_code_points,
  CASE WHEN text IS NULL THEN NULL WHEN strpos(text, 'the') = 0 THEN -1
       ELSE octet_length(encode(substring(text, 1, strpos(text, 'the') - 1))) END AS needle_byte_pos
FROM documents
"""

# Station listing layout as one regular expression: usaf, wban and the 29-character name.
STATION_PATTERN = r"(?d)^(\d{6}) (\d{5}) (.{29}).*$"


def station_lines_by_regex(spark: SparkSession, root: str) -> DataFrame:
    return parse_regex(table(spark, root, "station_lines"), STATION_PATTERN, ["usaf", "wban", "name"])


STATION_REGEX_SQL = """
SELECT line,
  CASE WHEN regexp_full_match(line, '(\\d{6}) (\\d{5}) (.{29}).*', 's') THEN regexp_extract(line, '^(\\d{6}) (\\d{5}) (.{29})', 1, 's') END AS usaf,
  CASE WHEN regexp_full_match(line, '(\\d{6}) (\\d{5}) (.{29}).*', 's') THEN regexp_extract(line, '^(\\d{6}) (\\d{5}) (.{29})', 2, 's') END AS wban,
  CASE WHEN regexp_full_match(line, '(\\d{6}) (\\d{5}) (.{29}).*', 's') THEN regexp_extract(line, '^(\\d{6}) (\\d{5}) (.{29})', 3, 's') END AS name
FROM station_lines
"""

def clean_station_names(spark: SparkSession, root: str, chars: str = "") -> DataFrame:
    stations = parse_stations(table(spark, root, "station_lines"))
    trimmed = trim_control(F.col("station_name"))
    return stations.select("station_id", trimmed.alias("trimmed"), strip_chars(trimmed, chars).alias("stripped"))


CLEAN_NAMES_SQL = """
SELECT station_id, t AS trimmed, t AS stripped FROM (
  SELECT substring(line, 1, 6) || '-' || substring(line, 8, 5) AS station_id,
    regexp_replace(substring(line, 14, 29), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t
  FROM station_lines WHERE length(line) >= 42 AND regexp_full_match(substring(line, 1, 6), '[0-9]{6}')
) s
"""

# Record schema order of a link: source ascending, then target descending.
LINK_ORDER = [("src_url", "ascending"), ("dst_url", "descending")]


def sort_links_by_schema(spark: SparkSession, root: str, order: list[tuple[str, str]] = LINK_ORDER) -> DataFrame:
    """Links in the order of a record schema: each field ``ascending``, ``descending`` or ``ignore``."""
    links = table(spark, root, "page_links").select("src_url", "dst_url")
    return sorted_with_position(links, schema_sort_keys(order)).select("pos", "src_url", "dst_url")


def pagerank(spark: SparkSession, root: str, max_iter: int = 100) -> DataFrame:
    """PageRank of the hyperlink graph with reset weight 0.5 and tolerance 0.01."""
    scores, changes = run_pagerank(table(spark, root, "page_links"), "src_url", "dst_url", 0.5, 0.01, max_iter)
    for number, change in enumerate(changes, 1):
        log.info("round %s: largest change %s", number, change)
    return scores.select("url", "score", F.col("rounds").cast("int"))
