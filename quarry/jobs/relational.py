"""Relational, grouping and nested-data jobs over the order, nation, event, log
and widget tables. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.ordering import SortKey, first_n_with_position
from quarry.session import table


def cogroup_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return rel.cogroup(
        table(spark, root, "customer"), table(spark, root, "orders"),
        "c_custkey", "o_custkey", "c_name", "o_orderkey", "custkey", "names", "order_keys",
    )


COGROUP_SQL = """
WITH c AS (SELECT c_custkey AS k, list(c_name ORDER BY c_name NULLS FIRST) AS names FROM customer WHERE c_custkey IS NOT NULL GROUP BY 1),
     o AS (SELECT o_custkey AS k, list(o_orderkey ORDER BY o_orderkey) AS order_keys FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1)
SELECT coalesce(c.k, o.k) AS custkey, coalesce(c.names, []::VARCHAR[]) AS names, coalesce(o.order_keys, []::BIGINT[]) AS order_keys
FROM c FULL JOIN o ON c.k = o.k
"""


def cogroup_inner_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return rel.cogroup_inner(cogroup_customer_orders(spark, root), "order_keys")


COGROUP_INNER_SQL = f"SELECT * FROM ({COGROUP_SQL}) g WHERE len(order_keys) > 0"


def cross_regions_nations(spark: SparkSession, root: str) -> DataFrame:
    """Every region paired with every nation."""
    region = table(spark, root, "region").select("r_regionkey", "r_name")
    return rel.join_cross(region, table(spark, root, "nation").select("n_nationkey", "n_name"))


CROSS_SQL = "SELECT r_regionkey, r_name, n_nationkey, n_name FROM region CROSS JOIN nation"

# Labels for the event types of the events table.
EVENT_LABELS = {"click": "Click", "view": "Page view", "purchase": "Purchase", "signup": "Sign-up"}


def event_type_labels(spark: SparkSession, root: str, mapping: dict[str, str] = EVENT_LABELS) -> DataFrame:
    """Events with the label that ``mapping`` gives their type."""
    events = table(spark, root, "events").select("event_id", "event_type")
    return rel.lookup_map(events, "event_type", mapping, "label")


EVENT_LABELS_SQL = """
SELECT event_id, event_type,
  CASE event_type WHEN 'click' THEN 'Click' WHEN 'view' THEN 'Page view' WHEN 'purchase' THEN 'Purchase'
                  WHEN 'signup' THEN 'Sign-up' END AS label
FROM events
"""


def nations_by_region(spark: SparkSession, root: str) -> DataFrame:
    nation = table(spark, root, "nation")
    return rel.group_collect(nation, ["n_regionkey"], ["n_nationkey", "n_name"], "nations").withColumnRenamed(
        "n_regionkey", "regionkey"
    )


NATIONS_BY_REGION_SQL = """
SELECT n_regionkey AS regionkey,
  list(struct_pack(n_nationkey := n_nationkey, n_name := n_name) ORDER BY n_nationkey NULLS FIRST, n_name NULLS FIRST) AS nations
FROM nation GROUP BY n_regionkey
"""


def part_global_stats(spark: SparkSession, root: str) -> DataFrame:
    part = table(spark, root, "part")
    return rel.global_stats(part, name="p_name", price="p_retailprice")


PART_STATS_SQL = """
SELECT count(*) AS n_rows, min(p_name COLLATE "binary") AS min_name, max(p_name) AS max_name,
  min(p_retailprice) AS min_price, max(p_retailprice) AS max_price FROM part
"""


def nation_names_by_length(spark: SparkSession, root: str) -> DataFrame:
    nation = table(spark, root, "nation")
    return rel.concat_by(nation, [F.char_length("n_name").cast("int").alias("name_length")], "n_name", ";", "names")


NAMES_BY_LENGTH_SQL = """
SELECT CAST(length(n_name) AS INTEGER) AS name_length, string_agg(n_name, ';' ORDER BY n_name) AS names
FROM nation WHERE n_name IS NOT NULL GROUP BY 1
"""


def user_value_totals(spark: SparkSession, root: str) -> DataFrame:
    events = table(spark, root, "events")
    return events.groupBy("user_id").agg(
        F.sum("value").alias("total_value"), F.sort_array(F.collect_set("event_type")).alias("event_types")
    )


USER_TOTALS_SQL = """
SELECT user_id, sum(value) AS total_value,
  coalesce(list(DISTINCT event_type ORDER BY event_type) FILTER (WHERE event_type IS NOT NULL), []::VARCHAR[]) AS event_types
FROM events GROUP BY user_id
"""


def log_counts_by_country(spark: SparkSession, root: str, where=None) -> DataFrame:
    logs = table(spark, root, "log_records")
    if where is not None:
        logs = logs.where(where)
    return logs.groupBy("country").agg(F.count("*").alias("n"), F.count_distinct("line").alias("n_distinct_lines"))


LOG_COUNTS_SQL = "SELECT country, count(*) AS n, count(DISTINCT line) AS n_distinct_lines FROM log_records GROUP BY country"


def max_price_by_customer(spark: SparkSession, root: str) -> DataFrame:
    orders = table(spark, root, "orders")
    return orders.groupBy(F.col("o_custkey").alias("custkey")).agg(F.max("o_totalprice").alias("max_total"))


MAX_PRICE_SQL = "SELECT o_custkey AS custkey, max(o_totalprice) AS max_total FROM orders GROUP BY 1"


def orders_sorted_limit(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    orders = table(spark, root, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    keys = [SortKey("o_orderdate"), SortKey("o_totalprice", descending=True), SortKey("o_orderkey")]
    return first_n_with_position(orders, keys, n, "pos", 1).select(
        "pos", "o_orderkey", F.col("o_orderdate").cast("timestamp_ntz").alias("o_orderdate"), "o_totalprice"
    )


ORDERS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY o_orderdate NULLS FIRST, o_totalprice DESC NULLS LAST, o_orderkey NULLS FIRST) AS pos,
  o_orderkey, o_orderdate, o_totalprice
FROM orders ORDER BY pos LIMIT 100
"""


def ragged_union(spark: SparkSession, root: str) -> DataFrame:
    region = table(spark, root, "region").select("r_regionkey", "r_name")
    nation = table(spark, root, "nation").select("n_nationkey", "n_name", "n_regionkey")
    return rel.union_ragged({"region": region, "nation": nation})


RAGGED_UNION_SQL = """
SELECT 'region' AS source, [CAST(r_regionkey AS VARCHAR), r_name] AS fields FROM region
UNION ALL SELECT 'nation', [CAST(n_nationkey AS VARCHAR), n_name, CAST(n_regionkey AS VARCHAR)] FROM nation
"""


def deduplicate_log_records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "log_records").select("ts", "line", "dt", "country", "received_at").distinct()


DEDUPLICATE_SQL = "SELECT DISTINCT ts, line, dt, country, received_at FROM log_records"


def embedding_elements(spark: SparkSession, root: str) -> DataFrame:
    flat = rel.flatten_array(table(spark, root, "embeddings"), ["vec_id"], "embedding")
    return flat.select("vec_id", F.col("idx").cast("int"), "value")


EMBEDDING_ELEMENTS_SQL = """
SELECT vec_id, CAST(i - 1 AS INTEGER) AS idx, embedding[i] AS value
FROM (SELECT vec_id, embedding, unnest(range(1, len(embedding) + 1)) AS i FROM embeddings WHERE len(embedding) > 0) x
"""

# Bucket 2 of 5 of the widget table by id.
BUCKET_X, BUCKET_Y = 2, 5


def bucket_sample(spark: SparkSession, root: str, x: int = BUCKET_X, y: int = BUCKET_Y) -> DataFrame:
    widgets = table(spark, root, "widget_rows").select("id", "widget_name", "price")
    return rel.sample_bucket(widgets, "id", x, y)


BUCKET_SAMPLE_SQL = "SELECT id, widget_name, price FROM widget_rows WHERE ((id % 5) + 5) % 5 = 1"


def random_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    widgets = table(spark, root, "widget_rows").select("id", "widget_name", "price")
    return rel.sample_random(widgets, fraction, seed)


def max_widget_id(spark: SparkSession, root: str) -> DataFrame:
    return rel.row_with_max(table(spark, root, "widget_rows"), "id")


MAX_WIDGET_SQL = "SELECT * FROM widget_rows WHERE id IS NOT NULL ORDER BY id DESC LIMIT 1"


def project_to_schema(spark: SparkSession, root: str, schema: str = "id bigint, price decimal(10,2)") -> DataFrame:
    from quarry.sources.formats import project_to_schema as project

    return project(table(spark, root, "widget_rows"), schema)


PROJECT_SQL = "SELECT id, price FROM widget_rows"


def log_time_parts(spark: SparkSession, root: str) -> DataFrame:
    from quarry.functions.time import time_parts

    logs = table(spark, root, "log_records").select("ts", "dt")
    return time_parts(logs, "ts", "dt")


LOG_TIME_PARTS_SQL = """
SELECT ts, make_timestamp(ts * 1000) AS event_time,
  CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
  CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
  CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day,
  strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M') AS minute_text,
  dt, coalesce(dt = strftime(make_timestamp(ts * 1000), '%Y-%m-%d'), false) AS dt_matches
FROM log_records
"""
