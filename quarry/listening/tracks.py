"""Per-track listening statistics from raw listen logs.

A listen line holds ``user track scrobbles radio skip`` separated by single
spaces. Two validity rules apply, as the two jobs of the original report
used different fields:

* rule L (listeners): user, track, scrobbles and radio are integers;
* rule T (totals): track, scrobbles, radio and skip are integers.

Everything is one ``groupBy(track).agg``: the distinct-listener count plans
as a partial aggregation on (track, user) first, so a track heard in a large
share of all lines never gathers its raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def _field(fields: Column, i: int) -> Column:
    value = F.get(fields, i)
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def parse_listens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Fields f0..f4 as bigint (null when absent or not an integer) and the two rules."""
    fields = F.split(F.col(line_col), " ", -1)
    parsed = lines.select(
        _field(fields, 0).alias("user_id"),
        _field(fields, 1).alias("track_id"),
        _field(fields, 2).alias("scrobbles"),
        _field(fields, 3).alias("radio"),
        _field(fields, 4).alias("skip"),
    )
    rule_l = F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("scrobbles").isNotNull() & F.col("radio").isNotNull()
    rule_t = F.col("track_id").isNotNull() & F.col("scrobbles").isNotNull() & F.col("radio").isNotNull() & F.col("skip").isNotNull()
    return parsed.select("*", rule_l.alias("rule_l"), rule_t.alias("rule_t"))


def _listened() -> Column:
    return F.col("rule_l") & ((F.col("scrobbles") > 0) | (F.col("radio") > 0))


def track_statistics(listens: DataFrame) -> DataFrame:
    """listeners, plays, scrobbles, radio and skips per track."""
    zero = F.lit(0).cast("bigint")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("rule_t"), F.col(c))), zero)

    return (
        listens.where(F.col("rule_l") | F.col("rule_t"))
        .groupBy("track_id")
        .agg(
            F.count_distinct(F.when(_listened(), F.col("user_id"))).alias("listeners"),
            total("scrobbles").alias("scrobbles"),
            total("radio").alias("radio"),
            total("skip").alias("skips"),
        )
        .select("track_id", "listeners", (F.col("scrobbles") + F.col("radio")).alias("plays"), "scrobbles", "radio", "skips")
    )


def unique_listeners(listens: DataFrame) -> DataFrame:
    """Distinct users per track over lines that record a scrobble or a radio play."""
    return listens.where(_listened()).groupBy("track_id").agg(F.count_distinct("user_id").alias("listeners"))


def track_totals(listens: DataFrame) -> DataFrame:
    """Sums of scrobbles, radio plays and skips per track over rule-T lines."""
    return (
        listens.where(F.col("rule_t"))
        .groupBy("track_id")
        .agg(F.sum("scrobbles").alias("scrobbles"), F.sum("radio").alias("radio"), F.sum("skip").alias("skips"))
        .select("track_id", (F.col("scrobbles") + F.col("radio")).alias("plays"), "scrobbles", "radio", "skips")
    )


def listen_reject_counts(listens: DataFrame) -> DataFrame:
    """All lines, lines failing a rule (counted once) and rule-L lines with no play."""
    return listens.agg(
        F.count("*").alias("n_lines"),
        F.count_if(~(F.col("rule_l") & F.col("rule_t"))).alias("n_invalid"),
        F.count_if(F.col("rule_l") & (F.col("scrobbles") <= 0) & (F.col("radio") <= 0)).alias("n_no_play"),
    )


def path_date(path: Column) -> Column:
    """The date in a path such as ``listens/2009-01-31/part-00000``; null without a real one."""
    text = F.regexp_extract(path, r"(?:^|/)listens/((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return text.try_cast("date")


def weekly_chart(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks of each week (from Monday), with their history on the chart.

    Lines (path, line) count if track, scrobbles, radio and skip are integers and the path
    holds a date. Equal plays rank by the smaller track id; tracks without plays are left out.
    """
    fields = F.split("line", " ", -1)
    numbers = [F.when(F.get(fields, i).rlike(r"^-?[0-9]+\z"), F.get(fields, i).try_cast("bigint")) for i in range(1, 5)]
    plays = lines.select(
        F.trunc(path_date(F.col("path")), "week").alias("week_start"),
        *[number.alias(name) for number, name in zip(numbers, ("track_id", "scrobbles", "radio", "skip"))],
    ).dropna()
    weekly = plays.groupBy("week_start", "track_id").agg(F.sum(F.col("scrobbles") + F.col("radio")).alias("plays")).where("plays > 0")
    # The rank filter right after the window lets every task drop all but its own k first rows.
    by_plays = Window.partitionBy("week_start").orderBy(F.desc("plays"), "track_id")
    chart = weekly.withColumn("position", F.row_number().over(by_plays)).where(F.col("position") <= k)
    history = Window.partitionBy("track_id").orderBy("week_start")
    week_before = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start",
        "position",
        "track_id",
        "plays",
        F.when(week_before, F.lag("position").over(history)).alias("previous_position"),
        F.row_number().over(history).cast("bigint").alias("weeks_on_chart"),
    )


def retention(lines: DataFrame) -> DataFrame:
    """How many listeners of each cohort, those who first listened in the same week, listen in each week after.

    A line (path, line) counts if user, track, scrobbles and radio are integers, it records a
    scrobble or a radio play, and the path holds a date. Each cohort has a row for every week
    up to the last one in which anybody listens.
    """
    fields = F.split("line", " ", -1)
    numbers = [F.when(F.get(fields, i).rlike(r"^-?[0-9]+\z"), F.get(fields, i).try_cast("bigint")) for i in range(4)]
    listens = lines.select(
        F.trunc(path_date(F.col("path")), "week").alias("week"),
        *[number.alias(name) for number, name in zip(numbers, ("user_id", "track_id", "scrobbles", "radio"))],
    ).dropna()
    weeks = listens.where("scrobbles > 0 OR radio > 0").select("user_id", "week").distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))  # at most one row a week for each user
    returns = (
        weeks.select(cohort.alias("cohort_week"), "week")
        .groupBy("cohort_week", F.expr("CAST(date_diff(week, cohort_week) / 7 AS INT)").alias("weeks_later"))
        .agg(F.count("*").alias("n"))
    )
    by_week = F.map_from_entries(F.collect_list(F.struct("weeks_later", "n")))
    cohorts = returns.groupBy("cohort_week").agg(by_week.alias("returns"), F.max(F.expr("date_add(cohort_week, 7 * weeks_later)")).alias("last_week"))
    last_week = cohorts.select(F.max("last_week")).scalar()
    all_weeks = F.sequence(F.lit(0), F.expr("CAST(date_diff(last, cohort_week) / 7 AS INT)"))
    return cohorts.withColumn("last", last_week).select("cohort_week", F.explode(all_weeks).alias("weeks_later"), "returns").select(
        "cohort_week",
        "weeks_later",
        F.element_at("returns", F.lit(0)).alias("cohort_size"),
        F.coalesce(F.try_element_at("returns", F.col("weeks_later")), F.lit(0).cast("bigint")).alias("n_listeners"),
    )
