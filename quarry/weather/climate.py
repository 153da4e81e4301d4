"""Climate series per station: monthly anomalies and percentiles, gaps and inventories.

Every function takes parsed readings (``parse_readings``) with the ``day`` that
``with_day`` adds. A station that sends a large share of all lines costs each
task a few partial rows, since all of them first aggregate per day or month;
``suspect_context``, which needs single readings, splits such a station by year.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.custom import aggregate_custom, reduce_groups
from quarry.weather.records import observation_date, valid_readings

MONTHS = range(1, 13)
PERCENTS = (10, 50, 90)


def with_day(readings: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the calendar ``day`` of each reading and drop the rows without a real one."""
    return readings.withColumn("day", observation_date(F.col(line_col))).where("day IS NOT NULL")


def monthly_anomalies(readings: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Each station's monthly mean of daily maxima, less its mean for that month in the baseline years.

    Months of a station that has no such month in the baseline are left out.
    """
    daily = valid_readings(readings).groupBy("station_id", "day").agg(F.max("temperature").alias("highest"))
    monthly = daily.groupBy("station_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.avg("highest").alias("monthly_mean"), F.count("*").alias("n_days")
    )
    # One row per year in each window, so no window grows with the number of readings.
    all_years = Window.partitionBy("station_id", "month")
    in_baseline = F.when(F.col("year").between(first_year, last_year), F.col("monthly_mean"))
    return (
        monthly.withColumn("baseline_mean", F.avg(in_baseline).over(all_years))
        .withColumn("n_baseline_years", F.count(in_baseline).over(all_years))
        .where("n_baseline_years > 0")
        .select(
            "station_id",
            "year",
            "month",
            "monthly_mean",
            "n_days",
            "baseline_mean",
            "n_baseline_years",
            (F.col("monthly_mean") - F.col("baseline_mean")).alias("anomaly"),
        )
    )


def _count_temperatures(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["station_id", "month", "temperature"], as_index=False).size().rename(columns={"size": "n"})


def _add_counts(states: pd.DataFrame) -> pd.DataFrame:
    return states.groupby(["station_id", "month", "temperature"], as_index=False)["n"].sum()


def _percentiles(states: pd.DataFrame) -> pd.DataFrame:
    keys, counts = ["station_id", "month"], _add_counts(states)  # in order of temperature
    of_key = counts.groupby(keys)["n"]
    reached, total = of_key.cumsum(), of_key.transform("sum")
    found = {"n": of_key.sum()}
    for percent in PERCENTS:
        found[f"p{percent}"] = counts[reached * 100 >= total * percent].groupby(keys)["temperature"].first()
    return pd.DataFrame(found).reset_index()


def monthly_percentiles(readings: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of each station's temperatures per calendar month.

    A percentile is the smallest reading that at least so many percent of the
    readings do not exceed. The partial state is a count per temperature, whose
    size is bounded by the four digits of a temperature.
    """
    return aggregate_custom(
        valid_readings(readings).select("station_id", F.month("day").alias("month"), "temperature"),
        ["station_id", "month"],
        _count_temperatures,
        _percentiles,
        "station_id string, month int, temperature int, n bigint",
        "station_id string, month int, n bigint, p10 int, p50 int, p90 int",
        combine=_add_counts,
        merge_many=True,
    )


def observation_inventory(readings: DataFrame) -> DataFrame:
    """Lines per station and year, with one count for each month from January to December."""
    months = F.array(*[F.count_if(F.month("day") == month) for month in MONTHS])
    return readings.groupBy("station_id", F.year("day").alias("year")).agg(months.alias("month_counts"), F.count("*").alias("n_rows"))


def reporting_gaps(readings: DataFrame, min_days: int = 31) -> DataFrame:
    """Periods of at least ``min_days`` days between two reporting days of a station."""
    days = valid_readings(readings).select("station_id", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    return (
        days.select("station_id", F.col("day").alias("last_day"), following.alias("next_day"))
        .withColumn("missing_days", F.date_diff("next_day", "last_day") - 1)
        .where(F.col("missing_days") >= min_days)
    )


def _longest_run(key: tuple, parts: Iterator[pd.DataFrame], threshold: int) -> Iterator[pd.DataFrame]:
    """The first of the longest runs of warm days that follow each other, from days in order."""
    best = run = None
    for part in parts:
        for day, highest in zip(part["day"], part["highest"]):
            if highest < threshold:
                run = None
                continue
            if run and (day - run[1]).days == 1:
                run = (run[0], day, run[2] + 1, max(run[3], highest))
            else:
                run = (day, day, 1, highest)
            if best is None or run[2] > best[2]:
                best = run
    if best:
        yield pd.DataFrame([(*key, *best)], columns=["station_id", "first_day", "last_day", "n_days", "max_temperature"])


def longest_warm_spells(readings: DataFrame, threshold: int = 250) -> DataFrame:
    """Each station's longest unbroken run of days whose highest temperature is at least ``threshold`` tenths.

    A day without a valid reading ends a run. Of equally long runs, the earliest counts.
    """
    daily = valid_readings(readings).groupBy("station_id", "day").agg(F.max("temperature").alias("highest"))
    return reduce_groups(
        daily,
        ["station_id"],
        lambda key, parts: _longest_run(key, parts, threshold),
        "station_id string, first_day date, last_day date, n_days int, max_temperature int",
        order=["day"],
    )


def temperature_trends(readings: DataFrame) -> DataFrame:
    """Each station's trend in degrees per decade, from monthly means of daily maxima with the seasons taken out.

    Stations with a single month are left out.
    """
    daily = valid_readings(readings).groupBy("station_id", "day").agg(F.max("temperature").alias("highest"))
    monthly = daily.groupBy("station_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(F.avg("highest").alias("mean"))
    season = F.avg("mean").over(Window.partitionBy("station_id", "month"))  # one row per year
    time = F.col("year") - 1970 + (F.col("month") - 1) / 12
    points = monthly.select("station_id", (F.col("mean") - season).alias("anomaly"), time.alias("time"))
    return points.groupBy("station_id").agg(F.count("*").alias("n_months"), F.regr_slope("anomaly", "time").alias("slope")).where("n_months > 1").select(
        "station_id", "n_months", F.col("slope").alias("trend")  # tenths a year are degrees a decade
    )


def _with_nearest_usual(times: DataFrame, period: str, limit: int) -> DataFrame:
    """Add ``usual``, set for readings up to ``limit``, and the nearest such ones ``before`` and ``after`` in the station's ``period``."""
    in_order = Window.partitionBy("station_id", period).orderBy("obs_ts")
    return times.withColumn("usual", F.when(F.col("temperature") <= limit, F.struct("obs_ts", "temperature"))).withColumns(
        {"before": F.expr("lag(usual) IGNORE NULLS").over(in_order), "after": F.expr("lead(usual) IGNORE NULLS").over(in_order)}
    )


def suspect_context(readings: DataFrame, limit: int = 1000) -> DataFrame:
    """Each reading hotter than ``limit`` tenths with the station's nearest earlier and later ones that are not.

    Of several readings at one station and time, the hottest counts. Neighbours are looked for
    within the year first. Only the suspect readings that lack one there are then sorted together
    with the first and last usual readings of all the station's years.
    """
    suspect = F.col("temperature") > limit
    same_time = Window.partitionBy("station_id", "year", "obs_ts").orderBy(F.desc("temperature"))
    times = (
        valid_readings(readings)
        .where("station_id IS NOT NULL AND obs_ts IS NOT NULL")
        .select("station_id", "obs_ts", "temperature")
        .repartition("station_id", F.year("obs_ts"))  # one shuffle and one sort serve both windows within a year
        .withColumn("year", F.year("obs_ts"))
        .withColumn("place", F.row_number().over(same_time))
        .where("place = 1")
    )
    at_edge = F.col("before").isNull() | F.col("after").isNull()
    kept = (
        _with_nearest_usual(times, "year", limit)
        .where(suspect | (F.col("usual").isNotNull() & at_edge))
        .select(
            "station_id",
            "obs_ts",
            "temperature",
            F.when(suspect, F.col("before")).alias("before_in_year"),
            F.when(suspect, F.col("after")).alias("after_in_year"),
            # Rows without it are searched across years; suspects that have both neighbours stay apart from them.
            F.when(~at_edge, F.col("year")).alias("settled_year"),
        )
        .repartition("station_id", "settled_year")  # before the columns that the next search adds
    )
    previous, following = F.coalesce("before_in_year", "before"), F.coalesce("after_in_year", "after")
    return (
        _with_nearest_usual(kept, "settled_year", limit)
        .where(suspect)
        .select(
            "station_id",
            "obs_ts",
            "temperature",
            previous.obs_ts.alias("previous_ts"),
            previous.temperature.alias("previous_temperature"),
            following.obs_ts.alias("next_ts"),
            following.temperature.alias("next_temperature"),
        )
    )
