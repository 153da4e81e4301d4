"""Weather analytics over parsed readings.

Each function takes the output of ``records.parse_readings`` (and where needed
``records.parse_stations``) and returns a DataFrame. The aggregations are all
algebraic (max, sum, count) or distinct counts, so Spark combines them on the
map side before the shuffle; a station that holds a large share of all lines
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.weather.records import is_good_quality, valid_readings


def max_temperature_by_year(readings: DataFrame) -> DataFrame:
    """Highest valid temperature per year: (year int, max_temperature int)."""
    return (
        valid_readings(readings)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def hottest_record_by_year(readings: DataFrame) -> DataFrame:
    """The year's largest valid temperature and the smallest station id that reached it."""
    best = F.min(F.struct((-F.col("temperature")).alias("neg"), F.col("station_id").alias("sid")))
    return (
        valid_readings(readings)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(best.alias("best"))
        .select("year", (-F.col("best.neg")).alias("temperature"), F.col("best.sid").alias("station_id"))
    )


def hottest_reading_per_station_year(readings: DataFrame) -> DataFrame:
    """Per station and year, the hottest valid reading's temperature and raw line.

    Ties on temperature go to the smallest line. The choice is a min over a
    (negated temperature, line) struct, which Spark merges partially per task
    instead of sorting whole groups.
    """
    best = F.min(F.struct((-F.col("temperature")).alias("neg"), F.col("line").alias("line")))
    return (
        valid_readings(readings)
        .where(F.col("year").isNotNull())
        .groupBy("station_id", "year")
        .agg(best.alias("best"))
        .select("station_id", "year", (-F.col("best.neg")).alias("temperature"), F.col("best.line").alias("line"))
    )


def daily_maxima(readings: DataFrame) -> DataFrame:
    """Highest valid temperature per station and calendar day (impossible dates dropped)."""
    day_text = F.substring("line", 16, 8)
    obs_date = F.try_to_timestamp(F.when(day_text.rlike(r"^[0-9]{8}$"), day_text), F.lit("yyyyMMdd")).cast("date")
    return (
        valid_readings(readings)
        .withColumn("obs_date", obs_date)
        .where(F.col("obs_date").isNotNull())
        .groupBy("station_id", "obs_date")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def mean_max_daily_temperature(readings: DataFrame) -> DataFrame:
    """Per station and MMdd, the floor of the mean of that day's maxima over the years."""
    return (
        daily_maxima(readings)
        .groupBy("station_id", F.date_format("obs_date", "MMdd").alias("month_day"))
        .agg(F.sum("max_temperature").alias("total"), F.count("*").alias("n_years"))
        .select(
            "station_id",
            "month_day",
            F.floor(F.col("total") / F.col("n_years")).cast("int").alias("mean_max_temperature"),
            "n_years",
        )
    )


def temperature_distribution(readings: DataFrame) -> DataFrame:
    """Valid readings per whole degree; buckets divide by 10 rounding toward zero."""
    return (
        valid_readings(readings)
        .groupBy(F.expr("temperature div 10").cast("int").alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def year_stats(readings: DataFrame) -> DataFrame:
    """Per year: distinct usaf numbers, good-quality rows (9999 included) and all rows."""
    return (
        readings.where((F.length("line") >= 93) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count_distinct("usaf").alias("n_stations"),
            F.count_if(is_good_quality(F.col("quality"))).alias("n_good"),
            F.count("*").alias("n_total"),
        )
    )


def mean_temperature_by_station(readings: DataFrame) -> DataFrame:
    """Mean valid temperature per station with its count, from (sum, count) partials."""
    return (
        valid_readings(readings)
        .groupBy("station_id")
        .agg(F.sum("temperature").alias("total"), F.count("temperature").alias("n"))
        .select("station_id", (F.col("total") / F.col("n")).cast("double").alias("mean_temperature"), "n")
    )


def suspect_readings(readings: DataFrame, limit: int = 1000) -> DataFrame:
    """Valid readings above ``limit`` tenths; they are reported but stay in the maxima."""
    return valid_readings(readings).where(F.col("temperature") > limit).select(
        "station_id", "year", "temperature", "line"
    )


def max_across_sources(readings: DataFrame, climate: DataFrame) -> DataFrame:
    """Yearly maximum over hourly readings and monthly climate rows together."""
    hourly = valid_readings(readings).where(F.col("year").isNotNull()).select("year", "temperature")
    monthly = climate.select("year", F.col("tmax_tenths").alias("temperature"))
    return hourly.unionByName(monthly).groupBy("year").agg(F.max("temperature").alias("max_temperature"))
