"""Joins of weather readings with the station listing.

The station listing is small next to the readings but grows with them, so no
join here forces a broadcast: adaptive execution broadcasts the station side
when its measured size is under the threshold and otherwise keeps a
sort-merge join, splitting the partition of a very busy station. Where only
aggregates are needed, readings are reduced per station first, so the join
sees one row per station instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.weather.records import valid_readings


def readings_with_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading line with a station id, inner-joined to the listing by id."""
    return (
        readings.where(F.col("station_id").isNotNull())
        .select("station_id", "line")
        .join(stations.select("station_id", "station_name"), "station_id", "inner")
        .select("station_id", "station_name", "line")
    )


def max_by_station_name(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Maximum valid temperature per station id, labelled with the station's name.

    An id listed with several names takes the greatest; an unlisted id or a
    blank name is labelled with the id itself.
    """
    maxima = valid_readings(readings).groupBy("station_id").agg(F.max("temperature").alias("max_temperature"))
    names = stations.groupBy("station_id").agg(F.max("station_name").alias("station_name"))
    blank = F.col("station_name").isNull() | (F.trim(F.col("station_name")) == "")
    return maxima.join(names, "station_id", "left").select(
        "station_id",
        F.when(blank, F.col("station_id")).otherwise(F.col("station_name")).alias("station_label"),
        "max_temperature",
    )


def station_max_report(readings: DataFrame, stations_trimmed: DataFrame) -> DataFrame:
    """Maximum valid temperature per (usaf, wban), inner-joined on both to trimmed names."""
    maxima = valid_readings(readings).groupBy("usaf", "wban").agg(F.max("temperature").alias("max_temperature"))
    return maxima.join(stations_trimmed, ["usaf", "wban"], "inner").select("usaf", "wban", "station_name", "max_temperature")


def station_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Full outer join of listed station ids and ids seen in readings, with reading counts."""
    seen = readings.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count("*").alias("n_lines"))
    listed = stations.select("station_id").distinct().withColumn("listed", F.lit(True))
    return listed.join(seen, "station_id", "full").select(
        "station_id",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint")).alias("n_lines"),
    )


def stations_with_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Listing rows whose station has at least one reading, each listing row once (semi join)."""
    seen = readings.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    return stations.join(seen, "station_id", "left_semi").select("station_id", "station_name")


def import_stations(stations: DataFrame) -> DataFrame:
    """One row per station id: greatest name, placeholder location and description."""
    return stations.groupBy("station_id").agg(F.max("station_name").alias("name")).select(
        "station_id", "name", F.lit("(unknown)").alias("location"), F.lit("(unknown)").alias("description")
    )
