"""Nearest stations of each station, on a globe.

Stations are points in a cube around the globe, and the cube is halved again and
again along its three axes. The smallest part that holds enough stations around
a place limits how far its neighbours can be, so each place is only compared with
the few parts within that distance, in cities and on oceans alike.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# The cube's edge, a little longer than the diameter of a globe of radius 1.
EDGE = 2.1
# After so many halvings a part is about 100 metres wide, as fine as positions are given.
HALVINGS = 17
AXES = ("x", "y", "z")


def _cell(coordinate: Column, halvings: Column) -> Column:
    return F.floor((coordinate + 1) * F.pow(F.lit(2.0), halvings) / EDGE)


def _places(stations: DataFrame, k: int) -> DataFrame:
    """One row for each place: its stations' number and first ids, and its point on a globe of radius 1."""
    # Of stations at one place, which are equally far from any other, only the first can be among the nearest.
    ranked = stations.withColumn("at_place", F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("station_id")))
    places = ranked.where(F.col("at_place") <= k + 1).groupBy("latitude", "longitude").agg(F.collect_list("station_id").alias("ids"))
    north, east = F.radians(F.col("latitude") / 1000), F.radians(F.col("longitude") / 1000)
    return places.select(
        "latitude", "longitude", "ids", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")
    )


def _with_reach(places: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """Add the ``halvings`` of the smallest part around each place that holds more than ``k`` stations, and its diagonal."""
    key = ["halvings", *(f"cell_{axis}" for axis in AXES)]
    full = parts.groupBy(*key).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k).select(key)
    smallest = parts.join(full, key).groupBy("latitude", "longitude").agg(F.max("halvings").alias("halvings"))
    found = places.join(smallest, ["latitude", "longitude"], "left").withColumn("halvings", F.coalesce("halvings", F.lit(0)))
    return found.withColumn("reach", EDGE * sqrt(3) / F.pow(F.lit(2.0), F.col("halvings")) + 1e-9)


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two points, exact for near and for opposite ones."""
    ax, ay, az, bx, by, bz = (F.col(f"{side}.{axis}") for side in (a, b) for axis in AXES)
    across = F.sqrt(F.pow(ay * bz - az * by, 2) + F.pow(az * bx - ax * bz, 2) + F.pow(ax * by - ay * bx, 2))
    return F.atan2(across, ax * bx + ay * by + az * bz) * EARTH_RADIUS_KM


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of each station, equally distant ones by smaller id.

    ``stations`` has station_id, latitude and longitude (thousandths of a degree). An id with
    several positions has the northernmost, then easternmost. Where there are fewer than
    ``k`` others, all of them are returned. Distances that differ by less than a
    millimetre count as equal.
    """
    position = F.max(F.struct("latitude", "longitude"))
    stations = stations.groupBy("station_id").agg(position.alias("at")).select(
        "station_id",
        "at.latitude",
        # All meridians meet at the poles, and the 180th has two names.
        F.when(F.abs("at.latitude") == 90_000, 0).when(F.col("at.longitude") == -180_000, 180_000).otherwise(F.col("at.longitude")).alias("longitude"),
    )
    places = _places(stations, k)
    parts = places.withColumn("halvings", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS)))).select(
        "*", *[_cell(F.col(axis), F.col("halvings")).alias(f"cell_{axis}") for axis in AXES]
    )
    # Parts four times as wide: a place's reach meets at most two of them along each axis.
    searches = _with_reach(places, parts, k).withColumn("halvings", F.greatest(F.col("halvings") - 2, F.lit(0)))
    last = F.pow(F.lit(2.0), F.col("halvings")).cast("bigint") - 1
    for axis in AXES:
        low, high = (_cell(F.col(axis) + side * F.col("reach"), F.col("halvings")) for side in (-1, 1))
        searches = searches.withColumn(f"cell_{axis}", F.explode(F.sequence(F.greatest(low, F.lit(0)), F.least(high, last))))
    key = ["halvings", *(f"cell_{axis}" for axis in AXES)]
    point = F.struct(*AXES)
    pairs = searches.select(*key, "latitude", "longitude", "reach", point.alias("a")).join(parts.select(*key, "ids", point.alias("b")), key)
    apart = sum(F.pow(F.col(f"a.{axis}") - F.col(f"b.{axis}"), 2) for axis in AXES)
    near = pairs.where(apart <= F.col("reach") * F.col("reach")).select(
        "latitude", "longitude", _distance_km("a", "b").alias("distance_km"), F.explode("ids").alias("neighbour_id")
    )
    order = [F.round("distance_km", 6), F.col("neighbour_id")]
    ranked = near.withColumn("place_rank", F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy(*order)))
    nearest = ranked.where(F.col("place_rank") <= k + 1).groupBy("latitude", "longitude").agg(
        F.sort_array(F.collect_list(F.struct("place_rank", "neighbour_id", "distance_km"))).alias("nearest")
    )
    others = F.slice(F.filter("nearest", lambda other: other.neighbour_id != F.col("station_id")), 1, k)
    return (
        stations.join(nearest, ["latitude", "longitude"])
        .select("station_id", F.posexplode(others).alias("before", "other"))
        .select("station_id", (F.col("before") + 1).alias("rank"), "other.neighbour_id", "other.distance_km")
    )
