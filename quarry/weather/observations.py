"""A time-series table of observations keyed by station and reversed time.

Rows are stored sorted by a 20-byte binary key: the 12 ASCII bytes of the
station id, then ``Long.MAX_VALUE XOR epoch-millis`` as 8 big-endian bytes, so
a station's newest readings sort first. The table is range-partitioned and
sorted by that key in Parquet, and Parquet min/max statistics let a scan from
a start key or a filter on one station skip the other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import SortKey, first_n_with_position, sorted_with_position
from quarry.weather.records import epoch_millis, valid_readings

MAX_LONG = 0x7FFFFFFFFFFFFFFF


def observation_row_key(station_id, obs_ts) -> F.Column:
    """Station id bytes followed by the reversed, big-endian epoch milliseconds.

    A letter outside ASCII, as in a damaged id, takes the bytes it has in UTF-8.
    """
    reversed_millis = F.lit(MAX_LONG).bitwiseXOR(epoch_millis(obs_ts))
    return F.concat(F.encode(station_id, "UTF-8"), F.unhex(F.lpad(F.hex(reversed_millis), 16, "0")))


def observation_row_keys(readings: DataFrame) -> DataFrame:
    """(station_id, obs_ts, row_key) per valid reading with a real time; repeats kept."""
    return (
        valid_readings(readings)
        .where(F.col("obs_ts").isNotNull())
        .select("station_id", "obs_ts", observation_row_key(F.col("station_id"), F.col("obs_ts")).alias("row_key"))
    )


def import_observations(readings: DataFrame) -> DataFrame:
    """One row per row key with the greatest temperature among its valid readings."""
    return (
        valid_readings(readings)
        .where(F.col("obs_ts").isNotNull())
        .select(
            observation_row_key(F.col("station_id"), F.col("obs_ts")).alias("row_key"),
            "station_id",
            "obs_ts",
            "temperature",
        )
        .groupBy("row_key", "station_id", "obs_ts")
        .agg(F.max("temperature").alias("temperature"))
        .select("row_key", "station_id", "obs_ts", "temperature")
    )


def write_keyed_table(df: DataFrame, path: str, key: str, n: int | None = None) -> None:
    """Store ``df`` range-partitioned and sorted by ``key`` for point and range reads.

    Without ``n``, adaptive execution sizes the files by the data. Rows of one key share a file.
    """
    ranged = df.repartitionByRange(n, F.col(key)) if n else df.repartitionByRange(F.col(key))
    ranged.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def scan_from(table: DataFrame, key: str, start=None, limit: int | None = None) -> DataFrame:
    """Rows with ``key >= start`` in key order (unsigned bytes for binary keys), numbered from 0."""
    rows = table if start is None else table.where(F.col(key) >= F.lit(start))
    keys = [SortKey(key)]
    if limit is None:
        return sorted_with_position(rows, keys)
    return first_n_with_position(rows, keys, limit, "pos", 0)


def latest_observations(table: DataFrame, station_ids: list[str], as_of, n: int = 10) -> DataFrame:
    """Per requested station, the ``n`` newest rows at or before ``as_of``, newest first.

    The station and time filters reach the Parquet scan; the per-station
    limit plans as a window group limit, so each task keeps at most ``n`` rows
    per station before the shuffle.
    """
    rows = table.where(F.col("station_id").isin(list(station_ids)) & (F.col("obs_ts") <= F.lit(as_of).cast("timestamp_ntz")))
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy(F.col("obs_ts").desc()))
    return rows.select("station_id", rank.alias("rank"), "obs_ts", "temperature").where(F.col("rank") <= n)
