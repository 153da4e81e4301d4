"""Looking up the rows of many keys in a large table.

A Bloom filter built from the keys drops most other rows where they are read, so
that a shuffle moves little more than what is found. The filter is an array of
64-bit words made with Spark's own functions; a join then decides exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY, HASHES = 12, 4
# 16 MB; with more keys than fit, the filter lets more rows pass to the join.
MOST_BITS = 1 << 27


def _places(keys: list[str], bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(*keys, F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def bloom_filter(keys: DataFrame, bits: int) -> DataFrame:
    """One row with the filter's ``words``; ``bits`` is a multiple of 64."""
    place = keys.select(F.explode(F.array(*_places(keys.columns, bits))).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    filled = place.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(filled, "word", "left")
    in_order = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(in_order["bits"].alias("words"))


def might_hold(words: Column, keys: list[str], bits: int) -> Column:
    """Whether the filter may hold the key in the columns ``keys``; never false for one that it holds."""
    test = F.lit(True)
    for place in _places(keys, bits):
        word = F.element_at(words, (F.floor(place / 64) + 1).cast("int"))
        test &= F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1
    return test


def lookup_all(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Every row of ``stored`` whose values in the columns of ``keys`` are a row of ``keys``.

    Repeated keys count once, repeated rows stay, and nulls match nothing.
    """
    keys = keys.distinct()
    bits = min(MOST_BITS, -(-BITS_PER_KEY * max(keys.count(), 1) // 64) * 64)
    words = bloom_filter(keys, bits).scalar()
    return stored.where(might_hold(words, keys.columns, bits)).join(keys, keys.columns, "left_semi")
