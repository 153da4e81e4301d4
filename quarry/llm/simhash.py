"""Near-duplicates by SimHash, found with a ring of segments.

Two 64-bit fingerprints with at most 3 differing bits are cut into a ring of 4
segments. From one of them on, the differences of the next 1, 2, 3 and 4
segments are at most 0, 1, 2 and 3. So one segment is equal and the next differs
in one bit at most, which leaves one of its halves equal: these 24 bits and
their place are the key under which the two meet. Under a key, each pair must
keep to the growing budgets before its last segment is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import batched, rows
from quarry.llm.components import connected_components
from quarry.session import scratch_path

SEED = 42
SEGMENTS, SEGMENT_BITS, MOST_BITS = 4, 16, 3
# Fingerprints under one key that one task compares; more are dealt out in pairs of parts.
PART = 20_000
SLICE_WORDS = 200_000


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """SimHash of the text's shingles, each set in a bit if over half of their hashes are.

    A to Z are lower-cased; words end at ASCII white space. Fewer words than a
    shingle form one; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - words_each + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, SLICE_WORDS):
        part = words[start : start + SLICE_WORDS + words_each - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part]) - 1
        begins = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(part) - words_each + 1)].tolist()
        pieces = map(joined.__getitem__, map(slice, begins, ends[min(words_each, len(part)) - 1 :].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), "<u8")
        for at in range(0, len(hashes), 8192):
            ones += np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's bits as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
        schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])
        yield from batched(((doc_id, signed(fingerprint(text, words_each))) for doc_id, text in rows(batches)), schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, fp long")


def _keys() -> Column:
    """The eight keys of ``fp``: a segment, half of the next one, and which these are."""
    found = []
    for i in range(SEGMENTS):
        segment = f"(shiftrightunsigned(fp, {i * SEGMENT_BITS}) & 65535)"
        after = f"(shiftrightunsigned(fp, {(i + 1) % SEGMENTS * SEGMENT_BITS}) & 65535)"
        found += [f"{2 * i + half}L << 24 | {segment} << 8 | (shiftrightunsigned({after}, {8 * half}) & 255)" for half in (0, 1)]
    return F.expr(f"explode(array({', '.join(found)}))")


def linked(prints: np.ndarray, first_segment: int) -> Iterator[tuple[int, int]]:
    """Links that join all near fingerprints of one key, one for each but the first of a component."""
    turn = SEGMENT_BITS * first_segment
    # Begin at the equal segment, so that the budgets apply from the low bits on.
    waiting = (prints >> np.uint64(turn) | prints << np.uint64((64 - turn) % 64)) if turn else prints.copy()
    original = prints
    while len(waiting) > 1:
        reached, origin = [waiting[0]], original[0]
        waiting, original = waiting[1:], original[1:]
        while reached and len(waiting):
            apart = waiting ^ reached.pop()
            near = np.ones(len(apart), bool)
            for count in range(2, SEGMENTS + 1):
                segments = np.uint64((1 << SEGMENT_BITS * count) - 1)
                near &= np.bitwise_count(apart & segments) <= MOST_BITS * count // SEGMENTS
                if not near.any():
                    break
            else:
                yield from zip(repeat(int(origin)), original[near].tolist())
                reached += list(waiting[near])
                waiting, original = waiting[~near], original[~near]


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within 3 bits, never all pairs of a group."""
    keyed = prints.select("fp", _keys().alias("key"))
    crowded = keyed.groupBy("key").agg(F.ceil(F.count("*") / F.lit(PART)).alias("parts")).where("parts > 1")
    # A crowded key's fingerprints are dealt over parts, and any two parts meet in one cell.
    dealt = keyed.join(crowded, "key", "left").withColumn("own", F.expr("pmod(xxhash64(fp), coalesce(parts, 1))"))
    cells = F.expr("explode(transform(sequence(0, coalesce(parts, 1) - 1), p -> greatest(p, own) << 20 | least(p, own)))")
    dealt = dealt.select("key", cells.alias("cell"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def links() -> Iterator[tuple]:
            held = np.zeros((0, 3), np.int64)
            for batch in batches:
                new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)
                held = np.concatenate([held, new])
                turns = np.nonzero((held[1:, :2] != held[:-1, :2]).any(axis=1))[0] + 1
                yield from between(held, [0, *turns.tolist()])
                held = held[turns[-1] if len(turns) else 0 :]
            yield from between(held, [0, len(held)])

        def between(held: np.ndarray, turns: list[int]) -> Iterator[tuple]:
            for start, end in zip(turns, turns[1:]):
                if end - start > 1:
                    first_segment = int(held[start, 0]) >> 25
                    yield from linked(held[start:end, 2].astype(np.uint64), first_segment)

        as_long = lambda bits: bits - (1 << 64) if bits >> 63 else bits
        yield from batched(((as_long(a), as_long(b)) for a, b in links()), schema)

    return dealt.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest ``doc_id``
    reachable over fingerprints that differ in at most 3 bits.

    Null and empty texts have fingerprint 0 and link like any other. Rows that
    repeat a ``doc_id`` each give a row. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "simhash")
    fingerprints(docs, words_each).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(near_links(distinct))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(smallest, "root").select("fp", "component_id")
    text = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(by_print, "fp").select("doc_id", text.alias("fingerprint"), "component_id")
