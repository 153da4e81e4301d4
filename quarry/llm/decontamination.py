"""Passages of benchmarks in training texts, found with suffix arrays.

The training texts are cut into shards, each with a suffix array over its words.
Every suffix of every benchmark item is searched there by bisection: the array
narrows word by word to the places that share the suffix's first words. This gives
all places that hold one of the item's windows, and the longest verbatim match.

Words that no item has can't be part of a match. A suffix that meets one before a
window is full is left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.plain_words import word_bytes, word_lists
from quarry.session import scratch_path

WORDS = word_bytes(digits=True)
WINDOW = 10
SHARD_BYTES, SHARD_WORDS = 8 << 20, 2_000_000
ITEM_BYTES = 32 << 20
HITS = "array<struct<start: long, end: long>>"
LONGEST = "array<struct<item_id: string, length: long, start: long, item_start: long>>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All places in ``words``, ordered by the ``depth`` words that begin there or more.

    A place's rank is the number of places before its group of ties. Each round
    tells ties apart by the rank of the place that lies beyond the words compared.
    """
    bits = int(words.max(initial=1)).bit_length()
    covered = min(63 // bits, depth)
    padded = np.append(words.astype(np.int64), np.zeros(covered, np.int64))
    key = np.zeros(len(words), np.int64)
    for i in range(covered):
        key = key << bits | padded[i : i + len(words)]
    order = np.argsort(key, kind="stable")
    numbers, key = np.arange(len(order)), key[order]
    rank = np.empty(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), numbers, 0))
    while covered < depth:
        tied = np.bincount(rank, minlength=len(rank))[rank] > 1
        if not tied.any():
            break
        tied = np.nonzero(tied)[0]
        beyond = np.where(tied + covered < len(rank), rank[np.minimum(tied + covered, len(rank) - 1)], -1)
        by_rank = np.lexsort((beyond, rank[tied]))
        tied, beyond, numbers = tied[by_rank], beyond[by_rank], np.arange(len(tied))
        group = np.append(True, rank[tied[1:]] != rank[tied[:-1]])
        part = group | np.append(True, beyond[1:] != beyond[:-1])
        rank[tied] += np.maximum.accumulate(np.where(part, numbers, 0)) - np.maximum.accumulate(np.where(group, numbers, 0))
        covered *= 2
    return np.argsort(rank, kind="stable")


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` to its ``high``, and whose they are."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]


class BenchmarkItems:
    """Benchmark items as numbered words, with every suffix that begins a window.

    A window has ``window`` words, or all of a shorter item.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        texts = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for part in word_lists(text, WORDS) for w in part] for _, text in items]
        sizes = np.array([len(words) for words in texts], np.int64)
        begins = np.cumsum(sizes) - sizes
        self.words = np.array([w for words in texts for w in words], np.int64)
        self.item, self.offset = spread(np.zeros(len(sizes), np.int64), np.where(sizes, np.maximum(sizes - window, 0) + 1, 0))
        self.start, self.room = begins[self.item] + self.offset, sizes[self.item] - self.offset
        self.width = np.minimum(sizes[self.item], window)
        self.longest, self.shortest = int(sizes.max(initial=0)), int(self.width.min(initial=window))
        # Items with a window in common share its number.
        numbers: dict[bytes, int] = {}
        keys = (self.words[start : start + width].tobytes() for start, width in zip(self.start, self.width))
        self.window = np.array([numbers.setdefault(key, len(numbers)) for key in keys], np.int64)
        self.first_of_window = np.unique(self.window, return_index=True)[1]
        self.holders: list[set[int]] = [set() for _ in numbers]
        for number, item in zip(self.window.tolist(), self.item.tolist()):
            self.holders[number].add(item)

    def number(self, text: bytes | None) -> np.ndarray:
        """The text's words by their number, 0 for those that no item has."""
        parts = [np.fromiter(map(self.vocabulary.get, part, repeat(0)), np.int32, len(part)) for part in word_lists(text, WORDS)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up every suffix in ``text``, which ends with a 0.

        Returns the places and numbers of all windows that occur, and for each
        suffix with a match the length and the places of its longest ones.
        """
        ends = np.nonzero(text == 0)[0]
        runs = np.diff(ends, prepend=-1)
        places = np.nonzero(np.repeat(runs > self.shortest, runs))[0]
        words = text[places]
        order = suffix_array(words, self.longest)
        words = np.append(words, 0)

        def bound(low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray) -> np.ndarray:
            """The first place from ``low`` to ``high`` whose word at ``depth`` is at least ``target``."""
            low, high = low.copy(), high.copy()
            while (unsure := np.nonzero(low < high)[0]).size:
                middle = (low[unsure] + high[unsure]) >> 1
                less = words[np.minimum(order[middle] + depth, len(words) - 1)] < target[unsure]
                low[unsure[less]], high[unsure[~less]] = middle[less] + 1, middle[~less]
            return low

        low, high = np.zeros(len(self.start), np.int64), np.full(len(self.start), len(order), np.int64)
        window_low, window_high, length = low.copy(), low.copy(), low.copy()
        alive, depth = np.arange(len(low) if len(order) else 0), 0
        while alive.size:
            target = self.words[self.start[alive] + depth]
            first = bound(low[alive], high[alive], depth, target)
            last = bound(first, high[alive], depth, target + 1)
            depth += 1
            held = first < last
            alive, first, last = alive[held], first[held], last[held]
            low[alive], high[alive], length[alive] = first, last, depth
            full = self.width[alive] == depth
            window_low[alive[full]], window_high[alive[full]] = first[full], last[full]
            alive = alive[self.room[alive] > depth]
        chosen = self.first_of_window
        owner, at = spread(window_low[chosen], window_high[chosen])
        matched = np.nonzero(length >= self.width)[0] if len(order) else np.zeros(0, np.int64)
        best = matched[np.lexsort((self.offset[matched], -length[matched], self.item[matched]))]
        best = best[np.append(True, self.item[best[1:]] != self.item[best[:-1]])] if len(best) else best
        whose, where = spread(low[best], high[best])
        return places[order[at]], self.window[chosen][owner], best[whose], length[best[whose]], places[order[where]]


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in portions of rows with about ``SHARD_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(pc.struct_field(batch.column(0), "text")), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // SHARD_BYTES
    cuts = np.nonzero(np.diff(portion))[0] + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _scan(shard: pa.RecordBatch, items: BenchmarkItems, schema: pa.Schema) -> pa.RecordBatch:
    """Add what the items match to the shard's columns."""
    texts = pc.struct_field(shard.column(0), "text").cast(pa.binary())
    numbered = [items.number(text.as_py()) for text in texts]
    sizes = np.array([len(words) for words in numbered], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.concatenate([part for words in numbered for part in (words, np.zeros(1, np.int32))])
    del numbered
    found = []
    for at in range(0, len(text), SHARD_WORDS):
        part = np.append(text[at : at + SHARD_WORDS + items.longest], np.int32(0))
        places, windows, suffixes, lengths, where = items.search(part)
        own, best = places < SHARD_WORDS, where < SHARD_WORDS
        found.append((places[own] + at, windows[own], suffixes[best], lengths[best], where[best] + at))
    places, windows, suffixes, lengths, where = (np.concatenate(column) for column in zip(*found))

    hits, item_ids, longest = (column.to_pylist() for column in shard.columns[2:])
    for doc, known in enumerate(hits):  # of items searched before
        if known:
            places = np.append(places, [begins[doc] + stretch["start"] for stretch in known])
            windows = np.append(windows, [-1 - stretch["end"] + stretch["start"] for stretch in known])
    width = np.where(windows < 0, -1 - windows, items.width[items.first_of_window[np.maximum(windows, 0)]] if len(items.start) else 0)
    covered = np.cumsum(np.bincount(places, minlength=len(text) + 1) - np.bincount(places + width, minlength=len(text) + 1)) > 0
    edges = np.nonzero(np.diff(covered, prepend=False))[0].reshape(-1, 2)
    owner = lambda place: np.searchsorted(begins, place, "right") - 1
    merged: dict[int, list] = {}
    for doc, (start, end) in zip(owner(edges[:, 0]).tolist(), edges.tolist()):
        merged.setdefault(doc, []).append({"start": start - int(begins[doc]), "end": end - int(begins[doc])})
    for doc, own in merged.items():
        hits[doc] = own
    new = windows >= 0
    holders: dict[int, set[int]] = {}
    for pair in np.unique(owner(places[new]) << 32 | windows[new]).tolist():
        holders.setdefault(pair >> 32, set()).update(items.holders[pair & 0xFFFFFFFF])
    for doc, own in holders.items():
        item_ids[doc] = [*item_ids[doc], *(items.ids[i] for i in own if items.ids[i] is not None)]
    for suffix, length, place, doc in zip(suffixes.tolist(), lengths.tolist(), where.tolist(), owner(where).tolist()):
        match = {"item_id": items.ids[items.item[suffix]], "length": length, "start": place - int(begins[doc]), "item_start": int(items.offset[suffix])}
        longest[doc] = [*longest[doc], match]
    columns = [shard.column(0), pa.array(sizes), *(pa.array(column, schema.field(i).type) for i, column in enumerate((hits, item_ids, longest), 2))]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """What of the benchmark's items (``item_id``, ``text``) each text holds verbatim.

    Words are runs of digits, letters and anything beyond ASCII; only A to Z lose
    their case. Every row of ``docs`` comes back as ``row``, with ``n_words``;
    ``hits``, the stretches of words that lie in a window of an item; ``item_ids`` of
    those items, as sorted strings; and ``longest``, with which longest matches of
    items are told (see ``longest_matches``). Null texts have no words, and items
    without words or without an id match nothing or go unnamed.

    Items reach the tasks ``item_bytes`` at a time, each time in a pass over the texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary").alias("text"))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // item_bytes) or 1
    empty = [F.lit(0).cast("long").alias("n_words"), *(F.array().cast(kind).alias(name) for name, kind in (("hits", HITS), ("item_ids", "array<string>"), ("longest", LONGEST)))]
    found = docs.withColumn("text", F.col("text").cast("string")).select(F.struct("*").alias("row"), *empty)
    for block in range(blocks):
        if block:
            path = scratch_path(spark, "benchmark-items")
            found.write.parquet(path)
            found = spark.read.parquet(path)
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about item_bytes
        shipped = spark.sparkContext.broadcast(BenchmarkItems([(r.item_id, r.text and bytes(r.text)) for r in own], window))
        schema = to_arrow_schema(found.schema)

        def scan(batches: Iterator[pa.RecordBatch], shipped=shipped, schema=schema) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in _shards(batch) if batch.num_rows else ():
                    yield _scan(shard, shipped.value, schema)

        found = found.mapInArrow(scan, found.schema)
    return found.withColumn("item_ids", F.array_sort(F.array_distinct("item_ids")))


def longest_matches(found: DataFrame) -> DataFrame:
    """The longest verbatim match of each item that ``find_contamination`` found: its
    ``length`` in words, the text's ``doc_id``, and the words where it starts there and
    in the item. Of equally long matches, the smallest ``doc_id`` and ``start`` count."""
    matches = found.select(F.col("row.doc_id").alias("doc_id"), F.explode("longest").alias("match")).select("doc_id", "match.*")
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull(), "doc_id", "start", "item_start")).alias("best")
    return matches.groupBy("item_id").agg(best).select(
        "item_id", (-F.col("best.shorter")).alias("length"), "best.doc_id", "best.start", "best.item_start"
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item."""
    return find_contamination(docs, benchmark, window).where(F.size("hits") == 0).select("row.*")
