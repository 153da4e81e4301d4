"""Packing documents into training sequences of a fixed length.

Pieces are dealt at random over groups, and each group is packed by best-fit
decreasing. Dual-feasible functions give a number of sequences that no packing
of a group can go below. Sequences with room left in them give up their pieces;
these are dealt anew over fewer groups and packed again, until their number
meets the bound of all pieces together or one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import batched, rows
from quarry.llm.words import word_ids
from quarry.session import scratch_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
GROUP_PIECES = 1_000_000


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut only where they exceed ``capacity``.

    Per piece: its place in the document, its length and the CRC-32 of its ids
    as little-endian unsigned 32-bit integers. A null text counts as empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(shipped.value)

        def pieces() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                ids = encoder.of_text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    yield doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)

        yield from batched(pieces(), PIECE_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that pieces need at least; ``counts`` has their number by length.

    The bound is the largest over a family of dual-feasible functions: for each
    ``k``, pieces longer than ``capacity - k`` count as whole sequences, pieces
    shorter than ``k`` as nothing, and the others by their length.
    """
    lengths = np.arange(capacity + 1)
    number = np.zeros(capacity + 1, np.int64)
    number[: len(counts)] = counts
    tokens = number * lengths
    best = -(-int(tokens.sum()) // capacity)
    up_to, after = np.cumsum(tokens), number.sum() - np.cumsum(number)
    for k in range(1, capacity // 2 + 1):
        middle = int(up_to[capacity - k] - up_to[k - 1])
        best = max(best, int(after[capacity - k]) + -(-middle // capacity))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; longest pieces first,
    each into the fullest sequence that has room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r is set if a sequence has r ids of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, made = capacity, made, made + 1
        sequence[i], offset[i] = own, capacity - room
        if left := room - length:
            with_room[left].append(own)
            rooms |= 1 << left
    return sequence, offset


def _packed(pool: DataFrame, groups: int, attempt: int, capacity: int) -> DataFrame:
    """Each piece's sequence, offset and the room left in its sequence, packed group by group."""
    fields = {field.name: field.dataType.simpleString() for field in pool.schema}

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(sequence, lengths).astype(np.int64)[sequence]
        for name, column in (("sequence", sequence), ("offset", offset), ("room", room)):
            group = group.append_column(name, pa.array(column, pa.int64()))
        return group

    keys = [F.col(name) for name in pool.columns]
    dealt = pool.withColumn("group", F.pmod(F.xxhash64(*keys, F.lit(attempt)), F.lit(groups)))
    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items()) + ", group long, sequence long, offset long, room long"
    return dealt.groupBy("group").applyInArrow(pack, schema)


def pack_sequences(pieces: DataFrame, capacity: int, first_group: int = 32_768, largest_group: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are gapless from offset 0. Groups begin with about ``first_group``
    pieces, so that many tasks share the work, and grow eightfold from one
    repacking to the next up to ``largest_group``, which bounds a task's memory.
    An empty table gives an empty result. Ties are broken by the order of the
    rows, so the numbers of sequences may differ between runs.
    """
    spark = pieces.sparkSession
    folder = scratch_path(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    pool = spark.read.parquet(f"{folder}/pieces")
    # One row for each length reaches the driver.
    by_length = pool.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in by_length:
        counts[length] = number
    bound, waiting, size = lower_bound(counts, capacity), int(counts.sum()), first_group
    settled, opened, made, still_open = [], None, 0, None  # full sequences, the others, and their numbers
    for attempt in range(64):
        groups, path = -(-waiting // size) or 1, f"{folder}/packed-{attempt}"
        ids = F.expr(f"shiftleft({attempt}L, 57) | shiftleft(group, 32) | sequence")
        _packed(pool, groups, attempt, capacity).withColumn("sequence_id", ids).drop("group", "sequence").write.parquet(path)
        packed = spark.read.parquet(path)
        full, begun, pieces_left = packed.agg(
            *(F.count_if(F.expr(which)) for which in ("offset = 0 and room = 0", "offset = 0 and room > 0", "room > 0"))
        ).first()
        fewer = still_open is None or full + begun < still_open
        if fewer:
            settled.append(packed.where("room = 0"))
            opened, made, still_open, waiting = packed.where("room > 0"), made + full, begun, pieces_left
            pool = opened.select(pieces.columns)
        if groups == 1 or made + still_open <= bound or not (fewer or size < largest_group):
            break
        size = min(8 * size, largest_group)
    return reduce(DataFrame.unionByName, settled, opened).drop("room")
