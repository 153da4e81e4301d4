"""Rows in and out of Arrow batches, in bounded portions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

PORTION = 256
BATCH_ROWS = 4096
BATCH_BYTES = 32 << 20


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row as a tuple, made a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION):
            part = batch.slice(start, PORTION)
            yield from zip(*(column.to_pylist() for column in part.columns))


def batched(found: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows as batches of limited length and size."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema
    )
