"""Words of UTF-8 texts, cut at ASCII marks and spaces only."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from quarry.llm.arrow import PORTION

PART_BYTES = 1 << 20


def word_bytes(digits: bool) -> bytes:
    """For every byte, what it counts as: letters, and digits if asked for, as
    themselves, A to Z as small letters, the rest of ASCII as a space."""
    letter = lambda b: b >= 0x80 or chr(b).isalpha() or (digits and chr(b).isdigit())
    return bytes((ord(chr(b).lower()) if b < 0x80 else b) if letter(b) else 0x20 for b in range(256))


def word_lists(text: bytes | None, keep: bytes, size: int = PART_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, about ``size`` bytes at a time; null has none."""
    text, start = (text or b"").translate(keep), 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def byte_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row of string columns as a tuple of UTF-8 bytes, made a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION):
            yield from zip(*(column.cast(pa.binary()).to_pylist() for column in batch.slice(start, PORTION).columns))
