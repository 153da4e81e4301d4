"""Language identification with one bit-sliced Bloom filter for all languages.

The filter's slots hold one bit for each language, in words of 64 languages. Three slots, joined by AND,
name all languages that a letter n-gram belongs to. A text counts its n-grams
for each language; the share that false positives explain is taken off, and the
largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.llm.arrow import batched, rows
from quarry.llm.words import slices

FIT_DOCS = 20_000
GRAM = 4
HASHES = 3
UNKNOWN = "und"
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str) -> tuple[np.ndarray, bool]:
    """Hashes of all runs of ``GRAM`` characters, and whether there is a letter.

    Letters are in lower case and anything else counts as a space; runs with a
    space inside are left out.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = _letters()[codes]
    codes = np.concatenate([[0], np.where(is_letter, codes, 0), [0]]).astype(np.uint64)
    size = len(codes) - GRAM + 1
    if size < 1:
        return np.zeros(0, np.uint64), bool(is_letter.any())
    mixed, whole = codes[:size].copy(), np.ones(size, bool)
    for i in range(1, GRAM):
        part = codes[i : i + size]
        mixed = mixed * np.uint64(0x100000001B3) + part
        if i < GRAM - 1:
            whole &= part > 0
    return mixed[whole], bool(is_letter.any())


def _slots(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(hashes * mixer) >> np.uint64(64 - bits) for mixer in MIXERS[:HASHES]]


class LanguageFilter:
    """The languages, and the filter's slots with one bit for each."""

    def __init__(self, languages: list[str], members: list[np.ndarray]):
        self.languages = languages
        # 16 slots for each n-gram of the largest language keep false positives under one in a hundred.
        self.bits = max(10, int(16 * max(map(len, members), default=1)).bit_length())
        # One array of slots for every 64 languages.
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        self.slots = [np.zeros(1 << self.bits, kind) for _ in range(0, len(languages), 64)]
        filled = []
        for i, hashes in enumerate(members):
            slots, bit = self.slots[i // 64], kind(1 << i % 64)
            for slot in _slots(hashes, self.bits):
                slots[slot] |= bit
        for i in range(len(languages)):
            filled.append(np.count_nonzero(self.slots[i // 64] & kind(1 << i % 64)) / (1 << self.bits))
        self.by_chance = np.array(filled) ** HASHES

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its corrected share of the text's n-grams; ties go to the first by name."""
        return self.measure(text)[:2]

    def measure(self, text: str | None) -> tuple[str, float, int]:
        """As ``predict``, and the number of the text's n-grams."""
        counts, total, any_letter = np.zeros(len(self.languages)), 0, False
        for part in slices(text or ""):
            hashes, has_letter = grams(part)
            any_letter |= has_letter
            first, *others = _slots(hashes, self.bits)
            for start, slots in zip(range(0, len(counts), 64), self.slots):
                masks = slots[first]
                for slot in others:
                    masks &= slots[slot]
                counts[start : start + 64] += [np.count_nonzero(masks & masks.dtype.type(1 << i)) for i in range(min(64, len(counts) - start))]
            total += len(hashes)
        if not any_letter or not self.languages:
            return UNKNOWN, 0.0, total
        shares = ((counts / max(total, 1) - self.by_chance) / (1 - self.by_chance)).clip(0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), total


def shares(counts: dict[str, int], most: int) -> dict[str, float]:
    """The part of each language's texts to take, about ``most`` in all: all of a small language, equally many of the others."""
    taken, left = {}, most
    for number, lang in enumerate(sorted(counts, key=counts.get)):
        own = min(counts[lang], left / (len(counts) - number))
        taken[lang], left = own / counts[lang], left - own
    return taken


def fit_languages(labelled: DataFrame, fit_docs: int = FIT_DOCS) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of about ``fit_docs`` rows, chosen for each language by a hash of the text.

    An n-gram belongs to a language if at least two of its texts hold it, and if
    it is not ten times as common in texts of another language.
    """
    labelled = labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    part = shares(dict(labelled.groupBy("lang").count().collect()), fit_docs)
    if not part:
        return LanguageFilter([], [])
    parts = F.create_map(*(F.lit(value) for pair in part.items() for value in pair))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= (1 << 30) * F.element_at(parts, F.col("lang")))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many of this task's texts each n-gram occurs; as n-gram 0, the number of texts."""
        found: dict[str, list[np.ndarray]] = {}
        for lang, text in rows(batches):
            found.setdefault(lang, []).append(np.unique(np.concatenate([grams(part)[0] for part in slices(text)])))
        for lang, each in found.items():
            hashes, counts = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(hashes) + 1)), pa.array(np.append(0, hashes.view(np.int64))), pa.array([len(each), *counts.tolist()])], ["lang", "gram", "texts"]
            )

    counted = chosen.mapInArrow(held, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    # N-grams of a bounded number of texts reach the driver.
    table = counted.where("texts > 1 or gram = 0").toPandas()
    sizes = table[table["gram"] == 0].set_index("lang")["texts"]
    table = table[table["gram"] != 0].copy()
    table["share"] = table["texts"] / table["lang"].map(sizes)
    table = table[table["share"] * 10 >= table.groupby("gram")["share"].transform("max")]
    languages = sorted(sizes.index)
    members = [table.loc[table["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64) for lang in languages]
    return LanguageFilter(languages, members)


def identify(docs: DataFrame, languages: LanguageFilter, count: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the rows, and ``n_grams`` if they are to be
    counted (columns of ``docs`` with these names give way).

    Texts that are null or hold no letter are ``und`` with score 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(languages)  # a few megabytes, from a bounded sample
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("n_grams", LongType())][: 3 if count else 2]
    names, kinds = [field.name for field in added], [pa.string(), pa.float64(), pa.int64()]

    def predict(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped.value
        for batch in texts:
            found = [own.measure(text) for (text,) in rows([batch.select(["text"])])]
            columns = [pa.array([f[i] for f in found], kinds[i]) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    own = docs.drop(*names).withColumn("text", F.col("text").cast("string"))
    return own.mapInArrow(predict, StructType([*own.schema, *added]))
