"""License notices in texts.

Windows of a notice's length slide over each text. A window and a notice that
share one of their MinHash bands meet; the exact share of the notice's shingles
that the window holds then decides. Numbers in a notice, such as its version,
must all be there. Notices shorter than a shingle, such as tags in source files, have
to occur word for word. Of notices that overlap in a text, the one that fits best counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import batched, rows

SHINGLE = 5
CONTAINMENT = 0.8
# A window that lies within a twentieth of a notice of which it holds 0.8 has a
# similarity of 0.6 or more: 10 bands of one MinHash miss it once in 10,000 times.
BANDS = 10
VERBS = ["Licensed", "Released", "Distributed", "Available", "Published", "Provided", "Covered"]


def _under(*names: str) -> list[str]:
    """Usual wordings for "under" each of the names."""
    found = []
    for name in names:
        for start in ("under the", "under"):
            short = f"{start} {name}"
            missing = SHINGLE - len(short.split())
            before = [""] if missing <= 0 else VERBS if missing == 1 else [f"{be} {verb}" for be in ("is", "are") for verb in VERBS]
            found += [f"{words} {short}".strip() for words in before if missing <= 2]
            found += [f"{verb} {short}" for verb in VERBS if missing > 1]
    return found


def _versions(name: str, short: str, version: str) -> list[str]:
    """Wordings of a license by its name, its abbreviation and its version."""
    numbers = {version, version.removesuffix(".0")}
    marks = [f"{mark}{number}" for number in sorted(numbers) for mark in ("version ", "v", "v. ", "")]
    long = [f"the {name} {mark}" for mark in marks if len(f"the {name} {mark}".split()) >= SHINGLE]
    tags = [f"{short}{mark}{number}" for number in sorted(numbers) for mark in ("v", "-", " v", " ", " version ")]
    of = [f"version {number} of the {name}" for number in sorted(numbers)]
    return long + of + _under(*(f"{name} {mark}" for mark in marks), *tags, *(f"{tag} license" for tag in tags), *(f"GNU {tag}" for tag in tags if "GPL" in short))


def _gnu_header(thing: str, name: str, version: str) -> list[str]:
    start = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
    return [f"{start}, either version {version} of the License, or (at your option) any later version", f"{start}, version {version} of the License"]


def _creative_commons(kind: str, name: str, version: str) -> list[str]:
    ported = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    named = [f"Creative Commons {name} {version}", f"Creative Commons {name} {version} {ported}"]
    return [
        *(f"under {a} {full} License" for full in named for a in ("a", "the")), *_under(*named, f"CC {kind} {version}", f"CC-{kind} {version}", f"CC-{kind}-{version}"),
        *_under(f"CC {kind} {version} license", f"CC-{kind}-{version} license"),
    ]


GPL, LGPL, AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"
ATTRIBUTION = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License to its wordings. A wording with a version is longer than one without, so it fits better.
NOTICES = {
    **{tag: [f"under the GNU {name}", f"under GNU {name}", *_under(tag, f"{tag} license")] for tag, name in (("GPL", GPL), ("LGPL", LGPL), ("AGPL", AGPL))},
    "MIT": [*_under("MIT License", "MIT", "terms of the MIT License", "Expat License"), "The MIT License (MIT) Copyright"],
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC": [
        *_under("ISC License", "ISC", "terms of the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", *_versions("Apache License", "Apache", "2.0"), "Apache License Version 2.0, January 2004"],
    "Apache-2.0 (header)": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    **{f"GPL-{v}": [f"This work is licensed under the GNU {GPL}, version {v[0]}.", *_versions(f"GNU {GPL}", "GPL", v), *_gnu_header("program", GPL, v[0])] for v in ("2.0", "3.0")},
    "GPL (header)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    **{
        f"LGPL-{v}": [*_versions(f"GNU {LGPL}", "LGPL", v), *(h for thing in ("library", "program") for h in _gnu_header(thing, LGPL, v.removesuffix(".0")))]
        for v in ("2.1", "3.0")
    },
    "LGPL-2.0": [*_versions("GNU Library General Public License", "LGPL", "2.0"), *_gnu_header("library", "Library General Public License", "2")],
    "AGPL-3.0": [*_versions(f"GNU {AGPL}", "AGPL", "3.0"), *_gnu_header("program", AGPL, "3")],
    **{f"MPL-{v}": _versions("Mozilla Public License", "MPL", v) for v in ("1.1", "2.0")},
    **{f"EPL-{v}": _versions("Eclipse Public License", "EPL", v) for v in ("1.0", "2.0")},
    "BSL-1.0": _versions("Boost Software License", "BSL", "1.0"),
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", *_under("BSD License", "BSD", "terms of the BSD License")],
    "BSD-2-Clause": _under("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "BSD-2-Clause", "Simplified BSD License"),
    "BSD-3-Clause": [
        *_under("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "BSD-3-Clause", "New BSD License", "Modified BSD License"),
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    **{f"CC-{kind}-{v}": _creative_commons(kind, name, v) for kind, name in ATTRIBUTION.items() for v in ("2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": [
        *_under("CC0 1.0", "CC0", "CC0 License", "CC0 1.0 Universal", "CC0-1.0", "Creative Commons CC0", "Creative Commons Zero"), "CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication", "has waived all copyright and related or neighboring rights to",
    ],
    "Unlicense": [*_under("Unlicense", "Unlicense License", "terms of the Unlicense"), "This is free and unencumbered software released into the public domain"],
}
for _name in [name for name in NOTICES if "(" not in name]:
    _tags = [_name, f"{_name}-only", f"{_name}-or-later"] if "GPL" in _name else [_name]
    NOTICES[_name] = [*NOTICES[_name], *(f"SPDX-License-Identifier: {tag}" for tag in _tags)]
MARKS = 1 << 20
EDGES = "\"'`.,;:!?()[]{}<>*#|%&$/\\-_=+~"
CACHED_WORDS = 500_000
SLICE_WORDS = 100_000
FOUND = "doc_id long, license string, start long, end long, containment double"


class WordHashes(dict):
    """Word, without marks around it and in lower case, to a 64-bit hash; 0 if nothing is left."""

    def __missing__(self, word: str) -> int:
        plain = word.strip(EDGES).lower()
        value = xxhash.xxh64_intdigest(plain.encode()) or 1 if plain else 0
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


def _shingles(words: np.ndarray, length: int = SHINGLE) -> np.ndarray:
    size = max(0, len(words) - length + 1)
    mixed = words[:size].copy()
    for i in range(1, length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i : i + size]
    return mixed


class Notices:
    """The notices' shingles and bands, by their number of shingles."""

    def __init__(self, notices: dict[str, str | list[str]]):
        self.hashes = WordHashes()
        factors = np.random.default_rng(3).integers(1 << 62, 1 << 63, BANDS, np.int64).astype(np.uint64)
        self.factors = (factors | np.uint64(1))[:, None]
        self.by_size: dict[int, list[tuple]] = {}
        # For each size, the notices by band, and marks that tell most other bands apart at once.
        self.by_band: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.marks: dict[int, np.ndarray] = {}
        # Notices shorter than a shingle, by their number of words and their hash.
        self.short: dict[int, dict[int, str]] = {}
        for name, text in [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else dict.fromkeys(texts))]:
            hashes, places = self.words(text.split())
            shingles = _shingles(hashes)
            if not len(shingles):
                if len(hashes) < 2:
                    raise ValueError(f"{name} has fewer than two words")
                [whole] = _shingles(hashes, len(hashes)).tolist()
                self.short.setdefault(len(hashes), {}).setdefault(whole, name)
                self.marks.setdefault(-len(hashes), np.zeros(MARKS, bool))[whole % MARKS] = True
                continue
            numbers = [h for h, place in zip(hashes, places) if re.search("[0-9]", text.split()[place])]
            [(size, bands)] = self.bands(shingles, [len(shingles)])
            own = self.by_size.setdefault(size, [])
            for row, band in enumerate(bands[: self.rows(size), 0].tolist()):
                self.by_band.setdefault(size, {}).setdefault((row, band), []).append(len(own))
                self.marks.setdefault(size, np.zeros(MARKS, bool))[band % MARKS] = True
            own.append((name, *np.unique(shingles, return_index=True), np.array(numbers, np.uint64)))

    @staticmethod
    def rows(size: int) -> int:
        """Bands to compare: where no shingle may be missing, one is as good as all."""
        return BANDS if (size - 1) / size >= CONTAINMENT else 1

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words that have letters or digits, and their numbers."""
        hashes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        places = np.nonzero(hashes)[0]
        return hashes[places], places

    def bands(self, shingles: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """For each size, from small to large, the MinHashes (rows) of the windows that begin at each shingle."""
        least, covered = (shingles * self.factors >> np.uint64(32)).astype(np.uint32), 1
        for size in sizes:
            while covered < size and least.shape[1] > 1:  # minima of ever wider windows
                more = min(covered, size - covered, least.shape[1] - 1)
                least = np.minimum(least[:, :-more], least[:, more:])
                covered += more
            yield size, least

    def find(self, words: list[str]) -> list[tuple[str, int, int, float]]:
        """License, first word, end word and containment of each notice, left to right."""
        hashes, places = self.words(words)
        shingles, hits = _shingles(hashes), []
        for length, known in self.short.items():
            wholes = _shingles(hashes, length)
            for first in np.nonzero(self.marks[-length][wholes % np.uint64(MARKS)])[0].tolist():
                if name := known.get(int(wholes[first])):
                    hits.append((length / 10, first, first + length, name, 1.0))  # less than any longer notice
        for size, bands in self.bands(shingles, sorted(self.by_size)) if len(shingles) else ():
            step = max(1, size // 10)
            bands = bands[: self.rows(size)]
            # Every tenth of a notice's length, and the last window.
            bands = np.hstack([bands[:, ::step], bands[:, -1:]]) if step > 1 else bands
            met: dict[int, set[int]] = {}
            for row, window in np.argwhere(self.marks[size][bands % np.uint32(MARKS)]).tolist():
                for notice in self.by_band[size].get((row, int(bands[row, window])), ()):
                    met.setdefault(notice, set()).add(window)
            for notice, windows in met.items():
                name, own, place, numbers = self.by_size[size][notice]
                end = 0
                for window in sorted(windows):
                    start = max(end, window * step - size)
                    around = shingles[start : window * step + 3 * size]
                    found = np.minimum(np.searchsorted(own, around), len(own) - 1)
                    at = np.nonzero(own[found] == around)[0]
                    # Where the notice would begin for each of its shingles: most agree if it is there.
                    begins = at - place[found[at]]
                    votes = np.unique(begins[begins + start <= window * step + size], return_counts=True)
                    if not len(votes[0]):
                        continue
                    at = at[np.abs(begins - votes[0][votes[1].argmax()]) <= size // 4]
                    share = len(np.unique(around[at])) / len(own)
                    if share >= CONTAINMENT:
                        first, end = start + int(at[0]), start + int(at[-1]) + 1
                        if np.isin(numbers, hashes[first : end + SHINGLE - 1]).all():
                            hits.append((share * share * len(own), first, end + SHINGLE - 1, name, share))
        chosen: list[tuple] = []
        for hit in sorted(hits, key=lambda hit: (-hit[0], hit[1])):
            if all(hit[2] <= other[1] or other[2] <= hit[1] for other in chosen):
                chosen.append(hit)
        return [(name, int(places[first]), int(places[end - 1]) + 1, share) for _, first, end, name, share in sorted(chosen, key=lambda hit: hit[1])]


@lru_cache(maxsize=1)
def _notices(items: tuple) -> Notices:
    return Notices(dict(items))


def find_licenses(docs: DataFrame, notices: dict[str, str | list[str]] = NOTICES) -> DataFrame:
    """One row for each notice in each text: ``doc_id``, ``license``, ``start`` and
    ``end`` (code points, end exclusive) and ``containment``.

    Case and marks around words don't matter. Documents without a notice, with a
    null text or with fewer than two words have no row. ``notices`` maps names
    to a text of two words or more, or to several.
    """
    items = tuple((name, texts if isinstance(texts, str) else tuple(texts)) for name, texts in notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _notices(items)
        overlap = max(own.by_size, default=0) + SHINGLE + 64

        def found() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                words, spans, told = (text or "").split(), None, 0
                for at in range(0, len(words), SLICE_WORDS):
                    for name, first, end, share in own.find(words[at : at + SLICE_WORDS + overlap]):
                        # A notice belongs to the slice in which it begins.
                        if first < SLICE_WORDS and at + first >= told:
                            spans, told = spans or [m.span() for m in re.finditer(r"\S+", text)], at + end
                            yield doc_id, name, spans[at + first][0], spans[at + end - 1][1], share

        schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())])
        yield from batched(found(), schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, FOUND)
