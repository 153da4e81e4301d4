"""Fast encoding of whole texts with a word-level tokenizer of the ``tokenizers`` library.

The tokenizer lower-cases, drops white space and never merges across it, so a
text's ids are those of its words, one after another. Each Python worker keeps a bounded
dictionary of the words it has met; the library encodes the rest.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

CACHED_PIECES = 450_000
CACHED_CHARS = 64
SLICE_CHARS = 1_000_000
# Marks that end a word's letters without joining them in any way.
CLOSING = ".,;:!?|%*#&)"
# Special tokens, and characters that Python takes for white space and the library may not.
UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "\x85")
# Of the 256 Latin-1 characters: their lower case, and whether each is a letter (4), a closing mark (1) or neither (0).
LATIN = bytes(range(256)).decode("latin-1")
LATIN_SMALL = LATIN.lower().encode("latin-1")
LATIN_KINDS = bytes(4 if c.isalpha() else c in CLOSING for c in LATIN)


class Pieces(dict):
    """Piece of text to its ids, as little-endian unsigned 32-bit integers.

    A word and the marks that close it are looked up apart, so that only the
    word takes room. When the dictionary is full, the half that came last goes:
    frequent words tend to come early.
    """

    def __init__(self, encode: Callable[[str], bytes], closes: Callable[[str], bool] = str.isalpha):
        self.encode, self.closes = encode, closes

    def forget_half(self) -> None:
        early = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(early)

    def __missing__(self, piece: str) -> bytes:
        core = piece.rstrip(CLOSING)
        if core != piece and core and self.closes(core[-1]):
            return self[core] + self[piece[len(core) :]]
        ids = self.encode(piece)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.forget_half()
            self[piece] = ids
        return ids


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and that byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known = Pieces(self.encoded, lru_cache(maxsize=None)(self.stays_letter))

    def stays_letter(self, letter: str) -> bool:
        """Whether a character is a letter that normalising ends with a letter, not with a mark that would join what follows."""
        return letter.isalpha() and self.tokenizer.normalizer.normalize_str(letter)[-1:].isalpha()

    def encoded(self, text: str) -> bytes:
        if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:
            # A word of Latin letters needs no normalising but lower case.
            letters = text.lower() if text.isascii() else text.lower().encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if any(mark in text for mark in UNUSUAL):
            return self.encoded(text)
        return b"".join(b"".join(map(self.known.__getitem__, pieces(part))) for part in slices(text))


def pieces(text: str) -> list[str]:
    """The parts of a text that the tokenizer encodes independently of each other.

    They end at white space. Latin-1 text is put in lower case and also cut between a letter and
    a closing mark, so that each word is looked up in one form only.
    """
    try:
        small = text.encode("latin-1").translate(LATIN_SMALL)
    except UnicodeEncodeError:
        return text.split()
    kinds = np.frombuffer(small.translate(LATIN_KINDS), np.int8)
    cuts = np.flatnonzero(np.diff(kinds) == -3) + 1
    return np.insert(np.frombuffer(small, np.uint8), cuts, ord(" ")).tobytes().decode("latin-1").split()


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters that end before a space."""
    start = 0
    while len(text) - start > size and (end := text.find(" ", start + size)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def tokenizer_json(folder: str | None, name: str) -> str:
    """A tokenizer file's content; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's encoder, kept from one task to the next."""
    return WordIds(tokenizer_json)
