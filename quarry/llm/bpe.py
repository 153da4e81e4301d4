"""Byte-level BPE as a deterministic automaton over tokens.

The automaton accepts exactly those token sequences that the merges produce.
It starts as one state in which every byte may follow, and each merge
``left + right -> joined`` adds a gadget:

* the arcs labelled ``left`` now lead to a copy of their state that lacks the
  arc ``right``, since that pair never stays apart;
* wherever ``left`` may follow, ``joined`` may too, and leads where ``right``
  led.

All arcs with one label end in one state, so the automaton is stored by token:
the arcs that the state after it has lost, each with the merge that took it,
and the token whose state it began as. Every byte string has one accepted path.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import numpy as np
import regex

from quarry.llm.words import Pieces, byte_letters, slices

PRE_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

NEVER = 1 << 62


class BpeAutomaton:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.labels: dict[int, bytes] = {i: as_bytes(token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # State after each token: the lost arcs, and the tokens whose state it was copied
        # from, each up to the merge that made the copy.
        self.lost: dict[int, dict[int, int]] = {}
        self.copied_from: dict[int, tuple] = {}
        # What each token begins with, back to a byte: it may follow wherever that could at the time.
        self.begins_as: dict[int, tuple] = {}
        self.tokens: dict[bytes, int] = {}  # those that some text leads to
        ids_by_label = {self.labels[i]: i for i in vocabulary.values()}
        for label, i in ids_by_label.items():
            if len(label) == 1:
                self._add_token(label, i, (), ())
        for step, pair in enumerate(spec["model"]["merges"], 1):
            left, right = (vocabulary[t] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            label = self.labels[left] + self.labels[right]
            if label not in self.tokens and left in self.lost and right in self.lost and self.follows(left, right):
                until = lambda tokens: tuple((t, min(step, merge)) for t, merge in tokens)
                self._add_token(label, ids_by_label[label], until(self.copied_from[right]), until(self.begins_as[left]))
                self.lost[left][right] = step
        self.longest = max(map(len, self.tokens))
        self.known = Pieces(self._piece)

    def _add_token(self, label: bytes, token: int, copied_from: tuple, begins_as: tuple) -> None:
        self.tokens[label] = token
        self.lost[token] = {}
        self.copied_from[token] = ((token, NEVER), *copied_from)
        self.begins_as[token] = ((token, NEVER), *begins_as)

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc with ``token``."""
        for state, copied in self.copied_from[last]:
            if lost := self.lost[state]:
                for begin, merged in self.begins_as[token]:
                    step = lost.get(begin)
                    if step is not None and step < copied and step <= merged:
                        return False
        return True

    def encode_word(self, word: bytes) -> bytes:
        """The accepted path of one pre-split word, as little-endian unsigned 32-bit ids.

        The path tries the longest token first. Only one path leads to any
        place in the word, so a place that it had to leave is never tried again.
        """
        tokens, longest, size = self.tokens, self.longest, len(word)
        if (whole := tokens.get(word)) is not None:
            return struct.pack("<I", whole)
        path, ends, left, at = [], [], set(), 0
        end = min(size, longest)
        while at < size:
            while end > at:
                token = tokens.get(word[at:end])
                if token is not None and end not in left and (not at or self.follows(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    at, end = end, min(size, end + longest)
                    break
                end -= 1
            else:
                left.add(at)
                path.pop()
                end = ends.pop() - 1
                at = ends[-1] if ends else 0
        return struct.pack(f"<{len(path)}I", *path)

    def _piece(self, piece: str) -> bytes:
        parts = PRE_SPLIT.findall(piece)
        return self.encode_word(piece.encode()) if len(parts) == 1 else b"".join(map(self.known.__getitem__, parts))

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens. A single space before another
        character always begins a new word, so texts are looked up from space
        to space."""
        if "  " in text or "\0" in text:
            return b"".join(map(self.known.__getitem__, PRE_SPLIT.findall(text)))
        return b"".join(map(self.known.__getitem__, text.replace(" ", "\0 ").lstrip("\0").split("\0")))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null counts as empty."""
        parts = self.special_split.split(text or "") if self.special_split else [text or ""]
        ids = [
            struct.pack("<I", self.special[part]) if i % 2 else b"".join(map(self._plain, slices(part)))
            for i, part in enumerate(parts)
            if part
        ]
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of the arcs' labels; bytes that are no character become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(tokenizer_json: str) -> BpeAutomaton:
    """The worker's automaton, kept from one task to the next."""
    return BpeAutomaton(tokenizer_json)
