"""The best rows of many searches, kept while candidates stream past."""

from __future__ import annotations

import numpy as np

NO_ID = np.iinfo(np.int64).max


class Best:
    """The ``k`` highest scores of each slot with their ids, ties to smaller ids."""

    def __init__(self, slots: int, k: int, kind: type = np.int64):
        lowest = -np.inf if kind is np.float64 else -NO_ID
        self.scores, self.ids = np.full((slots, k), lowest, kind), np.full((slots, k), NO_ID)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k, known = self.scores.shape[1], np.unique(slots)
        slots = np.concatenate([np.repeat(known, k), slots])
        scores, ids = np.append(self.scores[known], scores), np.append(self.ids[known], ids)
        order = np.lexsort((ids, -scores, slots))
        chosen = order[np.searchsorted(slots[order], known)[:, None] + np.arange(k)]
        self.scores[known], self.ids[known] = scores[chosen], ids[chosen]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of all that were found."""
        slot, rank = np.nonzero(self.ids != NO_ID)
        return slot, self.ids[slot, rank], self.scores[slot, rank]
