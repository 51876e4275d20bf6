"""Keeping the best few of many scored rows for each of many groups, in bounded memory."""

from __future__ import annotations

import numpy as np

_LOW, _HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class BestRows:
    """The ``k`` best (score, id) of each group: the highest score first, equal scores by smaller id."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group = self.score = self.id = np.zeros(0, np.int64)
        # What a row must beat once its group is full.
        self._score = np.full(groups, _LOW)
        self._id = np.full(groups, _HIGH)

    def offer(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows; those that cannot be among the best are passed over at once."""
        least = self._score[group]
        better = (score > least) | (score == least) & (ids < self._id[group])
        if not better.any():
            return
        group = np.concatenate([self.group, group[better]])
        score = np.concatenate([self.score, score[better]])
        ids = np.concatenate([self.id, ids[better]])
        order = np.lexsort((ids, -score, group))
        group = group[order]
        nth = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[nth < self.k]
        last = order[nth == self.k - 1]
        self.score, self.id = score[kept], ids[kept]
        self.group = group[nth < self.k]
        full = group[nth == self.k - 1]
        self._score[full], self._id[full] = score[last], ids[last]
