"""Token ids of parts of texts that a worker has encoded before."""

from __future__ import annotations

import numpy as np

from skyfeed.llm.text import ragged


class IdTable:
    """Ids of distinct parts, found by the hash of each part.

    Most parts of a language's texts come once, and a few come everywhere.  So a full
    table keeps the parts that came again since it was last full, and forgets the rest."""

    def __init__(self, most: int):
        self.most = most  # parts; and eight times as many ids
        self.keys = np.zeros(0, np.uint64)
        self.again = np.zeros(0, bool)
        self.at = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` have to be added before they are looked up."""
        if len(self.keys) > self.most or len(self.ids) > 8 * self.most:
            self._forget()
        if not len(self.keys):
            return np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        self.again[at[known]] = True
        return ~known

    def _forget(self) -> None:
        kept = np.flatnonzero(self.again)
        if len(kept) > self.most // 2 or self.sizes[kept].sum() > 4 * self.most:
            kept = kept[:0]
        self.ids = self.ids[ragged(self.at[kept], self.sizes[kept])]
        self.keys, self.sizes = self.keys[kept], self.sizes[kept]
        self.at = np.cumsum(self.sizes) - self.sizes
        self.again = np.zeros(len(kept), bool)

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.again = np.insert(self.again, where, False)
        self.at = np.insert(self.at, where, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, where, sizes)
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def find(self, keys: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``keys[part]`` one after another, and how many each has."""
        where = np.searchsorted(self.keys, keys)
        sizes = self.sizes[where][part]
        return self.ids[ragged(self.at[where][part], sizes)], sizes
