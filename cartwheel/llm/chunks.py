"""Encoding whole texts by encoding each distinct chunk of them once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cartwheel.llm.texts import pieces, span_hashes

# Distinct chunks remembered per task before the memory is emptied (about 60 MB).
REMEMBERED = 1_000_000

Encode = Callable[[list[str]], list]


class ChunkEncoder:
    """Token ids of texts whose tokens never cross certain borders.

    ``borders(data)`` marks the bytes before which no token can continue, and
    ``encode`` turns chunks between borders into one id list each.  Equal chunks
    (by 64-bit hash) are encoded once, which is most of the work saved on prose.
    """

    def __init__(self, encode: Encode, borders: Callable[[np.ndarray], np.ndarray], remembered: int = REMEMBERED):
        self.encode, self.borders, self.remembered = encode, borders, remembered
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        lists = self.encode([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        count = np.fromiter(map(len, lists), np.int64, len(lists))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.slots = np.insert(self.slots, at, len(self.count) + np.arange(len(keys)))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, np.concatenate([np.asarray(x, np.uint32) for x in lists])])

    def __call__(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i, j in pieces(offsets):
            a, b = self.piece(offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]])
            ids.append(a)
            counts.append(b)
        return np.concatenate(ids), np.concatenate(counts)

    def piece(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        border = self.borders(data)
        border[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(border)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.remembered:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            self.learn(keys[new], data, starts[first[new]], ends[first[new]])
        slot = self.slots[np.searchsorted(self.keys, keys)][which]
        count = self.count[slot]
        total = np.cumsum(count)
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[slot] - total + count, count)]
        edges = np.concatenate([[0], total])[np.searchsorted(starts, offsets)]
        return ids, np.diff(edges)
