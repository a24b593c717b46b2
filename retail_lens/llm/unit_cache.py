"""Tokenize each distinct piece of text once.

A tokenizer that never joins text across certain boundaries gives a unit of
text between two of them the same ids wherever it stands. Natural text repeats
its words, so most units are found in a table of those already encoded.

Units are looked up by a 64-bit hash, and then compared with the text they were
encoded from: texts can be made to share a hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from retail_lens.llm.words import range_hashes

#: Units remembered by a worker, about 100 MB; the table then starts anew.
MOST_UNITS = 1_500_000


def marked_places(n: int, *places: np.ndarray) -> np.ndarray:
    """All of ``places`` below ``n``, in order, each once."""
    mark = np.zeros(n + 1, bool)
    for place in places:
        mark[place] = True
    return np.flatnonzero(mark[:n])


def _joined(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of all ranges one after another."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


class _Pool:
    """Ranges of values, appended one after another."""

    def __init__(self, kind: type) -> None:
        self.values, self.used = np.empty(1 << 16, kind), 0

    def add(self, values: np.ndarray) -> int:
        """Where the appended ``values`` begin."""
        begin, self.used = self.used, self.used + len(values)
        if self.used > len(self.values):
            self.values = np.concatenate([self.values[:begin], np.empty(self.used + len(values), self.values.dtype)])
        self.values[begin : self.used] = values
        return begin


class UnitCache:
    """Ids of units by their text. ``encode`` turns a list of unit texts into lists of ids.

    Workers outlive their tasks, so the next task finds the table unless it was cleared.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        """Forget all units, where a worker should not keep them."""
        self.hashes = np.empty(0, np.uint64)
        #: For each hash: where its ids begin and how many, where its text begins and its bytes.
        self.places = np.empty((0, 4), np.int64)
        self.ids_pool, self.text_pool = _Pool(np.int32), _Pool(np.uint8)

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units ``data[start:end]`` in order, and how many each unit has."""
        if not len(start):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        found, first, unit = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_UNITS:
            self.clear()
        at = np.searchsorted(self.hashes, found)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == found[known]
        if not known.all():
            new = first[~known]
            self._add(found[~known], data, start[new], end[new])
            at = np.searchsorted(self.hashes, found)
        begin, size, text, length = self.places[at[unit]].T
        if not (length == end - start).all() or not (self.text_pool.values[_joined(text, length)] == data[_joined(start, length)]).all():
            return self._encode_all(data, start, end)
        return self.ids_pool.values[_joined(begin, size)], size

    def _texts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[str]:
        raw = data.tobytes()
        return [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]

    def _encode_all(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Without the table, for units of which two share a hash."""
        ids = self.encode(self._texts(data, start, end))
        return np.array([i for one in ids for i in one], np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _add(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        ids, length = self.encode(self._texts(data, start, end)), end - start
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = self.ids_pool.add(np.fromiter((i for one in ids for i in one), np.int32, int(size.sum())))
        text = self.text_pool.add(data[_joined(start, length)])
        rows = np.stack([begin + np.cumsum(size) - size, size, text + np.cumsum(length) - length, length], axis=1)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.places = np.insert(self.places, place, rows, axis=0)
