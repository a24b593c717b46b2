"""Word positions and hashes of whole Arrow text batches, computed with numpy.

Words are runs of characters other than ASCII white space. UTF-8 never uses the
bytes of white space inside another character, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Text bytes worked on at once; a longer single text is still taken whole.
BLOCK_BYTES = 3 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False


class Words(NamedTuple):
    """Words of several texts: byte ``data``, each word's ``start`` and ``end``
    in it, and for text ``i`` its words ``first[i]:first[i + 1]`` and bytes
    ``offset[i]:offset[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``BLOCK_BYTES`` of text in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offset = _offsets(batch.column(column).fill_null(""))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offset, offset[at] + BLOCK_BYTES, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each text starts (null: empty)."""
    texts = texts.fill_null("")
    offset = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offset[0] : offset[-1]] if buffer is not None else np.empty(0, np.uint8)
    return data, offset - offset[0]


def find_words(texts: pa.Array, is_word: np.ndarray = _IS_WORD) -> Words:
    """Words of each text; ``is_word`` says which of the 256 byte values belong to words."""
    data, offset = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offset[1:-1][(offset[1:-1] > 0) & (offset[1:-1] < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, offset), offset)


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        if size > 4 * BLOCK_BYTES:
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every pair; equal ranges hash alike wherever they lie."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(words.data, words.start, words.end)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words at which a window of ``size`` words of one text starts."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    return np.flatnonzero(left >= size)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours, by doubling."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def covered(n: int, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any range of ``size`` from ``start``."""
    delta = np.zeros(n + 1, np.int64)
    np.add.at(delta, start, 1)
    np.add.at(delta, start + size, -1)
    return np.cumsum(delta[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's part ``first[i]:first[i + 1]``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def spaced_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, and where each starts in them (and where the last ends)."""
    length = words.end - words.start
    start = np.zeros(len(length) + 1, np.int64)
    np.cumsum(length + 1, out=start[1:])
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start] += 1
    edge[words.end] -= 1
    data = np.full(start[-1], 32, np.uint8)
    letters = np.ones(len(data), bool)
    letters[start[1:] - 1] = False
    data[letters] = words.data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]
    return data, start
