"""Substring deduplication by super-k-mer partitioning.

A window is a run of consecutive words of one text; a window whose word
sequence starts more than once in the corpus is repeated, and every word it
covers is removed. Equal windows share their minimiser, the smallest hash of
the short word groups inside. Neighbouring windows mostly share it too, so each
run of them travels as one packed string to the minimiser's bucket. There the
windows are sorted by hash, and equal neighbours are compared byte by byte.
What a bucket finds goes back to the documents packed by blocks of documents, not
as a row for every run of windows.

A minimiser that holds a large part of the corpus would fill one bucket. Its
windows travel one by one to buckets chosen by the whole window instead, and
those that a task holds several times are settled there: only one of them goes
on, to meet its copies from other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, schema_of, schema_with_id, to_arrow_schema
from retail_lens.llm.words import (
    Words,
    blocks,
    covered,
    find_words,
    mix,
    per_text,
    range_hashes,
    repeated,
    sliding_min,
    spaced_words,
    window_starts,
    word_hashes,
)


@dataclass(frozen=True)
class RepeatRules:
    """``window`` words must repeat; minimisers are hashes of ``group`` words.

    A minimiser that starts at least one in ``hot_share`` of all packed strings
    is spread. ``bucket_words`` is the number of packed words meant for a bucket.
    """

    window: int = 35
    group: int = 4
    hot_share: int = 2000
    bucket_words: int = 4_000_000
    packed_bytes: int = 48 << 20


_NO_ID = -(1 << 63)
_PACKED = "bucket int, id binary, checksum binary, first binary, windows binary, words binary"
_REPEATS = "block int, id binary, checksum binary, first binary, windows binary"
_RUNS = "found_id long, found_checksum long, runs array<struct<first: int, windows: int>>"


def _runs(words: Words, rules: RepeatRules, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: first word, number of windows, key, and whether it is a spread one."""
    at = window_starts(words, rules.window)
    if not len(at):
        return at, at, at.astype(np.uint64), at.astype(bool)
    hashes = word_hashes(words)
    group = np.arange(len(hashes) - rules.group + 1)
    keys = sliding_min(range_hashes(hashes, group, group + rules.group), rules.window - rules.group + 1)[at]
    spread = np.isin(keys, hot) if len(hot) else np.zeros(len(at), bool)
    if spread.any():
        keys[spread] = range_hashes(hashes, at[spread], at[spread] + rules.window)
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1) | spread[1:]
    start = np.flatnonzero(new)
    return at[start], np.diff(np.append(start, len(at))), keys[start], spread[start]


class _Buckets:
    """Packed strings by bucket, until there are enough to compress well."""

    def __init__(self) -> None:
        self.size, self.parts = 0, {}

    def add(self, bucket: np.ndarray, columns: list[np.ndarray], texts: list[bytes]) -> None:
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            rows = order[a:b]
            text = b" ".join([texts[i] for i in rows.tolist()])
            self.size += len(text)
            self.parts.setdefault(int(bucket[rows[0]]), []).append(([c[rows] for c in columns], text))

    def flush(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        rows = []
        for bucket, parts in self.parts.items():
            columns = [pack(np.concatenate(c).tobytes()) for c in zip(*(p[0] for p in parts))]
            rows.append((bucket, *columns, pack(b" ".join(p[1] for p in parts))))
            if len(rows) == 64:
                yield batch_of(schema, *zip(*rows))
                rows = []
        if rows:
            yield batch_of(schema, *zip(*rows))
        self.size, self.parts = 0, {}


def _survey(keyed: DataFrame, rules: RepeatRules) -> tuple[np.ndarray, int]:
    """Minimisers that hold a large share of the packed strings, and the number of words that will travel.

    A key with one in ``hot_share`` of all strings has that share in some block
    at least, so blocks report only keys with half of it. The reports kept are
    at most twice ``hot_share``.
    """
    none = np.empty(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            _, windows, keys, _ = _runs(find_words(block.column(2)), rules, none)
            found, n = np.unique(keys, return_counts=True)
            often = 2 * rules.hot_share * n >= max(len(keys), 1)
            yield batch_of(
                to_arrow,
                [None, *found[often].view(np.int64).tolist()],
                [len(keys), *n[often].tolist()],
                [int(windows.sum()) + (rules.window - 1) * len(keys)] + [0] * int(often.sum()),
            )

    schema = schema_with_id(keyed.select(F.lit(0).cast("long").alias("key")), "key", "strings long, words long")
    to_arrow = to_arrow_schema(schema)
    sums = map_batches(keyed, count, schema).groupBy("key").agg(F.sum("strings").alias("strings"), F.sum("words").alias("words"))
    # At most 2 * hot_share keys can have the least share; the row without a key has the totals.
    most = sums.orderBy(F.desc("strings"), F.asc_nulls_first("key")).limit(2 * rules.hot_share + 1).collect()
    if not most or not most[0].strings:
        return none, 0
    total = most[0]
    least = max(2.0, total.strings / (2 * rules.hot_share))
    hot = [r.key for r in most[1:] if r.strings >= least]
    # In a small corpus every share is large, though no bucket is: there nothing needs to be spread.
    return (np.array(hot, np.int64).view(np.uint64) if total.words > rules.bucket_words else none), total.words


def _pack(rules: RepeatRules, hot: np.ndarray, n_buckets: int, schema: pa.Schema):
    """Packed strings of all windows, compressed together for each bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, seen = _Buckets(), _Seen()
        for block in blocks(batches, "text"):
            words = find_words(block.column(2))
            first, windows, keys, spread = _runs(words, rules, hot)
            if not len(first):
                continue
            text = np.searchsorted(words.first, first, "right") - 1
            ids = block.column(0).to_numpy(zero_copy_only=False)[text]
            sums = block.column(1).to_numpy(zero_copy_only=False)[text]
            place = first - words.first[text]
            data, start = spaced_words(words)
            spaced, end = data.tobytes(), start[first + windows + rules.window - 1] - 1
            texts = [spaced[a:b] for a, b in zip(start[first].tolist(), end.tolist())]
            bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
            columns = [ids, sums, place, windows]
            if spread.any():
                goes, settled = seen.sift(np.flatnonzero(spread).tolist(), texts, ids, sums, place, len(first))
                buckets.add(bucket[goes], [c[goes] for c in columns], [texts[i] for i in goes.tolist()])
                if len(settled):
                    buckets.add(settled[:, 0] % n_buckets, list(settled.T), [b""] * len(settled))
            else:
                buckets.add(bucket, columns, texts)
            if buckets.size > rules.packed_bytes:
                yield from buckets.flush(schema)
        yield from buckets.flush(schema)

    return pack


class _Seen:
    """Spread windows that this task has sent on, so that their copies need not follow."""

    most = 200_000

    def __init__(self) -> None:
        self.sent: dict[bytes, tuple[int, int, int] | None] = {}

    def sift(
        self, spread: list[int], texts: list[bytes], ids: np.ndarray, sums: np.ndarray, place: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rows that go on, and (id, checksum, place, 0) of windows known to repeat."""
        goes, settled = np.ones(n, bool), []
        for i in spread:
            own = int(ids[i]), int(sums[i]), int(place[i])
            if texts[i] not in self.sent:
                if len(self.sent) >= self.most:  # what was sent is still counted in its bucket
                    self.sent.clear()
                self.sent[texts[i]] = own
                continue
            goes[i] = False
            settled.append((*own, 0))
            if earlier := self.sent[texts[i]]:
                settled.append((*earlier, 0))
                self.sent[texts[i]] = None
        return np.flatnonzero(goes), np.array(settled, np.int64).reshape(-1, 4)


def _count(rules: RepeatRules, n_blocks: int, schema: pa.Schema):
    """Sort the windows of one bucket and return those that occur twice or more, as runs packed by block."""

    def count(bucket: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        rows, texts, hashes, spans, size, n_rows = [], [], [], [], 0, 0
        for packed in bucket.to_pylist():
            columns = [np.frombuffer(unpack(packed[c]), np.int64) for c in ("id", "checksum", "first", "windows")]
            text, windows = unpack(packed["words"]), columns[3]
            rows.append(np.stack(columns))
            words = find_words(pa.array([text], pa.binary()).cast(pa.string()))
            length = np.where(windows > 0, windows + rules.window - 1, 0)
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            at = np.repeat(np.cumsum(length) - length, windows) + within
            hashes.append(range_hashes(word_hashes(words), at, at + rules.window))
            run = np.repeat(np.arange(n_rows, n_rows + len(windows)), windows)
            spans.append(np.stack([words.start[at] + size, words.end[at + rules.window - 1] + size, run, within]))
            texts.append(text)
            size, n_rows = size + len(text), n_rows + len(windows)
        row, (start, end, run, within) = np.concatenate(rows, 1), np.concatenate(spans, 1)
        twice = np.flatnonzero(_repeats(memoryview(b"".join(texts)), np.concatenate(hashes), start, end))
        new = np.ones(len(twice), bool)
        new[1:] = (run[twice][1:] != run[twice][:-1]) | (within[twice][1:] != within[twice][:-1] + 1)
        begin = np.flatnonzero(new)
        found = row[:, run[twice[begin]]]
        found[2] += within[twice[begin]]
        found[3] = np.diff(np.append(begin, len(twice)))
        settled = row[:, row[3] == 0]
        settled[3] = 1
        found = np.concatenate([found, settled], 1)
        block = (mix(found[0].view(np.uint64) ^ mix(found[1].view(np.uint64))) % np.uint64(n_blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        block, found = block[order], found[:, order]
        edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        parts = [[c[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])] for c in found]
        return pa.Table.from_batches([batch_of(schema, block[edges[:-1]], *parts)])

    return count


def _runs_by_text(schema: pa.Schema):
    """The repeated runs of a block's documents, one row for each; repeated rows share their runs."""

    def gather(block: pa.Table) -> pa.Table:
        columns = (b"".join(block.column(c).to_pylist()) for c in ("id", "checksum", "first", "windows"))
        runs = np.stack([np.frombuffer(c, np.int64) for c in columns])
        runs = runs[:, np.lexsort(runs[::-1])]
        changed = np.ones(runs.shape, bool)
        changed[:, 1:] = runs[:, 1:] != runs[:, :-1]
        runs, changed = runs[:, changed.any(0)], changed[:, changed.any(0)]
        text = np.flatnonzero(changed[:2].any(0))
        spans = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in runs[2:]], ["first", "windows"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(text, runs.shape[1]), pa.int32()), spans)
        return pa.Table.from_batches([batch_of(schema, *runs[:2, text], lists)])

    return gather


def _repeats(text: memoryview, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which windows have an equal one: neighbours in hash order whose bytes agree."""
    out = np.zeros(len(hashes), bool)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    left, right = order[same], order[same + 1]
    differ = []
    for a, b, i, j, k, m in zip(*(x.tolist() for x in (left, right, start[left], end[left], start[right], end[right]))):
        if text[i:j] == text[k:m]:
            out[a] = out[b] = True
        else:
            differ.append(a)
    for value in np.unique(hashes[differ]):  # different windows with one hash
        copies: dict[bytes, list[int]] = {}
        for a in np.flatnonzero(hashes == value).tolist():
            copies.setdefault(bytes(text[start[a] : end[a]]), []).append(a)
        for found in copies.values():
            out[found] = len(found) > 1
    return out


def _remove(rules: RepeatRules, schema: pa.Schema):
    """Cut the words that repeated windows cover."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = find_words(block.column(1))
            runs = block.column(2)
            text = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            run = runs.flatten()
            at = words.first[text] + run.field("first").to_numpy(zero_copy_only=False)
            size = run.field("windows").to_numpy(zero_copy_only=False) + rules.window - 1
            cut = covered(len(words.start), at, size)
            yield batch_of(
                schema, block.column(0), kept_texts(words, ~cut), np.diff(words.first), per_text(cut, words.first)
            )

    return remove


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, start = spaced_words(words)
    data = data[np.repeat(keep, np.diff(start))]
    size = np.zeros(len(start), np.int64)
    np.cumsum(np.where(keep, np.diff(start), 0), out=size[1:])
    offset = size[words.first]
    texts = pa.StringArray.from_buffers(
        len(offset) - 1, pa.py_buffer(offset.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())
    )
    return pc.utf8_rtrim(texts, " ")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: RepeatRules | None = None
) -> DataFrame:
    """Every text without the words of repeated windows.

    Returns the id, ``text`` (kept words joined by one space), n_words and
    n_removed; other columns are ignored. Ids are whole numbers or NULL. A NULL
    text counts as empty and gives an empty text. Texts shorter than a window
    stay whole. A repeated row is a copy like any other, so both lose the words
    of their windows. An empty table gives an empty result.
    """
    rules = rules or RepeatRules()
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = F.coalesce(F.col("id").cast("long"), F.lit(_NO_ID))
    # Rows that share an id but not the text are different documents.
    keyed = docs.select(key.alias("id"), F.crc32(F.coalesce("text", F.lit(""))).alias("checksum"), "text")
    hot, n_words = _survey(keyed, rules)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(least, n_words // rules.bucket_words)
    packed, repeats, runs = schema_of(_PACKED), schema_of(_REPEATS), schema_of(_RUNS)
    found = (
        map_batches(keyed, _pack(rules, hot, n_buckets, to_arrow_schema(packed)), packed)
        .groupBy("bucket")
        .applyInArrow(_count(rules, n_buckets, to_arrow_schema(repeats)), repeats)
        .groupBy("block")
        .applyInArrow(_runs_by_text(to_arrow_schema(runs)), runs)
    )
    joined = docs.withColumns({"key": key, "checksum": F.crc32(F.coalesce("text", F.lit("")))}).join(
        found, (F.col("key") == F.col("found_id")) & (F.col("checksum") == F.col("found_checksum")), "left"
    )
    kept = schema_with_id(docs, "id", "text string, n_words long, n_removed long")
    rest = map_batches(joined.select("id", "text", "runs"), _remove(rules, to_arrow_schema(kept)), kept)
    return rest.withColumnRenamed("id", id_column)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` without repeated passages, as a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
