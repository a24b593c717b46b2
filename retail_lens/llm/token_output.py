"""Token-id output compressed by a static range asymmetric numeral system.

A corpus is tokenized in the order of its ids and written as independent blocks
of whole documents. All blocks share one frequency table, counted over the whole
corpus. The ids of a block are dealt over ``lanes`` interleaved coder states
that write to one stream of 32-bit words. Checkpoints inside a block hold all
states and the position in the stream, so that its parts can be decoded at the
same time; a checksum guards each part.

The files are Parquet: ``blocks`` has a row per block, ``frequencies`` a row per id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, saved, schema_of, to_arrow_schema
from retail_lens.llm.unit_cache import UnitCache, marked_places
from retail_lens.llm.words import blocks, find_words, text_bytes
from retail_lens.session import new_work_dir


@dataclass(frozen=True)
class TokenFormat:
    """``end_id`` closes each document; a block holds about ``block_ids`` ids with a checkpoint every ``part_ids``."""

    end_id: int = 2
    precision: int = 20
    lanes: int = 1024
    block_ids: int = 1 << 20
    part_ids: int = 1 << 19


_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
#: White space beyond ASCII, which the tokenizer's word pattern treats as white space too.
_WIDE_SPACE = "\x85\xa0                　"
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[i for i in range(128) if chr(i).isalnum()]] = True
_MARK[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'"]] = True


class FrequencyTable:
    """Shares of ids out of 2**precision; every id that occurs has one at least."""

    def __init__(self, counts: np.ndarray, precision: int) -> None:
        self.precision, total = precision, 1 << precision
        there = counts > 0
        share = np.where(there, np.maximum(1, counts * ((total - there.sum()) / max(counts.sum(), 1))), 0).astype(np.int64)
        if there.any():
            largest = int(np.argmax(share))
            share[largest] += total - share.sum()
            if share[largest] < 1:
                raise ValueError("more distinct ids than the precision has room for")
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(share), dtype=np.int32), share)


def encode_ids(ids: np.ndarray, table: FrequencyTable, fmt: TokenFormat) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stream of words, the states at the start of each part, and where in the stream each part starts.

    The last step may have fewer ids than lanes; they use the first lanes.
    """
    lanes, shift = fmt.lanes, np.uint64(table.precision)
    steps = -(-len(ids) // lanes)
    per_part = fmt.part_ids // lanes
    state = np.full(lanes, _LOW, np.uint64)
    share, start = table.share[ids], table.start[ids]
    limit = share << np.uint64(63 - table.precision)
    words, sizes, states = [], np.zeros(steps, np.int64), []
    for step in range(steps - 1, -1, -1):
        part = slice(step * lanes, min((step + 1) * lanes, len(ids)))
        x = state[: part.stop - part.start]
        full = x >= limit[part]
        out = x[full]
        words.append(out.astype(np.uint32))
        sizes[step] = len(out)
        x[full] = out >> _WORD
        whole, rest = np.divmod(x, share[part])
        x[:] = (whole << shift) + rest + start[part]
        if step % per_part == 0:
            states.append(state.copy())
    begin = np.cumsum(sizes) - sizes
    stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    return stream, np.array(states[::-1], np.uint64).reshape(-1, lanes), begin[::per_part]


def decode_part(n: int, state: np.ndarray, stream: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """``n`` ids from a checkpoint's states and the stream from there on."""
    lanes, shift, mask = len(state), np.uint64(table.precision), np.uint64((1 << table.precision) - 1)
    state, out, at = state.copy(), np.empty(n, np.int32), 0
    for begin in range(0, n, lanes):
        x = state[: min(lanes, n - begin)]
        slot = x & mask
        ids = table.symbol[slot]
        out[begin : begin + len(x)] = ids
        x[:] = table.share[ids] * (x >> shift) + slot - table.start[ids]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | stream[at : at + len(low)]
        at += len(low)
    return out


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer, a cache of its ids by word, and the texts of its added tokens, which it finds before it splits words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    return encode, UnitCache(encode), added


def tokenize(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and how many each text has.

    The tokenizer splits text into words before it joins bytes. It always splits
    before the white space that follows a word, and between an ASCII letter or
    digit and a mark other than an apostrophe; the units between those places are
    encoded once. Texts with white space beyond ASCII or with an added token, such
    as an end mark, are encoded as they are.
    """
    encode, cache, added = _tokenizer(path)
    data, offset = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    words = find_words(texts)
    marks = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    start = marked_places(len(data), offset[:-1], words.end, marks)
    ids, size = cache.ids(data, start, np.append(start[1:], len(data)))
    total = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(np.append(start, len(data)), offset)]
    n = np.diff(total)
    raw = data.tobytes()
    whole = [token for token in added if token.encode() in raw]
    if whole or not raw.isascii():
        wide = [*whole, *_WIDE_SPACE]
        odd = [i for i, t in enumerate(texts.to_pylist()) if t and any(c in t for c in (whole if t.isascii() else wide))]
        if odd:
            parts = [ids[a:b] for a, b in zip(total[:-1], total[1:])]
            for i, one in zip(odd, encode([texts[i].as_py() for i in odd])):
                parts[i], n[i] = np.array(one, np.int32), len(one)
            ids = np.concatenate(parts)
    return ids, n


_BLOCKS = (
    "first_id long, n_ids long, docs binary, lengths binary, stream binary, states binary, begins binary, checksums binary"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
    fmt: TokenFormat | None = None,
) -> None:
    """Tokenize ``docs`` and write them to ``folder`` in ascending order of their ids.

    Ids are whole numbers; rows without one come first. A NULL or empty text has
    only the end id. Repeated rows are written as often as they occur. An empty
    table gives files without blocks.
    """
    fmt = fmt or TokenFormat()
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    coded = schema_of("id binary, n binary, ids binary")
    arrow = to_arrow_schema(coded)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for block in blocks(batches, "text"):
            ids, n = tokenize(block.column(1), tokenizer_file)
            ids = np.insert(ids, np.cumsum(n), fmt.end_id)
            keys = block.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            yield batch_of(arrow, [keys.tobytes()], [(n + 1).tobytes()], [pack(_planes(ids))])

    # The checkpoint keeps the order of the range partitions, and cuts them off from tokenizing again.
    ordered = saved(map_batches(docs.repartitionByRange("id").sortWithinPartitions("id"), tokens, coded))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column(2).to_pylist():
                more = np.bincount(_from_planes(packed))
                if len(more) > len(total):
                    more, total = total, more
                total[: len(more)] += more
        there = np.flatnonzero(total)
        part = TaskContext.get().partitionId()
        yield batch_of(counted, [-1 - part, *there], [int(total.sum()), *total[there]])

    kind = schema_of("token long, n long")
    counted = to_arrow_schema(kind)
    # One row per id of the vocabulary, and one per partition for its size.
    sums = map_batches(ordered, count, kind).groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    parts = sums[sums.token < 0].sort_values("token", ascending=False)
    begins = dict(zip((-1 - parts.token).tolist(), (parts.n.cumsum() - parts.n).tolist()))
    found = sums[sums.token >= 0].sort_values("token")
    spark.createDataFrame(found, kind).coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast((found.token.to_numpy(np.int64), found.n.to_numpy(np.int64)))
    schema = schema_of(_BLOCKS)
    to_arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(*shared.value, fmt.precision)
        at, held, size = begins.get(TaskContext.get().partitionId(), 0), [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append((np.frombuffer(row["id"], np.int64), np.frombuffer(row["n"], np.int64), _from_planes(row["ids"])))
                size += len(held[-1][2])
                if size >= fmt.block_ids:
                    yield _block(to_arrow, at, held, table, fmt)
                    at, held, size = at + size, [], 0
        if held:
            yield _block(to_arrow, at, held, table, fmt)

    map_batches(ordered, write, schema).write.parquet(f"{folder}/blocks")


_NO_ID = -(1 << 63)


def _planes(ids: np.ndarray) -> bytes:
    """Low halves, then high halves, as general compressors like them apart."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


@lru_cache(maxsize=1)
def _cached_table(tokens: bytes, counts: bytes, precision: int) -> FrequencyTable:
    at = np.frombuffer(tokens, np.int64)
    full = np.zeros(int(at.max()) + 1 if len(at) else 1, np.int64)
    full[at] = np.frombuffer(counts, np.int64)
    return FrequencyTable(full, precision)


def _table(tokens: np.ndarray, counts: np.ndarray, precision: int) -> FrequencyTable:
    return _cached_table(tokens.tobytes(), counts.tobytes(), precision)


def _block(schema: pa.Schema, at: int, held: list, table: FrequencyTable, fmt: TokenFormat) -> pa.RecordBatch:
    docs, lengths, ids = (np.concatenate(c) for c in zip(*held))
    stream, states, begins = encode_ids(ids, table, fmt)
    sums = [zlib.crc32(ids[i : i + fmt.part_ids].astype("<u4")) for i in range(0, len(ids), fmt.part_ids)]
    return batch_of(
        schema, [at], [len(ids)], [docs.tobytes()], [lengths.tobytes()], [stream.tobytes()], [states.tobytes()],
        [begins.tobytes()], [np.array(sums, np.int64).tobytes()],
    )


def read_token_files(spark: SparkSession, folder: str, fmt: TokenFormat | None = None) -> DataFrame:
    """Documents of the files in ``folder``: doc_id, start (ids before the document), n_tokens and ids (32-bit, little-endian).

    A part whose ids don't match its checksum raises an error.
    """
    fmt = fmt or TokenFormat()
    found = spark.read.parquet(f"{folder}/frequencies").orderBy("token").toPandas()
    shared = spark.sparkContext.broadcast((found.token.to_numpy(np.int64), found.n.to_numpy(np.int64)))
    schema = schema_of("doc_id long, start long, n_tokens long, ids binary")
    to_arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(*shared.value, fmt.precision)
        for batch in batches:
            for row in batch.to_pylist():
                yield _documents(to_arrow, row, table, fmt)

    return map_batches(spark.read.parquet(f"{folder}/blocks"), read, schema)


def _documents(schema: pa.Schema, row: dict, table: FrequencyTable, fmt: TokenFormat) -> pa.RecordBatch:
    stream = np.frombuffer(row["stream"], np.uint32)
    states = np.frombuffer(row["states"], np.uint64).reshape(-1, fmt.lanes)
    begins, sums = np.frombuffer(row["begins"], np.int64), np.frombuffer(row["checksums"], np.int64)
    parts = []
    for i, state in enumerate(states):
        n = min(fmt.part_ids, row["n_ids"] - i * fmt.part_ids)
        parts.append(decode_part(n, state, stream[begins[i] :], table).astype("<u4"))
        if zlib.crc32(parts[-1]) != sums[i]:
            raise ValueError(f"ids from {row['first_id'] + i * fmt.part_ids} on do not match their checksum")
    data = b"".join(parts)
    docs, n = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["lengths"], np.int64)
    end = np.cumsum(n)
    ids = [data[4 * a : 4 * b] for a, b in zip((end - n).tolist(), end.tolist())]
    return batch_of(schema, pa.array(docs, mask=docs == _NO_ID), row["first_id"] + end - n, n, ids)


def token_files_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all texts of ``documents`` as token files and return a digest of what is read back.

    ``tokenizer_file`` defaults to the byte-level vocabulary in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, path)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
