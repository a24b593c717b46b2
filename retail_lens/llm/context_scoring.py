"""Language-model scores by context-tree weighting, beside a word-frequency score.

Bytes are predicted bit by bit. Every context of up to ``depth`` bytes keeps
Krichevsky-Trofimov estimates for the 255 bit decisions of the next byte, and
context-tree weighting mixes the estimates of all depths by how well each
explained the training text. Every context that occurs has a node, so the tree
grows with the corpus and is never in one place: it is split by the last two
bytes of the contexts. Only the nodes of contexts that short, whose number has a
fixed bound, are joined centrally. Texts ask for the chances of the contexts and
bytes (grams) that they have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, saved, schema_of, to_arrow_schema
from retail_lens.llm.words import blocks, find_words, text_bytes, word_hashes


@dataclass(frozen=True)
class ContextSettings:
    """Contexts have up to ``depth`` bytes, 2 at least; a task weighs about ``part_grams`` different grams.

    One row in ``folds``, by the checksum of its id, is held out from training.
    """

    depth: int = 5
    part_grams: int = 100_000
    folds: int = 10
    bucket_pairs: int = 4_000_000


_NO_ID = -(1 << 63)


def _lower(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offset = text_bytes(texts)
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8), offset


def _padded(data: np.ndarray, offset: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with zeros around them, the places of their bytes and end marks, and where each text's begin."""
    n = len(offset) - 1
    place = np.arange(len(data)) + np.repeat(np.arange(n) * depth + depth, np.diff(offset))
    out = np.zeros(len(data) + (n + 1) * depth, np.uint8)
    out[place] = data
    ends = offset[1:] + np.arange(n) * depth + depth
    return out, np.insert(place, offset[1:], ends), offset + np.arange(n + 1)


def _grams(data: np.ndarray, offset: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of the texts with the ``depth`` bytes before it, as one number, and where each text's begin."""
    padded, place, first = _padded(data, offset, depth)
    wide = padded.astype(np.uint64)
    gram = np.zeros(len(wide) - depth, np.uint64)
    for begin in range(depth + 1):
        gram <<= np.uint64(8)
        gram |= wide[begin : begin + len(gram)]
    return gram[place - depth], first


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series from x + 6 on, brought back by the recurrence."""
    below = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - below


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a whole sequence under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _climb(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighed: np.ndarray, depths: range) -> tuple:
    """Weigh ever shorter contexts. A key is a context and, in its last byte, a bit decision.

    Returns the shortest contexts' keys, counts and log probabilities, and all
    levels from the longest contexts on: counts, the weight of the node's own
    estimate, and the place of each longer context's parent.
    """
    levels = [(zeros, ones, np.ones(len(key)), None)]
    for depth in depths:
        key, parent = np.unique((key >> 8 & (1 << 8 * depth) - 1) << 8 | key & 255, return_inverse=True)
        zeros, ones, split = (np.bincount(parent, x, minlength=len(key)) for x in (zeros, ones, weighed))
        own = _log_kt(zeros, ones)
        weighed = np.logaddexp(own, split) - np.log(2)
        levels.append((zeros, ones, np.exp(own - np.log(2) - weighed), parent))
    return (key, zeros, ones, weighed), levels


def _descend(levels: list[tuple], mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the estimates from the shortest contexts on: probability of a one so far, and the weight left for longer contexts."""
    for zeros, ones, stop, parent in reversed(levels):
        mixed, left = mixed + left * stop * (ones + 0.5) / (zeros + ones + 1), left * (1 - stop)
        if parent is not None:
            mixed, left = mixed[parent], left[parent]
    return mixed, left


def _subtrees(gram: np.ndarray, n: np.ndarray, depth: int) -> Iterator[tuple]:
    """For each of the eight bits of the next byte: the grams' bits and nodes, and what ``_climb`` finds down to two bytes."""
    byte = gram & 255 | 256
    for bit in range(8):
        one = byte >> (7 - bit) & 1
        key, node = np.unique(gram >> 8 << 8 | byte >> (8 - bit), return_inverse=True)
        zeros, ones = (np.bincount(node, n * x, minlength=len(key)) for x in (1 - one, one))
        yield one, node, *_climb(key, zeros, ones, _log_kt(zeros, ones), range(depth - 1, 1, -1))


def weigh_short(gram: np.ndarray, n: np.ndarray, depth: int) -> list[np.ndarray]:
    """Keys, counts and log probabilities of the two-byte contexts of ``gram``, which has all grams of each."""
    return [np.concatenate(c) for c in zip(*(short for *_, short, _ in _subtrees(gram, n, depth)))]


def join_short(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighed: np.ndarray) -> tuple[np.ndarray, ...]:
    """The top of the tree: sorted keys of all two-byte contexts, and what shorter contexts mix into each and leave to it."""
    order = np.argsort(key)
    (top, *_), levels = _climb(*(x[order] for x in (key, zeros, ones, weighed)), range(1, -1, -1))
    return key[order], *_descend(levels[1:], np.zeros(len(top)), np.ones(len(top)))


def gram_chances(gram: np.ndarray, n: np.ndarray, depth: int, top: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 probability of each gram's last byte after the others."""
    total = np.zeros(len(gram))
    for one, node, (key, *_), levels in _subtrees(gram, n, depth):
        at = np.searchsorted(top[0], key)
        chance = _descend(levels, top[1][at], top[2][at])[0][node]
        total += np.log10(np.where(one == 1, chance, 1 - chance))
    return total


_PARTS = "block long, bucket int, packed binary"
_COUNTS = f"{_PARTS}, train_tokens long, train_words long"
_SCORES = "id long, train boolean, n_tokens long, n_known long, logs double, score double, size long"


def _join_arrays(parts: list[np.ndarray], level: int = 1) -> bytes:
    """Arrays in one compressed piece, equal bytes of all numbers side by side: the upper ones vary little."""
    sizes = np.array([len(p) for p in parts], np.int64)
    planes = (np.ascontiguousarray(p).view(np.uint8).reshape(len(p), p.itemsize).T.tobytes() for p in parts)
    return zstandard.ZstdCompressor(level=level).compress(sizes.tobytes() + b"".join(planes))


def _split_arrays(packed: bytes, kinds: tuple[type, ...]) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    at, parts = 8 * len(kinds), []
    for size, kind in zip(np.frombuffer(data, np.int64, len(kinds)).tolist(), kinds):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, np.uint8, size * width, at).reshape(width, size)
        parts.append(np.frombuffer(planes.T.tobytes(), kind))
        at += planes.nbytes
    return parts


#: In place of a bucket: the row with the texts of a block. In place of a block: the row with what a bucket knows.
_OWN = -1
#: Text bytes whose different words and grams are listed together; larger blocks repeat fewer of them.
_TEXT_BYTES = 8 << 20


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for block in blocks(batches, "text"):
        held.append(block)
        size += block.nbytes
        if size >= _TEXT_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and ends of the texts, and where each text's begin. An end is the word with hash 0."""
    words = find_words(texts)
    return np.insert(word_hashes(words), words.first[1:], 0), words.first + np.arange(len(words.first))


def _text_parts(data: np.ndarray, offset: np.ndarray) -> Iterator[pa.Array]:
    texts = pa.LargeStringArray.from_buffers(len(offset) - 1, pa.py_buffer(offset), pa.py_buffer(data))
    return (part.column(0) for part in blocks(iter([pa.record_batch([texts], ["text"])]), "text"))


class _Listed:
    """The different keys of a block's texts in order, and where the texts have them.

    ``keys_of`` gives the keys of some texts and where each text's begin; it gets a
    part of the texts at a time, so that only short numbers are held for all.
    """

    def __init__(
        self, data: np.ndarray, offset: np.ndarray, keys_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        parts = []
        for texts in _text_parts(data, offset):
            keys, first = keys_of(texts)
            listed = pa.array(keys).dictionary_encode()
            parts.append((listed.dictionary.to_numpy(), listed.indices.to_numpy(), first))
        self.keys = np.unique(np.concatenate([found for found, *_ in parts]))
        self._parts = [(np.searchsorted(self.keys, found), place, first) for found, place, first in parts]

    def count(self, train: np.ndarray) -> np.ndarray:
        """How often the texts that train have each key."""
        n, row = np.zeros(len(self.keys), np.int64), 0
        for at, place, first in self._parts:
            to = row + len(first) - 1
            n[at] += np.bincount(place, np.repeat(train[row:to], np.diff(first)), len(at)).astype(np.int64)
            row = to
        return n

    def sum(self, values: np.ndarray) -> np.ndarray:
        """For each text the sum of its keys' values."""
        return np.concatenate(
            [np.add.reduceat(values[at][place], first[:-1], dtype=np.float64) for at, place, first in self._parts]
        )


_TEXT_KINDS = (np.int64, np.bool_, np.int64, np.uint8)


def _pack_words(n_buckets: int, schema: pa.Schema):
    """For each block its texts in lower case, and its different words with their frequency in training rows by bucket.

    Buckets are ranges of the words' hashes, so the words of a block follow each
    other by bucket. However frequent a word is, a block sends it once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(_joined(batches)):
            data, offset = _lower(block.column("text"))
            ids, train = (block.column(c).to_numpy(zero_copy_only=False) for c in ("id", "train"))
            words = _Listed(data, offset, _word_keys)
            hashes, trained = words.keys, words.count(train)
            bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=n_buckets))
            parts = [_join_arrays([hashes[a:b], trained[a:b]]) for a, b in zip(edges, edges[1:])]
            own = _join_arrays([ids, train, offset, data], level=3)
            name = (TaskContext.get().partitionId() << 32) + number
            yield batch_of(schema, [name] * len(edges), [_OWN, *bucket[edges[:-1]]], [own, *parts])

    return pack


def _count_words(schema: pa.Schema):
    """Frequencies of a bucket's words in all training rows, sent back to each block for the words that it has."""

    def count(bucket: pa.Table) -> pa.Table:
        parts = [_split_arrays(packed, (np.uint64, np.int64)) for packed in bucket.column("packed").to_pylist()]
        hashes, trained = (np.concatenate(c) for c in zip(*parts))
        found, word = np.unique(hashes, return_inverse=True)
        total = np.bincount(word, trained, minlength=len(found)).astype(np.int64)
        edges = np.cumsum([0, *(len(p[0]) for p in parts)])
        packed = [_join_arrays([total[word[a:b]]]) for a, b in zip(edges, edges[1:])]
        sums = [[int(x)] + [0] * (len(parts) - 1) for x in (total.sum(), (total > 0).sum())]
        columns = (bucket.column(c).combine_chunks() for c in ("block", "bucket"))
        return pa.Table.from_batches([batch_of(schema, *columns, packed, *sums)])

    return count


def _by_bucket(gram: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of sorted grams by a hash of their context, the buckets there are, and where each begins and the last ends."""
    spread = (gram >> np.uint64(8)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    bucket = (spread * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=n_buckets))
    return order, bucket[order][edges[:-1]], edges


def _pack_sorted(gram: np.ndarray, values: np.ndarray) -> bytes:
    """Steps between sorted grams, and a value for each."""
    return _join_arrays([np.diff(gram, prepend=np.uint64(0)), values])


def _unpack_sorted(packed: bytes, kind: type) -> tuple[np.ndarray, np.ndarray]:
    steps, values = _split_arrays(packed, (np.uint64, kind))
    return np.cumsum(steps, dtype=np.uint64), values


def _count_grams(data: np.ndarray, offset: np.ndarray, train: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The different grams of the texts in order, and how often the texts that train have each: sorting is the fastest way."""
    parts, row = [], 0
    for texts in _text_parts(data, offset):
        gram, first = _grams(*text_bytes(texts), depth)
        gram = gram << np.uint64(1) | np.repeat(train[row : row + len(texts)], np.diff(first))
        row += len(texts)
        gram.sort()
        begin = np.flatnonzero(np.concatenate([[True], gram[1:] >> np.uint64(1) != gram[:-1] >> np.uint64(1)]))
        parts.append((gram[begin] >> np.uint64(1), np.add.reduceat(gram & np.uint64(1), begin)))
    grams, n = (np.concatenate(c) for c in zip(*parts))
    found, gram = np.unique(grams, return_inverse=True)
    return found, np.bincount(gram, n).astype(np.int32)


def _gram_keys(depth: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    return lambda texts: _grams(*text_bytes(texts), depth)


def _pack_grams(n_buckets: int, depth: int, schema: pa.Schema):
    """For each block of texts its different grams with their number in training rows by bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("block").to_pylist(), batch.column("packed")):
                _, train, offset, data = _split_arrays(packed.as_py(), _TEXT_KINDS)
                gram, trained = _count_grams(data, offset, train, depth)
                order, bucket, edges = _by_bucket(gram, n_buckets)
                gram, trained = gram[order], trained[order]
                parts = [_pack_sorted(gram[a:b], trained[a:b]) for a, b in zip(edges, edges[1:])]
                yield batch_of(schema, [name] * len(bucket), bucket, parts)

    return pack


#: Groups of two-byte contexts, by a hash of them. Those of a group stay together.
_CONTEXT_GROUPS = 2048


def _sum_grams(schema: pa.Schema):
    """The different grams of a bucket with their number in all training rows, by group of their last two context bytes."""

    def add(bucket: pa.Table) -> pa.Table:
        parts = [_unpack_sorted(packed, np.int32) for packed in bucket.column("packed").to_pylist()]
        grams, n = (np.concatenate(c) for c in zip(*parts))
        found, gram = np.unique(grams, return_inverse=True)
        n = np.bincount(gram, n).astype(np.int64)
        group = ((found >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(40503) >> np.uint64(5)).astype(np.int64) % _CONTEXT_GROUPS
        order = np.argsort(group, kind="stable")
        found, n, group = found[order], n[order], group[order]
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=_CONTEXT_GROUPS))
        packed = [_pack_sorted(found[a:b], n[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.Table.from_batches([batch_of(schema, group[edges[:-1]], np.diff(edges), packed)])

    return add


def _answer(schema: pa.Schema):
    """The chances of each block's grams, in their order, from all chances of the bucket."""

    def answer(bucket: pa.Table) -> pa.Table:
        rows = bucket.select(["block", "bucket", "packed"]).to_pylist()
        known = [_unpack_sorted(r["packed"], np.float32) for r in rows if r["block"] == _OWN]
        grams, chance = (np.concatenate(c) for c in zip(*known))
        order = np.argsort(grams)
        grams, chance = grams[order], chance[order]
        asked = [r for r in rows if r["block"] != _OWN]
        found = [chance[np.searchsorted(grams, _unpack_sorted(r["packed"], np.int32)[0])] for r in asked]
        return pa.Table.from_batches(
            [batch_of(schema, [r["block"] for r in asked], [r["bucket"] for r in asked], [_join_arrays([x]) for x in found])]
        )

    return answer


def _score_blocks(n_buckets: int, depth: int, schema: pa.Schema):
    """Add up the words and grams of each text of a block. Buckets from ``n_buckets`` on are those of grams."""

    def score(block: pa.Table) -> pa.Table:
        own, *found = sorted(block.select(["bucket", "packed"]).to_pylist(), key=lambda r: r["bucket"])
        ids, train, offset, data = _split_arrays(own["packed"], _TEXT_KINDS)
        words = _Listed(data, offset, _word_keys)
        total = np.concatenate([_split_arrays(r["packed"], (np.int64,))[0] for r in found if r["bucket"] < n_buckets])
        tokens, known, logs = (words.sum(x) for x in (np.ones(len(total)), total > 0, np.log10(total + 0.1)))
        grams = _Listed(data, offset, _gram_keys(depth))
        chance = np.empty(len(grams.keys), np.float32)
        chance[_by_bucket(grams.keys, n_buckets)[0]] = np.concatenate(
            [_split_arrays(r["packed"], (np.float32,))[0] for r in found if r["bucket"] >= n_buckets]
        )
        whole = [x.astype(np.int64) for x in (tokens, known)]
        return pa.Table.from_batches([batch_of(schema, ids, train, *whole, logs, grams.sum(chance), np.diff(offset))])

    return score


def _gram_answers(texts: DataFrame, n_buckets: int, settings: ContextSettings) -> DataFrame:
    """For every block of ``texts`` the chances of its grams by bucket, by the tree of the training rows."""
    spark, depth = texts.sparkSession, settings.depth
    parts, counts = schema_of(_PARTS), schema_of("context int, size long, packed binary")
    short = schema_of("key long, zeros double, ones double, weighed double")
    to_parts, to_short = to_arrow_schema(parts), to_arrow_schema(short)
    asked = saved(map_batches(texts, _pack_grams(n_buckets, depth, to_parts), parts))
    grams = saved(asked.groupBy("bucket").applyInArrow(_sum_grams(to_arrow_schema(counts)), counts))
    n_grams = grams.agg(F.sum("size")).first()[0] or 0
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_grams // settings.part_grams)
    by_context = grams.withColumn("part", F.pmod("context", F.lit(n_parts))).groupBy("part")

    def arrays(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [_unpack_sorted(packed, np.int64) for packed in part.column("packed").to_pylist()]
        gram, n = (np.concatenate(c) for c in zip(*found))
        return gram.astype(np.int64), n

    def weigh(part: pa.Table) -> pa.Table:
        return pa.Table.from_batches([batch_of(to_short, *weigh_short(*arrays(part), depth))])

    # At most 255 decisions for each of 65,536 contexts, however large the corpus.
    found = by_context.applyInArrow(weigh, short).toPandas()
    top = spark.sparkContext.broadcast(join_short(*(found[c].to_numpy() for c in short.names)))

    def chances(part: pa.Table) -> pa.Table:
        gram, n = arrays(part)
        chance = gram_chances(gram, n, depth, top.value).astype(np.float32)
        order = np.argsort(gram)
        gram, chance = gram[order].astype(np.uint64), chance[order]
        order, bucket, edges = _by_bucket(gram, n_buckets)
        gram, chance = gram[order], chance[order]
        packed = [_pack_sorted(gram[a:b], chance[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.Table.from_batches([batch_of(to_parts, [_OWN] * len(bucket), bucket, packed)])

    return asked.union(by_context.applyInArrow(chances, parts)).groupBy("bucket").applyInArrow(_answer(to_parts), parts)


def score_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", settings: ContextSettings | None = None
) -> DataFrame:
    """Log probability of every text under both models, learned from the rows that are not held out.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score,
    score and bits_per_byte; other columns are ignored. Ids are whole numbers or
    NULL. A NULL text counts as empty: only its end is scored. Repeated rows
    count as often in training and get the same scores.

    The texts are stored once, in blocks. Each block asks for its different words
    and grams, and the answers come back to its texts.
    """
    settings = settings or ContextSettings()
    text = F.coalesce(F.col(text_column), F.lit(""))
    held_out = F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % settings.folds == 0
    rows = docs.select(
        text.alias("text"), F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), (~held_out).alias("train")
    )
    n_buckets = max(4, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (8 * settings.bucket_pairs))
    parts, counts, scores = schema_of(_PARTS), schema_of(_COUNTS), schema_of(_SCORES)
    packed = saved(map_batches(rows, _pack_words(n_buckets, to_arrow_schema(parts)), parts))
    texts = packed.where(F.col("bucket") == _OWN)
    counted = saved(
        packed.where(F.col("bucket") != _OWN).groupBy("bucket").applyInArrow(_count_words(to_arrow_schema(counts)), counts)
    )
    total = counted.agg(F.sum("train_tokens"), F.sum("train_words")).first()
    n, different = total[0] or 0, total[1] or 0
    of_grams = _gram_answers(texts, n_buckets, settings).withColumn("bucket", F.col("bucket") + n_buckets)
    scored = (
        texts.union(counted.select(*parts.names))
        .union(of_grams)
        .groupBy("block")
        .applyInArrow(_score_blocks(n_buckets, settings.depth, to_arrow_schema(scores)), scores)
    )
    share = F.log10(F.lit(n + 0.1 * (different + 1)))
    return scored.select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_column),
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * share).alias("base_score"),
        "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("size") + 1)).alias("bits_per_byte"),
    )


def document_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents``."""
    return score_documents(read_table(spark, folder, "documents"))
