"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Each text gets a 64-bit fingerprint by majority vote over the hashes of its word
shingles. Two fingerprints within the radius agree on at least one of
``radius + 1`` blocks of bits, so fingerprints are dealt into shards by the value
of each block. Every shard builds a BK-tree, whose children are keyed by their
Hamming distance to the parent, and follows only edges that can lead to a
fingerprint within the radius. Links then join into groups by star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, saved, schema_of, schema_with_id, to_arrow_schema
from retail_lens.llm.words import blocks, find_words, spaced_words


@dataclass(frozen=True)
class SimhashRules:
    """Shingles of ``shingle`` words; fingerprints link at ``radius`` or fewer differing bits."""

    shingle: int = 3
    radius: int = 2
    seed: int = 42
    shard_rows: int = 500_000


def _fingerprints(texts: pa.Array, rules: SimhashRules) -> np.ndarray:
    words = find_words(texts)
    data, start = spaced_words(words)
    data[(data >= 65) & (data <= 90)] += 32
    text = data.tobytes()
    n_words = np.diff(words.first)
    n = np.where(n_words > 0, np.maximum(n_words - rules.shingle + 1, 1), 0)
    place = np.cumsum(n) - n
    first = np.repeat(words.first[:-1] - place, n) + np.arange(n.sum())
    last = np.minimum(first + rules.shingle, np.repeat(words.first[1:], n))
    digest, seed = xxhash.xxh64_intdigest, rules.seed
    hashes = np.fromiter(
        (digest(text[a:b], seed) for a, b in zip(start[first].tolist(), (start[last] - 1).tolist())), np.uint64, len(first)
    )
    votes = np.zeros((len(n), 64), np.int64)
    some = np.flatnonzero(n)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes[some] = np.add.reduceat(bits, place[some], axis=0, dtype=np.int32)
    return np.packbits(2 * votes > n[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: SimhashRules | None = None
) -> DataFrame:
    """The id and ``bits``, a 64-bit fingerprint held in a long, of every row. A text without words has 0."""
    rules = rules or SimhashRules()
    schema = schema_with_id(docs, id_column, "bits long")
    arrow = to_arrow_schema(schema)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_column):
            yield batch_of(arrow, block.column(0), _fingerprints(block.column(1), rules).view(np.int64))

    return map_batches(docs.select(id_column, text_column), fingerprint, schema)


class BKTree:
    """Fingerprints by distance; ``add`` returns those already there within the radius."""

    def __init__(self, radius: int) -> None:
        self.radius, self.root = radius, None

    def add(self, value: int) -> list[int]:
        near, radius = [], self.radius
        if self.root is None:
            self.root = (value, {})
            return near
        stack = [self.root]
        while stack:
            other, children = stack.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                near.append(other)
            if children:
                for key in range(distance - radius, distance + radius + 1):
                    if key in children:
                        stack.append(children[key])
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return near
            node = node[1][distance]


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """One link for each fingerprint that joins a group of the shard: enough to hold the groups together."""
    tree, parent = BKTree(radius), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for other in tree.add(value):
            a, b = top(other), top(value)
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield max(a, b), min(a, b)


def _links(distinct: DataFrame, rules: SimhashRules, n_buckets: int) -> DataFrame:
    """Links (a, b) with a > b that connect fingerprints of ``distinct`` within the radius."""
    n = rules.radius + 1
    edges = [64 * i // n for i in range(n + 1)]
    shards = F.array(
        *(
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("bits", 64 - b), 64 - b + a).alias("value"))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        )
    )
    schema = schema_of("a long, b long")
    arrow = to_arrow_schema(schema)

    def link(rows: pa.Table) -> pa.Table:
        block, value, bits = (rows.column(c).to_numpy() for c in ("block", "value", "bits"))
        order = np.lexsort((bits, value, block))
        block, value, bits = block[order], value[order], bits[order]
        new = np.ones(len(bits) + 1, bool)
        new[1:-1] = (block[1:] != block[:-1]) | (value[1:] != value[:-1])
        edge = np.flatnonzero(new)
        many = np.flatnonzero(np.diff(edge) > 1)
        found = []
        for a, b in zip(edge[many].tolist(), edge[many + 1].tolist()):
            found += _shard_links(bits[a:b].view(np.uint64).tolist(), rules.radius)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.Table.from_batches([batch_of(arrow, pairs.max(1) if len(pairs) else [], pairs.min(1) if len(pairs) else [])])

    return (
        distinct.select("bits", F.explode(shards).alias("shard"))
        .select("bits", "shard.block", "shard.value", F.pmod(F.xxhash64("shard"), F.lit(n_buckets)).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(link, schema)
    )


def join_links(links: DataFrame) -> DataFrame:
    """For links (a, b) with a > b: each a with the smallest member ``b`` of its connected group.

    Every round hangs all neighbours of a node on the smallest one, first the
    larger and then the smaller neighbours, until nothing changes.
    """
    current, before = saved(links.distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = saved(small.union(least).distinct())


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: SimhashRules | None = None
) -> DataFrame:
    """Fingerprint and group of every row.

    Returns the id, ``bits`` and ``component_id``, the smallest id that links
    lead to, its own included; other columns are ignored. Texts without words,
    NULL among them, share the fingerprint 0 and so a group. A row without an id
    gets the group of its fingerprint. Exact copies, however many, are one
    fingerprint; an empty table gives an empty result.
    """
    rules = rules or SimhashRules()
    spark = docs.sparkSession
    prints = saved(fingerprint_documents(docs, id_column, text_column, rules))
    distinct = saved(prints.groupBy("bits").agg(F.min(id_column).alias("first_id")))
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), distinct.count() * (rules.radius + 1) // rules.shard_rows)
    joined = join_links(_links(distinct, rules, n_buckets)).withColumnsRenamed({"a": "bits", "b": "top"})
    tops = distinct.join(joined, "bits", "left").withColumn("top", F.coalesce("top", "bits"))
    groups = tops.groupBy("top").agg(F.min("first_id").alias("component_id"))
    members = tops.select("bits", "top").join(groups, "top").select("bits", "component_id")
    return prints.join(members, "bits").select(id_column, "bits", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every text of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
