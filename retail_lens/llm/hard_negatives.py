"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

All vectors are lengthened by one component to a common norm, so the one with the
largest inner product is also the one at the smallest angle. Shards of them are
held in cover trees, whose nodes know the largest angle between their centre and
what lies below. That bounds the inner products in a node, so a search skips the
nodes outside its windows, takes the most promising leaves first, and compares what
is left exactly. Many anchors go down a tree together, so that a leaf is compared with
all that need it in one matrix product.

Components are rounded down to whole ``1 / scale``, so scores are whole numbers
and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, saved, schema_of, to_arrow_schema

#: Angles are computed from 32-bit numbers; bounds are widened by more than their error.
_SLACK = 0.01
#: Anchors are compared in parts with at most about so many scores at once.
_CELLS = 1 << 19
#: The score of a place for which no row has been found.
_NONE = -(1 << 63) + 1
#: The fastest types in which whole numbers stay exact, and the number that each must stay below.
_EXACT = [(np.float32, 1 << 24), (np.float64, 1 << 53), (object, np.inf)]


@dataclass(frozen=True)
class MiningRules:
    """``positives`` best rows of an anchor's label, and for each of them ``negatives`` rows of other
    labels whose score is ``least`` to ``most`` percent of the positive's.

    A task compares at most ``task_anchors`` anchors with about ``shard_rows`` rows.
    """

    positives: int = 5
    negatives: int = 10
    least: int = 30
    most: int = 90
    scale: int = 256
    shard_rows: int = 250_000
    task_anchors: int = 65_536
    block_anchors: int = 2_048
    leaf_rows: int = 1_024
    children: int = 16


def _packed(values: np.ndarray) -> tuple[bytes, int]:
    """Whole numbers in as few bytes each as the largest needs."""
    most = int(np.abs(values).max(initial=0))
    size = 2 if most < 1 << 15 else 4 if most < 1 << 31 else 8
    return values.astype(f"<i{size}").tobytes(), size


def _vectors(data: bytes, size: int, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{size}").reshape(n, len(data) // size // n)


class CoverTree:
    """Rows of whole-number vectors in nodes of shrinking radius.

    A node's children are centred on rows far from each other, the node's own
    centre among them; together they cover it. Rows of a node lie side by side.
    """

    def __init__(self, values: np.ndarray, rules: MiningRules) -> None:
        norms = np.sqrt((values.astype(float) ** 2).sum(1))
        self.norm = max(float(norms.max(initial=0)), 1.0)
        wide = np.empty((len(values), values.shape[1] + 1), np.float32)
        wide[:, :-1] = values / self.norm
        wide[:, -1] = np.sqrt(np.maximum(1 - (norms / self.norm) ** 2, 0))
        self.order = np.arange(len(values))
        self.first, self.last, self.child, self.children = [0], [len(values)], [0], [0]
        centers, self.radius = [wide[0]], [np.pi]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            a, b = self.first[node], self.last[node]
            if b - a <= rules.leaf_rows or self.radius[node] <= 2 * _SLACK:
                continue
            rows = self.order[a:b]
            owner, angle, picked = self._cover(wide[rows], centers[node], rules.children)
            in_order = np.argsort(owner, kind="stable")
            self.order[a:b] = rows[in_order]
            edge = a + np.searchsorted(owner[in_order], np.arange(len(picked) + 1))
            self.child[node] = len(self.first)
            for i, center in enumerate(picked):
                if edge[i] < edge[i + 1]:
                    waiting.append(len(self.first))
                    self.first.append(int(edge[i]))
                    self.last.append(int(edge[i + 1]))
                    self.child.append(0)
                    self.children.append(0)
                    self.radius.append(float(angle[owner == i].max()))
                    centers.append(center)
            self.children[node] = len(self.first) - self.child[node]
        self.centers = np.array(centers)[:, :-1]

    @staticmethod
    def _cover(wide: np.ndarray, center: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Up to ``most`` centres, each the row farthest from those before; every row's nearest, and the angle to it."""
        picked, owner = [center], np.zeros(len(wide), np.int64)
        angle = np.arccos(np.clip(wide @ center, -1, 1))
        while len(picked) < most and angle.max() > _SLACK:
            center = wide[angle.argmax()]
            other = np.arccos(np.clip(wide @ center, -1, 1))
            owner[other < angle] = len(picked)
            angle = np.minimum(angle, other)
            picked.append(center)
        return owner, angle, picked


@dataclass
class Anchors:
    """Rows to search for, each with as many windows as ``low`` and ``high`` have columns; one with ``low`` above ``high`` holds nothing."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Anchors:
        return Anchors(self.ids[rows], self.labels[rows], self.vectors[rows], self.low[rows], self.high[rows])


class Best:
    """The ``k`` best rows found so far for every window of some anchors; equal scores by id."""

    def __init__(self, anchors: Anchors, k: int) -> None:
        self.floor, self.high, self.k = anchors.low.astype(float), anchors.high, k
        self.ids = np.zeros((*self.floor.shape, k), np.int64)
        self.scores = np.full(self.ids.shape, _NONE)

    def may_hold(self, rows: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Whether scores from ``lower`` to ``upper`` could still count in each window of ``rows``."""
        return (upper[..., None] >= self.floor[rows]) & (lower[..., None] <= self.high[rows])

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in rows ``ids``, one for each of ``rows``, where they are better than those found before."""
        at, window = np.nonzero(self.may_hold(rows, scores, scores))
        if not len(at):
            return
        place = rows[at] * self.floor.shape[1] + window
        changed = np.unique(place)
        all_ids, all_scores = self.ids.reshape(-1, self.k), self.scores.reshape(-1, self.k)
        place = np.concatenate([place, np.repeat(changed, self.k)])
        ids = np.concatenate([ids[at], all_ids[changed].ravel()])
        scores = np.concatenate([scores[at].astype(np.int64), all_scores[changed].ravel()])
        order = np.lexsort((ids, -scores, place))
        first = np.searchsorted(place[order], changed)
        top = order[first[:, None] + np.arange(self.k)]
        all_ids[changed], all_scores[changed] = ids[top], scores[top]
        worst = scores[top[:, -1]]
        full = worst != _NONE
        self.floor.ravel()[changed[full]] = worst[full]


class Shard:
    """Rows of one shard in a cover tree, ready to be searched."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, rules: MiningRules) -> None:
        self.tree = CoverTree(values, rules)
        order = self.tree.order
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        self.typed: dict[type, np.ndarray] = {}

    def best(self, anchors: Anchors, same: bool, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """The ``k`` best rows in each window, of the anchor's label or of all others: places of anchor and window, ids and scores."""
        norms = np.sqrt((anchors.vectors.astype(float) ** 2).sum(1))
        kinds = np.digitize(norms * self.tree.norm * 1.001, [most for _, most in _EXACT[:-1]])
        together = max(_CELLS // len(self.tree.first), 1)
        for kind in np.unique(kinds):
            chosen = np.flatnonzero(kinds == kind)
            for part in np.split(chosen, range(together, len(chosen), together)):
                found = self._search(anchors[part], norms[part], _EXACT[kind][0], same, k)
                row, window, rank = np.nonzero(found.scores != _NONE)
                yield part[row], window, found.ids[row, window, rank], found.scores[row, window, rank]

    def _search(self, anchors: Anchors, norms: np.ndarray, kind: type, same: bool, k: int) -> Best:
        """Search the leaves for many anchors at once.

        Each anchor takes its most promising leaf first, then the next two, four, and so on. So it
        meets at most about twice the leaves that it would one by one, while anchors share most of them.
        """
        found = Best(anchors, k)
        leaves, upper, lower = self._leaves(anchors, norms, found)
        in_order = np.argsort(-upper, axis=0).T
        done, step = 0, 1
        while done < len(leaves):
            turn = in_order[:, done : done + step]
            rows = np.repeat(np.arange(len(turn)), turn.shape[1])
            turn = turn.ravel()
            by_leaf = np.argsort(turn, kind="stable")
            edges = np.searchsorted(turn[by_leaf], np.arange(len(leaves) + 1))
            for i in np.flatnonzero(np.diff(edges)):
                some = rows[by_leaf[edges[i] : edges[i + 1]]]
                some = some[found.may_hold(some, upper[i, some], lower[i, some]).any(1)]
                if len(some):
                    self._compare(leaves[i], anchors, some, kind, same, found)
            done, step = done + step, step * 2
        return found

    def _leaves(self, anchors: Anchors, norms: np.ndarray, found: Best) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Leaves that may hold rows of some window, and for each of them the bounds of every anchor's scores."""
        tree, width = self.tree, min(anchors.vectors.shape[1], self.values.shape[1])
        unit = (anchors.vectors[:, :width] / np.maximum(norms, 1e-30)[:, None]).astype(np.float32)
        scale = (norms * tree.norm)[:, None]
        leaves, uppers, lowers = [], [], []
        waiting = [(0, np.arange(len(norms)), np.full(len(norms), np.inf), np.full(len(norms), -np.inf))]
        while waiting:
            node, rows, upper, lower = waiting.pop()
            if not tree.children[node]:
                leaves.append(node)
                uppers.append(np.full(len(norms), -np.inf))
                lowers.append(np.full(len(norms), np.inf))
                uppers[-1][rows], lowers[-1][rows] = upper, lower
                continue
            a = tree.child[node]
            b = a + tree.children[node]
            angle = np.arccos(np.clip(unit[rows] @ tree.centers[a:b, :width].T, -1, 1))
            reach = np.array(tree.radius[a:b]) + _SLACK
            upper = scale[rows] * np.cos(np.maximum(angle - reach, 0)) + 1
            lower = scale[rows] * np.cos(np.minimum(angle + reach, np.pi)) - 1
            for i in range(b - a):
                near = found.may_hold(rows, upper[:, i], lower[:, i]).any(1)
                if near.any():
                    waiting.append((a + i, rows[near], upper[near, i], lower[near, i]))
        shape = (len(leaves), len(norms))
        return leaves, np.reshape(uppers, shape), np.reshape(lowers, shape)

    def _compare(self, leaf: int, anchors: Anchors, rows: np.ndarray, kind: type, same: bool, found: Best) -> None:
        """Compare anchors with every row of a leaf; a large leaf takes fewer anchors at once."""
        if kind not in self.typed:
            self.typed = {kind: self.values.astype(kind)}
        a, b = self.tree.first[leaf], self.tree.last[leaf]
        width = min(anchors.vectors.shape[1], self.values.shape[1])
        values, ids, labels = self.typed[kind][a:b, :width], self.ids[a:b], self.labels[a:b]
        together = max(_CELLS // (b - a), 1)
        for at in range(0, len(rows), together):
            some = rows[at : at + together]
            score = anchors.vectors[some, :width].astype(kind) @ values.T
            near = (score >= found.floor[some].min(1)[:, None]) & (score <= found.high[some].max(1)[:, None])
            row, column = np.nonzero(near)
            fits = ((labels[column] == anchors.labels[some[row]]) == same) & (ids[column] != anchors.ids[some[row]])
            row, column = row[fits], column[fits]
            found.add(some[row], ids[column], score[row, column])


_SHARD = "shard int, n int, ids binary, labels binary, vectors binary, size int, anchors binary"
_BLOCK = "block long, n int, ids array<long>, labels binary, vectors binary, size int"


def _shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """One row for each shard, with all its vectors packed. Of rows with one id the first by label and vector counts."""
    arrow = to_arrow_schema(schema_of(_SHARD))

    def pack(table: pa.Table) -> pa.Table:
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        lists = table.column("whole").combine_chunks()
        width = pc.list_value_length(lists).to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(ids)), width)
        vectors = np.zeros((len(ids), int(width.max())), np.int64)
        vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width)] = lists.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        if (ids[order][1:] == ids[order][:-1]).any():
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.unique(ids[order], return_index=True)[1]]
        data, size = _packed(vectors[order])
        shard = table.column("shard")[0].as_py()
        flags = np.packbits(table.column("anchor").to_numpy()[order])
        return pa.Table.from_batches(
            [batch_of(arrow, [shard], [len(order)], [ids[order].tobytes()], [labels[order].tobytes()], [data], [size], [flags.tobytes()])]
        )

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard")
    return rows.select("*", shard).groupBy("shard").applyInArrow(pack, schema_of(_SHARD))


def _anchor_blocks(shards: DataFrame, rules: MiningRules) -> DataFrame:
    """The anchors of every shard, packed in blocks."""
    arrow = to_arrow_schema(schema_of(_BLOCK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                chosen = np.flatnonzero(np.unpackbits(np.frombuffer(r["anchors"], np.uint8), count=r["n"]))
                ids, labels = np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["labels"], "<i8")
                vectors = _vectors(r["vectors"], r["size"], r["n"])
                for at in range(0, len(chosen), rules.block_anchors):
                    part = chosen[at : at + rules.block_anchors]
                    data, size = _packed(vectors[part])
                    block = r["shard"] << 32 | at // rules.block_anchors
                    yield batch_of(arrow, [block], [len(part)], [ids[part]], [labels[part].tobytes()], [data], [size])

    return map_batches(shards, pack, schema_of(_BLOCK))


def _search(shards: DataFrame, blocks: DataFrame, n_shards: int, same: bool, k: int, rules: MiningRules) -> DataFrame:
    """The ``k`` best rows of each shard for every window of every anchor.

    ``blocks`` may have ``windows``, a list of (anchor_id, positive_id, positive_score,
    low, high); without it, each anchor has one window that holds everything.
    Every part of the blocks meets every shard in a task of its own.
    """
    schema = schema_of("anchor_id long, positive_id long, positive_score long, found_id long, score long")
    arrow = to_arrow_schema(schema)
    n_parts = -(-blocks.count() * rules.block_anchors // rules.task_anchors) or 1
    part = F.pmod(F.xxhash64("block"), F.lit(n_parts)).cast("int").alias("part")
    dealt = blocks.select(*(F.col(c).alias(f"own_{c}") for c in blocks.columns), part, F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    held = shards.drop("anchors").select("*", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    n_tasks = n_shards * n_parts

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                r = {name: batch.column(name)[i] for name in batch.schema.names}
                if number != r["shard"].as_py():
                    number = r["shard"].as_py()
                    ids, labels = (np.frombuffer(r[name].as_py(), "<i8") for name in ("ids", "labels"))
                    shard = Shard(ids, labels, _vectors(r["vectors"].as_py(), r["size"].as_py(), r["n"].as_py()), rules)
                yield from (batch_of(arrow, *found) for found in _found(shard, r, same, k))

    # A sort-merge join keeps the rows of a shard together, so its tree is built once.
    joined = held.repartition(n_tasks, "shard", "part").hint("merge").join(dealt.repartition(n_tasks, "shard", "part"), ["shard", "part"])
    return map_batches(joined, search, schema)


def _found(shard: Shard, r: dict[str, pa.Scalar], same: bool, k: int) -> Iterator[tuple[np.ndarray | pa.Array, ...]]:
    """Columns of :func:`_search` for one block of anchors and one shard."""
    ids, labels = r["own_ids"].values.to_numpy(), np.frombuffer(r["own_labels"].as_py(), "<i8")
    vectors = _vectors(r["own_vectors"].as_py(), r["own_size"].as_py(), r["own_n"].as_py())
    if "own_windows" not in r:
        everything = np.full((len(ids), 1), np.inf)
        for row, _, found, score in shard.best(Anchors(ids, labels, vectors, -everything, everything), same, k):
            none = pa.nulls(len(row), pa.int64())
            yield ids[row], none, none, found, score
        return
    anchor, positive, positive_score, low, high = (c.to_numpy() for c in r["own_windows"].values.flatten())
    # A row for each anchor, a column for each of its windows; what is left over holds nothing.
    by_anchor = np.argsort(anchor, kind="stable")
    own, first, count = np.unique(anchor[by_anchor], return_index=True, return_counts=True)
    column = np.arange(count.max())
    window = by_anchor[np.minimum(first[:, None] + column, len(anchor) - 1)]
    low = np.where(column < count[:, None], low[window], np.inf)
    high = np.where(column < count[:, None], high[window], -np.inf)
    chosen = np.searchsorted(ids, own)
    for row, at, found, score in shard.best(Anchors(own, labels[chosen], vectors[chosen], low, high), same, k):
        yield own[row], positive[window[row, at]], positive_score[window[row, at]], found, score


def mine_hard_negatives(vectors: DataFrame, anchor: Column, rules: MiningRules | None = None) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, embedding) for which ``anchor`` holds.

    An anchor's positives are the best other rows of its label. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; an anchor
    without positives, or a positive without rows in its window, has no rows. Higher
    scores come first, equal ones by vec_id.

    Rows with a NULL id, label or vector, or with a component that is NULL or not
    finite, take no part. Of rows with the same vec_id one counts, the first by label
    and vector. Components that a shorter vector lacks count as 0. Other columns are
    ignored, and an empty table gives an empty result.
    """
    rules = rules or MiningRules()
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * rules.scale))
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~F.coalesce(unfit, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("whole"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    n_rows, n_partitions = rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each shard sends its own best rows for every window, so small tables are not cut finer than needed.
    n_shards = max(min(n_partitions, n_rows // 512), -(-n_rows // rules.shard_rows), 1)
    shards = saved(_shards(rows, n_shards))
    blocks = saved(_anchor_blocks(shards, rules))

    def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = ranked(_search(shards, blocks, n_shards, True, rules.positives, rules), ["anchor_id"], rules.positives)
    score = F.col("score")
    low, high = F.expr(f"(score * {rules.least} + 99) div 100"), F.expr(f"(score * {rules.most}) div 100")
    window = F.struct("anchor_id", F.col("found_id").alias("positive_id"), score.alias("positive_score"), low.alias("low"), high.alias("high"))
    home = blocks.select("block", F.explode("ids").alias("anchor_id"))
    windows = best.where("score >= 0").join(home, "anchor_id").groupBy("block").agg(F.collect_list(window).alias("windows"))
    found = _search(shards, saved(blocks.join(windows, "block")), n_shards, False, rules.negatives, rules)
    return ranked(found, ["anchor_id", "positive_id"], rules.negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
