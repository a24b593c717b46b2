"""Tree of shared conversation beginnings, for training with each shared part computed once.

Every distinct sequence of first turns is a node. Conversations are sorted by their
turns and cut into ranges. Nodes that only one range holds are finished there. The few
on the path of a cut (the skeleton, which is broadcast) have members in several
ranges: each range sends partial figures for them, which are then added up.

Turns travel as digests of role and text, so a conversation takes sixteen bytes for
each turn however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, saved, schema_of, to_arrow_schema

_STEP = 16
_NODE = (
    "skeleton int, parent int, range int, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_bytes long, last_bytes long, ends string"
)


@dataclass(frozen=True)
class TreeRules:
    """Conversations in one range, about."""

    range_rows: int = 50_000


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """For each conversation the digests of its turns in order, one after another, and the bytes of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _STEP)
    step = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step")).alias("steps")
    return (
        rows.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(steps)
        .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))
    )


def _skeleton(ranges: DataFrame) -> dict[bytes, int]:
    """Numbers of the nodes that more than one range holds: what the last path before a cut shares with the first after it."""
    borders = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    rows = borders.orderBy("range").collect()
    numbers = {b"": 0}
    for before, after in zip(rows, rows[1:]):
        a, b = bytes(before["last"]), bytes(after["first"])
        end = _STEP
        while a[:end] == b[:end] and end <= min(len(a), len(b)):
            numbers.setdefault(a[:end], len(numbers))
            end += _STEP
    return numbers


class _Nodes:
    """The nodes of one range, parents before their children."""

    def __init__(self) -> None:
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.size: list[int] = []
        self.skeleton: list[int | None] = []
        self.least: list[int] = []
        self.ends: list[list[int]] = []

    def add(self, parent: int, depth: int, size: int, skeleton: int | None, conv_id: int) -> int:
        self.parent.append(parent)
        self.depth.append(depth)
        self.size.append(size)
        self.skeleton.append(skeleton)
        self.least.append(conv_id)
        self.ends.append([])
        return len(self.parent) - 1

    def rows(self, part: int) -> Iterator[tuple]:
        """Rows of the finished nodes, and partial figures of the skeleton's, without what hangs on other skeleton nodes."""
        total = len(self.parent)
        n, children = [len(e) for e in self.ends], [0] * total
        leaves, spared = [0] * total, [0] * total
        for i in range(total - 1, -1, -1):
            up, own = self.parent[i], self.skeleton[i] is None
            if own:
                leaves[i] += not children[i]
                spared[i] += (n[i] - 1) * self.size[i]
            if up >= 0:
                n[up] += n[i]
                self.least[up] = min(self.least[up], self.least[i])
                if own:
                    children[up] += 1
                    leaves[up] += leaves[i]
                    spared[up] += spared[i]
        for i in range(total):
            up, ends = self.parent[i], ",".join(map(str, self.ends[i]))
            skeleton = self.skeleton[i]
            above = self.skeleton[up] if up >= 0 and skeleton is None else None
            least_above = self.least[up] if up >= 0 and skeleton is None and above is None else None
            yield (
                skeleton, above, part, self.least[i], self.depth[i], least_above, n[i], children[i], leaves[i], spared[i], self.size[i],
                hashlib.sha256(ends.encode()).hexdigest() if skeleton is None else ends,
            )


def _range_nodes(ranges: DataFrame, skeleton: dict[bytes, int]) -> DataFrame:
    arrow = to_arrow_schema(schema_of(_NODE))
    shared = ranges.sparkSession.sparkContext.broadcast(skeleton)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, nodes, stack, before, part = shared.value, _Nodes(), [], b"", 0
        for batch in batches:
            for conv_id, path, sizes, part in zip(*(c.to_pylist() for c in batch.columns)):
                if not stack:
                    stack.append(nodes.add(-1, 0, 0, 0, conv_id))
                depth = 0
                while depth < len(stack) - 1 and path[depth * _STEP : (depth + 1) * _STEP] == before[depth * _STEP : (depth + 1) * _STEP]:
                    depth += 1
                del stack[depth + 1 :]
                for d in range(depth, len(sizes)):
                    # Every beginning of a skeleton path is in the skeleton too.
                    inside = nodes.skeleton[stack[-1]] is not None
                    number = numbers.get(path[: (d + 1) * _STEP]) if inside else None
                    stack.append(nodes.add(stack[-1], d + 1, sizes[d], number, conv_id))
                nodes.ends[stack[-1]].append(conv_id)
                before = path
        rows = []
        for row in nodes.rows(part):
            rows.append(row)
            if len(rows) == 10_000:
                yield batch_of(arrow, *map(list, zip(*rows)))
                rows = []
        if rows:
            yield batch_of(arrow, *map(list, zip(*rows)))

    return map_batches(ranges.select("conv_id", "path", "sizes", F.spark_partition_id()), build, schema_of(_NODE))


def _joined_ends(partial: DataFrame) -> DataFrame:
    """SHA-256 of all ids of conversations that end in a skeleton node, read as a stream in the order of the ranges."""
    schema = schema_of("skeleton int, ends string")
    arrow = to_arrow_schema(schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            for skeleton, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if skeleton != current:
                    if digest:
                        yield batch_of(arrow, [current], [digest.hexdigest()])
                    current, digest = skeleton, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
        if digest:
            yield batch_of(arrow, [current], [digest.hexdigest()])

    ends = partial.where("ends != ''").select("skeleton", "ends", "range").repartition("skeleton").sortWithinPartitions("skeleton", "range")
    return map_batches(ends.select("skeleton", "ends"), join, schema)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, rules: TreeRules | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    conversations by conv_id that have no turns. Returns

    * conv_id: the smallest conversation that begins so, and depth, the number of turns;
    * parent_conv_id: conv_id of the beginning one turn shorter;
    * n_convs, n_children and n_leaves: conversations that begin so, longer beginnings by one
      turn, and those in the subtree that nothing continues;
    * saved_bytes: bytes of text that need no second computation in the subtree;
    * ends_sha256: digest of the ids of the conversations that end here, in ascending order.

    Turns go by their number, NULL first; those with equal numbers, repeated rows among them,
    are all kept, in an order of their digests. A NULL role or text is empty. Rows without a
    conv_id are left out, other columns ignored, and an empty table gives an empty result.
    """
    rules = rules or TreeRules()
    spark = turns.sparkSession
    paths = saved(_paths(turns, conversations))
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // rules.range_rows))
    ranges = saved(paths.repartitionByRange(n_ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    numbers = _skeleton(ranges)
    nodes = saved(_range_nodes(ranges, numbers))

    above = {n: [numbers[path[:end]] for end in range(0, len(path) + 1, _STEP)] for path, n in numbers.items()}
    below = dict.fromkeys(numbers.values(), 0)
    for line in above.values():
        if len(line) > 1:
            below[line[-2]] += 1
    skeleton = spark.createDataFrame([(n, line, below[n]) for n, line in above.items()], "skeleton int, line array<int>, below long")

    partial = nodes.where("skeleton is not null")
    figures = partial.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("last_bytes").alias("last_bytes"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
    )
    n_children = F.col("n_children") + F.col("below")
    own = saved(
        figures.join(skeleton, "skeleton").withColumns({
            "n_children": n_children,
            "n_leaves": F.col("n_leaves") + F.when(n_children == 0, 1).otherwise(0),
            "saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("last_bytes"),
        })
    )
    subtree = own.select(F.explode("line").alias("skeleton"), "n_leaves", "saved_bytes").groupBy("skeleton").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")
    )
    tops = own.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("top_conv_id"))
    empty = hashlib.sha256(b"").hexdigest()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    upper = (
        own.drop("n_leaves", "saved_bytes")
        .withColumn("parent", F.try_element_at("line", F.lit(-2)))
        .join(subtree, "skeleton")
        .join(_joined_ends(partial), "skeleton", "left")
        .join(tops, "parent", "left")
        .withColumns({"parent_conv_id": F.col("top_conv_id"), "ends_sha256": F.coalesce("ends", F.lit(empty))})
    )
    lower = (
        nodes.where("skeleton is null")
        .join(tops, "parent", "left")
        .withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "top_conv_id"), "ends_sha256": F.col("ends")})
    )
    return upper.select(*columns).union(lower.select(*columns))
