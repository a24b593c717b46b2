"""Fixity audit of WARC replicas with Merkle trees.

Every record is hashed once. The hashes of the records that start in one range
of offsets make a leaf, and neighbouring nodes make the next level up to one
root per file. Two replicas first compare roots; only below roots that differ do
they compare the next level, down to the damaged records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.llm.frames import saved


@dataclass(frozen=True)
class FixityRules:
    """A leaf covers ``range_bytes`` of a file, a node ``fanout`` nodes of the level below; a file holds ``file_records`` records."""

    range_bytes: int = 1 << 16
    fanout: int = 16
    file_records: int = 1000


def index_records(pages: DataFrame, rules: FixityRules | None = None) -> DataFrame:
    """Where each page lies in WARC files of consecutive ids, with the hash of its whole record.

    ``pages`` has page_id (a whole number), url and html. Returns file,
    position, record_id, length and digest. A NULL url or html counts as empty,
    pages without an id lie in file -1, and repeated pages follow each other.
    """
    rules = rules or FixityRules()
    html = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head, html, F.lit("\r\n\r\n"))
    hashed = pages.select(
        F.coalesce(F.floor(F.col("page_id") / rules.file_records), F.lit(-1)).alias("file"),
        F.col("page_id").alias("record_id"),
        F.octet_length(record).cast("long").alias("length"),
        F.sha2(record, 256).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("position", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _above(nodes: DataFrame, parent: F.Column, order: str) -> DataFrame:
    """Hash the digests of each parent's children in order."""
    children = F.array_sort(F.collect_list(F.struct(order, "digest")))
    joined = F.array_join(F.transform(children, lambda c: c["digest"]), "")
    return nodes.groupBy("file", parent.alias("node")).agg(F.sha2(joined, 256).alias("digest"))


def merkle_levels(index: DataFrame, depth: int, rules: FixityRules) -> list[DataFrame]:
    """Nodes of every level from the roots down to the offset ranges."""
    levels = [saved(_above(index, F.floor(F.col("position") / rules.range_bytes), "position"))]
    for _ in range(depth):
        levels.append(_above(levels[-1], F.floor(F.col("node") / rules.fanout), "node"))
    return levels[::-1]


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    both = left.withColumnRenamed("digest", "expected").join(right.withColumnRenamed("digest", "found"), ["file", "node"], "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replicas(original: DataFrame, replica: DataFrame, rules: FixityRules | None = None) -> DataFrame:
    """Records in which ``replica`` differs from ``original``; both are indexes as of ``index_records``.

    Returns file, position, record_id, status (changed, missing or extra) and
    both digests, one row for each record. A lost or added record moves the
    later ones of its file; those are whole and give no rows. The position is
    that in ``original``, if it has the record, and that of the first copy where
    records repeat. Equal replicas, two empty ones among them, give no rows.
    """
    rules = rules or FixityRules()
    original, replica = saved(original), saved(replica)
    last = original.select("position").union(replica.select("position")).agg(F.max("position")).first()[0] or 0
    depth, reach = 0, last // rules.range_bytes
    while reach:
        depth, reach = depth + 1, reach // rules.fanout
    suspect = None
    for left, right in zip(merkle_levels(original, depth, rules), merkle_levels(replica, depth, rules)):
        if suspect is not None:
            parents = suspect.select("file", F.col("node").alias("parent"))
            left, right = (
                side.withColumn("parent", F.floor(F.col("node") / rules.fanout)).join(parents, ["file", "parent"], "left_semi").drop("parent")
                for side in (left, right)
            )
        suspect = _differing(left, right)
    ranges = suspect.select("file", "node")
    left, right = (
        side.withColumn("node", F.floor(F.col("position") / rules.range_bytes)).join(ranges, ["file", "node"], "left_semi")
        for side in (original, replica)
    )
    return _unmatched_records(left, right)


def _unmatched_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records of two sides that the other lacks, aligned by content because a lost record moves all later ones."""
    sides = left.withColumn("side", F.lit(1)).unionByName(right.withColumn("side", F.lit(-1)))
    position = F.coalesce(F.min(F.when(F.col("side") == 1, F.col("position"))), F.min("position"))
    uneven = (
        sides.groupBy("file", "record_id", "digest")
        .agg(F.sum("side").cast("int").alias("surplus"), position.alias("position"))
        .where("surplus != 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("surplus"))))
        # Records without an id can't be told to be versions of each other.
        .withColumn("key", F.coalesce(F.col("record_id").cast("string"), F.col("digest")))
    )
    order = Window.partitionBy("file", "key", F.signum("surplus")).orderBy("position", "digest", "copy")
    numbered = saved(uneven.withColumn("version", F.row_number().over(order)))
    expected, found = (
        numbered.where(condition).select(
            "file", "key", "version", *(F.col(c).alias(f"{name}_{c}") for c in ("position", "record_id", "digest"))
        )
        for name, condition in (("expected", "surplus > 0"), ("found", "surplus < 0"))
    )
    status = F.when(F.col("found_digest").isNull(), "missing").when(F.col("expected_digest").isNull(), "extra").otherwise("changed")
    return expected.join(found, ["file", "key", "version"], "full").select(
        "file",
        F.coalesce("expected_position", "found_position").alias("position"),
        F.coalesce("expected_record_id", "found_record_id").alias("record_id"),
        status.alias("status"),
        F.col("expected_digest").alias("expected"),
        F.col("found_digest").alias("found"),
    )
