"""Relational building blocks shared by the reports.

Each is a short composition of DataFrame operators.  None of them gathers a
group into one task: per-key extremes use partial aggregation (``min``/``max``
of a struct), which Spark combines map-side before the shuffle, rather than a
window that would sort every row of a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extreme_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per key: the ``values`` of the row that is least (or greatest) by ``order``.

    ``order`` columns are compared left to right, as in a struct; map them so
    that NULLs sort where the caller wants.  Later columns break ties, so the
    result is deterministic when ``order`` plus ``values`` identify a row.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(v).alias(v) for v in values])
    pick = F.max(packed) if largest else F.min(packed)
    return (df.groupBy(*keys).agg(pick.alias("_best"))
              .select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values]))


def nulls_last_key(c: str | Column) -> Column:
    """Sort helper: (is NULL, value) puts NULLs after every value in a min."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def distinct_count_nonnull(c: str) -> Column:
    """``count(DISTINCT c)``; Spark skips NULLs as SQL does."""
    return F.countDistinct(F.col(c))


def sum_or_zero(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; every task counts its own."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    For dimensions that grow with the business (stores, say) rather than
    having a fixed size.  Past the bound the join is left to the planner and to
    adaptive execution, which picks a sort-merge join or a broadcast from
    measured sizes.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread: int = 64) -> DataFrame:
    """``left.join(right, key, "left")`` that does not gather NULL keys in one task.

    A NULL key never matches, but a shuffled join hashes every NULL-key row
    to the same partition, so guest checkouts (no customer id) would all land
    in one task.  The join runs on a pair instead: (key, 0) on the right and
    on non-NULL left keys, (NULL, 1..``spread``) on NULL left keys, the second
    part a hash of the row.  NULL-key rows are spread over ``spread`` hash
    values and still match nothing; every other row matches as before.
    """
    salt = F.when(
        F.col(key).isNull(),
        F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread)) + 1,
    ).otherwise(F.lit(0).cast("long"))
    pair = "_spread_key"
    lhs = left.withColumn(pair, F.struct(F.col(key).alias("k"), salt.alias("s")))
    rhs = right.withColumnRenamed(key, "_right_key")
    rhs = rhs.withColumn(pair, F.struct(F.col("_right_key").alias("k"), F.lit(0).cast("long").alias("s")))
    return lhs.join(rhs.drop("_right_key"), pair, "left").select(
        key, *[c for c in left.columns if c != key], *[c for c in right.columns if c != key])


def with_membership(df: DataFrame, members: DataFrame, keys: Sequence[str], **flags: Column) -> DataFrame:
    """``df`` with a true-or-false column per flag: whether ``members`` has a row with its keys that meets the condition.

    Members are reduced to one row per key first, so repeated ones change nothing
    and no row of ``df`` is repeated. NULL keys are not members.
    """
    found = members.groupBy(*keys).agg(*(F.max(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()))
    return df.join(found, list(keys), "left").withColumns({name: F.coalesce(name, F.lit(False)) for name in flags})


def left_join_splitting_keys(left: DataFrame, right: DataFrame, key: str, part: str, parts: int = 32) -> DataFrame:
    """``left.join(right, key, "left")`` that does not gather the rows of one key in one task.

    For details per key (``right`` has one row for each) joined to many rows.
    Rows of a key are dealt into ``parts`` by their ``part`` column, say an order
    id, and every part meets a copy of the key's details.
    """
    number = "_part"
    dealt = left.withColumn(number, F.pmod(F.xxhash64(part), F.lit(parts)).cast("int"))
    copies = right.withColumn(number, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, number], "left").drop(number)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
