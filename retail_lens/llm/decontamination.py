"""Benchmark decontamination with DataFrame functions only.

The n-grams of the benchmark's words form a small hash table that every task
gets; a larger benchmark is looked up in several such tables, one after another.
Training texts are cut into blocks and scanned window by window, and hits in the
table are compared word by word before they count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import read_table, saved


@dataclass(frozen=True)
class ContaminationRules:
    """A text is contaminated when at least one word in ``words_per_hit`` lies in a test n-gram of ``window`` words.

    One table sent to every task has about ``broadcast_windows`` test windows. Texts are scanned in blocks
    of ``block_words`` starting places, so that the time a text takes grows with its length alone.
    """

    window: int = 13
    words_per_hit: int = 20
    broadcast_windows: int = 500_000
    block_words: int = 256


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    # lower() would change letters beyond ASCII too; translate() is slower and only needed with those.
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _n_windows(words: Column, size: int, most: int) -> Column:
    return F.greatest(F.least(F.size(words) - size + 1, F.lit(most)), F.lit(0))


def window_hashes(words: Column, size: int, most: int) -> Column:
    """One 64-bit hash for each of the first ``most`` runs of ``size`` neighbours in ``words``, which must be a plain column."""
    starts = F.sequence(F.lit(1), _n_windows(words, size, most))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def _test_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Distinct windows of the benchmark: size, hash, words, and the items that have them."""
    words = benchmark.select(F.col("item_id").cast("string"), normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(rules.window))
    starts = F.sequence(F.lit(1), F.size("words") - n + 1)
    windows = F.transform(starts, lambda i: F.slice("words", i, n))
    return (
        words.select("item_id", F.explode(windows).alias("gram"))
        .groupBy("gram")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("size", F.size("gram"))
    )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    rules: ContaminationRules | None = None,
) -> DataFrame:
    """Words of every document that lie in a test n-gram.

    ``benchmark`` has the columns item_id and text; an item shorter than the
    window is one n-gram, one without words has none. Returns the id, n_words,
    n_hit, ``items`` (ids as sorted strings, NULL ids left out) and
    contaminated; other columns are ignored. A NULL text has no words. Rows that
    repeat an id and a text give one row each, rows with one id and different
    texts are judged apart.
    """
    rules = rules or ContaminationRules()
    grams = saved(_test_windows(benchmark, rules))
    sizes = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}
    n_tables = max(1, ceil(sum(sizes.values()) / rules.broadcast_windows))
    source = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), normalised_words(F.col(text_column)).alias("words")
    )
    found = _look_up(_blocks(source, max(sizes, default=1), rules), grams, sorted(sizes) or [1], n_tables, rules)
    return _summed(found, rules).withColumnRenamed("id", id_column)


def _blocks(source: DataFrame, longest: int, rules: ContaminationRules) -> DataFrame:
    """Texts cut into blocks; each also has the words that its last windows need. A text without words is one empty block."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(rules.block_words))
    length = rules.block_words + longest - 1
    blocks = F.transform(starts, lambda i: F.struct(i.alias("offset"), F.slice("words", i + 1, length).alias("words")))
    return source.select("id", "text_hash", F.size("words").alias("n_words"), F.explode(blocks).alias("block")).select(
        "id", "text_hash", "n_words", "block.offset", "block.words"
    )


def _look_up(blocks: DataFrame, grams: DataFrame, sizes: list[int], n_tables: int, rules: ContaminationRules) -> DataFrame:
    """Test windows found in the texts, and one row without a hit for every text."""
    gram_hash = F.coalesce(*(F.when(F.size("gram") == n, F.get(window_hashes(F.col("gram"), n, 1), F.lit(0))) for n in sizes))
    table = grams.select(gram_hash.alias("gram_hash"), "gram", "size", "items")
    # The windows of all sizes follow each other in one list. A NULL at its end keeps documents without hits.
    words = F.col("words")
    before = [F.lit(0)]
    for n in sizes[:-1]:
        before.append(before[-1] + _n_windows(words, n, rules.block_words))
    start = F.col("place") - reduce(lambda rest, own: F.when(F.col("size") == own[0], own[1]).otherwise(rest), zip(sizes, before), F.lit(0))
    same = F.slice("words", start + 1, F.col("size")) == F.col("gram")
    hit = F.when(F.col("gram").isNotNull(), F.struct((F.col("offset") + start).alias("start"), F.col("size").alias("size")))
    hashes = [window_hashes(words, n, rules.block_words) for n in sizes]
    parts = []
    for number in range(n_tables):
        end = F.when((F.col("offset") == 0) & F.lit(number == 0), F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<bigint>"))
        windows = blocks.select("*", F.posexplode(F.concat(*hashes, end)).alias("place", "hash"))
        own = F.broadcast(table.where(F.pmod("gram_hash", F.lit(n_tables)) == number))
        found = windows.join(own, (F.col("hash") == F.col("gram_hash")) & same, "left").where("hash is null or gram is not null")
        parts.append(found.select("id", "text_hash", "n_words", F.col("hash").isNull().cast("int").alias("row"), hit.alias("hit"), "items"))
    return reduce(DataFrame.unionAll, parts)


def _summed(found: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Sum the hits of each document."""
    summed = found.groupBy("id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum("row").cast("int").alias("copies"),
        F.collect_set("hit").alias("hits"),
        F.collect_set("items").alias("items"),
    )
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1)))
    counted = summed.select(
        "id",
        "n_words",
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    bad = (F.col("n_hit") > 0) & (rules.words_per_hit * F.col("n_hit") >= F.col("n_words"))
    return counted.select("id", "n_words", "n_hit", "items", bad.alias("contaminated"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Look for the texts of ``benchmark`` in every text of ``documents``."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")
