"""From raw documents to token ids: the stages of a training corpus in their order.

Every stage works on all that the one before kept. Its result is written as a
table in the shared work folder and read again, so a lost executor costs no more
than the stage that runs.

Ids of documents can repeat or be missing. The first stage gives every row a key
of its own, and all later decisions go by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.decontamination import benchmark_hits
from retail_lens.llm.frames import read_table
from retail_lens.llm.graded_quality import fit_on_labels, grade_documents
from retail_lens.llm.piece_codec import piece_digest
from retail_lens.llm.simhash_groups import near_duplicate_groups
from retail_lens.llm.substring_dedup import remove_repeated_passages
from retail_lens.session import new_work_dir


ROW_KEY = "corpus_row_key"


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``unwanted``."""
    return docs.join(unwanted.select(ROW_KEY), ROW_KEY, "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier, fitted on the rated documents, rejects, and give every row its key.

    The rows travel through the classifier whole: a key made here would not be the same if they were read twice.
    """
    keyed = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    whole = keyed.select(F.struct(*keyed.columns).alias("document"), "text")
    return grade_documents(whole, fit_on_labels(spark, sf_dir), "document").where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, rows without an id last."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY)
    groups = near_duplicate_groups(docs.select(place.alias("place"), "text"), "place")
    return _without(docs, groups.where("place != component_id").select("place.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents stay, also when nothing is left of them."""
    cut = remove_repeated_passages(docs, ROW_KEY).where("n_removed > 0").select(ROW_KEY, F.col("text").alias("rest"))
    # Inside a struct, no column of the documents can clash with that of the rest.
    joined = docs.select(ROW_KEY, F.struct(*docs.columns).alias("document")).join(cut, ROW_KEY, "left")
    own = {name: F.col("document")[name] for name in docs.columns}
    changed = F.when(F.col("rest").isNotNull(), F.char_length("rest")).otherwise(own["n_chars"])
    new = own | {"text": F.coalesce("rest", own["text"]), "n_chars": changed.cast(docs.schema["n_chars"].dataType)}
    return joined.select(*(column.alias(name) for name, column in new.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with enough benchmark text in them."""
    return _without(docs, benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), ROW_KEY).where("contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of what is left, as a digest."""
    return piece_digest(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
