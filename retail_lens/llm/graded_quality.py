"""Quality classifier: ordinal regression on graded ratings.

A cumulative-link model scores a text by weights of its hashed words, word
beginnings and runs of marks, shared by all grades; ordered thresholds on the
score part the grades. It gives the expected grade and the probability of a
grade or better, which selects documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, schema_of, schema_with_id, to_arrow_schema
from retail_lens.llm.words import blocks, find_words, mix, range_hashes


@dataclass(frozen=True)
class GradedModelSettings:
    """``most_examples`` rated documents are learned from, chosen by a hash of their ids.

    Of the ``2**bits`` features, the model uses at most ``most_features``: those
    in at least ``least_documents`` of the examples whose grades differ from the
    others' by ``least_deviations`` standard deviations.
    """

    most_examples: int = 20_000
    bits: int = 20
    most_features: int = 4096
    least_documents: int = 5
    least_deviations: float = 5.0
    stems: tuple[int, ...] = (4, 5)
    steps: int = 400
    rate: float = 0.2
    shrink: float = 1e-6
    accepted_grade: int = 2
    least_probability: float = 0.5


@dataclass(frozen=True)
class GradedModel:
    """Weights by feature, and the threshold above which each grade from 1 on begins."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or better; one row per score."""
        return _logistic(score[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


_LETTER = np.array([c > 127 or chr(c).isalnum() for c in range(256)])
_MARK = ~_LETTER
_MARK[list(b" \t\n\x0b\x0c\r")] = False


def text_features(texts: pa.Array, settings: GradedModelSettings) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, repeats included.

    Features are words, their first bytes, runs of marks, how varied the words
    are, and how often one follows itself.
    """
    words, marks = find_words(texts, _LETTER), find_words(texts, _MARK)
    data = words.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    owner = words.text_of_word()
    whole = range_hashes(data, words.start, words.end)
    keys, rows = [whole], [owner]
    for size in settings.stems:
        long = words.end - words.start > size
        keys.append(mix(range_hashes(data, words.start[long], words.start[long] + size) + np.uint64(size)))
        rows.append(owner[long])
    keys.append(range_hashes(data, marks.start, marks.end))
    rows.append(marks.text_of_word())
    n = np.diff(words.first)
    distinct = np.unique(mix(whole ^ mix(owner.astype(np.uint64))) >> np.uint64(24) | owner.astype(np.uint64) << np.uint64(40))
    varied = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(n)) * 10 // np.maximum(n, 1)
    length = np.minimum(np.log2(n + 1), 15).astype(np.int64)
    again = np.bincount(owner[1:][(whole[1:] == whole[:-1]) & (owner[1:] == owner[:-1])], minlength=len(n))
    for number in (varied * 16 + length + 1, -(-again * 10 // np.maximum(n, 1)) + 1001):
        keys.append(mix(number.astype(np.uint64)))
        rows.append(np.arange(len(n)))
    feature = np.concatenate(keys) >> np.uint64(64 - settings.bits)
    return np.concatenate(rows), feature.astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << bits | features)
    return pairs >> bits, pairs & ((1 << bits) - 1)


def fit_graded_model(rated: DataFrame, settings: GradedModelSettings | None = None) -> GradedModel:
    """Fit the model to ``rated``: columns id, text and grade (0, 1, ...).

    Rows without a grade are left out. With fewer than two grades there is
    nothing to tell apart: the weights are zero and every grade is certain.
    """
    settings = settings or GradedModelSettings()
    schema = schema_of("grade int, features array<int>")
    arrow = to_arrow_schema(schema)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            row, feature = _distinct(*text_features(block.column(1), settings), settings.bits)
            offset = np.searchsorted(row, np.arange(block.num_rows + 1))
            yield batch_of(arrow, block.column(0), pa.ListArray.from_arrays(pa.array(offset, pa.int32()), pa.array(feature, pa.int32())))

    examples = map_batches(rated.where("grade is not null").select(F.col("grade").cast("int"), "text"), features, schema).persist()
    sizes = {r.grade: r["count"] for r in examples.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        examples.unpersist()
        return GradedModel(np.zeros(1 << settings.bits), np.full(settings.accepted_grade, -40.0))
    top = max(sizes)
    size = np.array([sizes.get(g, 0) for g in range(top + 1)], float)
    seen = examples.select("grade", F.explode("features").alias("feature")).groupBy("feature")
    n = [F.sum((F.col("grade") >= g).cast("double")).alias(f"n{g}") for g in range(top + 1)]
    deviation = []
    for g in range(top):
        # Of the documents of grade g or better: how far is the share of grade g itself from what chance gives?
        share = size[g] / max(size[g:].sum(), 1)
        have = F.col(f"n{g}")
        spread = F.sqrt(have * share * (1 - share) + 1e-9)
        deviation.append(F.when(have >= settings.least_documents, F.abs(have - F.col(f"n{g + 1}") - have * share) / spread).otherwise(0.0))
    chosen = (
        seen.agg(*n)
        .select("feature", (F.greatest(*deviation) if top > 1 else deviation[0]).alias("deviation"))
        .where(F.col("deviation") >= settings.least_deviations)
        .orderBy(F.desc("deviation"), "feature")
        .limit(settings.most_features)
    )
    used = np.sort(np.array([r.feature for r in chosen.collect()], np.int64))
    number = np.full(1 << settings.bits, -1, np.int32)
    number[used] = np.arange(len(used))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [number[np.asarray(f, np.int64)] for f in batch.column(1).to_numpy(zero_copy_only=False)]
            yield batch_of(arrow, batch.column(0), [f[f >= 0] for f in lists])

    found = map_batches(examples, select, schema).toPandas()
    examples.unpersist()
    grades = found.grade.to_numpy()
    lengths = np.array([len(f) for f in found.features])
    column = np.concatenate([np.asarray(f, np.int64) for f in found.features]) if lengths.sum() else np.empty(0, np.int64)
    weights, thresholds = _fit(np.repeat(np.arange(len(grades)), lengths), column, len(used), grades, top, settings)
    full = np.zeros(1 << settings.bits)
    full[used] = weights
    return GradedModel(full, thresholds)


def _fit(
    row: np.ndarray, column: np.ndarray, n_features: int, grade: np.ndarray, top: int, settings: GradedModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of largest likelihood, by adaptive gradient steps over all examples."""
    n = len(grade)
    share = np.array([(grade < g).mean() for g in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    value = np.concatenate([np.zeros(n_features), np.log(share / (1 - share))])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, settings.steps + 1):
        weights, edges = value[:n_features], np.concatenate([[-np.inf], value[n_features:], [np.inf]])
        score = np.bincount(row, weights[column], minlength=n)
        above, below = _logistic(edges[grade + 1] - score), _logistic(edges[grade] - score)
        likely = np.maximum(above - below, 1e-12)
        slope = np.empty_like(value)
        slope[:n_features] = np.bincount(column, (1 - above - below)[row], minlength=n_features) / n + settings.shrink * weights
        for g in range(1, top + 1):
            upper, lower = grade == g - 1, grade == g
            slope[n_features + g - 1] = (
                (below * (1 - below) / likely)[lower].sum() - (above * (1 - above) / likely)[upper].sum()
            ) / n
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        value -= settings.rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        # Features only lower the score: a long good text must not make up for what is wrong in it.
        value[:n_features] = np.minimum(value[:n_features], 0)
        value[n_features:] = np.sort(value[n_features:])
    return value[:n_features], value[n_features:]


def grade_documents(
    docs: DataFrame, model: GradedModel, id_column: str = "doc_id", text_column: str = "text",
    settings: GradedModelSettings | None = None,
) -> DataFrame:
    """Expected grade, probability of the accepted grade or better, and verdict for every row.

    Returns the id, expected_grade, accept_probability and kept; other columns
    are ignored. A NULL text is judged as an empty one. Repeated rows are judged
    one by one.
    """
    settings = settings or GradedModelSettings()
    schema = schema_with_id(docs, id_column, "expected_grade double, accept_probability double, kept boolean")
    arrow = to_arrow_schema(schema)
    used = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, model.weights[used], model.thresholds))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, thresholds = shared.value
        weights = np.zeros(1 << settings.bits)
        weights[used] = values
        known = GradedModel(weights, thresholds)
        for block in blocks(batches, text_column):
            row, feature = text_features(block.column(1), settings)
            counts = weights[feature] != 0
            row, feature = _distinct(row[counts], feature[counts], settings.bits)
            better = known.at_least(np.bincount(row, weights[feature], minlength=block.num_rows))
            accept = better[:, min(settings.accepted_grade, better.shape[1]) - 1]
            yield batch_of(arrow, block.column(0), better.sum(1), accept, accept >= settings.least_probability)

    return map_batches(docs.select(id_column, text_column), grade, schema)


def rated_sample(docs: DataFrame, labels: DataFrame, settings: GradedModelSettings | None = None) -> DataFrame:
    """Texts with grades: how many of the two ratings, quality and absence of toxic words, are good.

    Ratings with a gap in them are left out.
    """
    settings = settings or GradedModelSettings()
    grade = F.col("quality") + 1 - F.col("toxic")
    chosen = (
        labels.select("doc_id", grade.alias("grade"))
        .where("grade is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(settings.most_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_on_labels(spark: SparkSession, folder: str, settings: GradedModelSettings | None = None) -> GradedModel:
    """The model of the ratings in ``labels`` and the texts they belong to in ``documents``."""
    return fit_graded_model(
        rated_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), settings), settings
    )


def graded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the rated documents and grade every text of ``documents``."""
    return grade_documents(read_table(spark, folder, "documents"), fit_on_labels(spark, folder))
