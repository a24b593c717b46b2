"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Each language has a model of its letter sequences, learned from texts whose
language is known. A text gets the language whose model needs the fewest bits for
each of its characters. A text that even this model finds odder than nearly all
texts it was tested on is marked as not accepted.

Letters are lower-cased, and everything between two words counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, schema_of, schema_with_id, to_arrow_schema
from retail_lens.llm.words import blocks, mix

UNKNOWN = "und"

_SPACE = ord(" ")
_BASE = 0x9E3779B97F4A7C15
#: Characters a model can meet, for the chance of one that it never saw.
_ALPHABET = 1 << 16


@dataclass(frozen=True)
class LanguageRules:
    """Models of ``order`` characters, learned from texts of about ``most_characters`` characters.

    That many are shared out evenly among the languages; a language with more text
    gives a part of its texts, chosen by a hash. One in ``test_share`` of them is kept
    back to set the scores and the bound beyond which a text is not accepted, which
    ``rejected_share`` of these texts exceed.
    """

    order: int = 5
    most_characters: int = 8_000_000
    discount: float = 0.75
    test_share: int = 8
    rejected_share: float = 0.002


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every code point that is a letter, and a space for all others."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            small = c.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def letter_sequences(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, where each text starts among them, and which characters count.

    Before each text stand ``order - 1`` spaces, the context of its first letter, which do not count.
    """
    parts = [t or "" for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + order
    lead = " " * (order - 1)
    code = np.frombuffer("".join([f"{lead}{p} " for p in parts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = _letters()[code]
    start = np.zeros(len(parts) + 1, np.int64)
    np.cumsum(lengths, out=start[1:])
    counts = code != _SPACE
    counts[1:] |= counts[:-1]  # the space after a word, and no further ones
    kept = counts.copy()
    for i in range(order - 1):
        kept[start[:-1] + i] = True
        counts[start[:-1] + i] = False
    place = np.zeros(len(code) + 1, np.int64)
    np.cumsum(kept, out=place[1:])
    return code[kept], place[start], counts[kept]


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash of each row of characters; rows of another length hash otherwise."""
    total = np.zeros(len(rows), np.uint64)
    for back, column in enumerate(rows.T[::-1], 1):
        total += (column.astype(np.uint64) + np.uint64(1)) * np.uint64(pow(_BASE, back, 1 << 64))
    return mix(total + np.uint64(rows.shape[1]))


def distinct_grams(code: np.ndarray, end: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``order`` characters that end at the positions ``end``, and which of them ends at each."""
    if not len(end):
        return np.empty((0, order), np.uint32), end
    total = np.zeros(len(code), np.uint64)
    for back in range(order):
        total[back:] += (code[: len(code) - back].astype(np.uint64) + np.uint64(1)) * np.uint64(pow(_BASE, back + 1, 1 << 64))
    # In the order of their hashes, in which a model also has them, so looking them up goes fast.
    _, first, gram = np.unique(mix(total[end] + np.uint64(order)), return_index=True, return_inverse=True)
    return np.lib.stride_tricks.sliding_window_view(code, order)[end[first] - order + 1], gram


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class CharacterModel:
    """Log probabilities of seen character sequences, and the log weight that each
    seen context leaves to shorter ones; both in sorted hash arrays."""

    grams: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray

    def log_chances(self, hashes: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of the last character of each sequence.

        ``hashes[k]`` are those of the last ``k`` characters, ``contexts[k]`` of the ``k`` before the last.
        """
        out = np.zeros(len(hashes[0]))
        unseen = np.arange(len(out))
        for k in range(len(contexts), 0, -1):
            at, seen = _find(self.grams, hashes[k][unseen])
            out[unseen[seen]] += self.chance[at[seen]]
            unseen = unseen[~seen]
            at, seen = _find(self.contexts, contexts[k - 1][unseen])
            out[unseen[seen]] += self.rest[at[seen]]
        out[unseen] -= np.log(_ALPHABET)
        return out


def fit_character_model(grams: np.ndarray, counts: np.ndarray, discount: float) -> CharacterModel:
    """Interpolated Kneser-Ney model from distinct sequences, one row of code points each, and their counts.

    Shorter sequences count by how many different characters stand before them.
    """
    order = grams.shape[1]
    tables = {order: (grams, counts.astype(float))}
    for k in range(order - 1, 0, -1):
        tail = tables[k + 1][0][:, 1:]
        _, first, times = np.unique(_hash_rows(tail), return_index=True, return_counts=True)
        tables[k] = tail[first], times.astype(float)
    shorter_keys, shorter = np.empty(0, np.uint64), np.empty(0)
    found: list[tuple[np.ndarray, ...]] = []
    for k in range(1, order + 1):
        rows, n = tables[k]
        keys = _hash_rows(rows)
        contexts, context = np.unique(_hash_rows(rows[:, :-1]), return_inverse=True)
        total, kinds = np.bincount(context, n), np.bincount(context)
        rest = discount * kinds / total
        if k > 1:
            at, _ = _find(shorter_keys, _hash_rows(rows[:, 1:]))
            lower = shorter[at]
        else:
            lower = np.full(len(rows), 1 / _ALPHABET)
        chance = (n - discount) / total[context] + rest[context] * lower
        in_order = np.argsort(keys)
        shorter_keys, shorter = keys[in_order], chance[in_order]
        found.append((shorter_keys, np.log(shorter), contexts, np.log(rest)))
    keys, chance, contexts, rest = (np.concatenate(x) for x in zip(*found))
    a, b = np.argsort(keys), np.argsort(contexts)
    return CharacterModel(keys[a], chance[a].astype(np.float32), contexts[b], rest[b].astype(np.float32))


@dataclass(frozen=True)
class LanguageModels:
    """A model for each of the sorted ``languages``; how sharply a difference of bits speaks for
    one of them; and the bits for each character above which a text is not accepted."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    sharpness: float
    limits: np.ndarray

    def bits(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Bits for each character of every text under every model, and how many characters count."""
        code, start, counts = letter_sequences(texts, order)
        scored = np.flatnonzero(counts)
        n = np.bincount(np.searchsorted(start, scored, "right") - 1, minlength=len(texts))
        if not len(scored):
            return np.zeros((len(texts), len(self.models))), n
        rows, gram = distinct_grams(code, scored, order)
        hashes = [_hash_rows(rows[:, order - k :]) for k in range(order + 1)]
        contexts = [_hash_rows(rows[:, order - 1 - k : order - 1]) for k in range(order)]
        some = np.flatnonzero(n)
        edge = (np.cumsum(n) - n)[some]
        out = np.zeros((len(texts), len(self.models)))
        for i, model in enumerate(self.models):
            chance = model.log_chances(hashes, contexts)
            out[some, i] = np.add.reduceat(chance[gram], edge) / -np.log(2) / n[some]
        return out, n


def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    """How much of the belief each language gets, by its bits for each character."""
    weight = np.exp2(-sharpness * (bits - bits.min(1, keepdims=True)))
    return weight / weight.sum(1, keepdims=True)


def _chosen_texts(texts: DataFrame, rules: LanguageRules) -> DataFrame:
    """Texts with a known language, as many as the rules allow; ``part`` 0 is for testing.

    A short text counts as 64 characters, which bounds the number of texts as well.
    Languages with few texts have none to spare for testing.
    """
    size = F.greatest(F.char_length("text"), F.lit(64))
    sizes = texts.groupBy("language").agg(F.sum(size).alias("size"), F.count("*").alias("n")).collect()
    shares = []
    for r in sizes:
        share = min(1.0, rules.most_characters / len(sizes) / r.size)
        shares.append((r.language, share, share * r.n >= 8 * rules.test_share))
    share = texts.sparkSession.createDataFrame(shares, "language string, share double, tested boolean")
    place = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40))
    return (
        texts.join(F.broadcast(share), "language")
        .where(place % (1 << 30) < F.col("share") * (1 << 30))
        .select("language", "text", F.when(F.col("tested"), F.shiftright(place, 30) % rules.test_share).otherwise(1).alias("part"))
    )


def fit_language_models(texts: DataFrame, rules: LanguageRules | None = None) -> LanguageModels:
    """Learn from ``texts``: columns key, text and language; rows without a text or language are left out.

    Keys only spread the choice of texts, so that copies of one text aren't all chosen.

    Spark counts the character sequences; their distinct ones, bounded by the
    size of the sample, come to Spark's driver and become the models.
    """
    rules = rules or LanguageRules()
    order = rules.order
    schema = schema_of("language string, gram binary, n long")
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            for language in block.column(0).unique():
                part = block.filter(pc.equal(block.column(0), language))
                code, _, counts = letter_sequences(part.column(1), order)
                rows, gram = distinct_grams(code, np.flatnonzero(counts), order)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * order), len(rows), [None, pa.py_buffer(rows.tobytes())])
                yield batch_of(arrow, pa.repeat(language, len(rows)), packed, np.bincount(gram, minlength=len(rows)))

    known = texts.where("text is not null and language is not null")
    chosen = _chosen_texts(known, rules).persist()
    counted = map_batches(chosen.where("part > 0").select("language", "text"), count, schema)
    table = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(x for x in table.column("language").unique().to_pylist())
    models = []
    for language in languages:
        own = table.filter(pc.equal(table.column("language"), language)).combine_chunks()
        grams = np.frombuffer(b"".join(own.column("gram").to_pylist()), np.uint32).reshape(-1, order)
        models.append(fit_character_model(grams, own.column("n").to_numpy(), rules.discount))
    fitted = LanguageModels(tuple(languages), tuple(models), 1.0, np.full(len(languages), np.inf))
    if languages:
        fitted = _calibrated(fitted, chosen.where("part = 0"), rules)
    chosen.unpersist()
    return fitted


def _calibrated(fitted: LanguageModels, texts: DataFrame, rules: LanguageRules) -> LanguageModels:
    """Set the sharpness that makes the true languages most likely, and the bounds of accepted texts."""
    tested = _measure(texts.select("language", "text"), "language", fitted, rules.order).where("n > 0").toArrow()
    if not tested.num_rows:
        return fitted
    place = {language: i for i, language in enumerate(fitted.languages)}
    true = np.array([place.get(x, -1) for x in tested.column("language").to_pylist()])
    bits = np.array(tested.column("bits").to_pylist())[true >= 0]
    true = true[true >= 0]
    tries = [2.0**k for k in range(-2, 10)]
    extra = bits - bits.min(1, keepdims=True)
    loss = [(s * extra[np.arange(len(true)), true] + np.log2(np.exp2(-s * extra).sum(1))).sum() for s in tries]
    limits = fitted.limits.copy()
    for i in np.unique(true):
        own = bits[true == i, i]
        limits[i] = np.quantile(own, 1 - rules.rejected_share) + own.std()
    return LanguageModels(fitted.languages, fitted.models, tries[int(np.argmin(loss))], limits)


def _measure(texts: DataFrame, id_column: str, fitted: LanguageModels, order: int) -> DataFrame:
    """The id, bits for each character by language, and number of characters of every text."""
    schema = schema_with_id(texts, id_column, "bits array<double>, n long")
    arrow = to_arrow_schema(schema)
    shared = texts.sparkSession.sparkContext.broadcast(fitted)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in blocks(batches, "text"):
            bits, n = known.bits(block.column(1), order)
            offset = pa.array(np.arange(len(bits) + 1) * bits.shape[1], pa.int32())
            yield batch_of(arrow, block.column(0), pa.ListArray.from_arrays(offset, pa.array(bits.ravel())), n)

    return map_batches(texts.select(id_column, "text"), measure, schema)


def identify_languages(
    docs: DataFrame, fitted: LanguageModels, id_column: str = "doc_id", text_column: str = "text", rules: LanguageRules | None = None
) -> DataFrame:
    """Language of every row.

    Returns the id, ``language``, ``score`` (0 to 1, how sure the choice is among
    the known languages), ``bits`` (for each character) and ``accepted``. A text that is
    NULL or has no letter, or any text if no language is known, gets ``und``, score 0, no
    bits, and is not accepted. Equal languages go to the first by name. Repeated rows are
    judged one by one; other columns are ignored.
    """
    rules = rules or LanguageRules()
    schema = schema_with_id(docs, id_column, "language string, score double, bits double, accepted boolean")
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        for block in blocks(batches, text_column):
            rows = np.arange(block.num_rows)
            if not known.languages:
                yield batch_of(arrow, block.column(0), [UNKNOWN] * len(rows), 0.0 * rows, [None] * len(rows), rows < 0)
                continue
            bits, n = known.bits(block.column(1), rules.order)
            best = bits.argmin(1)
            least = bits[rows, best]
            language = names.take(pa.array(np.where(n > 0, best, len(known.languages))))
            score = np.where(n > 0, _shares(bits, known.sharpness)[rows, best], 0.0)
            accepted = (n > 0) & (least <= known.limits[best])
            yield batch_of(arrow, block.column(0), language, score, pa.array(least, mask=n == 0), accepted)

    return map_batches(docs.select(id_column, text_column), identify, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their ids, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from two thirds of ``documents`` and tell the language of all of them."""
    docs = read_table(spark, folder, "documents")
    fitted = fit_language_models(docs.where(~held_out()).select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("language")))
    found = identify_languages(docs, fitted)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits", "accepted")
