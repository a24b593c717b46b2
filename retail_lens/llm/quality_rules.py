"""Quality rules: repetition counts and zstandard compression bands.

Repetitive text compresses far better than prose and random text far worse.
How well prose compresses depends on its length, so the limits do too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from retail_lens.llm.frames import batch_of, map_batches, read_table, schema_with_id, to_arrow_schema
from retail_lens.llm.words import WHITE_SPACE, blocks, covered, find_words, per_text, range_hashes
from retail_lens.llm.words import repeated, window_starts, word_hashes

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class CompressionBands:
    """Compressed size / size must lie within the limits for a text's length in bytes.

    ``bands`` holds (length from which it applies, lowest, highest ratio). The
    highest lie below what random letters and digits reach at any length of the
    band; under 96 bytes prose compresses no better than those, so nothing is
    rejected there. Texts of ``chunk_bytes`` or more are also judged in chunks,
    which have their own limits; the last ends where the text ends. A text fails
    when more than ``bad_chunk_share`` of its chunks break them.

    Scripts with three or four bytes a character (Chinese, Japanese, Korean, Thai
    and others) have highest ratios of their own, ``wide_highest`` for each band and
    ``wide_chunk``: their prose compresses less, and in short texts no better than
    random characters. A text of mixed scripts gets limits in between, by bytes.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.00, 2.50),
        (96, 0.00, 1.00),
        (128, 0.35, 0.92),
        (192, 0.35, 0.86),
        (256, 0.35, 0.80),
        (512, 0.35, 0.74),
        (1024, 0.30, 0.68),
        (4096, 0.27, 0.66),
        (16384, 0.24, 0.64),
    )
    wide_highest: tuple[float, ...] = (2.50, 1.20, 1.10, 1.05, 0.98, 0.90, 0.82, 0.72, 0.70)
    wide_chunk: float = 0.72
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (0.25, 0.66)
    bad_chunk_share: float = 0.2
    level: int = 3
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    blank = WHITE_SPACE.decode()
    lines = [line for line in text.split("\n") if line.strip(blank)]
    return len(lines) - len(set(lines))


def _judge(block: pa.RecordBatch, rules: CompressionBands, schema: pa.Schema) -> pa.RecordBatch:
    ids, texts = block.column(0), block.column(1)
    words = find_words(texts)
    n_words = np.diff(words.first)
    lead = (words.data & 0xC0) != 0x80
    chars = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(lead, out=chars[1:])
    word_chars = per_text(chars[words.end] - chars[words.start], words.first)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    n_symbols = per_text(symbol[words.data], words.offset)

    size = rules.repeat_window
    at = window_starts(words, size)
    keys = range_hashes(word_hashes(words), at, at + size)
    keys ^= words.text_of_word()[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    n_repeat = per_text(covered(len(words.start), at[repeated(keys)], size), words.first)

    zstd = zstandard.ZstdCompressor(level=rules.level)
    data, offset = words.data, words.offset
    lengths = np.diff(offset)
    ratio, bad_share = np.zeros(len(ids)), np.zeros(len(ids))
    low, high = rules.chunk_band
    wide = np.zeros(len(data) + 1, np.int64)
    np.cumsum(3 * (data >= 0xE0) + (data >= 0xF0), out=wide[1:])
    for i, (a, b) in enumerate(zip(offset[:-1].tolist(), offset[1:].tolist())):
        if a == b:
            continue
        ratio[i] = len(zstd.compress(data[a:b])) / (b - a)
        if b - a >= rules.chunk_bytes:
            parts = [*range(a, b - rules.chunk_bytes, rules.chunk_bytes), b - rules.chunk_bytes]
            shares = np.array([len(zstd.compress(data[p : p + rules.chunk_bytes])) for p in parts]) / rules.chunk_bytes
            wide_share = (wide[np.array(parts) + rules.chunk_bytes] - wide[parts]) / rules.chunk_bytes
            bad_share[i] = np.mean((shares < low) | (shares > high + wide_share * (rules.wide_chunk - high)))
    band = np.searchsorted([b[0] for b in rules.bands], lengths, "right") - 1
    limits = np.array([b[1:] for b in rules.bands])[band]
    wide_share = np.diff(wide[offset]) / np.maximum(lengths, 1)
    highest = limits[:, 1] + wide_share * (np.array(rules.wide_highest)[band] - limits[:, 1])
    in_band = (ratio >= limits[:, 0]) & (ratio <= highest) & (bad_share <= rules.bad_chunk_share)
    failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    return batch_of(
        schema,
        ids,
        n_words,
        word_chars,
        n_symbols,
        [_repeated_lines(t) for t in texts.to_pylist()],
        n_repeat,
        failed,
        ratio,
        bad_share,
        ~failed & in_band,
    )


def compression_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: CompressionBands | None = None
) -> DataFrame:
    """Counts, compression ratios and verdict for every row of ``docs``.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, ratio, bad_chunk_share and kept; other columns are ignored. A
    NULL text counts as empty: no words, ratio 0, not kept. Repeated rows are
    judged one by one; an empty table gives an empty result.
    """
    rules = rules or CompressionBands()
    schema = schema_with_id(
        docs,
        id_column,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, ratio double, bad_chunk_share double, kept boolean",
    )

    arrow = to_arrow_schema(schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_column):
            yield _judge(block, rules, arrow)

    return map_batches(docs.select(id_column, text_column), judge, schema)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every text of ``documents`` by repetition and compression bands."""
    return compression_quality(read_table(spark, folder, "documents"))
