"""Text operators against brute-force versions, on small rows with odd cases among them."""

import hashlib
import random
import re
import zlib
from base64 import b64encode
from collections import Counter
from math import log10
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from retail_lens.llm.context_scoring import _pack_words, _split_arrays, score_documents
from retail_lens.llm.decontamination import ContaminationRules, benchmark_hits
from retail_lens.llm.quality_rules import compression_quality
from retail_lens.llm.simhash_groups import near_duplicate_groups
from retail_lens.llm.substring_dedup import RepeatRules, remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")
LONG = " ".join(f"w{i * i % 997}x{i}" for i in range(400))
SHARED = " ".join(f"passage{i}" for i in range(60))
ROWS = [
    (1, LONG),
    (2, LONG.replace("w4x2", "changed")),
    (3, f"Start here.\n{SHARED}\tand end"),
    (4, f"Another text with {SHARED.replace(' ', '  ')}"),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (8, "again and again " * 60),
    (9, "É é ÉÉ naïve 日本語 a*b <c>\na line\na line\n\n"),
    (10, "one"),
    (None, "A row without an id, but with words enough to be judged by every rule there is."),
    (12, "same row twice"),
    (12, "same row twice"),
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, bits string")


def test_quality_counts(docs):
    found = compression_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    expected = []
    for i, text in ROWS:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        n = Counter(windows)
        repeat = {k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * len(repeat) > 20 * len(words)
        expected.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeat), failed))
    assert ordered(found.collect()) == ordered(expected)


def test_compression_bands_reject_repeated_and_random_text(spark):
    noise = " ".join(b64encode(hashlib.sha512(str(i).encode()).digest()).decode() for i in range(200))
    near = " ".join(f"item {i % 7} of row {i}" for i in range(4000))
    prose = " ".join(f"{a}{b}" for a in "the of river stone walked under bright".split() for b in ("", "s", "ly", "ing", " and"))
    found = compression_quality(spark.createDataFrame([(1, prose), (2, near), (3, noise)], "doc_id long, text string"))
    assert {r.doc_id: (r.base_failed, r.kept) for r in found.collect()} == {1: (False, True), 2: (False, False), 3: (False, False)}


def test_random_text_is_rejected_at_every_length(spark):
    # Made-up texts: hashes in base64 stand for random data, cut into words.
    noise = b64encode(b"".join(hashlib.sha512(str(i).encode()).digest() for i in range(700))).decode()
    noise = re.sub("(.{7})", r"\1 ", noise)
    stems, ends = "the of river stone walked under bright garden window letter".split(), "s ly ing and er ness ful est".split()
    pick = lambda i, of: of[int(hashlib.md5(f"{i}{len(of)}".encode()).hexdigest(), 16) % len(of)]
    prose = " ".join("".join(pick(9 * i + k, ends) for k in range(1 + i * i % 5)) for i in range(3000))
    lengths = [128, 191, 300, 511, 1023, 1024, 4095, 4096, 8191, 16383, 40000]
    rows = [(n, noise[:n]) for n in lengths] + [(12287, prose[:8192] + noise[:4095]), (-1, prose[:12287])]
    found = compression_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {n: (False, n == -1) for n, _ in rows}


def test_chinese_prose_is_kept_and_random_characters_are_not(spark):
    prose = (
        "清晨 的 阳光 照进 小镇 的 街道， 面包店 的 老板 已经 把 门 打开 了。 几个 孩子 背着 书包 走过 桥头， 讨论 昨天 的 足球 比赛。 "
        "河边 的 老人 正在 钓鱼， 他 说 今年 的 水 比 往年 更加 清澈。 市场 里 摆满 新鲜 蔬菜、 水果 和 刚刚 捕到 的 海鱼， 商贩 大声 招呼 客人。 "
        "医院 旁边 新建 的 图书馆 下周 开放， 大家 都 很 期待。 下午 可能 下雨， 所以 农民 抓紧 时间 收割 稻谷。 "
        "晚饭 以后， 邻居 们 坐在 院子 里 喝茶 聊天， 谈起 年轻 时候 的 旅行 和 梦想。"
    )
    chance = random.Random(3)
    noise = " ".join("".join(chr(chance.randrange(0x4E00, 0x9FA5)) for _ in range(9)) for _ in range(900))
    rows = [(1, prose), (2, prose[:150]), (3, noise), (4, noise[:2000])]
    found = compression_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {1: (False, True), 2: (False, True), 3: (False, False), 4: (False, False)}


@pytest.mark.parametrize("rules", [RepeatRules(), RepeatRules(hot_share=10, bucket_words=100, packed_bytes=1000)])
def test_repeated_passages(docs, rules):
    counts, texts = Counter(), [(i, WORD.findall(t or "")) for i, t in ROWS]
    for _, words in texts:
        counts.update(tuple(words[k : k + 35]) for k in range(len(words) - 34))
    expected = []
    for i, words in texts:
        cut = {k + j for k in range(len(words) - 34) if counts[tuple(words[k : k + 35])] > 1 for j in range(35)}
        expected.append((i, " ".join(w for k, w in enumerate(words) if k not in cut), len(words), len(cut)))
    assert ordered(remove_repeated_passages(docs, rules=rules).collect()) == ordered(expected)


def test_simhash_groups(docs):
    prints = []
    for i, text in ROWS:
        words = WORD.findall(lower(text))
        grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        votes = [sum(xxhash.xxh64_intdigest(g, 42) >> bit & 1 for g in grams) for bit in range(64)]
        prints.append((i, sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(grams))))
    group = list(range(len(prints)))
    for a, (_, x) in enumerate(prints):
        for b, (_, y) in enumerate(prints):
            if (x ^ y).bit_count() <= 2:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    least = [min((i for (i, _), g in zip(prints, group) if g == own and i is not None), default=None) for own in group]
    expected = [(i, x - (1 << 64) if x >> 63 else x, g) for (i, x), g in zip(prints, least)]
    assert ordered(near_duplicate_groups(docs).collect()) == ordered(expected)


@pytest.mark.parametrize("rules", [ContaminationRules(), ContaminationRules(broadcast_windows=20, block_words=7)])
def test_benchmark_hits(docs, spark, rules):
    items = [(1, SHARED), (2, "Again AND again"), (3, None), (4, " - "), (5, "é"), (6, "again and")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    expected = []
    for i, text in ROWS:
        words, hit, found = word.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        expected.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(benchmark_hits(docs, benchmark, rules=rules).collect()) == ordered(expected)
    assert benchmark_hits(docs, benchmark.limit(0), rules=rules).where("n_hit > 0").count() == 0
    assert benchmark_hits(docs.limit(0), benchmark, rules=rules).count() == 0


def test_benchmark_hits_in_a_very_long_text(spark):
    words = [f"w{i}" for i in range(400_000)]
    items = spark.createDataFrame([(1, " ".join(words[250:300])), (2, " ".join(words[-13:])), (3, "w7 w9")], "item_id long, text string")
    row = benchmark_hits(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), items).first()
    assert (row.n_words, row.n_hit, row["items"]) == (400_000, 63, ["1", "2"])


def test_scores(docs):
    tokens = [(i, [*WORD.findall(lower(t)), None]) for i, t in ROWS]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    counts = Counter(w for i, words in tokens if not held(i) for w in words)
    total = counts.total()
    expected = [
        (i, held(i), len(w), sum(counts[x] > 0 for x in w), total,
         round(sum(log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w), 6))
        for i, w in tokens
    ]
    found = score_documents(docs).collect()
    own = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found]
    assert sorted(set(own), key=str) == sorted(set(expected), key=str)
    bits = {r.doc_id: r.bits_per_byte for r in found}
    assert all(r.score < 0 for r in found) and bits[8] < bits[9]


def test_word_counts_sent_do_not_grow_with_documents_times_buckets():
    kind = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("packed", pa.binary())])

    def sent(n_rows, n_buckets):
        texts = [" ".join(f"w{k}" for k in range(50))] * n_rows
        rows = pa.record_batch([texts, list(range(n_rows)), [0] * n_rows, [True] * n_rows], ["text", "id", "checksum", "train"])
        with patch("retail_lens.llm.context_scoring.TaskContext") as context:
            context.get().partitionId.return_value = 3
            found = pa.Table.from_batches(_pack_words(n_buckets, kind)(iter([rows])))
        parts = [_split_arrays(r["packed"], (np.uint64, np.int64)) for r in found.to_pylist() if r["bucket"] >= 0]
        return sum(len(hashes) for hashes, _ in parts), sum(int(n.sum()) for _, n in parts)

    assert sent(10, 4) == (51, 510)
    assert sent(1000, 64) == (51, 51000)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        compression_quality(docs), remove_repeated_passages(docs), near_duplicate_groups(docs), benchmark_hits(docs, benchmark),
        score_documents(docs),
    ):
        assert found.count() == 0
