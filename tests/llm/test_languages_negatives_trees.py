"""Language models, hard negatives and conversation trees against brute-force versions on small made-up rows."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retail_lens.llm.conversation_tree import TreeRules, conversation_tree
from retail_lens.llm.hard_negatives import Anchors, MiningRules, Shard, mine_hard_negatives
from retail_lens.llm.language_id import distinct_grams, fit_character_model, fit_language_models, identify_languages, letter_sequences
from retail_lens.llm.language_id import _hash_rows as hash_rows

#: Made-up sentences in four languages.
SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog while the children watch from the window of their house",
    "de": "der schnelle braune fuchs springt über den faulen hund während die kinder aus dem fenster schauen",
    "fr": "le renard brun saute par dessus le chien paresseux pendant que les enfants regardent par la fenêtre",
    "el": "η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί ενώ τα παιδιά κοιτάζουν από το παράθυρο",
}


def sentence(language, seed, words=12):
    return " ".join(random.Random(f"{language}{seed}").choices(SENTENCES[language].split(), k=words))


def chance(text, counts, discount):
    """Log probability of the last character of ``text`` by the textbook recursion over dictionaries."""
    if not text:
        return 1 / (1 << 16)
    table = counts[len(text)]
    after = {g: n for g, n in table.items() if g[:-1] == text[:-1]}
    lower = chance(text[1:], counts, discount)
    if not after:
        return lower
    total = sum(after.values())
    return max(after.get(text, 0) - discount, 0) / total + discount * len(after) / total * lower


def test_character_model_equals_the_recursion():
    text, order = "Anna  banana, a band!", 4
    code, _, counted = letter_sequences(pa.array([text]), order)
    letters = "".join(map(chr, code))
    assert letters == "   anna banana a band "
    ends = np.flatnonzero(counted)
    rows, gram = distinct_grams(code, ends, order)
    model = fit_character_model(rows, np.bincount(gram), 0.75)
    counts = {order: Counter(letters[e - order + 1 : e + 1] for e in ends)}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    for seen in ["bana", "anna", "nand", "xyza", "anax", "   b"]:
        row = np.array([[ord(c) for c in seen]], np.uint32)
        found = model.log_chances([hash_rows(row[:, order - k :]) for k in range(order + 1)], [hash_rows(row[:, order - 1 - k : order - 1]) for k in range(order)])
        assert found[0] == pytest.approx(math.log(chance(seen, counts, 0.75)), rel=1e-5)


def test_languages_of_unseen_texts(spark):
    known = [(i, sentence(x, i), x) for x in SENTENCES for i in range(200)] + [(1, None, "en"), (2, "no language", None)]
    fitted = fit_language_models(spark.createDataFrame(known, "key long, text string, language string"))
    assert fitted.languages == ("de", "el", "en", "fr")
    rows = [(i, sentence(x, i), x) for x in SENTENCES for i in range(1000, 1050)]
    rows += [(1, None, "und"), (2, "", "und"), (3, "12 + 3 = 15 ½ ²", "und"), (4, sentence("fr", 5, 200_000), "fr"), (4, sentence("fr", 6), "fr"), (None, sentence("de", 7).upper(), "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string")
    found = identify_languages(docs, fitted).collect()
    assert Counter((r.doc_id, r.language) for r in found) == Counter((i, x) for i, _, x in rows)
    assert all(0 <= r.score <= 1 and (r.language != "und" or not r.accepted and r.score == 0) for r in found)
    odd = spark.createDataFrame([(1, "xq zzkw qqxj vvwk zxqj " * 5)], "doc_id long, text string")
    assert not identify_languages(odd, fitted).first().accepted


def test_no_known_language(spark):
    fitted = fit_language_models(spark.createDataFrame([], "key long, text string, language string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r)[1:3] for r in identify_languages(docs, fitted).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), fitted).count() == 0


def brute_negatives(rows, rules):
    fit = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            key = (label, [math.floor(rules.scale * x) for x in vector])
            fit[i] = min(fit.get(i, key), key)
    out = set()
    for a, (label, vector) in fit.items():
        if a % 5:
            continue
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in fit.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if fit[i][0] == label][: rules.positives]:
            near = [i for i in order if fit[i][0] != label and rules.least * score[p] <= 100 * score[i] <= rules.most * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[: rules.negatives], 1)}
    return out


@pytest.mark.parametrize("scale", [256, 1 << 20])
def test_negatives_equal_brute_force(spark, scale):
    rules = MiningRules(scale=scale, leaf_rows=4, children=3, task_anchors=8, block_anchors=4)
    make = random.Random(3)
    rows = [(i, make.randrange(3), [make.gauss(0, 1) for _ in range(5)]) for i in range(150)]
    rows += [(i, i % 2, [0.5, 0.5, 0.0, 0.0, 0.0]) for i in range(200, 260)]  # copies, and so ties
    rows += [(300, 1, None), (305, None, [1.0] * 5), (310, 1, [1.0, None]), (315, 1, [float("nan")] * 5), (320, 2, [float("inf")] * 5)]
    rows += [(None, 1, [1.0] * 5), (325, 1, [0.0] * 5), (330, 2, [1.0, 1.0]), (335, 1, []), (5, 0, [9.0, 0.0, 0.0, 0.0, 0.0]), rows[7], rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0, rules).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_negatives(rows, rules)


@pytest.mark.parametrize("scale", [256, 1 << 28])
def test_anchors_share_the_comparisons_with_a_leaf(monkeypatch, scale):
    make = np.random.default_rng(5)
    values = np.floor(make.normal(size=(400, 6)) * scale).astype(np.int64)
    values[:60] = values[0]
    ids, labels = make.permutation(400), make.integers(3, size=400)
    compared = []
    compare = Shard._compare
    monkeypatch.setattr(Shard, "_compare", lambda self, leaf, *rest: compared.append(leaf) or compare(self, leaf, *rest))
    scores = values.astype(object) @ values.T.astype(object)
    # The second window of each anchor holds nothing, and the last anchors have no window at all that any row meets.
    low, high = np.full((400, 2), float(scale)), np.full((400, 2), 4.0 * scale**2)
    high[:, 1], low[390:] = -np.inf, 1e3 * scale**2
    shard = Shard(ids, labels, values, MiningRules(leaf_rows=20, children=4))
    found = [x for part in shard.best(Anchors(ids, labels, values, low, high), False, 3) for x in zip(*(c.tolist() for c in part))]
    expected = set()
    for a in range(390):
        near = [(-scores[a, i], ids[i]) for i in range(400) if labels[i] != labels[a] and scale <= scores[a, i] <= 4 * scale**2]
        expected |= {(a, 0, i, -score) for score, i in sorted(near)[:3]}
    assert len(found) == len(expected) and set(found) == expected
    assert len(compared) < 400
    assert not any(len(row) for row, *_ in shard.best(Anchors(ids, labels, values, low, high)[390:], False, 3))


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.lit(True)).count() == 0


def brute_tree(conversations):
    members, children, leaves, spared = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            spared[node[:d]] += (len(own) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], spared[node],
         hashlib.sha256(",".join(str(c) for c in own if conversations[c] == node).encode()).hexdigest())
        for node, own in members.items()
    )


def test_tree_equals_brute_force(spark):
    make = random.Random(5)
    conversations = {c: tuple((make.choice("ua"), make.choice(["", "é", "hi", "yes"])) for _ in range(make.randrange(6))) for c in range(300)}
    conversations |= {c: (("u", "same"), ("a", "answer")) for c in range(1000, 1200)}  # a third with equal turns
    conversations |= {c: (("u", "long"),) * 300 for c in (7, 1500)}
    conversations |= {2000: (("u", "x" * 2_000_000),), 2001: (("", ""),)}
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    make.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "nobody's", "x")], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for rules in (TreeRules(), TreeRules(range_rows=20)):
        found = sorted((*(-1 if x is None else x for x in r),) for r in conversation_tree(turns, ids, rules).collect())
        assert found == brute_tree(conversations)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
