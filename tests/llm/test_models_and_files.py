"""Round trips of the token formats, and the classifier, page and fixity operators on made-up rows."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from retail_lens.llm.context_scoring import gram_chances, join_short, score_documents, weigh_short
from retail_lens.llm.graded_quality import GradedModelSettings, fit_graded_model, grade_documents
from retail_lens.llm.page_text import Node, TreeMatcher, WrapperRules, extract_texts, main_texts
from retail_lens.llm.piece_codec import CharacterMap, Normaliser, decode_pieces, encode_pieces, load_codec
from retail_lens.llm.token_output import read_token_files, tokenize, write_token_files
from retail_lens.llm.warc_fixity import FixityRules, audit_replicas, index_records
from retail_lens.session import new_work_dir, work_root

TEXTS = ["a  b", "a   b \n\n c", " lead", "trail ", "", None, "x\ny z\tq", "it's 5'4 a,b,,c 12.5%", "é, É's", "a\xa0 b", "▁x a", "日本語 😀", "the The the"]
#: Made up: web text that quotes a tokenizer's end mark.
MARKED = ["one<|endoftext|>two", "<|endoftext|>", "é <|endoftext|> x", "<|endoftext", "plain words"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_tokens_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for texts in (TEXTS, MARKED, MARKED[:1]):
        ids, n = tokenize(pa.array(texts), vocabulary("byte_bpe_50k.json"))
        parts = np.split(ids, np.cumsum(n)[:-1])
        assert [p.tolist() for p in parts] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_that_share_a_hash_keep_their_own_ids():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    # A Thue-Morse word and its complement have the same polynomial hash modulo 2**64, whatever its base.
    twins = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in (0, 1)]
    tokens, pieces = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    tokenizer, library = Tokenizer.from_file(tokens), SentencePieceProcessor(model_file=pieces)
    for texts in (twins, twins[::-1], twins[:1], twins[1:]):
        ids, n = tokenize(pa.array(texts), tokens)
        assert [p.tolist() for p in np.split(ids, np.cumsum(n)[:-1])] == [tokenizer.encode(t).ids for t in texts]
        ids, _, _, n = load_codec(pieces).encode(pa.array(texts))
        assert [p.tolist() for p in np.split(ids, np.cumsum(n)[:-1])] == [library.encode(t, add_bos=True, add_eos=True) for t in texts]


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_token_files_round_trip(spark, texts):
    rows = list(enumerate(texts)) + ([(None, "no id"), (3, "twice")] if texts else [])
    folder = new_work_dir(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, vocabulary("byte_bpe_50k.json"))
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    ids, n = tokenize(pa.array([t for _, t in rows], pa.string()), vocabulary("byte_bpe_50k.json"))
    parts = np.split(ids, np.cumsum(n)[:-1]) if rows else []
    assert sorted(r.ids for r in found) == sorted(np.append(p, 2).astype("<u4").tobytes() for p in parts)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]


def test_pieces_and_their_places(spark):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = encode_pieces(docs, path)
    for row in pieces.collect():
        text = TEXTS[row.doc_id] or ""
        ids, begins, ends = (np.frombuffer(row[c], "<u4") for c in ("ids", "begins", "ends"))
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert b"".join(text.encode()[a:b] for a, b in zip(begins, ends)) == text.encode()
    decoded = {r.doc_id: r.text for r in decode_pieces(pieces, path).collect()}
    assert decoded == {r.doc_id: r.decoded for r in encode_pieces(docs, path, decode=True).collect()}
    assert decoded == {i: library.decode(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_character_map_takes_the_longest_prefix():
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    spec = model.normalizer_spec
    own = Normaliser(CharacterMap(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces)
    for text in ["ﬁne ① Ａｂｃ", "é ㍿", "ｶﾞ ガ", "plain", "", " ½  c "]:
        found, place = own.normalise(text)
        assert found.decode().replace("▁", " ") == library.normalize(text).replace("▁", " ")
        assert len(place) == len(found) + 1 and place[-1] <= len(text.encode())


def test_classifier_learns_held_out_grades(spark):
    # Invented texts: one made-up insult marks the middle grade, runs of marks the lowest.
    def text(i):
        words = " ".join(f"word{(i * 7 + k * k) % 211}" for k in range(60))
        return [words.replace(" ", "!! "), f"{words} zonkhead {words}", words][i % 3]

    rows = [(i, text(i), i % 3) for i in range(600)]
    model = fit_graded_model(spark.createDataFrame(rows, "id long, text string, grade int"))
    docs = spark.createDataFrame([(i, text(i)) for i in range(600, 900)] + [(None, None)], "doc_id long, text string")
    found = grade_documents(docs, model).collect()
    right = [r.kept == (r.doc_id % 3 == 2) for r in found if r.doc_id is not None]
    assert len(found) == 301 and sum(right) >= 0.98 * len(right)


def test_classifier_without_grades_keeps_everything(spark):
    model = fit_graded_model(spark.createDataFrame([(1, "a", None)], "id long, text string, grade int"), GradedModelSettings())
    docs = spark.createDataFrame([(1, "x y"), (2, None)], "doc_id long, text string")
    assert all(r.kept for r in grade_documents(docs, model).collect())


def test_main_text_of_pages_with_one_template():
    page = (
        "<html><head><title>t</title><script>var x='</p>'</script></head><body><div>Our site</div><div id=main>"
        "<p>Read on</p><p>Story {0} begins &amp; goes\n on <b>boldly</b>.<p>Part two of {0}<br>ends here</div>"
        "<div class='user-comments'><p>I like {0}</p></div><div>Seen {0} times</div><form><p>Write</p></form></body></html>"
    )
    found = extract_texts([page.format(i) for i in range(8)], WrapperRules())
    assert found == [f"Story {i} begins & goes on boldly.\nPart two of {i} ends here" for i in range(8)]
    assert extract_texts([None, "", "<p>alone", "plain &lt; text"], WrapperRules()) == ["", "", "alone", "plain < text"]


def varied(name, i, n):
    return " ".join(f"{name}{'abcdefghij'[(i * 7 + k * k) % 10]}{'klmnopqrst'[(i + k * 3) % 10]}" for k in range(n))


def test_main_text_keeps_all_sections_of_a_page():
    page = (
        "<body><div class=top><p>Our site</p></div><div><div><h1>{0}</h1><section><p>{1}</p><p>{2}</p></section>"
        "<section><p>{3}</p><p>{4}</p></section></div><div>Seen {5} times</div></div><footer>{1}</footer></body>"
    )
    parts = [[varied("title", i, 4), *(varied(f"p{k}", i, n) for k, n in enumerate((40, 20, 25, 15)))] for i in range(8)]
    assert extract_texts([page.format(*p, i) for i, p in enumerate(parts)], WrapperRules()) == ["\n".join(p) for p in parts]


@pytest.mark.parametrize("open_tag", [
    "<div class='post has-sidebar'>", "<div class='entry comments-open'>", "<div class='content no-sidebar'>",
    "<div class='post category-social'>", "<div class='social'>", "<article class='related'>",
])
def test_names_do_not_hide_the_content(open_tag):
    close = open_tag[1:].split()[0]
    page = f"<body>{open_tag}<p>{{0}}</p><p>{{1}}</p></{close}><div class='comments'><p>{{2}}</p></div></body>"
    parts = [[varied(f"p{k}", i, n) for k, n in enumerate((40, 20, 10))] for i in range(8)]
    for pages in (parts, parts[:1]):
        assert extract_texts([page.format(*p) for p in pages], WrapperRules()) == ["\n".join(p[:2]) for p in pages]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_repeated_headings_inside_the_content_stay(tag):
    page = f"<body><div>Our site</div><{tag}><h1>{{0}}</h1><p>{{1}}</p><h2>Conclusion</h2><p>{{2}}</p></{tag}><div>All rights</div></body>"
    parts = [[varied(f"p{k}", i, n) for k, n in enumerate((4, 40, 20))] for i in range(8)]
    expected = ["\n".join([*p[:2], "Conclusion", p[2]]) for p in parts]
    assert extract_texts([page.format(*p) for p in parts], WrapperRules()) == expected


def test_deeply_nested_and_very_long_pages():
    deep = ["<div>" * n + f"story {n}" + "</div>" * n for n in (5000, 4000, 5000)]
    assert extract_texts(deep, WrapperRules()) == ["story 5000", "story 4000", "story 5000"]
    # The order of headings and paragraphs differs from page to page.
    parts = [[("h2" if (k * k + k // (i + 2)) % 3 else "p", f"{i} {k}") for k in range(20_000 - i)] for i in range(2)]
    pages = ["<nav>Menu</nav><article>" + "".join(f"<{t}>{x}</{t}>" for t, x in p) + "</article>" for p in parts]
    assert extract_texts(pages, WrapperRules()) == ["\n".join(x for _, x in p) for p in parts]


def brute_force_match(left, right):
    """Size of the largest match of two trees, by the plain recurrence."""
    if (left.tag, left.aside) != (right.tag, right.aside):
        return 0
    best = [[0] * (len(right.kids) + 1) for _ in range(len(left.kids) + 1)]
    for i, a in enumerate(left.kids):
        for j, b in enumerate(right.kids):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + brute_force_match(a, b))
    return 1 + best[-1][-1]


def test_tree_matches_are_as_large_as_brute_force():
    chance = random.Random(5)

    def tree(depth):
        kids = [tree(depth - 1) for _ in range(chance.randrange(5))] if depth else []
        return Node(chance.choice(["div", "p"]), kids=kids)

    for _ in range(300):
        left, right = Node("body", kids=[tree(2), tree(2)]), Node("body", kids=[tree(2), tree(2), tree(1)])
        matcher = TreeMatcher()
        matcher.add(left)
        matcher.add(right)
        pairs = matcher.match(left, right)
        assert len(pairs) == brute_force_match(left, right)
        assert len({id(a) for a, _ in pairs}) == len({id(b) for _, b in pairs}) == len(pairs)


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_main_texts_of_a_table_with_one_large_host(spark, bound):
    page = "<div>Our site</div><div><p>{}</p><p>{}</p></div>"
    parts = [(varied("a", i, 9), varied("b", i, 30)) for i in range(300)]
    rows = [(i, f"https://{'Large' if i % 3 else i}.example/{i}", page.format(*p), "x", 1) for i, p in enumerate(parts)]
    rows += [rows[1], (None, None, None, None, None), (900, "no url", "", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, part int")
    found = main_texts(pages, rules=WrapperRules(broadcast_hosts=bound)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[None] == texts[900] == ""
    # A host with one page has no template to compare with.
    assert all(texts[i] == ("" if i % 3 else "Our site\n") + "\n".join(p) for i, p in enumerate(parts))
    assert main_texts(pages.limit(0)).count() == 0


def test_fixity_audit_finds_each_fault(spark):
    # Made-up damage: a changed, a lost, an added and a repeated page, and pages without an id.
    kind = "page_id long, url string, html string, file string, digest string"
    rules = FixityRules(range_bytes=2048, fanout=4)
    rows = [(i, f"http://a.example/{i}", "x" * (i % 50), "f", "d") for i in range(3000)] + [(None, None, None, None, None)] * 2
    rows += [(1500, "http://a.example/twice", "1", "f", "d"), rows[1500], rows[1500]]
    damaged = [r for r in rows if r[0] not in (77, 1234)] + [(1234, "http://a.example/1234", "y", "f", "d"), (3500, "new", "", "f", "d")]
    damaged.remove(rows[1500])
    damaged.remove(rows[-4])
    damaged += [(None, "no id", None, None, None)]
    whole, replica = (index_records(spark.createDataFrame(r, kind), rules) for r in (rows, damaged))
    assert audit_replicas(whole, whole, rules).count() == 0
    assert audit_replicas(whole.limit(0), replica.limit(0), rules).count() == 0
    found = audit_replicas(whole, replica, rules).collect()
    # Brute force: what is left of all records of one side without those of the other.
    left, right = (Counter((r.record_id, r.digest) for r in side.collect()) for side in (whole, replica))
    assert Counter((r.record_id, r.expected) for r in found if r.expected) == left - right
    assert Counter((r.record_id, r.found) for r in found if r.found) == right - left
    statuses = Counter((r.record_id, r.status) for r in found)
    once = [(77, "missing"), (1234, "changed"), (3500, "extra"), (1500, "missing"), (None, "extra")]
    assert {k: statuses[k] for k in once} == dict.fromkeys(once, 1)


def test_context_tree_gives_a_distribution():
    text = b"abracadabra " * 50
    counts = Counter(int.from_bytes(text[i : i + 6]) for i in range(len(text) - 5))
    contexts = {g >> 8 for g in counts} | {int.from_bytes(b"zebra")}
    gram = np.array([c << 8 | b for c in sorted(contexts) for b in range(256)])
    n = np.array([counts[g] for g in gram.tolist()])
    chance = gram_chances(gram, n, 5, join_short(*weigh_short(gram, n, 5)))
    assert np.allclose((10.0**chance).reshape(-1, 256).sum(1), 1, atol=1e-4)
    assert chance[n > 0].max() > -0.1 and len(contexts) == 13


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Made-up words: the rare ones follow their contexts in less than one of 32,768 bytes.
    rows = [(i, "common words again and again " * 400) for i in range(1, 60)] + [(i, "xylqj") for i in range(60, 70)]
    rows += [(1000, "xylqj"), (1001, "xjlqy")]
    found = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000] > found[1001] / 3


def test_scoring_writes_little_even_where_most_grams_are_rare(spark):
    # Made-up words.
    draw = np.random.default_rng(5)
    words = np.array(["".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(5000)])
    rows = [(i, " ".join(words[draw.integers(0, i % 50 * 100 + 100, 400)])) for i in range(1500)]
    local = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    folders = [Path(work_root(spark).removeprefix("file:")), *(Path(f.getPath()) for f in local)]

    def written():
        return sum(f.stat().st_size for folder in folders for f in folder.rglob("*") if f.is_file())

    before = written()
    assert score_documents(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
    assert written() - before < 9 * sum(len(text) for _, text in rows)
