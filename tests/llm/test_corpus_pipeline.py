"""The corpus stages on repeated rows and rows without an id."""

from collections import Counter

import corpus_pipeline
from retail_lens.session import new_work_dir


def story(name, n=80):
    return " ".join(f"{name}{i * i % 89}x{i}" for i in range(n))


def test_each_row_is_decided_on_its_own(spark):
    # Invented texts: one made-up insult marks what the ratings call toxic.
    rated = [(i, f"{story(f'r{i}w')} {'zonkhead' if i % 2 else 'friend'} {story(f'r{i}v')}") for i in range(200)]
    question = story("question", 40)
    rows = [
        (1000, story("twice")), (1000, story("twice")), (1000, story("twice")),
        (1001, story("same")), (1001, story("other")),
        (None, story("unnamed")), (None, story("unnamed")), (None, story("single")),
        (None, f"{story('bad')} zonkhead {story('worse')}"),
        (None, f"{question} {story('leak', 20)}"),
        (1002, story("named")), (None, story("named")),
    ]
    folder = new_work_dir(spark, "stages-test")
    # Extra columns have the names that the stages might use themselves.
    texts = [(i, t, len(t), "extra", 7) for i, t in rated + rows]
    spark.createDataFrame(texts, "doc_id long, text string, n_chars long, rest string, row_key int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, i % 2) for i, _ in rated]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    found = Counter((r.doc_id, r.text) for r in docs.where("doc_id is null or doc_id >= 1000").collect())
    names = [(1000, "twice"), (1001, "same"), (1001, "other"), (None, "unnamed"), (None, "single"), (1002, "named")]
    assert found == Counter((i, story(name)) for i, name in names)
    assert {(r.rest, r.row_key) for r in docs.collect()} == {("extra", 7)}
    assert corpus_pipeline.encode_documents(spark, docs, folder).count() == docs.count()
