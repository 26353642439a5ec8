import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose

#: Columns of the user's own, with names that the stages or their results might use too.
EXTRA = ["score", "lang_pred", "__row", "__n", "__copies", "row", "n", "copies", "c0", "k0", "kept", "a.b"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: 300 good ones, each tenth of them with a near copy, shouted junk, and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(i, 150) for i in range(300)]
    copies = [t + " again" for t in good[::10]]
    junk = [prose(1000 + i, 60).replace(" ", " ### ") for i in range(100)]
    texts = good + copies + junk + odd_texts()
    random.Random(1).shuffle(texts)
    extra = {c: F.length("text") for c in EXTRA}
    documents(spark, texts).withColumns(extra).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("###" not in (t or ""))) for i, t in enumerate(texts)], "doc_id long, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder, texts, set(good), set(junk)


def test_each_stage_does_its_work(spark, corpus):
    folder, texts, good, junk = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert docs.columns == columns
        assert docs.where(" or ".join(f"`{c}` != length(text)" for c in EXTRA)).isEmpty()
        left.append([r.text for r in docs.collect()])
    assert good <= set(left[0]) and not junk & set(left[0]) and None not in left[0]
    assert good <= set(left[1]) and "### $$$ %%%" not in left[1]
    assert len(left[2]) <= len(left[1]) - 20 and len(set(left[2])) == len(left[2])
    words = [sum(len(t.split()) for t in rows) for rows in left]
    assert words[3] == pytest.approx(1.5 * words[2], abs=max(len(t.split()) for t in left[2]))


def test_the_whole_run_counts_tokens_of_every_mixed_row(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert len(rows) > 300 and all(r.n_tokens > 0 and len(r.ids_sha256) == 64 for r in rows)


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
