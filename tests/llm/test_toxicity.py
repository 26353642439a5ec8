import math

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, prose
from wharf.llm import toxicity

INSULTS = ["you blorgface", "such a snarkwit", "utter zibblehead"]  # made-up insults for the test


def labelled(spark, start, n):
    texts = [prose(i, 80) for i in range(start, start + n)]
    for i in range(0, n, 4):
        at = len(texts[i]) // 2
        texts[i] = f"{texts[i][:at]} {INSULTS[i // 4 % 3]} {texts[i][at:]}"
    docs = spark.createDataFrame([(start + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(start + i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")
    return docs, labels


def test_unseen_documents_are_told_apart(spark):
    docs, labels = labelled(spark, 0, 400)
    model = toxicity.fit(docs, labels)
    again = toxicity.fit(docs.repartition(5), labels.union(labels))
    assert np.array_equal(model.weights, again.weights) and model.bias == again.bias
    fresh, truth = labelled(spark, 1000, 200)
    rows = toxicity.score(fresh, model, ["doc_id"]).join(truth, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.98 and len(rows) == 200
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)


def test_odd_rows(spark):
    model = toxicity.fit(*labelled(spark, 0, 200))
    texts = odd_texts()
    rows = toxicity.score(documents(spark, texts, extra=True), model, ["doc_id"]).collect()
    assert len(rows) == len(texts) and all(0 <= r.score < 0.7 for r in rows)
    assert toxicity.score(documents(spark, []), model, ["doc_id"]).count() == 0


def test_labels_of_one_kind_or_none(spark):
    docs, labels = labelled(spark, 0, 20)
    for rows, want in [(labels.where("toxic = 0"), 0), (labels.where("toxic = 1"), 1), (labels.limit(0), 0)]:
        assert {r.predicted for r in toxicity.score(docs, toxicity.fit(docs, rows), ["doc_id"]).collect()} == {want}


def test_buckets_ignore_case_and_signs():
    assert set(toxicity.buckets("You, BAD thing!")) == set(toxicity.buckets("you bad  thing"))
    assert len(toxicity.buckets("")) == 0


def test_a_large_sample_is_learned_from(spark, monkeypatch):
    docs = spark.range(6000).selectExpr("id doc_id", "concat('text ', id) text")
    learned = []
    monkeypatch.setattr(toxicity, "learn", lambda texts, toxic, ratio: learned.append((len(texts), int(toxic.sum()))) or (0, 0))
    toxicity.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"))
    assert learned == [(6000, 3000)]


def plain_model(texts, toxic):
    """Weights by bucket and the intercept, with counts from sets and Newton's method for the regression."""
    sets = [set(toxicity.buckets(t).tolist()) for t in texts]
    p, q = sum(toxic), len(toxic) - sum(toxic)
    ratio = {}
    for b in sorted(set().union(*sets)):
        with_p = 1 + sum(b in s for s, bad in zip(sets, toxic) if bad)
        with_q = 1 + sum(b in s for s, bad in zip(sets, toxic) if not bad)
        r = math.log(with_p / (p + 2)) - math.log(with_q / (q + 2))
        if abs(r) >= toxicity.SURE * math.sqrt(1 / with_p + 1 / with_q):
            ratio[b] = r
    x = np.array([[r * (b in s) for b, r in ratio.items()] + [1.0] for s in sets])
    share, w = np.where(toxic, 0.5 / p, 0.5 / q), np.zeros(len(ratio) + 1)
    ridge = np.diag([toxicity.RIDGE] * len(ratio) + [0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (share * chance * (1 - chance))) @ x + ridge, x.T @ (share * (chance - toxic)) + ridge @ w)
    return {b: v * r for (b, r), v in zip(ratio.items(), w)}, w[-1]


def test_weights_and_scores_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 300_000)  # until the weights stand still
    docs, labels = labelled(spark, 0, 200)
    rows = docs.join(labels, "doc_id").orderBy("doc_id").collect()
    weights, bias = plain_model([r.text for r in rows], np.array([bool(r.toxic) for r in rows]))
    model = toxicity.fit(docs, labels)
    assert set(np.flatnonzero(model.weights)) == set(weights) and len(weights) > 10
    assert [model.weights[b] for b in weights] == pytest.approx(list(weights.values()), abs=1e-4)
    assert model.bias == pytest.approx(bias, abs=1e-4)
    for r in toxicity.score(docs, model, ["doc_id"]).collect():
        found = set(toxicity.buckets(rows[r.doc_id].text).tolist())
        assert r.score == pytest.approx(1 / (1 + math.exp(-bias - sum(w for b, w in weights.items() if b in found))), abs=1e-4)


def test_an_id_with_several_texts_teaches_once(spark):
    docs, labels = labelled(spark, 0, 200)
    model = toxicity.fit(docs, labels)
    more = toxicity.fit(docs.union(docs).union(docs.selectExpr("doc_id", "concat(text, ' more')")), labels)
    assert np.array_equal(model.weights, more.weights) and model.bias == more.bias
