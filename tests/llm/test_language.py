import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts
from wharf.llm import language

SYLLABLES = {"xx": "ka lo mi ta re su".split(), "yy": "sch ein ung ber ach te".split(), "zz": "é ou que an la té".split()}


def speech(lang, seed, words=40):
    """Made-up words of a made-up language."""
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 4))) for _ in range(words))


def corpus(spark, start, n):
    rows = [(i, speech(lang, i), lang) for i in range(start, start + n) for lang in [list(SYLLABLES)[i % 3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def plain_bits(training, text):
    """Code length by walking the contexts byte by byte."""
    follow = {}
    for t in training:
        data = language.plain(t)
        for i in range(3, len(data)):
            for k in range(4):
                follow.setdefault(data[i - k:i], Counter())[data[i]] += 1
    data, total = language.plain(text), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0, -1):
            if k < 0:
                total += 8
                break
            seen = follow.get(data[i - k:i], {})
            size = sum(seen.values()) + len(seen)
            if data[i] in seen:
                total -= math.log2(seen[data[i]] / size)
                break
            if seen:
                total -= math.log2(len(seen) / size)
    return total


def test_code_lengths_match_a_walk_through_the_contexts():
    training = {lang: [speech(lang, i) for i in range(5)] for lang in SYLLABLES}
    counts = {}
    for lang, texts in training.items():
        keys, n = np.unique(np.concatenate([language.grams(language.plain(t)) for t in texts]), return_counts=True)
        counts[lang] = (keys, n.astype(float))
    model = language.Model(counts)
    texts = ["Kalo mita!", "qqq éa 日本", "", "x", speech("yy", 77), speech("zz", 78) + " 123 ka"]
    want = [[plain_bits(training[lang], t) for lang in model.languages] for t in texts]
    assert model.lengths(texts) == pytest.approx(np.array(want), rel=1e-5)


def test_unseen_documents_get_their_language(spark):
    model = language.fit(corpus(spark, 0, 150), per_language=20)
    found = language.identify(corpus(spark, 1000, 90), model, ["doc_id", "lang"]).collect()
    assert all(r.lang == r.lang_pred and 0.9 < r.score <= 1 for r in found) and len(found) == 90


def test_repeated_rows_teach_once(spark):
    docs, texts = corpus(spark, 0, 60), [speech(lang, 500) for lang in SYLLABLES]
    often = spark.range(200).join(docs.where("doc_id < 6"), how="cross").select(docs.columns)
    once, again = (language.fit(d, per_language=10) for d in (docs, docs.union(often)))
    assert (once.lengths(texts) == again.lengths(texts)).all()


def test_odd_rows(spark, monkeypatch):
    model = language.fit(corpus(spark, 0, 30))
    texts = odd_texts() + ["123 ½ !!"]
    rows = {r.doc_id: r for r in language.identify(documents(spark, texts, extra=True), model, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        spoken = any(c.isalpha() for c in text or "")
        assert (rows[i].lang_pred == "und") == (not spoken) and 0 <= rows[i].score <= 1
    whole = model.lengths(texts[-2:-1])
    monkeypatch.setattr(language, "STEP_CHARS", 1000)
    assert model.lengths(texts[-2:-1]) == pytest.approx(whole, rel=1e-6)


def test_nothing_to_learn_from(spark):
    model = language.fit(corpus(spark, 0, 9).selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language.identify(corpus(spark, 0, 9), model, ["doc_id"]).collect()} == {"und"}
    assert language.identify(corpus(spark, 0, 9).limit(0), model, ["doc_id"]).count() == 0


def test_lookup_finds_every_key():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 32, 5000).astype(np.uint32))
    table = language.Lookup(keys)
    assert (table.find(keys) == np.arange(len(keys))).all()
    others = np.setdiff1d(np.arange(5000, dtype=np.uint32), keys)
    assert (table.find(others) == -1).all()
