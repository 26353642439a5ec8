import re
from collections import Counter

import numpy as np

from tests.llm.rows import documents, odd_texts, prose
from wharf.llm import quality_rules as quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, seen, repeats = Counter(runs), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    inside = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(inside)


def labelled(spark, n=600):
    """Made-up labels: every fifth text is shouted or full of signs, and marked as poor."""
    texts = [prose(i, 60) for i in range(n)]
    texts[::10] = [t.upper() for t in texts[::10]]
    texts[5::10] = [t.replace(" ", " ### ") for t in texts[5::10]]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(n)], "doc_id long, quality int")
    return documents(spark, texts), labels


def test_statistics_match_brute_force(spark):
    texts = odd_texts() + [prose(1, 40) + "\n" + prose(1, 40) + "\n \nx\nx\r\nx", "a a a a a a a", "one two three four five"]
    rows = quality.judge(documents(spark, texts, extra=True), []).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r.kept == (not r.base_failed)


def test_many_different_words_keep_runs_exact():
    words = [b"%d" % i for i in range(40_000)]
    assert quality.repeated_words(words + words[100:107]) == 14


def test_learned_rules_hold_on_unseen_documents(spark):
    docs, labels = labelled(spark)
    rules = quality.fit(docs.where("doc_id < 400"), labels)
    assert rules == quality.fit(docs.where("doc_id < 400").repartition(7), labels)
    rows = quality.judge(docs.where("doc_id >= 400"), rules).collect()
    right = [r.kept == (r.doc_id % 5 > 0) for r in rows if not r.base_failed]
    assert np.mean(right) > 0.98 and len(right) > 150


def test_repeated_rows_teach_once(spark):
    docs, labels = labelled(spark, 400)
    often = spark.range(300).join(docs.where("doc_id = 5"), how="cross").select(docs.columns)
    assert quality.fit(docs.unionByName(often), labels.union(labels)) == quality.fit(docs, labels) != []


def test_no_usable_labels_mean_no_rules(spark):
    docs, labels = labelled(spark, 40)
    assert quality.fit(docs, labels.where("quality = 1")) == []
    assert quality.fit(docs, labels.selectExpr("doc_id", "cast(null as int) quality")) == []
    assert quality.fit(docs.limit(0), labels) == []
    assert quality.judge(docs.limit(0), []).count() == 0


def test_a_rule_needs_enough_unseen_cases():
    values = np.arange(300.0)
    poor = np.zeros(300, bool)
    poor[[50, 51]] = True
    assert quality.learn({"words": values}, poor) == []
