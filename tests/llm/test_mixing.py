import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_texts, prose
from wharf.llm import mixing


def plain_targets(sizes):
    """Share by weight, hold those that reach their ceiling, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    wanted, held, target = 1.5 * sum(sizes.values()), {}, {}
    while len(held) < len(names):
        free = [s for s in names if s not in held]
        level = (wanted - sum(held.values())) / sum(weight[s] for s in free)
        target = held | {s: level * weight[s] for s in free}
        over = [s for s in free if target[s] > 2 * sizes[s] * (1 + 1e-12)]
        if not over:
            return target
        held |= {s: 2.0 * sizes[s] for s in over}
    return held


@pytest.mark.parametrize("seed", range(6))
def test_targets_match_repeated_sharing(spark, seed):
    pick = random.Random(seed)
    sizes = {s: pick.choice([0, 3, 50, 1000, 40_000]) for s in ["b", "a", "Z", "é", "🙂", "ﬀ", "", "aa", None][:3 + seed]}
    rows = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = plain_targets(sizes)
    assert {r.source: r.target for r in rows} == pytest.approx(want) and len(rows) == len(sizes)


def corpus(spark, n=3000):
    """One source holds a third of all rows, and many of those are copies."""
    pick = random.Random(4)
    rows = [(i, "same text again" if i % 6 == 0 else prose(i, pick.randrange(1, 120)),
             "hot" if i % 3 == 0 else pick.choice(["a", "b", "c", None])) for i in range(n)]
    return spark.createDataFrame(rows + [(n + i, t, "odd") for i, t in enumerate(odd_texts())],
                                 "doc_id long, text string, source string")


def test_words_taken_come_near_the_targets(spark):
    docs = corpus(spark)
    rows = mixing.plan_mix(spark, docs).collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == size
    totals, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        totals[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    want = plain_targets(totals)
    for r in rows:
        assert (r.source_size, r.target) == (totals[r.source], pytest.approx(want[r.source]))
    for source in {"hot", "a", "b", "c", None}:
        assert taken[source] == pytest.approx(want[source], rel=0.05)


def test_documents_taken_match_a_walk_along_each_source(spark):
    """One walk per source in the documented order; a document is taken at every whole number that the sum crosses."""
    docs = corpus(spark)
    hashed = docs.select("doc_id", F.xxhash64("doc_id", F.lit(mixing.SEED)).alias("id"), F.xxhash64("source", F.lit(mixing.SEED)).alias("start"))
    known = {r.doc_id: r for r in hashed.collect()}
    sources = defaultdict(list)
    for r in mixing.plan_mix(spark, docs.repartition(6)).collect():
        sources[r.source].append(r)
    for rows in sources.values():
        rows.sort(key=lambda r: (math.floor(math.log2(r["size"] + 1) * 8), known[r.doc_id].id % 32, r["size"], known[r.doc_id].id, r.doc_id))
        rate = Fraction(rows[0].target / rows[0].source_size)
        reached = Fraction(known[rows[0].doc_id].start % 65536, 65536)
        for r in rows:
            assert r.copies == math.floor(reached + rate) - math.floor(reached), r
            reached += rate


def test_the_mix_repeats_rows_and_reruns_agree(spark):
    docs = corpus(spark, 600).selectExpr("*", "'x' size", "'y' copies", "'z' place")
    plan = {r.doc_id: r.copies for r in mixing.plan_mix(spark, docs.repartition(7)).collect()}
    mixed = mixing.mix(spark, docs)
    assert mixed.columns == docs.columns
    count = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert count == {i: c for i, c in plan.items() if c}


def test_rows_without_id_or_with_the_same_are_taken_as_planned(spark):
    docs = corpus(spark, 900).selectExpr("if(doc_id % 3 = 1, null, doc_id % 50) doc_id", "text", "source")
    total = lambda rows, words: {r.source: r.n for r in rows.groupBy("source").agg(F.sum(words).alias("n")).collect() if r.n}
    mixed = mixing.mix(spark, docs)
    assert total(mixed, mixing.n_words(F.col("text"))) == total(mixing.plan_mix(spark, docs), F.col("size") * F.col("copies"))
    again = mixing.mix(spark, docs.repartition(5))
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_empty_table_and_texts_without_words(spark):
    docs = corpus(spark, 9)
    assert mixing.plan_mix(spark, docs.limit(0)).count() == 0
    blank = docs.selectExpr("doc_id", "' ' text", "source")
    assert {(r["size"], r.target, r.copies) for r in mixing.plan_mix(spark, blank).collect()} == {(0, 0.0, 0)}
