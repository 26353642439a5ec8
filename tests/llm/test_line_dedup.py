"""Repeated lines against plain Python, and the perfect hash on its own."""

import re
from collections import Counter, defaultdict

import numpy as np

from wharf.llm import line_dedup
from wharf.llm.line_dedup import PerfectHash, drop_repeated_lines, line_report

LONG = "This line is certainly longer than forty characters"


def key(line):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(rows, least_docs=3):
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    last = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= least_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in last or last[key(line)] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


ROWS = [(1, f"{LONG}\nshort\n{LONG}"), (2, f"  {LONG.upper()}\t\nother"), (3, f"{LONG}\r\n\nshort"), (4, None), (5, ""), (6, f"{LONG}!\nshort"),
        (6, f"{LONG}\nshort"), (6, f"{LONG}\nshort"), (None, f"{LONG}\nno id"), (7, "é" * 39), (8, "é" * 39), (9, "é" * 39),
        (10, "É" * 40), (11, "É" * 40), (12, "É" * 40 + "\n" + "é" * 40), (None, "without any id " * 4), (None, "Without any id " * 4),
        (None, "without any ID " * 4), (13, "word " * 200_000 + "\n" + LONG[:-1])]


def test_lines_go_as_a_plain_computation_says(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    got = line_report(spark, docs, least_docs=3).select("doc_id", "kept", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    assert sorted(map(tuple, line_report(spark, docs, least_docs=3).collect()), key=str) == expected(ROWS)


def test_other_columns_stay_as_they_are(spark):
    rows = [(i, t, i, "x", "y") for i, t in ROWS]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id bigint, kept string, `a.b` string")
    got = drop_repeated_lines(spark, docs, least_docs=3)
    assert got.columns == docs.columns
    texts = Counter((i, k) for i, k, _, _ in expected(ROWS))
    texts[4, ""] -= 1  # the null text stays null
    texts[4, None] += 1
    assert Counter((r.doc_id, r.text) for r in got.collect()) == +texts
    assert {(r.doc_id, r.kept, r["a.b"]) for r in got.collect()} == {(i, "x", "y") for i, _ in ROWS}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_report(spark, docs).collect() == [] and drop_repeated_lines(spark, docs).collect() == []


def test_perfect_hash_gives_each_key_its_own_place():
    for n in (0, 1, 2, 1000, 70_000):
        keys = np.random.default_rng(n).integers(0, 2 ** 64, (n, 2), np.uint64)
        made, places = PerfectHash.build(keys)
        assert sorted(places) == list(range(n))
        assert (PerfectHash(made.sizes, made.bits).places(keys) == places).all()
