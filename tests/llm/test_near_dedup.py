import os
import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents, odd_texts, prose
from wharf.llm import near_dedup
from wharf.llm.cells import cells
from wharf.llm.components import components
from wharf.session import checkpoint_root


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def edited(text, seed):
    words, pick = text.split(), random.Random(seed)
    for _ in range(1):
        words[pick.randrange(len(words))] = "changed"
    return " ".join(words)


def test_matches_brute_force(spark):
    base = [prose(i, 150) for i in range(12)]
    texts = odd_texts() + base + [edited(base[i % 4], i) for i in range(80)] + base[:3] + [base[0].upper()]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark, documents(spark, texts, extra=True)).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {i: r.fp % (1 << 64) for i, r in got.items()} == prints
    want = plain_components(prints)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 30


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(1, 80), prose(2, 80), None, None]
    docs = documents(spark, texts)
    kept = near_dedup.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_one_row_stays_whatever_the_ids_and_empty_tables_work(spark):
    rows = [(None, prose(1, 80)), (5, prose(1, 80)), (5, prose(1, 80)), (5, prose(2, 80)), (7, prose(3, 80)), (7, prose(1, 80)),
            (None, prose(4, 80)), (None, prose(4, 80)), (None, prose(5, 80))]
    kept = near_dedup.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == sorted(
        [(5, prose(1, 80)), (5, prose(2, 80)), (7, prose(3, 80)), (0, prose(4, 80)), (0, prose(5, 80))])
    assert near_dedup.drop_near_duplicates(spark, documents(spark, [])).count() == 0
    assert near_dedup.near_duplicates(spark, documents(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [10, 10**7, 10**10])
def test_every_key_layout_meets_all_close_pairs(rows):
    pick = random.Random(3)
    masks = near_dedup.key_masks(rows, 3)
    for _ in range(500):
        x = pick.getrandbits(64)
        y = x ^ sum(1 << b for b in pick.sample(range(64), 3))
        assert any(x & m == y & m for m in masks)


def test_hot_keys_are_cut_into_cells_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "cells", lambda keyed, row: cells(keyed, row, 20))
    pick = random.Random(5)
    values = {pick.getrandbits(12) for _ in range(300)} | {pick.getrandbits(63) for _ in range(50)}
    edges = near_dedup.links(spark.createDataFrame([(v,) for v in values], "fp long"), 3)
    labels = {r.node: r.label for r in components(spark, edges).collect()}
    want = plain_components({v: v for v in values})
    groups = lambda of: {frozenset(v for v in values if of(v) == k) for k in {of(v) for v in values}}
    assert groups(lambda v: labels.get(v, v)) == groups(want.get)


def test_components_of_chains_and_stars(spark):
    chain = list(np.random.default_rng(1).permutation(200))
    edges = [(int(a), int(b)) for a, b in zip(chain, chain[1:])] + [(1000, i) for i in range(1001, 1050)] + [(7, 7), (None, 3)]
    labels = {r.node: r.label for r in components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len(labels) == 250 and len({labels[i] for i in range(200)}) == 1
    assert len({labels[i] for i in range(1000, 1050)}) == 1 and labels[0] != labels[1000]


def test_a_long_chain_needs_few_rounds(spark):
    edges = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    labels = components(spark, edges).collect()
    assert len(labels) == 1001 and len({r.label for r in labels}) == 1
    [work] = [n for n in os.listdir(root) if n.startswith("components-") and n not in before]
    assert sum(n.startswith("hooks-") for n in os.listdir(f"{root}/{work}")) < 20
