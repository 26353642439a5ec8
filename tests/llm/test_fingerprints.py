import hashlib
import math
import random
from collections import Counter

import numpy as np
import xxhash

from tests.llm.rows import documents, odd_texts, prose
from wharf.llm import fingerprints as fp


def test_report_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fp, "PART_ROWS", 7)
    texts = odd_texts() + [prose(i, 60) for i in range(50)] + [prose(3, 60)] * 3
    ids = random.Random(2).sample(range(-(10**12), 10**12), len(texts))
    rows = [(i, t) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 part", "2 guest", "3 place", "'x' id")
    got = {r.doc_id: r for r in fp.fingerprint_report(spark, docs).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following, r = text or "", following or "", got[i]
        k = len(text) // 3
        changed = text[:len(text) - k] + following[:k]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert r.fingerprint == fp.simhash(text).tobytes().hex() and r.edited_fingerprint == fp.simhash(changed).tobytes().hex()
        assert r.near_edited == fp.likeness(fp.simhash(text), fp.simhash(changed))
        assert r.near_next == fp.likeness(fp.simhash(text), fp.simhash(following))
    long = [r for r in got.values() if r.n_chars > 300]
    assert np.mean([r.near_edited > r.near_next + 0.2 or r.near_next == 1 for r in long]) > 0.95


def plain_simhash(text):
    """The fingerprint as an integer, every term voting on every bit in turn."""
    words = text.lower().split()
    if not words:
        return 0
    line = " ".join(words)
    padded = line.ljust(3, "\0")
    total = [0.0] * 128
    for pair, n in Counter(f"{a} {b}" for a, b in zip(words, words[1:])).items():
        for bit in range(128):
            total[bit] += (1 + math.log(n)) * (1 if xxhash.xxh3_128_intdigest(pair) >> (127 - bit) & 1 else -1)
    for run, n in Counter(padded[i:i + 3] for i in range(len(padded) - 2)).items():
        code, halves = sum(ord(c) << at for c, at in zip(run, (42, 21, 0))), b""
        for half in (0, 1):
            mixed = (2 * code + half) % 2**64
            for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                mixed = mixed * factor % 2**64
                mixed ^= mixed >> 31
            halves += mixed.to_bytes(8, "little")
        for bit in range(128):
            total[bit] += (1 + math.log(n)) * 200 / (200 + len(line)) * (1 if halves[bit // 8] >> (7 - bit % 8) & 1 else -1)
    return sum(1 << (127 - bit) for bit in range(128) if total[bit] > 0)


def test_fingerprints_match_plain_votes():
    for text in [t or "" for t in odd_texts()[:-1]] + [prose(i, 40 + i) for i in range(20)]:
        # Where votes nearly tie, rounding may decide a bit.
        assert (plain_simhash(text) ^ int.from_bytes(fp.simhash(text).tobytes())).bit_count() <= 1, text


def test_likeness_holds_across_lengths():
    """A changed text stays like the original, whichever length either has."""
    for n_chars in (120, 197, 250, 300, 600, 1200, 3000):
        added, cut = [], []
        for seed in range(40):
            text = prose(seed, n_chars)[:n_chars]
            added.append(fp.likeness(fp.simhash(text), fp.simhash(text + " harbour")))
            cut.append(fp.likeness(fp.simhash(text), fp.simhash(fp.edited(text, "ten chars."))))
        assert np.mean(added) > 0.85 and np.mean(cut) > 0.7, n_chars


def test_one_row_none_and_rows_without_id(spark):
    docs = documents(spark, ["only one"])
    assert fp.fingerprint_report(spark, docs).first().near_next == 1
    assert fp.fingerprint_report(spark, docs.limit(0)).count() == 0
    nameless = documents(spark, ["a b", "c d", "e f"]).selectExpr("nullif(doc_id, 2) doc_id", "text")
    assert sorted(r.n_chars for r in fp.fingerprint_report(spark, nameless).collect()) == [3, 3, 3]


def test_tables_find_all_close_fingerprints(spark, monkeypatch):
    pick = random.Random(1)
    base = [pick.getrandbits(128) for _ in range(30)]
    near = {b ^ sum(1 << k for k in pick.sample(range(128), pick.randrange(5))) for b in base[:5] for _ in range(60)}
    prints = sorted(near | set(base))
    want = {f"{a:032x}": sum(0 < (a ^ b).bit_count() <= 3 for b in prints) for a in prints}
    table = spark.createDataFrame([(p,) for p in want], "fingerprint string")
    for most in (20_000, 10):
        monkeypatch.setattr(fp, "cells", lambda keyed, row, most=most: fp_cells(keyed, row, most))
        got = {r.fingerprint: r.n_close for r in fp.count_close(table).collect()}
        assert got == {p: n for p, n in want.items() if n}


fp_cells = fp.cells
