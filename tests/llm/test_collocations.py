"""Phrase counts and ranks against plain Python over small texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wharf.llm.collocations import collocations as ranked


def expected(rows, least=3, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for d in range(1, 5):
                counts[lang].update(tuple(words[i:i + d]) for i in range(len(words) - d + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def texts(seed, n):
    random = np.random.default_rng(seed)
    words = ["the", "of", "New", "york", "a", "état", "|", "state", "x1", "İt"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]
    share = [0.45, 0.2, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05, 0.03, 0.02]
    return ["".join(w + m for w, m in zip(random.choice(words, 60, p=share), random.choice(marks, 60))) for _ in range(n)]


@pytest.mark.parametrize("bucket", [1_000_000, 40])
def test_ranks_agree_with_a_plain_computation(spark, bucket):
    rows = [("en", t) for t in texts(1, 12)] + [("fr", t) for t in texts(2, 5)] + [(None, "new york " * 9), ("en", None), ("en", ""), (None, "...")]
    rows += [("en", "of the new york state " * 5)] * 3 + [("de", " \t ")]
    docs = spark.createDataFrame([(g, t, 1, "x") for g, t in rows], "lang string, text string, a int, phrase string")
    assert sorted(map(tuple, ranked(spark, docs, least_count=3, bucket_suffixes=bucket).collect())) == expected(rows)
    assert sorted(map(tuple, ranked(spark, docs, top=3, least_count=3, bucket_suffixes=bucket).collect())) == expected(rows, top=3)


def test_empty_table(spark):
    assert ranked(spark, spark.createDataFrame([], "lang string, text string")).collect() == []
