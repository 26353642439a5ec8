import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, prose
from wharf.llm import bpe, token_store
from wharf.llm.grammar import compress


@pytest.mark.parametrize("base", [50, 50_257, 100_000])
def test_grammar_round_trip(base):
    pick = np.random.default_rng(base)
    ids = np.concatenate([pick.zipf(1.4, 30_000) % base, np.zeros(500), np.tile([1, 2, 1], 700)]).astype(np.uint32)
    last = pick.random(len(ids)) < 0.01
    last[-1] = True
    symbols, marks, grammar = compress(ids, last, base)
    assert len(symbols) < 0.8 * len(ids)
    assert (grammar.expand(symbols) == ids).all()
    assert (np.cumsum(grammar.sizes[symbols])[marks] == np.flatnonzero(last) + 1).all()


def test_a_rare_pair_hides_a_frequent_one_for_one_round_only():
    bucket = lambda left, right: (np.uint32(left << 16) | np.atleast_1d(np.asarray(right, np.uint32))) * np.uint32(0x9E3779B9) >> np.uint32(12)
    others = np.arange(5000, dtype=np.uint32)
    left, right = next((a, int(b[0])) for a in range(3, 5000) if len(b := np.flatnonzero(bucket(a, others) == bucket(1, 2))))
    ids = np.array([s for i in range(100) for s in (1, 2, 4000 + i)] + [left, right], np.uint32)
    symbols, _, grammar = compress(ids, np.arange(len(ids)) == len(ids) - 1, 5000)
    assert len(symbols) == len(ids) - 100 and (grammar.expand(symbols) == ids).all()


def test_grammar_of_tiny_input():
    for n in (1, 2):
        symbols, _, grammar = compress(np.zeros(n, np.uint32), np.ones(n, bool), 9)
        assert grammar.expand(symbols).tolist() == [0] * n


def test_files_hold_every_document_in_order(spark, monkeypatch, scratch):
    texts = odd_texts() + [prose(i, 200) for i in range(60)] + ["!!! !", "word"]
    docs = documents(spark, texts, extra=True).repartition(5)
    files = token_store.write_tokens(spark, docs, scratch, bpe.vocabulary())
    library, at = Tokenizer.from_file(bpe.vocabulary()), 0
    got = {r.doc_id: r for r in token_store.read_tokens(files).collect()}
    assert len(got) == len(texts)
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    for i, ids in enumerate(want):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    for path in [r.path for r in files.collect()]:  # random access
        shard = token_store.Shard(path)
        for n, doc in enumerate(shard.doc_ids):
            for start, stop in [(0, None), (0, 1), (3, 9), (len(want[doc]) // 2, len(want[doc]) // 2 + 40), (10**7, None)]:
                assert shard.tokens(n, start, stop).tolist() == want[doc][start:stop].tolist()


def test_rows_without_id_and_empty_tables(spark):
    docs = documents(spark, ["a", "b c"]).selectExpr("nullif(doc_id, 1) doc_id", "text")
    got = token_store.store_tokens(spark, docs, bpe.vocabulary()).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 3), (0, 3, 2)]
    assert token_store.store_tokens(spark, documents(spark, []), bpe.vocabulary()).count() == 0
