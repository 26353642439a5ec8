import hashlib
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, prose
from wharf.llm import bpe
from wharf.llm.encoder import PieceEncoder, encoder

SCRAPS = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\0", "a", "The", "it's", "é", "日本", "🙂", "12", "!!", "...", "'ll",
          "<|endoftext|>", "\r\n"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary())


def scraps(seed):
    pick = random.Random(seed)
    return "".join(pick.choice(SCRAPS) for _ in range(pick.randrange(40)))


def test_pieces_give_the_librarys_ids(library):
    texts = [scraps(i) for i in range(5000)] + [prose(1, 400)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # from an empty and from a filled memo
        assert [memoryview(b).cast("I").tolist() for b in encoder(bpe.vocabulary()).encode(texts)] == want


def test_a_word_is_learned_once_whatever_stands_around_it():
    coder = PieceEncoder(bpe.vocabulary())
    coder.encode(["word\nword***\nword, word. word"])
    assert sorted(coder.memo) == ["\n", " word", "***", ",", ".", "word"]


def test_signs_and_line_feeds_around_every_letter(library):
    texts = [form.format(chr(c)) for c in range(33, 0x300) for form in ("a{0}!b", "{0}'s", "\n{0}.\n{0}", "x {0}-{0}, {0}")]
    assert [memoryview(b).cast("I").tolist() for b in encoder(bpe.vocabulary()).encode(texts)] \
        == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_chunked_texts_give_the_librarys_ids_and_text(library, monkeypatch):
    monkeypatch.setattr(bpe, "MEAN_WORDS", 2)
    texts = [" word".join(scraps(i + j) for j in range(8)) for i in range(2000)] + [prose(i, 300) for i in range(20)]
    coder = bpe.ChunkEncoder(encoder(bpe.vocabulary()))
    got = coder.encode(texts)
    assert sum(len(bpe.chunks(t)) for t in texts) > 3 * len(texts)
    for text, ids in zip(texts, got):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_a_shared_passage_is_cut_alike():
    passage = prose(5, 600)
    first, second = bpe.chunks(prose(1, 50) + " " + passage), bpe.chunks(prose(2, 90) + " " + passage)
    assert len(set(first) & set(second)) >= len(first) - 2 > 3


def test_digests_of_odd_rows(spark, library):
    texts = odd_texts() + [prose(1, 50)] * 2
    got = {r.doc_id: r for r in bpe.encoding_digests(documents(spark, texts, extra=True), bpe.vocabulary()).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert decoded == (text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_ids_and_text_come_back(spark, library):
    rows = bpe.encode_documents(documents(spark, ["two words", None]), bpe.vocabulary()).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode("two words").ids, []] and [r.decoded for r in rows] == ["two words", ""]
    assert bpe.encode_documents(documents(spark, []), bpe.vocabulary()).count() == 0
