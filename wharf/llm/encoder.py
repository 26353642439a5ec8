"""Exact byte-level BPE ids from the tokenizers library, looking up words that were encoded before."""

from __future__ import annotations

import codecs
import functools
import itertools
import json
import re
import sys
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

MEMO_PIECES = 1_600_000
ID = np.dtype("<u4")
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": None, "use_regex": True}
#: A space or line feed between white space and more white space (or the end): the run around it is split as a whole.
RUN = re.compile(r"\s[ \n](?:\s|\Z)")
#: Whether a byte alone is a letter or digit, or a visible sign.
WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
SIGN = np.array([32 < b < 127 for b in range(256)]) & ~WORD


def cut(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts in a row, and how many there are up to each text's end. Texts have no long runs of white space."""
    raw = [t.encode() for t in texts]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    feed = data == ord("\n")
    word = WORD[data]
    # From U+0100 to U+027F there are only letters, and from U+00C0 on all but two signs.
    word[1:] |= (data[:-1] > 0xC3) & (data[:-1] < 0xCA) | (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    first = feed | (data == ord(" "))
    first[1:] |= SIGN[data[1:]] & word[:-1] | feed[:-1] & (SIGN | WORD)[data[1:]]
    first[[e for e in (0, *ends.tolist()) if e < len(data)]] = True
    at = np.flatnonzero(first)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)), np.searchsorted(at, ends)


class PieceEncoder:
    """Encodes texts piece by piece, where a piece is a word with the space before it, the signs after it, or a line feed.

    A byte-level pre-tokenizer never joins a word to a following space or sign, nor
    a line feed to a word, so the ids of a text are those of its pieces in order.
    Texts where that does not hold (longer runs of white space, added tokens written
    out in the text) are encoded whole. The memo of pieces is emptied when it is full;
    it only saves time. Texts must be valid Unicode; results are ids as little-endian
    32-bit integers.
    """

    def __init__(self, path: str, memo_pieces: int = MEMO_PIECES) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, bytes] = {}
        self.memo_pieces = memo_pieces
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.feed = self.direct(["\n"])[0]
        self.signs = "".join(byte_signs())
        # The model alone gives a word's ids if nothing else than a byte-level splitter works on the text.
        parts = json.loads(self.tokenizer.to_str())
        self.by_bytes = parts["normalizer"] is None and parts["model"]["type"] == "BPE" and array("I").itemsize == ID.itemsize \
            and sys.byteorder == "little" and {**parts["pre_tokenizer"], "trim_offsets": None} == BYTE_LEVEL

    def direct(self, texts: list[str]) -> list[bytes]:
        """The library's own encoding of each text."""
        return [np.array(e.ids, ID).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words of letters alone by the model itself, which needs no splitting of them.

        Others are encoded many at a time as lines of one text, since a line feed is a token of its own.
        """
        if self.by_bytes:
            tokenize, memo = self.tokenizer.model.tokenize, self.memo
            words = [p for p in pieces if p.isalpha() or p[:1] == " " and p[1:].isalpha()]
            written = codecs.charmap_decode("\n".join(words).encode(), "strict", self.signs)[0].split(self.signs[ord("\n")])
            for p, w in zip(words, written):
                memo[p] = array("I", [t.id for t in tokenize(w)]).tobytes()
            pieces = [p for p in pieces if p not in memo]
        plain = [p for p in pieces if p and "\n" not in p and not p[-1].isspace()] if len(self.feed) == ID.itemsize else []
        feed = np.frombuffer(self.feed, ID)
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            data = self.direct(["\n".join(part)])[0]
            ends = np.flatnonzero(np.frombuffer(data, ID) == feed) * ID.itemsize if len(feed) else []
            if len(ends) == len(part) - 1:
                starts = [0, *(ends + ID.itemsize).tolist()]
                self.memo.update(zip(part, (data[s:e] for s, e in zip(starts, [*ends.tolist(), len(data)]))))
        rest = [p for p in pieces if p not in self.memo]
        self.memo.update(zip(rest, self.direct(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to ``direct(texts)``."""
        whole = [bool(RUN.search(t)) or any(s in t for s in self.special) for t in texts]
        pieces, ends = cut([t for t, w in zip(texts, whole) if not w])
        if len(self.memo) > self.memo_pieces:
            self.memo.clear()
        coded = pieces.dictionary_encode()  # each piece is looked up once, however often it stands in the texts
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.memo.get, distinct))
        if new := [p for p, ids in zip(distinct, known) if ids is None]:
            self.learn(new)
            known = [self.memo[p] if ids is None else ids for p, ids in zip(distinct, known)]
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1]
        data, stops = ids.buffers()[2], places[ends].tolist()
        cut_up = (data[a:b].to_pybytes() for a, b in zip([0, *stops], stops))
        direct = iter(self.direct([t for t, w in zip(texts, whole) if w]))
        return [next(direct) if w else next(cut_up) for w in whole]


@functools.cache
def encoder(path: str, memo_pieces: int = MEMO_PIECES) -> PieceEncoder:
    """One encoder per process and vocabulary file; it stays when a task ends, and so does its memo."""
    return PieceEncoder(path, memo_pieces)


def byte_signs() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is printable, else one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = itertools.count(256)
    return [chr(b if b in printable else next(others)) for b in range(256)]


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes each id stands for, by id; ids without a token give none."""
    byte_of = {c: b for b, c in enumerate(byte_signs())}
    added = tokenizer.get_added_tokens_decoder()
    table = [b""] * (max([*tokenizer.get_vocab().values()]) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = token.encode() if i in added else bytes(byte_of[c] for c in token)
    return table
