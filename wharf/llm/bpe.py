"""Encoding and decoding documents with a byte-level BPE vocabulary, reusing chunks that documents share.

A rolling hash over the text picks the cuts, so a passage is cut alike wherever
it stands, and each worker reuses the chunks it remembers. It remembers a bounded
number and then starts anew, so a shared chunk may be encoded again. A cut could in
principle change the ids around it, so every join is checked: the words on both
sides are encoded together, and where that differs from the two chunks' own
ids the chunks are merged and encoded as one, until all joins agree.
"""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharf.llm.encoder import ID, PieceEncoder, encoder, token_bytes
from wharf.llm.text import map_texts

HASH_BYTES = 8
MEAN_WORDS = 64
KEPT_CHUNKS = 10_000
KEPT_PIECES = 400_000


def chunks(text: str) -> list[str]:
    """Cut a text before spaces, where a hash of the bytes just before the space says so."""
    data = np.frombuffer(text.encode(), np.uint8)
    n = len(data) - HASH_BYTES
    if n <= 0:
        return [text]
    spaces = np.flatnonzero(data[HASH_BYTES:] == 32)
    last = data[spaces + HASH_BYTES - 1]
    spaces = spaces[(last > 32) & (last < 127)]
    rolled = np.zeros(len(spaces), np.uint32)
    for k in range(HASH_BYTES):
        rolled = rolled * np.uint32(16777619) + data[spaces + k]
    cuts = (spaces[(rolled * np.uint32(2654435769) >> np.uint32(8)) % MEAN_WORDS == 0] + HASH_BYTES).tolist()
    raw = data.tobytes()
    return [raw[s:e].decode() for s, e in zip([0, *cuts], [*cuts, len(raw)])]


def join(left: str, right: str) -> tuple[str, str]:
    """The words on both sides of a cut."""
    end = right.find(" ", 1)
    return left[left.rfind(" ") + 1:], right if end < 0 else right[:end]


class ChunkEncoder:
    """Encodes and decodes texts for one worker process, remembering a bounded number of chunks."""

    def __init__(self, pieces: PieceEncoder) -> None:
        self.pieces = pieces
        self.known: dict[str, bytes] = {}
        self.table = token_bytes(pieces.tokenizer)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizers library gives them for the whole text."""
        parts = [chunks(t) for t in texts]
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known)) if parts else []
        self.known.update(zip(new, self.pieces.encode(new)))
        joins = {join(left, right) for p in parts for left, right in zip(p, p[1:])}
        apart = self.pieces.encode([side for j in joins for side in j])
        agrees = {j: apart[2 * i] + apart[2 * i + 1] == joined
                  for i, (j, joined) in enumerate(zip(joins, self.pieces.direct([a + b for a, b in joins])))}
        out = []
        for part in parts:
            merged = part[:1]
            ids = [self.known[part[0]]]
            for chunk in part[1:]:
                if agrees.get(join(merged[-1], chunk)):
                    merged.append(chunk)
                    ids.append(self.known[chunk])
                else:
                    merged[-1] += chunk
                    ids[-1] = self.pieces.direct([merged[-1]])[0]
            out.append(np.frombuffer(b"".join(ids), ID))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        return b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.cache
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(encoder(path, KEPT_PIECES))


def vocabulary(folder: str | None = None) -> str:
    """Path of the byte-level BPE vocabulary in ``folder``, or in the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids (``ids``: array of int) and the text they decode to (``decoded``).

    A null text counts as empty: no ids and an empty decoded text. Repeated rows
    come back repeated, and other columns are left out.
    """

    def start():
        coder = chunk_encoder(tokenizer_file)

        def work(texts: list[str]) -> list[pa.Array]:
            ids = coder.encode(texts)
            return [pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())),
                    pa.array([coder.decode(i) for i in ids], pa.string())]

        return work

    return map_texts(docs, [id_col], text_col, "ids array<int>, decoded string", start)


def encoding_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_documents``, but with the number of ids and SHA-256 digests in place of ids and text.

    ``ids_sha256`` is taken of the decimal ids joined by commas,
    ``decoded_sha256`` of the decoded text in UTF-8. Comparing digests shows
    whether two runs or two tokenizers agree without moving the ids.
    """

    def start():
        coder = chunk_encoder(tokenizer_file)
        decimal = [str(i) for i in range(len(coder.table))].__getitem__

        def sha(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()

        def work(texts: list[str]) -> list[pa.Array]:
            ids = coder.encode(texts)
            return [pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([sha(",".join(map(decimal, i.tolist()))) for i in ids], pa.string()),
                    pa.array([sha(coder.decode(i)) for i in ids], pa.string())]

        return work

    return map_texts(docs, [id_col], text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
