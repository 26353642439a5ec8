"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts of the byte that followed.
A byte costs as many bits as the longest known context gives it; where the
context has never been followed by that byte, an escape is paid and the next
shorter context is asked, down to a flat choice among all bytes. The language
that codes a text in the fewest bits is the answer. Counts are frozen after
training, so costs are tabulated once for every string of bytes seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.text import by_size, map_texts

ORDER = 3
TRAIN_DOCUMENTS = 500
PARTS = 64
UNKNOWN = "und"
STEP_CHARS = 500_000
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def plain(text: str) -> bytes:
    """Lower-cased UTF-8 bytes with single spaces for whatever is no letter in ASCII, after ``ORDER`` spaces."""
    return b" " * ORDER + b" ".join(text.lower().encode().translate(LETTERS).split())


def grams(data: bytes) -> np.ndarray:
    """Every byte with the ``ORDER`` bytes before it, as one number per byte."""
    codes = np.frombuffer(data, np.uint8)
    n = len(codes) - ORDER
    out = np.zeros(n, np.uint32)
    for k in range(ORDER + 1):
        out = out << np.uint32(8) | codes[k:n + k]
    return out


@dataclass
class Lookup:
    """Row numbers of distinct 32-bit keys, found by open addressing; -1 for any other key."""

    keys: np.ndarray

    def __post_init__(self) -> None:
        self.bits = max(4, int(len(self.keys)).bit_length() + 2)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        left, turn = np.arange(len(self.keys), dtype=np.int32), 0
        while len(left):
            at = self.slot(self.keys[left], turn)
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            left, turn = left[self.slots[at] != left], turn + 1
        self.turns = turn

    def slot(self, keys: np.ndarray, turn: int) -> np.ndarray:
        return (((keys * np.uint32(2654435769)) >> np.uint32(32 - self.bits)) + np.uint32(turn)) & np.uint32((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int32)
        left = np.arange(len(keys))
        for turn in range(self.turns):
            row = self.slots[self.slot(keys[left], turn)]
            hit = (row >= 0) & (self.keys[row] == keys[left])
            out[left[hit]] = row[hit]
            left = left[~hit & (row >= 0)]
            if not len(left):
                break
        return out


class Model:
    """Code lengths in bits for each language, from counts of (context, byte) strings."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = sorted(counts)
        self.strings: list[Lookup] = []
        self.bits: list[np.ndarray] = []
        self.contexts: list[Lookup] = []
        self.escapes: list[np.ndarray] = []
        for order in range(ORDER + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            per = []
            for name in self.languages:
                keys, n = counts[name]
                keys, at = np.unique(keys & mask, return_inverse=True)
                per.append((keys, np.bincount(at, weights=n, minlength=len(keys))))
            union = np.unique(np.concatenate([k for k, _ in per])) if per else np.empty(0, np.uint32)
            before = np.unique(union >> np.uint32(8))
            seen, uses = np.zeros((len(union), len(per))), np.zeros((len(before), len(per)))
            kinds = np.zeros_like(uses)
            for i, (keys, n) in enumerate(per):
                seen[np.searchsorted(union, keys), i] = n
                at = np.searchsorted(before, keys >> np.uint32(8))
                uses[:, i] = np.bincount(at, weights=n, minlength=len(before))
                kinds[:, i] = np.bincount(at, minlength=len(before))
            total = np.maximum(uses + kinds, 1)
            escapes = np.where(uses > 0, -np.log2(np.maximum(kinds, 1) / total), 0)
            at = np.searchsorted(before, union >> np.uint32(8))
            shorter = self.cost(union & (mask >> np.uint32(8)), order - 1)
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / total[at]), escapes[at] + shorter)
            self.strings.append(Lookup(union))
            self.bits.append(bits.astype(np.float32))
            self.contexts.append(Lookup(before))
            self.escapes.append(escapes.astype(np.float32))

    def cost(self, strings: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits per language for the last byte of each string after its first ``order`` bytes."""
        if order < 0:
            return np.full((len(strings), len(self.languages)), 8.0, np.float32)
        row = self.strings[order].find(strings)
        out = self.bits[order][row] if len(self.bits[order]) else np.zeros((len(strings), len(self.languages)), np.float32)
        new = np.flatnonzero(row < 0)
        if len(new):
            context = self.contexts[order].find(strings[new] >> np.uint32(8))
            paid = np.where(context[:, None] >= 0, self.escapes[order][context], 0) if len(self.escapes[order]) else 0
            shorter = strings[new] & np.uint32((1 << 8 * order) - 1)
            out[new] = paid + self.cost(shorter, order - 1)
        return out

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Code length in bits of each text in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for some in by_size(texts, STEP_CHARS):
            parts = [grams(plain(t)) for t in texts[some]]
            sizes = np.array([len(p) for p in parts])
            joined, full = np.concatenate(parts), np.flatnonzero(sizes)
            owner = np.repeat(np.arange(some.start, some.stop), sizes)
            for at in range(0, len(joined), 2 * STEP_CHARS):  # a very long text in steps
                piece, of = joined[at:at + 2 * STEP_CHARS], owner[at:at + 2 * STEP_CHARS]
                first = np.flatnonzero(np.diff(of, prepend=-1))
                out[of[first]] += np.add.reduceat(self.cost(piece), first, axis=0, dtype=np.float64)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 where no character is a letter."""
        spoken = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(self.languages)
        if not spoken.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.lengths(texts)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)], np.where(spoken, share, 0)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = TRAIN_DOCUMENTS) -> Model:
    """Train on at most ``per_language`` documents of each language, picked by a hash of the id.

    Rows without id, text or language teach nothing. Of several texts with one id
    and language, the first in order teaches. A table without any gives a model
    that answers ``und``.
    """
    order = [F.xxhash64("id"), F.col("id")]
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PARTS))  # so that no task ranks all rows of a language
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    picked = named.where("id is not null and lang is not null").select("id", "lang") \
        .withColumn("place", F.dense_rank().over(Window.partitionBy("lang", part).orderBy(*order))) \
        .where(F.col("place") <= per_language).select("id", "lang").distinct() \
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))) \
        .where(F.col("place") <= per_language).select("id", "lang")

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [np.unique(grams(plain(t)), return_counts=True) for t in pdf["text"]]
        keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        n = np.bincount(at, weights=np.concatenate([n for _, n in found]), minlength=len(keys))
        return pd.DataFrame({"lang": pdf["lang"][:1], "keys": [keys.tobytes()], "n": [n.tobytes()]})

    rows = named.where("text is not null").join(F.broadcast(picked), ["id", "lang"]) \
        .groupBy("id", "lang").agg(F.min("text").alias("text")).groupBy("lang") \
        .applyInPandas(lambda pdf: count(pdf), "lang string, keys binary, n binary").collect()
    return Model({r.lang: (np.frombuffer(r.keys, np.uint32), np.frombuffer(r.n)) for r in rows})


def identify(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and 0; repeated rows come
    back repeated, with equal answers.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        names, share = model.predict(texts)
        return [pa.array(names, pa.string()), pa.array(share, pa.float64())]

    return map_texts(docs, keep, text_col, "lang_pred string, score double", lambda: work)


def keep_known(docs: DataFrame, model: Model, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is known with ``least_score`` or more, with all their columns, whatever their names."""
    inner = [f"c{i}" for i in range(len(docs.columns))]
    found = identify(docs.toDF(*inner), model, inner, inner[docs.columns.index(text_col)])
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select(*inner).toDF(*docs.columns)
