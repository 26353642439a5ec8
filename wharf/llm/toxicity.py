"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

An n-gram counts once per text. Its value is the log ratio of how often toxic
and other training texts contain it, and a logistic regression weighs these
values. N-grams whose ratio could be chance are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.text import map_texts
from wharf.session import new_work_dir

SIZES = (4, 5, 6)
BITS = 20
FIT_ROWS = 8_000
#: Standard errors by which a log ratio must differ from zero.
SURE = 3.0
RIDGE = 1e-3
STEPS = 300
TOXIC_FROM = 0.7


def buckets(text: str) -> np.ndarray:
    """Hash buckets of the text's character n-grams, with repeats.

    Letters are lower-cased, and whatever is no letter in ASCII becomes one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    space = (codes < 97) | ((codes > 122) & (codes < 128))
    keep = ~space
    keep[0] = True
    keep[1:] |= ~space[:-1]
    codes = np.where(space, 32, codes)[keep].astype(np.uint64)
    found, rolled = [], np.zeros(len(codes), np.uint64)
    for n in range(1, min(max(SIZES), len(codes)) + 1):
        rolled = (rolled[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
        if n in SIZES:
            found.append(rolled >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)


@dataclass
class Model:
    """``weights`` by bucket, with the log-count ratios multiplied in, and the intercept ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        found = buckets(text)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum(dtype=np.float64) + self.bias, -500, 500))))


def learn(texts: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept to texts given as places in ``ratio``; both classes weigh the same in the fit."""
    feature, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(u) for u in texts])
    value, share = ratio[feature], np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    rate = 1 / (0.25 * (np.bincount(row, weights=value**2, minlength=len(toxic)) * share).sum() + 0.25 + RIDGE)
    weight, bias, ahead, ahead_bias, pace = np.zeros(len(ratio)), 0.0, np.zeros(len(ratio)), 0.0, 1.0
    for _ in range(STEPS):  # accelerated gradient descent
        score = np.bincount(row, weights=ahead[feature] * value, minlength=len(toxic)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - toxic) * share
        slope = np.bincount(feature, weights=error[row] * value, minlength=len(ratio)) + RIDGE * ahead
        following, following_bias = ahead - rate * slope, ahead_bias - rate * error.sum()
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = following + (pace - 1) / faster * (following - weight)
        ahead_bias = following_bias + (pace - 1) / faster * (following_bias - bias)
        weight, bias, pace = following, following_bias, faster
    return weight * ratio, float(bias)


def telling_buckets(texts: DataFrame, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that tell ``p`` toxic from ``q`` other texts beyond chance, in order, and their log-count ratios.

    Every task counts the texts that contain each bucket, so at most one row per
    bucket leaves it, however long the texts are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, bad in zip(batch["text"], batch["toxic"]):
                found[int(bad.as_py()), np.unique(buckets(text.as_py()))] += 1
        some = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[1, some]), pa.array(found[0, some])], ["bucket", "p", "q"])

    ratio = f"ln((p + 1) / {p + 2}) - ln((q + 1) / {q + 2})"
    chosen = texts.select("text", "toxic").mapInArrow(count, "bucket long, p long, q long") \
        .groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("q").alias("q")).selectExpr("bucket", f"{ratio} as ratio", "p", "q") \
        .where(f"abs(ratio) >= {SURE} * sqrt(1 / (p + 1) + 1 / (q + 1))").select("bucket", "ratio").toArrow().sort_by("bucket")
    return chosen["bucket"].to_numpy(), chosen["ratio"].to_numpy()


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        rows: int = FIT_ROWS) -> Model:
    """Train on at most ``rows`` labelled documents, half of them toxic where there are enough, picked by a hash of the id.

    Rows without id, label or partner teach nothing. Of several texts with one id,
    the first in order teaches. The driver gets the n-grams that tell the classes
    apart, and which of them each text contains.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).distinct()
    some = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id")).limit(rows // 2)
    folder = new_work_dir(docs.sparkSession, "toxicity")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(F.broadcast(some(True).union(some(False))), "id").groupBy("id", "toxic").agg(F.min("text").alias("text")) \
        .write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)
    of = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << BITS, np.float32)
    if len(of) < 2:  # nothing to tell apart
        return Model(weights, 30.0 if True in of else -30.0)
    chosen, ratio = telling_buckets(texts, of[True], of[False])

    def work(found: list[str]) -> list[pa.Array]:
        return [pa.array([np.flatnonzero(np.isin(chosen, buckets(t))).astype(np.int32).tobytes() for t in found], pa.binary())]

    got = map_texts(texts, ["id", "toxic"], "text", "places binary", lambda: work).toArrow().sort_by([("id", "ascending"), ("toxic", "ascending")])
    places = [np.frombuffer(b.as_buffer(), np.int32) for b in got["places"]]  # not copied
    weights[chosen], bias = learn(places, got["toxic"].to_numpy(), ratio)
    return Model(weights, bias)


def score(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from 0.7 on) of each whole text.

    Null and empty texts are scored as texts without any n-gram; repeated rows come back repeated, with equal scores.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        return [pa.array([model.score(t) for t in texts], pa.float64())]

    return map_texts(docs, keep, text_col, "score double", lambda: work) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
