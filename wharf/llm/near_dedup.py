"""Near-duplicate documents by SimHash, with pivot distance tables deciding which pairs to compare.

Every distinct fingerprint is compared once, however many documents carry it.
Two fingerprints within the radius agree on at least one of ``radius + 1``
blocks of bits (or on more blocks, when finer ones are used), so only
fingerprints that share such a key meet. Within a key, the distances of each
fingerprint to a fixed set of reference fingerprints are tabulated: by the
triangle inequality a pair whose distances to any reference differ by more than
the radius cannot be linked and is discarded; survivors are verified exactly.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.cells import cells
from wharf.llm.components import components
from wharf.session import new_work_dir

BITS = 64
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GROUP_ROWS = 50_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; repeats count, and no word gives 0.

    A-Z is lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed bigint holding the 64 bits."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return run(text)


def key_masks(rows: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under at least one of them.

    The bits are cut into blocks, and a mask keeps all but ``radius`` blocks.
    More rows get more blocks, hence longer and rarer keys; the pairs found are
    the same for any choice.
    """
    blocks = radius + 1
    while blocks < radius + 4 and rows >> (BITS * (blocks - radius) // blocks) > 64:
        blocks += 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(blocks)]
    return [sum(kept) for kept in itertools.combinations(parts, blocks - radius)]


def linked(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the row number of another that stands for all it is linked to.

    Only rows with equal keys are compared. Rows are ordered by key and by
    distance to the first pivot, so a row stops being compared as soon as that
    distance has moved on by more than the radius.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    parent = np.arange(len(keys))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    active, step = np.arange(len(keys)), 0
    while len(active):
        step += 1
        active = active[active + step < len(keys)]
        other = active + step
        near = (keys[active] == keys[other]) & (table[other, 0] - table[active, 0] <= radius)
        active, other = active[near], other[near]
        fresh = parent[active] != parent[other]
        i, j = active[fresh], other[fresh]
        close = np.abs(table[i] - table[j]).max(axis=1, initial=0) <= radius
        i, j = i[close], j[close]
        close = np.bitwise_count(prints[i] ^ prints[j]) <= radius
        for x, y in zip(i[close].tolist(), j[close].tolist()):
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)
        if close.any():
            while (parent[parent] != parent).any():
                parent = parent[parent]
    found = np.empty(len(order), np.int64)
    found[order] = order[parent]
    return found


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Not every pair is returned: those found under one key come as a star, which
    keeps the components. A key shared by very many fingerprints is cut into
    cells that pair its parts, so no task holds more than a bounded number.
    """
    rows = prints.count()
    masks = key_masks(rows, radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
                          .alias("mask", "bits")).select("fp", F.xxhash64("mask", "bits").alias("key"))
    groups = max(1, rows * len(masks) // GROUP_ROWS)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        fps = pdf["fp"].to_numpy()
        to = fps[linked(pdf["cell"].to_numpy(), fps.view(np.uint64), radius)]
        return pd.DataFrame({"a": fps, "b": to})[fps != to]

    return cells(keyed, ["fp"]).groupBy(F.pmod("cell", F.lit(groups)).alias("g")).applyInPandas(
        lambda pdf: compare(pdf), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: id, ``fp`` (bigint) and ``component_id``, the smallest id reachable.

    Two documents are linked if their SimHashes differ in at most ``radius``
    bits. Null, empty and blank texts have fingerprint 0 and are linked like any
    other; repeated rows come back repeated; rows with a null id keep their place
    in a component but never name it, unless all its ids are null. An empty
    table gives an empty result.
    """
    work = new_work_dir(spark, "near-dedup")
    docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")) \
        .write.parquet(f"{work}/prints")
    prints = spark.read.parquet(f"{work}/prints")
    prints.groupBy("fp").agg(F.min("id").alias("least")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    labels = components(spark, links(distinct.select("fp"), radius))
    labelled = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "least", F.coalesce("label", "fp").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    named = labelled.select("fp", "label").join(smallest, "label").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, so repeated and missing ids do
    no harm. A row without an id stays only where its whole group has none. All
    columns stay, whatever their names.
    """
    work = new_work_dir(spark, "distinct-docs")
    inner = [f"c{i}" for i in range(len(docs.columns))]
    named = dict(zip(docs.columns, inner))
    docs.toDF(*inner).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    place = F.struct(F.col(named[id_col]).isNull().alias("nameless"), F.col(named[id_col]).alias("id"), F.col("row"))
    extra = near_duplicates(spark, rows.select(place.alias("place"), F.col(named[text_col]).alias("text")), "place", "text",
                            shingle_words, radius).where("place.row <> component_id.row").select("place.row")
    return rows.join(extra, "row", "left_anti").select(*inner).toDF(*docs.columns)
