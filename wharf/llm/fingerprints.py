"""Document fingerprints by weighted SimHash, and a search for all that are close.

Terms (neighbouring words, and runs of characters) vote on 128 signed bits with
their hash; frequent terms have more weight. Runs of characters tell short texts
apart, and their weight fades smoothly with length, so texts of similar length are
always compared by similar terms. The share of equal bits estimates the angle
between two texts' term vectors.

To find close fingerprints, the bits are cut into blocks. Each table moves other
blocks to the front and keys its rows by them: two fingerprints within the
radius differ in at most ``radius`` blocks, so some table has both under one key.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.cells import cells
from wharf.session import new_work_dir

BITS = 128
#: Runs of three characters weigh half as much as words in a text of this length, less in longer ones.
HALF_CHARS = 200
RADIUS = 3
BLOCKS = 5
GROUP_ROWS = 50_000
PART_ROWS = 5_000
#: Larger tables get larger parts instead of more, as the driver holds a row for each.
MOST_PARTS = 20_000
LEAST_KEY = -(1 << 63)


def character_runs(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (16 bytes each) and counts of the distinct runs of three characters; a shorter line is one run."""
    codes = np.frombuffer(line.ljust(3, "\0").encode("utf-32-le"), "<u4").astype(np.uint64)
    runs, counts = np.unique(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:], return_counts=True)
    mixed = runs[:, None] * np.uint64(2) + np.arange(2, dtype=np.uint64)
    for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = mixed * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    return mixed.astype("<u8").view(np.uint8), counts


def votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each bit, the weights of the hashes that have it set less those of the others."""
    total = np.zeros(BITS, np.float64)
    for at in range(0, len(hashes), 1 << 14):
        signed = 2 * np.unpackbits(hashes[at:at + (1 << 14)], axis=1).astype(np.float32) - 1
        total += np.einsum("i,ij->j", weights[at:at + (1 << 14)], signed)
    return total


def simhash(text: str) -> np.ndarray:
    """The 128 bits of a text's fingerprint as 16 bytes; a text without words has none set."""
    words = text.lower().split()
    if not words:
        return np.zeros(BITS // 8, np.uint8)
    weight = lambda counts: 1 + np.log(counts.astype(np.float32))
    line = " ".join(words)
    runs, counts = character_runs(line)
    total = votes(runs, weight(counts)) * HALF_CHARS / (HALF_CHARS + len(line))
    pairs = Counter(map(" ".join, zip(words, words[1:])))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pairs)), np.uint8).reshape(-1, BITS // 8)
    return np.packbits(total + votes(hashes, weight(np.fromiter(pairs.values(), np.int64, len(pairs)))) > 0)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The cosine that two fingerprints suggest for their texts, 0 if it would be negative."""
    return float(max(0.0, np.cos(np.pi * int(np.bitwise_count(a ^ b).sum()) / BITS)))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def in_parts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as ``id``, ``text``, ``part``, in descending order of ids within and across parts.

    Each part ends with a ``guest``: the first document of the part that follows
    (after the last part: of the first), so each task sees what follows its own rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("place", F.coalesce("id", F.lit(LEAST_KEY)))
    n = min(max(1, rows.count() // PART_ROWS), MOST_PARTS)
    cuts = np.unique(rows.approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n)) if n > 1 else np.empty(0)

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy().astype(float), "right").astype(np.int32))

    tops = rows.select("place").withColumn("part", part_of("place")).groupBy("part").agg(F.max("place").alias("top")) \
        .orderBy("part").collect()
    host = {t.top: tops[(i + 1) % len(tops)].part for i, t in enumerate(tops)}

    @F.pandas_udf("array<int>")
    def parts_of(place: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, place.to_numpy().astype(float), "right")
        return pd.Series([[int(p), host[k]] if k in host else [int(p)] for p, k in zip(own, place)])

    return rows.select("id", "text", "place", F.posexplode(parts_of("place")).alias("guest", "part")) \
        .repartition(F.col("part")).sortWithinPartitions("part", "guest", F.desc("place"), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with that copy and with the next document.

    The next document is the one with the next smaller id, after the last the
    first. Null texts count as empty; rows without an id come last. Repeated rows are
    compared one by one, each with the one after it, and come back repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for name, text, guest in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "guest"))):
                bits = simhash(text)
                if last and not last[2]:
                    changed = edited(last[1], text)
                    other = last[3] if changed == last[1] else simhash(changed)
                    out.append((last[0], len(last[1]), hashlib.sha256(changed.encode()).hexdigest(), last[3].tobytes().hex(),
                                other.tobytes().hex(), likeness(last[3], other), likeness(last[3], bits)))
                last = (name, text, guest, bits)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, kinds)], names)

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return in_parts(docs, id_col, text_col).select("id", "text", "guest").mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumnRenamed("id", id_col)


def tables(radius: int, blocks: int) -> list[np.ndarray]:
    """For each table, a mask (two 64-bit numbers) of the blocks it is keyed by."""
    cuts = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = []
    for front in itertools.combinations(range(blocks), blocks - radius):
        bits = np.zeros(BITS, np.uint8)
        for b in front:
            bits[cuts[b]:cuts[b + 1]] = 1
        masks.append(np.packbits(bits).view(">u8").astype(np.uint64))
    return masks


def close_pairs(cell: np.ndarray, part: np.ndarray, across: np.ndarray, table: np.ndarray, prints: np.ndarray,
                masks: np.ndarray, radius: int) -> np.ndarray:
    """For each row, how many others of its cell are within ``radius``, not counting pairs an earlier table has found."""
    order = np.argsort(cell, kind="stable")
    cell, part, across, table, prints = cell[order], part[order], across[order], table[order], prints[order]
    found, active, step = np.zeros(len(cell), np.int64), np.arange(len(cell)), 0
    while len(active):
        step += 1
        active = active[active + step < len(cell)]
        active = active[cell[active] == cell[active + step]]
        i = active[~across[active] | (part[active] != part[active + step])]
        apart = prints[i] ^ prints[i + step]
        near = np.bitwise_count(apart).sum(axis=1) <= radius
        i, apart = i[near], apart[near]
        first = ((apart[:, None, :] & masks[None, :, :]) == 0).all(axis=2).argmax(axis=1) == table[i]
        np.add.at(found, i[first], 1)
        np.add.at(found, i[first] + step, 1)
    out = np.empty_like(found)
    out[order] = found
    return out


def count_close(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """``fingerprint`` and ``n_close``: how many other distinct fingerprints differ in at most ``radius`` bits.

    ``prints`` has distinct fingerprints as 32 hexadecimal digits. Those without
    a close one are left out.
    """
    masks = np.array(tables(radius, blocks))
    half = lambda at: F.conv(F.substring("fingerprint", at, 16), 16, -10).cast("long")
    as_long = lambda m: F.lit(int(np.uint64(m).astype(np.int64)))
    keyed = prints.select(half(1).alias("high"), half(17).alias("low")).select("high", "low", F.explode(F.array(*[F.struct(
        F.lit(i).alias("table"), F.col("high").bitwiseAND(as_long(a)).alias("a"), F.col("low").bitwiseAND(as_long(b)).alias("b"))
        for i, (a, b) in enumerate(masks)])).alias("k")) \
        .select("high", "low", "k.table", F.xxhash64("k.table", "k.a", "k.b").alias("key"))
    groups = max(1, prints.count() * len(masks) // GROUP_ROWS)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        found = close_pairs(*(pdf[c].to_numpy() for c in ("cell", "part", "across", "table")),
                            pdf[["high", "low"]].to_numpy().view(np.uint64), masks, radius)
        return pdf[["high", "low"]].assign(n=found)[found > 0]

    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return cells(keyed, ["high", "low", "table"]).groupBy(F.pmod("cell", F.lit(groups)).alias("g")) \
        .applyInPandas(lambda pdf: compare(pdf), "high long, low long, n long").groupBy("high", "low").agg(F.sum("n").alias("n_close")) \
        .select(F.concat(digits("high"), digits("low")).alias("fingerprint"), "n_close")


def fingerprint_report(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`compare_with_edits` with ``n_close``, the number of other fingerprints in the table within the radius."""
    work = new_work_dir(spark, "fingerprints")
    compare_with_edits(docs, id_col, text_col).write.parquet(f"{work}/prints")
    prints = spark.read.parquet(f"{work}/prints")
    close = count_close(prints.select("fingerprint").distinct())
    return prints.join(close, "fingerprint", "left").select(*prints.columns, F.coalesce("n_close", F.lit(0)).alias("n_close"))
