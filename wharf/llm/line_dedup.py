"""Line deduplication: a long line found in many documents stays only in the last of them.

Spark counts distinct lines by a 128-bit hash. Those that are common enough go
into an index of shards: a minimal perfect hash gives each of them a place in
arrays that hold a fingerprint, the number of documents and the last document.
Tasks then read whole documents and look their lines up in those arrays, so
neither texts nor lines are shuffled again.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wharf.llm.storage import locate, new_file, write_file
from wharf.llm.text import by_size
from wharf.session import new_work_dir

LINE_CHARS, LEAST_DOCS = 40, 5
#: Lines per shard (about 22 bytes each), and shards that a worker holds at once.
SHARD_LINES, SHARDS_HELD = 500_000, 16
#: Characters of text whose lines are looked up together, shard by shard.
LOOKUP_CHARS = 16_000_000
SPACE = b" \t\n\v\f\r"
#: Stands for a missing document id in the arrays.
NO_ID = -(1 << 63)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each 128-bit key, another one for each level."""
    h = keys[:, 0] ^ (keys[:, 1] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level * 0xBF58476D1CE4E5B9 % (1 << 64)))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


class PerfectHash:
    """A place from 0 to n - 1 for each of n distinct keys, in some three bits a key.

    In each level a key sets the bit that its hash names, unless another key names
    it too; those keys go on to the next level. A key's place is the number of bits
    set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
        """The hash of distinct keys (rows of two uint64) and each key's place."""
        sizes, tables, left = [], [], keys
        while len(left):
            size = 64 * (len(left) * 3 // 128 + 1)
            at = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[at]]
        made = cls(np.array(sizes, np.int64), np.concatenate(tables) if tables else np.zeros(0, np.uint64))
        return made, made.places(keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; -1 or any place for keys that the hash wasn't built for."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[at >> 6] + np.bitwise_count(lower))[hit]
            left, start = left[~hit], start + size
        return found


def _line_keys(text: bytes, least_chars: int) -> list[bytes]:
    """A 16-byte hash for each line of ``text``, stripped and in lower case; empty for lines that are too short to count."""
    keys = []
    for line in text.lower().split(b"\n"):
        line = line.strip(SPACE)
        long = len(line) >= least_chars and (line.isascii() or len(line.decode("utf-8", "replace")) >= least_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else b"")
    return keys


def _as_keys(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def common_lines(docs: DataFrame, id_col: str, text_col: str, least_chars: int, least_docs: int) -> DataFrame:
    """Hash (``a``, ``b``) of each line of ``least_chars`` or more found in ``least_docs`` rows or more, with ``docs`` and the largest id ``last``."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for part in by_size(texts):
                lines = [set(_line_keys(t, least_chars)) - {b""} for t in texts[part]]
                keys = _as_keys([k for found in lines for k in found]).view(np.int64)
                ids = batch.column(0).slice(part.start, len(lines)).take(pa.array(np.repeat(np.arange(len(lines)), [len(f) for f in lines])))
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), ids], ["a", "b", "id"])

    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return texts.mapInArrow(hashes, "a bigint, b bigint, id bigint").groupBy("a", "b") \
        .agg(F.count("*").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= least_docs)


def build_index(spark: SparkSession, lines: DataFrame) -> list[str]:
    """Write ``common_lines`` as shards of perfect hashes and arrays; returns the shards' files in order."""
    work = new_work_dir(spark, "line-index")
    lines.write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    shards = -(-lines.count() // SHARD_LINES)

    def write(table: pa.Table) -> pa.Table:
        keys = np.stack([table[c].to_numpy().view(np.uint64) for c in ("a", "b")], axis=1)
        made, places = PerfectHash.build(keys)
        order = np.argsort(places)
        buffer = io.BytesIO()
        np.savez(buffer, sizes=made.sizes, bits=made.bits, fingerprint=keys[order, 1],
                 docs=np.minimum(table["docs"].to_numpy(), 0xFFFFFFFF).astype(np.uint32)[order],
                 last=table["last"].fill_null(NO_ID).to_numpy()[order])
        file = new_file(f"{work}/shards", ".npz")
        write_file(file, [buffer.getvalue()])
        return pa.table({"shard": table["shard"][:1], "file": [file]})

    if not shards:
        return []
    written = lines.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(write, "shard int, file string")
    files = {r.shard: r.file for r in written.collect()}
    return [files.get(s, "") for s in range(shards)]


@lru_cache(maxsize=SHARDS_HELD)
def _shard(file: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    store, path = locate(file)
    with store.open_input_file(path) as stream, np.load(io.BytesIO(stream.read())) as arrays:
        found = dict(arrays)
    return PerfectHash(found["sizes"], found["bits"]), found


def last_holder(index: list[str], keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each line stays: it isn't in the index, or the document in ``ids`` is the last that holds it."""
    stays = np.ones(len(keys), bool)
    shard = np.mod(keys[:, 0].view(np.int64), len(index)) if index else np.zeros(0, np.int64)
    for s in np.unique(shard):
        if not index[s]:
            continue
        places, arrays = _shard(index[s])
        mine = np.flatnonzero(shard == s)
        at = places.places(keys[mine])
        known = (at >= 0) & (arrays["fingerprint"][at] == keys[mine, 1])
        stays[mine[known]] = arrays["last"][at[known]] == ids[mine[known]]
    return stays


def _looked_up(docs: DataFrame, carried: list[str], id_col: str, text_col: str, index: list[str], least_chars: int) -> DataFrame:
    """Columns ``carried`` as ``c0``, ``c1``..., with ``kept`` (text), ``n_lines`` and ``n_dropped``."""
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carried)],
                         F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    schema = StructType([StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(carried)]
                        + StructType.fromDDL("kept string, n_lines bigint, n_dropped bigint").fields)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(carried) + 1).to_pylist()]
            ids = batch.column(len(carried)).fill_null(NO_ID).to_numpy()
            for part in by_size(texts, LOOKUP_CHARS):
                hashes = [_line_keys(t, least_chars) for t in texts[part]]
                flat = [k for found in hashes for k in found]
                stays = np.ones(len(flat), bool)
                long = np.flatnonzero([len(k) > 0 for k in flat])
                n_lines = np.array([len(found) for found in hashes])
                stays[long] = last_holder(index, _as_keys(flat), np.repeat(ids[part], n_lines)[long])
                ends = np.cumsum(n_lines)
                dropped = n_lines - np.add.reduceat(stays, ends - n_lines, dtype=np.int64)
                kept = [t if not gone else b"\n".join([line for line, stay in zip(t.split(b"\n"), stays[end - n:end]) if stay])
                        for t, gone, n, end in zip(texts[part], dropped, n_lines, ends)]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(part.start, len(kept)) for i in range(len(carried))],
                     pa.array([t.decode("utf-8", "replace") for t in kept], pa.string()), pa.array(n_lines), pa.array(dropped)], schema.names)

    return source.mapInArrow(look_up, schema)


def line_report(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_chars: int = LINE_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``id_col`` of each row with ``kept`` (the text without repeated lines), ``n_lines`` (before) and ``n_dropped``.

    Lines count as equal if they differ only in white space at their ends or in the
    case of A to Z. One of ``least_chars`` or more, found in ``least_docs`` rows or
    more, stays only in the row with the largest id; repeated rows with that id all
    keep it. Rows without an id keep it only if no row with an id holds it. A null or
    empty text is one empty line. Other columns are ignored.
    """
    index = build_index(spark, common_lines(docs, id_col, text_col, least_chars, least_docs))
    found = _looked_up(docs, [id_col], id_col, text_col, index, least_chars)
    return found.select(F.col("c0").alias(id_col), "kept", "n_lines", "n_dropped")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = LINE_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``docs`` with repeated lines taken out of the text as in ``line_report``; all columns stay, and null texts stay null."""
    index = build_index(spark, common_lines(docs, id_col, text_col, least_chars, least_docs))
    found = _looked_up(docs, docs.columns, id_col, text_col, index, least_chars)
    at = docs.columns.index(text_col)
    return found.select(*[(F.when(F.col(f"c{i}").isNotNull(), F.col("kept")) if i == at else F.col(f"c{i}")).alias(c)
                          for i, c in enumerate(docs.columns)])
