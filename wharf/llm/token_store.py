"""Token ids of a corpus in grammar-compressed binary files, in document order.

A file holds one shard, all numbers little-endian:

* ``WTOK``, then five 32-bit numbers: the vocabulary size ``base``, rules,
  documents, bytes per symbol (2 or 4) and 0;
* the rules (two 32-bit symbols each) and their expansion lengths (32-bit);
* per document its id (64-bit), whether it has one (one byte), and the end of
  its symbols in the shard (64-bit);
* the symbols.

Documents stand in ascending order of their ids, within a shard and from shard
to shard; every document ends with the end id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.encoder import ID, encoder
from wharf.llm.grammar import SHORT, Grammar, compress
from wharf.llm.storage import locate, new_file, write_file
from wharf.llm.text import by_size
from wharf.session import new_work_dir

MAGIC = b"WTOK"
HEAD = struct.Struct("<4s5I")
SHARD_TOKENS = 4_000_000


def pack(doc_ids: list[int | None], ids: list[np.ndarray], base: int) -> list[bytes]:
    """The bytes of one shard file."""
    last = np.zeros(sum(map(len, ids)), bool)
    last[np.cumsum([len(i) for i in ids]) - 1] = True
    symbols, last, grammar = compress(np.concatenate(ids), last, base)
    width = 2 if base + len(grammar.rules) <= SHORT else 4
    return [HEAD.pack(MAGIC, base, len(grammar.rules), len(ids), width, 0),
            grammar.rules.astype("<u4").tobytes(), grammar.lengths.astype("<u4").tobytes(),
            np.array([i or 0 for i in doc_ids], "<i8").tobytes(), np.array([i is not None for i in doc_ids], "u1").tobytes(),
            (np.flatnonzero(last) + 1).astype("<u8").tobytes(), symbols.astype(f"<u{width}").tobytes()]


@dataclass
class Shard:
    """One file, open for reading; symbols are read only where they are asked for."""

    uri: str

    def __post_init__(self) -> None:
        store, path = locate(self.uri)
        self.file = store.open_input_file(path)
        magic, base, rules, docs, self.width, _ = HEAD.unpack(self.file.read(HEAD.size))
        if magic != MAGIC:
            raise ValueError(f"{self.uri} is not a token file")
        read = lambda kind, n: np.frombuffer(self.file.read(np.dtype(kind).itemsize * n), kind)
        self.grammar = Grammar(base, read("<u4", 2 * rules).reshape(-1, 2), read("<u4", rules))
        ids, known = read("<i8", docs), read("u1", docs)
        self.doc_ids = [i if k else None for i, k in zip(ids.tolist(), known.tolist())]
        self.ends = read("<u8", docs).astype(np.int64)
        self.data = self.file.tell()

    def symbols(self, start: int, stop: int) -> np.ndarray:
        self.file.seek(self.data + start * self.width)
        return np.frombuffer(self.file.read((stop - start) * self.width), f"<u{self.width}")

    def tokens(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard's document number ``doc``; only the symbols that cover them are expanded."""
        found = self.symbols(self.ends[doc - 1] if doc else 0, self.ends[doc])
        ends = np.cumsum(self.grammar.sizes[found])
        stop = int(ends[-1]) if stop is None else min(stop, int(ends[-1]))
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[first - 1]) if first else 0
        return self.grammar.expand(found[first:last])[start - before:stop - before] if start < stop else np.empty(0, np.uint32)

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn."""
        sizes, at = self.grammar.sizes, 0
        while at < len(self.ends):  # some documents at a time, to bound memory
            begin = int(self.ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(self.ends, begin + SHARD_TOKENS // 4)))
            found = self.symbols(begin, int(self.ends[stop - 1]))
            ids = self.grammar.expand(found)
            yield from np.split(ids, np.cumsum(sizes[found])[self.ends[at:stop - 1] - begin - 1])
            at = stop


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write token files to ``folder``.

    Returns a row per file: ``path``, ``start`` (ids in all files before it) and
    ``n_tokens``. Null texts count as empty, and rows without an id come first.
    Only the files listed count: a task that was repeated may leave others.
    """
    target = f"{folder}/tokens"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        base = max(coder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        part, seq, end = TaskContext.get().partitionId(), 0, np.array([end_id], ID).tobytes()
        held: tuple[list, list, int] = ([], [], 0)

        def flush() -> pa.RecordBatch:
            path = new_file(target, ".tok")
            write_file(path, pack(held[0], held[1], base))
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()),
                                               "path": [path], "n_tokens": pa.array([held[2]], pa.int64())})

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for some in by_size(texts):
                ids = [np.frombuffer(i + end, ID) for i in coder.encode(texts[some])]
                held = (held[0] + names[some], held[1] + ids, held[2] + sum(map(len, ids)))
                if held[2] >= SHARD_TOKENS:
                    yield flush()
                    held, seq = ([], [], 0), seq + 1
        if held[0]:
            yield flush()

    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(run, "part int, seq int, path string, n_tokens long").write.parquet(f"{folder}/files")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files") \
        .select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A row per document in the token files: its id, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the CRC-32 of its ids as 32-bit little-endian numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(path)
                sizes, sums = [], []
                for ids in shard.documents():
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.astype(ID, copy=False)))
                starts = start + np.cumsum([0, *sizes[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(shard.doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                                                 ["id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").repartition(max(1, files.count())) \
        .mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def store_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents to token files in the session's shared folder and report on them from those files."""
    return read_tokens(write_tokens(spark, docs, new_work_dir(spark, "tokens"), tokenizer_file))
