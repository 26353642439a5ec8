"""Running Python over whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BATCH_CHARS = 4_000_000


def by_size(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with about ``limit`` characters each, so a batch of long texts stays small."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= limit:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(docs: DataFrame, keep: list[str], text_col: str, columns: str,
              start: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and what Python makes of each text.

    ``start`` runs once per task and returns a function from a list of texts
    (null as ``''``) to one Arrow array for each of ``columns`` (DDL).
    """
    source = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], F.col(f"`{text_col}`").alias("text"))
    schema = StructType([StructField(f"k{i}", docs.schema[c].dataType) for i, c in enumerate(keep)] + StructType.fromDDL(columns).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            work = work or start()
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            for part in by_size(texts):
                made = work(texts[part])
                kept = [batch.column(i).slice(part.start, part.stop - part.start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *made], names)

    found = source.mapInArrow(run, schema)
    return found.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *found.columns[len(keep):])
