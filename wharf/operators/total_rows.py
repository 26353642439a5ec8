"""Find total rows among detail rows by their numbers, without knowing their label.

A row is a total if the rows right before or right after it add up to it in every
number column. Running sums turn that into a lookup: if rows i to t - 1 add up to
row t, then the running sum before row i is the one before row t less row t's value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.cells import strict_double
from wharf.functions.schema import BIGINT, DOUBLE
from wharf.sources.crawl import CrawledTable
from wharf.sources.csv import Dialect, read_csv
from wharf.sources.files import row_path

#: Sums may differ from a total by this share of it.
TOLERANCE = 1e-6
#: Candidates compared at once.
BLOCK = 1_000_000
TOTALS = "path string, record_no bigint, label string, rows_summed bigint"


def _longest(sums: np.ndarray, wanted: np.ndarray, slack: np.ndarray, own: np.ndarray, step: int) -> np.ndarray:
    """Per row, the greatest distance from ``own`` (in direction ``step``, two or more) at which the running sum is as ``wanted``."""
    found = np.zeros(len(wanted), np.int64)
    column = int(np.argmax([len(np.unique(c)) for c in sums.T]))
    order = np.argsort(sums[:, column], kind="stable")
    ordered = sums[order, column]
    first = np.searchsorted(ordered, wanted[:, column] - slack[:, column])
    many = np.searchsorted(ordered, wanted[:, column] + slack[:, column], "right") - first
    ends = np.cumsum(many)
    start = 0
    while start < len(many):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK, "right")))
        rows = np.repeat(np.arange(start, stop), many[start:stop])
        place = np.arange(len(rows)) - np.repeat(ends[start:stop] - many[start:stop] - (ends[start - 1] if start else 0), many[start:stop])
        at = order[first[rows] + place]
        distance = (at - own[rows]) * step
        fits = (distance >= 2) & (np.abs(sums[at] - wanted[rows]) <= slack[rows]).all(axis=1)
        np.maximum.at(found, rows[fits], distance[fits])
        start = stop
    return found


def rows_summed(numbers: np.ndarray) -> np.ndarray:
    """For each row of one file, the length of the longest run next to it that adds up to it, or 0.

    Rows with NaN are incomplete: they are no totals and end every run.
    """
    found = np.zeros(len(numbers), np.int64)
    gaps = np.flatnonzero(np.isnan(numbers).any(axis=1))
    for start, end in zip([0, *(gaps + 1)], [*gaps, len(numbers)]):
        if end - start < 3:
            continue
        rows = numbers[start:end]
        sums = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0)])
        slack = TOLERANCE * np.abs(rows) + 4 * np.spacing(np.abs(sums).max(axis=0))
        t = np.arange(len(rows))
        longest = np.maximum(_longest(sums, sums[:-1] - rows, slack, t, -1), _longest(sums, sums[1:] + rows, slack, t + 1, 1))
        found[start:end] = np.where((rows != 0).any(axis=1), longest, 0)
    return found


def _by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    """Each file's path with its ``label`` and ``numbers``; the records of one file follow each other in ``batches``."""
    path, parts = None, []
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        start = 0
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if parts and name != path:
                yield path, pa.Table.from_batches(parts)
                parts = []
            path = name
            parts.append(batch.select(["label", "numbers"]).slice(start, end - start))
            start = end
    if parts:
        yield path, pa.Table.from_batches(parts)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, file in _by_file(batches):
        summed = rows_summed(file["numbers"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(file), -1))
        totals = np.flatnonzero(summed)
        yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(totals), pa.string()), "record_no": totals + 1,
                                          "label": file["label"].combine_chunks().take(totals), "rows_summed": summed[totals]})


def find_total_rows(spark: SparkSession, root: str, tables: list[CrawledTable]) -> DataFrame:
    """Total rows in the files of crawled dataset folders that have two or more number columns.

    Returns ``path``, ``record_no`` (from 1, a header included), ``label`` (the first
    cell as written) and ``rows_summed``. The task that reads a file gets its records
    in order and searches them itself, one file at a time, so no record is shuffled.
    """
    found = spark.createDataFrame([], TOTALS)
    for table in tables:
        numeric = [i for i, (_, kind) in enumerate(table.columns[:-1]) if kind in (BIGINT, DOUBLE)]
        if len(numeric) < 2:
            continue
        cells = read_csv(spark, table.folder, Dialect(header=False), ", ".join(f"_c{i} string" for i in range(len(table.columns) - 1)))
        records = cells.select(row_path(root).alias("path"), F.col("_c0").alias("label"),
                               F.array(*[F.coalesce(strict_double(f"_c{i}"), F.lit(float("nan"))) for i in numeric]).alias("numbers"))
        found = found.union(records.mapInArrow(_search, TOTALS))
    return found
