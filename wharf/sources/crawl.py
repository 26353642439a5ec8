"""Crawl a landing zone: one catalog table per dataset folder with inferred columns.

For each folder under ``landing/`` holding ``.csv`` files, the first record of
its first file (in path order) fixes the width and candidate names.  Column
types come from one aggregation over every file of the folder with each
file's first record left out.  The first record is a header when some column
is numeric and that record's cell there is not a number; otherwise columns are
named ``col0 .. colN``.  A last ``partition_0`` string column carries the
sub-folder a file sits in.
"""

from __future__ import annotations

import logging
import math
import re
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.cells import DECIMAL_NUMBER
from wharf.functions.schema import BIGINT, DOUBLE, STRING, type_counts
from wharf.sinks.tables import quote_ident
from wharf.sources.csv import Dialect, read_csv
from wharf.sources.files import CSV_FILES, SCHEME, csv_files, dataset_of, list_files, row_path

log = logging.getLogger(__name__)

PARTITION_COLUMN = "partition_0"
BOM = "﻿"


@dataclass
class CrawledTable:
    """What a crawl learns about one dataset folder."""

    name: str
    folder: str
    has_header: bool
    columns: list[tuple[str, str]] = field(default_factory=list)


def first_record(spark: SparkSession, path: str, dialect: Dialect = Dialect()) -> list[str] | None:
    """Cells of the first CSV record of one file.

    A single-file read keeps record order, and ``first()`` stops the task
    after one record, so only the head of the file is parsed.
    """
    row = read_csv(spark, path, replace(dialect, header=False)).first()
    if row is None:
        return None
    cells = list(row)
    if cells and isinstance(cells[0], str) and cells[0].startswith(BOM):
        cells[0] = cells[0][len(BOM):]
    return cells


def crawl(spark: SparkSession, root: str, dialect: Dialect = Dialect(), dataset: str | None = None) -> list[CrawledTable]:
    """Crawl every dataset folder under ``{root}/landing``, or just ``dataset`` (a fresh crawl on every call).

    The first record of each folder's first non-empty file is read from the
    head of that file; then a single job reads every file of every folder
    (first record of each file left out) and counts, per folder and column,
    cells that are not integers and not numbers.  The driver receives only
    those first records and counts.
    """
    filled = csv_files(list_files(spark, root)).where("dataset is not null and bytes > 0")
    if dataset is not None:
        filled = filled.where(F.col("dataset") == dataset)
    heads = filled.groupBy("dataset").agg(F.min_by("full_path", "path").alias("file")).orderBy("dataset").collect()
    chosen = {r.dataset: cells for r in heads if (cells := first_record(spark, r.file, dialect))}
    if not chosen:
        return []
    cols = [f"_c{i}" for i in range(max(map(len, chosen.values())))]
    landing = f"{root.rstrip('/')}/landing"
    body = read_csv(spark, f"{landing}/{dataset}" if dataset else landing, replace(dialect, header=True),
                    schema=", ".join(f"`{c}` string" for c in cols))
    body = body.select(dataset_of(row_path(root)).alias("_folder"), *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    counts = {r["_folder"]: r for r in body.groupBy("_folder").agg(*type_counts(body, cols)).collect()}
    tables = []
    for name, first in chosen.items():
        r = counts.get(name)
        types = []
        for i in range(len(first)):
            n, nb, nd = (r[f"n_{i}"], r[f"nb_{i}"], r[f"nd_{i}"]) if r is not None else (0, 0, 0)
            types.append(STRING if n == 0 else BIGINT if nb == 0 else DOUBLE if nd == 0 else STRING)
        has_header = any(t in (BIGINT, DOUBLE) and not _is_number(first[i]) for i, t in enumerate(types))
        names = [(first[i] or f"col{i}").lower() if has_header else f"col{i}" for i in range(len(first))]
        tables.append(CrawledTable(name, f"{landing}/{name}", has_header, list(zip(names, types)) + [(PARTITION_COLUMN, STRING)]))
    return tables


def _is_number(cell: str | None) -> bool:
    """The number test of ``wharf.functions.cells.is_number_text`` for one driver-side cell."""
    if cell is None or not re.fullmatch(DECIMAL_NUMBER, cell):
        return False
    return math.isfinite(float(cell))


def crawl_report(spark: SparkSession, tables: list[CrawledTable]) -> DataFrame:
    """One row per crawled column: table_name, position, column_name, data_type."""
    rows = [(t.name, i + 1, n, ty) for t in tables for i, (n, ty) in enumerate(t.columns)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def header_report(spark: SparkSession, tables: list[CrawledTable]) -> DataFrame:
    return spark.createDataFrame([(t.name, t.has_header) for t in tables], "dataset string, has_header boolean")


def _text(value: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def distinct_names(names: list[str]) -> list[str]:
    """``names`` with a number added to each that an earlier one equals, ignoring case: ``id, ID`` gives ``id, ID_2``."""
    given: set[str] = set()
    out = []
    for name in names:
        n, tried = 1, name
        while tried.lower() in given:
            n += 1
            tried = f"{name}_{n}"
        given.add(tried.lower())
        out.append(tried)
    return out


def register_all(spark: SparkSession, database: str, tables: list[CrawledTable]) -> dict[str, str]:
    """Register every crawled table; one that fails doesn't stop the others. Returns the errors by table name."""
    errors = {}
    for table in tables:
        try:
            register(spark, database, table)
        except AnalysisException as exc:
            log.warning("dataset %s is not registered: %s", table.name, exc)
            errors[table.name] = str(exc)
    return errors


def register(spark: SparkSession, database: str, table: CrawledTable, dialect: Dialect = Dialect()) -> str:
    """Create (or replace) a view of the folder's ``*.csv`` files with the crawled columns, ``partition_0`` included.

    Columns that a header names more than once get distinct names (``distinct_names``).

    The partition column is not stored in the files: the view derives it from
    each row's file path, over a CSV table named after the view with ``__files``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    view = f"{quote_ident(database)}.{quote_ident(table.name)}"
    files = f"{quote_ident(database)}.{quote_ident(table.name + '__files')}"
    # The last column is the partition column; a file may have a column of that name too.
    names = distinct_names([PARTITION_COLUMN, *[n for n, _ in table.columns[:-1]]])[1:]
    data_cols = ", ".join(f"{quote_ident(n)} {t}" for n, (_, t) in zip(names, table.columns))
    opts = {**dialect.options(), "header": str(table.has_header).lower(), **CSV_FILES}
    spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(f"DROP TABLE IF EXISTS {files}")
    spark.sql(f"CREATE TABLE {files} ({data_cols}) USING csv OPTIONS ({', '.join(f'{_text(k)} {_text(v)}' for k, v in opts.items())}) "
              f"LOCATION {_text(table.folder)}")
    inside = rf"(?s)/{re.escape(re.sub(SCHEME, '', table.folder).strip('/'))}/(.*)/[^/]*\z"
    path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    spark.sql(f"CREATE VIEW {view} AS SELECT *, nullif(regexp_extract({path}, {_text(inside)}, 1), '') AS {PARTITION_COLUMN} FROM {files}")
    return view


def schema_drift(found: DataFrame, declared: DataFrame) -> DataFrame:
    """Compare crawled columns (``crawl_report``) with declared ones (``target_columns``), one row per column on either side.

    ``status`` is the first that applies: ``not_found``, ``not_declared``,
    ``retyped``, ``moved`` or ``same``.  Widths are not compared.
    """
    f = found.select("table_name", "column_name", F.col("data_type").alias("found_type"), F.col("position").alias("found_position"))
    d = declared.select("table_name", "column_name", "declared_type", F.col("position").alias("declared_position")).distinct()
    as_found = F.when(F.col("declared_type") == "VARCHAR", STRING).when(F.col("declared_type") == "BIGINT", BIGINT) \
        .when(F.col("declared_type") == "DOUBLE PRECISION", DOUBLE)
    status = F.when(F.col("found_position").isNull(), "not_found").when(F.col("declared_position").isNull(), "not_declared") \
        .when(~as_found.eqNullSafe(F.col("found_type")), "retyped").when(F.col("found_position") != F.col("declared_position"), "moved") \
        .otherwise("same")
    return d.join(f, ["table_name", "column_name"], "full").select(
        "table_name", "column_name", "declared_type", "found_type", "declared_position", "found_position", status.alias("status"))
