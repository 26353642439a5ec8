"""Folders whose CSV files order their columns differently, or have more or fewer of them.

The catalog table reads each cell under the name that its own file's header gives
it. A small table beside it holds, for every file, where each column stands.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wharf.functions.names import header_cells
from wharf.sinks.tables import quote_ident
from wharf.sources.csv import Dialect
from wharf.sources.files import CSV_FILES, SCHEME, csv_files, first_lines, list_files

SOURCE_COLUMN = "_source_file"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _names(first_line: Column) -> Column:
    """Lower-case column names of a header: ``col<i>`` for a blank cell, a number added where a name repeats."""
    cells = F.transform(header_cells(first_line), lambda c, i: F.when(F.trim(c) != "", F.lower(F.trim(c))).otherwise(F.concat(F.lit("col"), i.cast("string"))))

    def once(cell: Column, i: Column) -> Column:
        seen = F.size(F.filter(F.slice(cells, 1, i + 1), lambda c: c == cell))
        return F.when(seen == 1, cell).otherwise(F.concat_ws("_", cell, seen.cast("string")))

    return F.transform(cells, once)


def register_by_header(spark: SparkSession, database: str, name: str, root: str, folder: str) -> str:
    """Register ``{root}/{folder}`` as one catalog table with every column that any file's header names; returns its name.

    Names are matched ignoring case, never by position, and all cells are text. A
    column that a file lacks is null in its rows. Columns come in the order of the
    first file (by path) that has them; ``_source_file`` holds each row's path under
    ``root``. Headers are a single line of comma-separated names.
    """
    place = f"{root.rstrip('/')}/{folder.strip('/')}"
    files = csv_files(list_files(spark, place)).where("bytes > 0")
    headers = first_lines(spark, place, files).select("path", _names(F.col("first_line")).alias("names")).cache()
    found = headers.select("path", F.posexplode("names").alias("at", "name")).groupBy("name") \
        .agg(F.min(F.struct("path", "at")).alias("first"), F.max("at").alias("last")).orderBy("first").collect()
    if not found:
        raise ValueError(f"no header in {place}")
    db = quote_ident(database)
    view, raw, places = (f"{db}.{quote_ident(name + suffix)}" for suffix in ("", "__files", "__headers"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    at = F.transform(F.array(*[F.lit(r.name) for r in found]), lambda c: F.array_position("names", c).cast("int") - 1)
    headers.select("path", at.alias("places")).write.mode("overwrite").saveAsTable(places)
    headers.unpersist()
    cells = [f"_c{i}" for i in range(max(r.last for r in found) + 1)]
    options = ", ".join(f"{_text(k)} {_text(v)}" for k, v in {**Dialect(header=True).options(), **CSV_FILES}.items())
    spark.sql(f"CREATE TABLE {raw} ({', '.join(f'{c} string' for c in cells)}) USING csv OPTIONS ({options}) LOCATION {_text(place)}")
    inside = rf"(?s)/{re.escape(re.sub(SCHEME, '', place).strip('/'))}/(.*)\z"
    path = f"regexp_extract(url_decode(replace(_metadata.file_path, '+', '%2B')), {_text(inside)}, 1)"
    columns = ", ".join(f"get(f.cells, h.places[{i}]) AS {quote_ident(r.name)}" for i, r in enumerate(found))
    spark.sql(f"CREATE VIEW {view} AS SELECT concat({_text(folder.strip('/') + '/')}, f.path) AS {SOURCE_COLUMN}, {columns} "
              f"FROM (SELECT {path} AS path, array({', '.join(cells)}) AS cells FROM {raw}) f JOIN {places} h ON f.path = h.path")
    return view
