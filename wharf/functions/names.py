"""Naming rules: file names to table names, header cells to column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# One CSV header cell: a double-quoted field (quotes doubled inside) or plain text up to the next comma.
HEADER_CELL = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def table_name_of(path: Column) -> Column:
    """The file name without its last extension, lower-cased, other characters than [a-z0-9_] as '_'."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    return F.regexp_replace(F.lower(stem), r"[^a-z0-9_]", "_")


def header_cells(first_line: Column) -> Column:
    """The cells of a header line: BOM dropped, enclosing double quotes removed, doubled quotes undone."""
    line = F.regexp_replace(F.regexp_replace(first_line, "^" + BOM, ""), r"\r$", "")
    cells = F.regexp_extract_all(line, F.lit(HEADER_CELL), 1)
    return F.transform(
        cells, lambda c: F.regexp_replace(F.regexp_replace(c, r'^"(.*)"$', "$1"), '""', '"')
    )


def column_names_of(first_line: Column) -> Column:
    """Header cells lower-cased (spaces, dots and ``($)`` kept), joined with '|'."""
    return F.array_join(F.transform(header_cells(first_line), lambda c: F.lower(c)), "|")
