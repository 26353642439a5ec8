"""Load dataset folders that nobody has declared: each target's columns and types follow from its files.

One pass over all files counts, per folder and column, the cells that don't fit
each type. A second pass writes every folder as a typed table. A type is chosen
only if every cell fits it, so the conversion loses nothing.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.cells import blank_to_null, is_bigint_text, is_number_text, parse_date_as, unquote
from wharf.functions.schema import TargetColumn, width_for
from wharf.sinks.tables import quote_ident, replace_table
from wharf.sources.crawl import distinct_names, first_record
from wharf.sources.csv import read_csv
from wharf.sources.files import csv_files, list_files

#: How a column's dates may be written; all of its cells must follow the same one.
COLUMN_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
#: First characters of numbers and dates; a cell that starts otherwise is text.
NUMBER_STARTS = "+-.0123456789"


def _value(cell: Column | str) -> Column:
    """A cell without outer spaces and one pair of single quotes; null if blank."""
    return unquote(blank_to_null(cell))


def column_types(cells: DataFrame) -> DataFrame:
    """Declared type, date format and width of each column, from rows of ``folder``, ``position`` and ``cell``.

    Blank cells say nothing; a column that has no others gets no row.
    """
    # A cell counts as the first of these that it fits: an integer is a number too, and no cell fits any other two.
    kinds = {"BIGINT": is_bigint_text("value"), "DOUBLE PRECISION": is_number_text("value"),
             **{f: parse_date_as("value", f).isNotNull() for f in COLUMN_DATE_FORMATS}}
    kind = F.when(~F.substring("value", 1, 1).isin(*NUMBER_STARTS), len(kinds))
    for i, fits in enumerate(kinds.values()):
        kind = kind.when(fits, i)
    counted = cells.withColumn("value", _value("cell")).where("value is not null") \
        .select("folder", "position", F.length("cell").alias("length"), kind.otherwise(len(kinds)).alias("kind")) \
        .groupBy("folder", "position").agg(F.max("length").alias("longest"), F.min("kind").alias("least"), F.max("kind").alias("most"))
    fits = F.when(F.col("most") == 1, "DOUBLE PRECISION") \
        .when(F.col("least") == F.col("most"), F.get(F.array(*map(F.lit, [*kinds, "VARCHAR"])), F.col("most"))).otherwise("VARCHAR")
    is_date = F.col("fits").isin(*COLUMN_DATE_FORMATS)
    return counted.withColumn("fits", fits).select(
        "folder", "position", F.when(is_date, "DATE").otherwise(F.col("fits")).alias("declared_type"),
        F.when(is_date, F.col("fits")).alias("date_format"), F.when(F.col("fits") == "VARCHAR", width_for(F.col("longest"))).alias("width"))


def _typed(cell: str, declared_type: str, date_format: str | None) -> Column:
    if declared_type == "VARCHAR":
        return F.when(blank_to_null(cell).isNotNull(), F.col(cell))
    if declared_type == "DATE":
        return parse_date_as(_value(cell), date_format)
    return _value(cell).try_cast("bigint" if declared_type == "BIGINT" else "double")


def _filled(spark: SparkSession, name: str, table: str, columns: list[TargetColumn]) -> DataFrame:
    """A row per column of a loaded table, with the table's rows and the column's non-null values."""
    counts = spark.table(table).agg(F.count("*").alias("rows"), *[F.count(quote_ident(c.name)).alias(f"n{c.position}") for c in columns])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(c.position).alias("position"), F.lit(c.name).alias("column_name"),
        F.lit(c.spark_type).alias("data_type"), F.lit(c.max_chars).cast("int").alias("width"),
        F.col("rows").alias("target_rows"), F.col(f"n{c.position}").alias("filled")) for c in columns])))


def load_derived(spark: SparkSession, root: str, database: str, location_root: str) -> DataFrame:
    """Load each folder under ``{root}/landing`` that holds ``.csv`` files into a typed table; returns a row per column.

    The first record of every file is a header. The first file with content, by
    path, names the columns (lower-cased; ``col<i>`` for a blank name, a number
    added to a repeated one); shorter records are padded with nulls, longer ones
    cut. Types are bigint, double, date and string. Text stays as written, blank
    cells are null. A folder whose files are all empty has no columns and no table.
    """
    files = csv_files(list_files(spark, root)).where("dataset is not null and bytes > 0")
    heads = files.groupBy("dataset").agg(F.min_by("full_path", "path").alias("file")).orderBy("dataset").collect()
    headers = {r.dataset: header for r in heads if (header := first_record(spark, r.file))}
    schema = "table_name string, position int, column_name string, data_type string, width int, target_rows bigint, filled bigint"
    if not headers:
        return spark.createDataFrame([], schema)
    landing = f"{root.rstrip('/')}/landing"
    cells = [f"_c{i}" for i in range(max(map(len, headers.values())))]
    records = {folder: read_csv(spark, f"{landing}/{folder}", schema=", ".join(f"{c} string" for c in cells[:len(header)]))
               for folder, header in headers.items()}
    found = column_types(reduce(DataFrame.union, [
        rows.select(F.lit(folder).alias("folder"), F.posexplode(F.array(*rows.columns)).alias("position", "cell")) for folder, rows in records.items()]))
    types = {(r.folder, r.position): (r.declared_type, r.date_format, r.width) for r in found.collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    report = []
    for (folder, header), name in zip(headers.items(), distinct_names([re.sub(r"\W", "_", f, flags=re.ASCII) for f in headers])):
        kinds = [types.get((folder, i), ("VARCHAR", None, 256)) for i in range(len(header))]
        names = distinct_names([(cell or "").strip(" ").lower() or f"col{i}" for i, cell in enumerate(header)])
        columns = [TargetColumn(i + 1, n, kind, width) for i, (n, (kind, _, width)) in enumerate(zip(names, kinds))]
        typed = records[folder].select(*[_typed(c, kind, written).alias(n) for c, n, (kind, written, _) in zip(cells, names, kinds)])
        table = f"{quote_ident(database)}.{quote_ident(name)}"
        replace_table(spark, typed, table, columns, location_root)
        report.append(_filled(spark, name, table, columns))
    return reduce(DataFrame.union, report)
