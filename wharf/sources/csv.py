"""Reading CSV files from a landing zone with an explicit dialect.

Spark's CSV reader does the parsing: double-quoted fields with doubled
quotes, embedded commas, CRLF or LF endings and a UTF-8 byte-order mark.
Cells stay strings (no ``inferSchema``); typing is a separate, explicit step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.files import CSV_FILES, literal


@dataclass(frozen=True)
class Dialect:
    """How a table's files are written.  ``multiline`` lets a quoted field span lines."""

    header: bool = True
    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    encoding: str = "UTF-8"
    multiline: bool = True
    # Read columns by position; set False to have Spark check header names against a schema.
    enforce_schema: bool = True

    def options(self) -> dict[str, str]:
        return {
            "header": str(self.header).lower(),
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "encoding": self.encoding,
            "multiLine": str(self.multiline).lower(),
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "enforceSchema": str(self.enforce_schema).lower(),
        }


def read_csv(spark: SparkSession, path: str, dialect: Dialect = Dialect(), schema: str | None = None) -> DataFrame:
    """Raw string cells of the CSV file at ``path``, or of all ``.csv`` files under that folder.

    An empty cell is null, as is one that a short record lacks: Spark's reader
    does not tell them apart.  Only ``""`` in quotes is an empty string.
    """
    reader = spark.read.options(**dialect.options(), **CSV_FILES)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(literal(path))


def read_written(spark: SparkSession, path: str, columns: list[str], dialect: Dialect = Dialect()) -> DataFrame:
    """Cells exactly as written, by position: an empty cell is ``''``, and one that a short record lacks is null.

    In a record with too few or too many cells, empty cells are null as well.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, "_uneven"])
    rows = spark.read.options(**dialect.options(), columnNameOfCorruptRecord="_uneven", **CSV_FILES).schema(schema).csv(literal(path))
    return rows.select(*[F.when(F.col("_uneven").isNull(), F.coalesce(c, F.lit(""))).otherwise(F.col(c)).alias(c) for c in columns])
