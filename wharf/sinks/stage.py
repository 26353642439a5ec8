"""Stage records as CSV, one folder per dataset and partition, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.sources.csv import Dialect

STAGE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def stage_records(df: DataFrame, folder: str, partition_col: str) -> str:
    """Write ``df`` as headed CSV under ``folder/<partition_col>=<value>/``.

    Fields holding a comma, quote or newline are quoted with quotes doubled;
    nulls are written as nothing and empty strings as ``""``; spaces are kept.
    Spark spreads each partition over as many files as its size needs.
    """
    df.hint("rebalance", partition_col).write.mode("errorifexists").options(**STAGE_OPTIONS).partitionBy(partition_col).csv(folder)
    return folder


def read_staged(spark: SparkSession, folder: str, columns: list[str], partition_col: str) -> DataFrame:
    """Read a staged folder back with string columns and the partition column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns + [partition_col])
    return spark.read.options(**Dialect(header=True).options()).schema(schema).csv(folder)
