"""Clean load: declared headers, unquoted ids, parsed dates, summary rows apart, bad rows quarantined.

Every file's first line is a header.  Each record is classified once as
``good``, ``reject`` (with the first failing column and a reason) or
``summary`` (its first cell is the registry's summary label), and all three
outcomes are written in a single pass partitioned by outcome; the target,
quarantine and summary tables are then registered over their partitions.
An ``Observation`` counts the records read during that pass, and the rows then
counted in the three stored tables must add up to it.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wharf.functions.cells import ANY_SIGN_DIGITS, blank_to_null, col_of, is_number_text, parse_date_as, sales_date, unquote
from wharf.functions.schema import TargetColumn
from wharf.plans.loader import LoadError, TargetSpec, read_sources, validate_sources
from wharf.sinks.tables import quote_ident
from wharf.sources.crawl import PARTITION_COLUMN

# Dimension tables whose first column is an id although declared VARCHAR.
ID_FIRST_COLUMN_TABLES = ("country_table", "customer_table")


def _clean_rules(spec: TargetSpec) -> list[tuple[TargetColumn, F.Column, F.Column]]:
    """Per declared column: (column, typed value, failure reason or null)."""
    rules = []
    for i, c in enumerate(spec.data_columns):
        raw = col_of(c.name)
        is_id = c.declared_type == "BIGINT" or (i == 0 and spec.table_name in ID_FIRST_COLUMN_TABLES)
        cell = unquote(F.trim(raw)) if is_id else raw
        present = cell.isNotNull() & (F.trim(cell) != "")
        if spec.date_column and c.name == spec.date_column:
            value = sales_date(blank_to_null(raw)) if spec.date_format is None else parse_date_as(blank_to_null(raw), spec.date_format)
            reason = F.when(present & value.isNull(), F.lit("bad_date"))
        elif c.declared_type == "BIGINT":
            value = F.when(cell.rlike(ANY_SIGN_DIGITS), cell.try_cast("bigint"))
            reason = F.when(present & value.isNull(), F.lit("not_integer"))
        elif c.declared_type == "DOUBLE PRECISION":
            value = F.when(is_number_text(cell), cell.try_cast("double"))
            reason = F.when(present & value.isNull(), F.lit("not_number"))
        else:
            value = cell
            width = c.max_chars
            reason = F.when(F.length(F.trim(cell)) > width, F.lit("too_long")) if width else F.lit(None).cast("string")
        rules.append((c, value, reason))
    return rules


def classify(records: DataFrame, spec: TargetSpec) -> DataFrame:
    """Typed values plus ``outcome`` (good / reject / summary), ``reject_column`` and ``reject_reason``."""
    rules = _clean_rules(spec)
    first = col_of(spec.data_columns[0].name)
    is_summary = first.eqNullSafe(F.lit(spec.summary_label)) if spec.summary_label else F.lit(False)
    first = F.coalesce(*[F.when(why.isNotNull(), F.struct(F.lit(c.name).alias("c"), why.alias("r")))
                         for c, _, why in rules])
    column, reason = first.getField("c"), first.getField("r")
    outcome = F.when(is_summary, "summary").when(reason.isNotNull(), "reject").otherwise("good")
    return records.select(
        *[value.alias(c.name) for c, value, _ in rules],
        F.col(PARTITION_COLUMN),
        F.col("_source_file").alias("source_file"),
        *[col_of(c.name).alias(f"raw_{j}") for j, c in enumerate(spec.data_columns)],
        F.when(~is_summary, column).alias("reject_column"),
        F.when(~is_summary, reason).alias("reject_reason"),
        outcome.alias("outcome"),
    )


def clean_load(spark: SparkSession, root: str, specs: list[TargetSpec], database: str, location_root: str) -> DataFrame:
    """Load all targets cleanly; one row per target with good, rejected and summary row counts."""
    validate_sources(spark, root, specs)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    report = []
    for spec in specs:
        seen = Observation(f"read_{spec.table_name}")
        headed = replace(spec, dialect=replace(spec.written, header=True))
        records = read_sources(spark, root, headed).observe(seen, F.count(F.lit(1)).alias("records"))
        location = f"{location_root.rstrip('/')}/{spec.table_name}-{uuid.uuid4().hex[:12]}"
        classify(records, spec).write.partitionBy("outcome").parquet(location)
        _register(spark, database, spec, location)
        good, bad, summary = (spark.table(f"{quote_ident(database)}.{quote_ident(spec.table_name + suffix)}").count()
                              for suffix in ("", "__quarantine", "__summary"))
        if good + bad + summary != seen.get["records"]:
            raise LoadError(f"{spec.table_name}: {good} good, {bad} rejected and {summary} summary rows stored, "
                            f"{seen.get['records']} records read")
        report.append((spec.table_name, good, bad, summary))
    return spark.createDataFrame(report, "table_name string, good_rows bigint, rejected_rows bigint, summary_rows bigint")


def _register(spark: SparkSession, database: str, spec: TargetSpec, location: str) -> None:
    typed = [c for c in spec.data_columns]
    target_cols = ", ".join(
        f"{quote_ident(c.name)} {'date' if c.name == spec.date_column else c.spark_type}" for c in typed
    ) + f", {quote_ident(PARTITION_COLUMN)} string"
    for suffix, outcome in (("", "good"), ("__summary", "summary")):
        name = f"`{database}`.`{spec.table_name}{suffix}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({target_cols}) USING parquet LOCATION '{location}/outcome={outcome}'")
    q = f"`{database}`.`{spec.table_name}__quarantine`"
    spark.sql(f"DROP TABLE IF EXISTS {q}")
    raw_cols = ", ".join(f"`raw_{j}` string" for j in range(len(typed)))
    spark.sql(
        f"CREATE TABLE {q} (source_file string, {raw_cols}, reject_column string, reject_reason string) "
        f"USING parquet LOCATION '{location}/outcome=reject'"
    )
