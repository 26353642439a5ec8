"""Loads that go live together, and only if their row counts are right.

Every load of the targets is a *release*: a partition of each target's
``<table>__releases`` table, written beside the live one. The ``releases`` table
holds the verdict on each release, and the targets themselves are views of the
newest accepted one. Adding that verdict, a single small file, is what switches
all targets over at once; a run that stops before leaves every target as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.loader import LoadError, TargetSpec, read_sources, typed_as_declared, validate_sources
from wharf.sinks.tables import declared_ddl, quote_ident
from wharf.sources.files import csv_files, list_files, record_counts

VERDICTS = "releases"
VERDICT_COLUMNS = "release bigint, table_name string, expected_rows bigint, loaded_rows bigint, accepted boolean"


def expected_rows(spark: SparkSession, root: str, specs: list[TargetSpec]) -> dict[str, int]:
    """Records in each target's source files, a header in every file left out."""
    files = csv_files(list_files(spark, root))
    folders = spark.createDataFrame([(s.table_name, s.source_folder + "/") for s in specs], "table_name string, prefix string")
    counted = record_counts(spark, root, files).join(F.broadcast(folders), F.col("path").startswith(F.col("prefix")))
    found = {r.table_name: r.n for r in counted.groupBy("table_name").agg(F.sum("records").alias("n")).collect()}
    return {s.table_name: found.get(s.table_name, 0) for s in specs}


def _prepare(spark: SparkSession, specs: list[TargetSpec], database: str, location_root: str) -> None:
    """Create what a first release needs: the verdicts, and for each target its releases and the view of the live one."""
    db = quote_ident(database)
    place = location_root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{VERDICTS} ({VERDICT_COLUMNS}) USING parquet LOCATION '{place}/{VERDICTS}'")
    for s in specs:
        stored = f"{db}.{quote_ident(s.table_name + '__releases')}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({declared_ddl(list(s.columns))}, release bigint) USING parquet "
                  f"PARTITIONED BY (release) LOCATION '{place}/{s.table_name}'")
        names = ", ".join(quote_ident(c.name) for c in s.columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{quote_ident(s.table_name)} AS SELECT {names} FROM {stored} "
                  f"WHERE release = (SELECT max(release) FROM {db}.{VERDICTS} WHERE accepted)")


def publish(spark: SparkSession, root: str, specs: list[TargetSpec], expected: dict[str, int], database: str, location_root: str,
            after_step: Callable[[str], None] = lambda step: None) -> int:
    """Load all targets from ``root`` as a new release and let it go live if its counts are right; returns its number.

    A count is right if the target holds the ``expected`` number of rows, or if the
    registry only reports it. Otherwise the release is recorded as refused and
    ``LoadError`` names the tables that differ; the live targets stay as they are.
    Every source file starts with a header. ``after_step`` is called after each
    step, so that a stopped run can be rehearsed. Releases are published one at a
    time; earlier ones stay stored until their partitions are dropped.
    """
    validate_sources(spark, root, specs)
    _prepare(spark, specs, database, location_root)
    db = quote_ident(database)
    release = (spark.table(f"{db}.{VERDICTS}").agg(F.max("release")).first()[0] or 0) + 1
    loaded = {}
    for s in specs:
        stored = f"{db}.{quote_ident(s.table_name + '__releases')}"
        records = read_sources(spark, root, replace(s, dialect=replace(s.written, header=True)))
        # Overwriting removes what a stopped run may have left under this number.
        spark.sql(f"INSERT OVERWRITE {stored} PARTITION (release = {release}) SELECT * FROM {{rows}}", rows=typed_as_declared(records, s))
        loaded[s.table_name] = spark.table(stored).where(F.col("release") == release).count()
        after_step(f"{s.table_name} written")
    wrong = [s.table_name for s in specs if s.count_check == "assert" and loaded[s.table_name] != expected[s.table_name]]
    verdict = [(release, s.table_name, expected[s.table_name], loaded[s.table_name], not wrong) for s in specs]
    after_step("counts compared")
    spark.createDataFrame(verdict, VERDICT_COLUMNS).coalesce(1).write.insertInto(f"{db}.{VERDICTS}")
    after_step("verdict stored")
    if wrong:
        raise LoadError(f"release {release} refused: " + "; ".join(f"{t}: {expected[t]} rows expected, {loaded[t]} loaded" for t in wrong))
    return release


def verdicts(spark: SparkSession, database: str) -> DataFrame:
    """Expected and loaded rows of every target in every release, and whether the release was accepted."""
    return spark.table(f"{quote_ident(database)}.{VERDICTS}")
