"""Reload only the targets whose source files are new, changed or gone since the last run."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.loader import TargetSpec, load_all, require_loaded, target_counts
from wharf.session import new_work_dir
from wharf.sinks.tables import quote_ident
from wharf.sources.files import csv_files, list_files, open_stored

SEEN_FILES = "seen_files"
SEEN_COLUMNS = "path string, bytes bigint, modified_at timestamp, digest string, run bigint"
READ_BYTES = 1 << 22


def content_digest(files: DataFrame) -> DataFrame:
    """``path`` and the SHA-256 of each file's content; tasks read their files in small steps."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for path in batch.column(1).to_pylist():
                made = hashlib.sha256()
                with open_stored(path) as stream:
                    while part := stream.read(READ_BYTES):
                        made.update(part)
                digests.append(made.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], ["path", "digest"])

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "full_path").repartition(tasks).mapInArrow(read, "path string, digest string")


def changed_files(now: DataFrame, before: DataFrame) -> DataFrame:
    """``path`` and ``change`` (new, changed, removed) between two lists of files; only the path and the content count."""
    old = before.select("path", F.col("digest").alias("was"))
    change = F.when(F.col("was").isNull(), "new").when(F.col("digest").isNull(), "removed").when(F.col("was") != F.col("digest"), "changed")
    return now.select("path", "digest").join(old, "path", "full").select("path", change.alias("change")).where("change is not null")


def _listed(spark: SparkSession, root: str, before: DataFrame) -> DataFrame:
    """The ``.csv`` files of ``root`` with their digests; files of the same size and time as before aren't read again."""
    files = csv_files(list_files(spark, root)).select("path", "full_path", "bytes", "modified_at")
    same = files.join(before.select("path", "bytes", "modified_at", "digest"), ["path", "bytes", "modified_at"], "left")
    read = content_digest(same.where("digest is null"))
    return same.join(read.withColumnRenamed("digest", "fresh"), "path", "left") \
        .select("path", "bytes", "modified_at", F.coalesce("digest", "fresh").alias("digest"))


def refresh_changed(spark: SparkSession, root: str, specs: list[TargetSpec], database: str, location_root: str) -> DataFrame:
    """Refresh the targets that have a new, changed or removed ``.csv`` file, and report those files.

    Returns ``path``, ``change``, ``table_name`` (the target whose source folder
    holds the file, or null) and ``live_rows`` (that target's rows after the run).
    The first run finds every file new. The list of files is stored in the target
    database only after the load, so a failed run is made up for by the next one.
    """
    db = quote_ident(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{SEEN_FILES} ({SEEN_COLUMNS}) USING parquet PARTITIONED BY (run) "
              f"LOCATION '{location_root.rstrip('/')}/{SEEN_FILES}'")
    seen = spark.table(f"{db}.{SEEN_FILES}")
    last = seen.agg(F.max("run")).first()[0] or 0
    before = seen.where(F.col("run") == last)
    work = new_work_dir(spark, "changed-files")
    _listed(spark, root, before).write.parquet(f"{work}/files")
    listed = spark.read.parquet(f"{work}/files")
    folders = spark.createDataFrame([(s.source_folder + "/", s.table_name) for s in specs], "prefix string, table_name string")
    changed_files(listed, before).join(F.broadcast(folders), F.col("path").startswith(F.col("prefix")), "left").drop("prefix") \
        .write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    touched = {r.table_name for r in changes.select("table_name").distinct().collect()}
    stale = [s for s in specs if s.table_name in touched]
    if stale:
        require_loaded(load_all(spark, root, stale, database, location_root))
    spark.sql(f"INSERT OVERWRITE {db}.{SEEN_FILES} PARTITION (run = {last + 1}) SELECT * FROM {{files}}", files=listed)
    return changes.join(F.broadcast(target_counts(spark, specs, database)), "table_name", "left") \
        .select("path", "change", "table_name", F.col("target_rows").alias("live_rows"))
