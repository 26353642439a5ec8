"""Streaming ingestion of sales CSV files as they land.

Both jobs use Spark's file stream source: the checkpoint records which files
(by path) each micro-batch took, so a restart resumes after the last
committed batch.  Outputs are written by ``foreachBatch`` into a folder per
batch id with overwrite semantics, which makes a replayed batch (one that
wrote but stopped before its commit) replace its own earlier output instead
of adding to it: nothing is lost and nothing is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.conform import SALES_COLUMNS, conformed_value
from wharf.sources.files import relative_path, stored_path

SALES_SCHEMA = ", ".join(f"`{c}` string" for c in SALES_COLUMNS)
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "enforceSchema": "true", "recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

#: Size of the files that one micro-batch takes.
BATCH_BYTES = 1 << 30
#: Records that one task compares when the batches' distinct records are added up.
RECORDS_A_TASK = 200_000


def sales_file_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales records of files landing under ``inbox`` with their file path and landing time.

    A micro-batch takes ``max_files_per_trigger`` files, or without that number
    files of ``BATCH_BYTES`` together: each batch costs time of its own, so small
    files are better taken many at a time.
    """
    reader = spark.readStream.schema(SALES_SCHEMA).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    # The modification time is an instant; as a zone-less landing time it is
    # read on the UTC clock, whatever the session's zone.
    session_zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    landed = F.convert_timezone(
        F.lit(session_zone), F.lit("UTC"), F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return reader.csv(inbox).select(
        *SALES_COLUMNS,
        stored_path().alias("file_path"),
        landed.alias("file_time"),
    )


def relative_to(path: F.Column, root: str) -> F.Column:
    """``path`` relative to ``root`` (the inbox), whatever URI scheme either carries."""
    return relative_path(path, root)


def with_line_numbers(batch: DataFrame) -> DataFrame:
    """Add ``line_no`` (header is line 1) to records of whole files read in one batch.

    A multi-line CSV file is read by one task in record order, so row ids of
    a file are consecutive; the smallest one per file marks line 2.
    """
    rid = batch.withColumn("_rid", F.monotonically_increasing_id())
    firsts = rid.groupBy("file_path").agg(F.min("_rid").alias("_first"))
    # One row per file of the batch, and a trigger bounds the size of a batch.
    return rid.join(F.broadcast(firsts), "file_path").withColumn("line_no", F.col("_rid") - F.col("_first") + 2) \
        .drop("_rid", "_first")


def run_incremental_ingest(spark: SparkSession, inbox: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           after_batch_written: Callable[[int], None] | None = None) -> None:
    """Load files in ``inbox`` not loaded before into ``target`` (Parquet, one folder per batch).

    Runs until every file now present is loaded (``availableNow``), then stops.
    ``target`` holds only this job's batch folders; a replayed batch replaces
    its own folder.
    ``after_batch_written`` is called after a batch's rows are written and
    before the batch commits; an exception there leaves the batch to be
    replayed on the next run.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = with_line_numbers(batch)
        conformed = numbered.select(
            relative_to(F.col("file_path"), inbox).alias("source_file"), "line_no", "file_time",
            *[conformed_value(c).alias(c) for c in SALES_COLUMNS],
        )
        conformed.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        if after_batch_written is not None:
            after_batch_written(batch_id)

    q = (
        sales_file_stream(spark, inbox, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        q.awaitTermination()
    finally:
        q.stop()


def loaded_sales(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Rows of committed batches only (a batch folder without a commit is ignored)."""
    return _committed(spark, target, checkpoint).drop("batch_id")


def _committed(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """What the committed batches wrote into ``folder``.

    Batches commit in order, so all up to the newest entry of ``commits/`` count;
    Spark deletes the older entries (``spark.sql.streaming.minBatchesToRetain``).
    """
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    names = [p.rsplit("/", 1)[-1] for p in commits.inputFiles()]
    newest = max((int(n) for n in names if n.isdigit()), default=-1)
    return spark.read.parquet(folder).where(F.col("batch_id") <= newest)


def run_distinct_records(spark: SparkSession, inbox: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Reduce each batch of new files to one row per distinct raw record: earliest landing and copies seen.

    No state is kept between batches: each is written under its batch id, and
    ``distinct_records`` adds up what the batches hold of a record.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*SALES_COLUMNS).agg(F.min("file_time").alias("first_seen"), F.count("*").alias("copies")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (
        sales_file_stream(spark, inbox, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        q.awaitTermination()
    finally:
        q.stop()


def distinct_records(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Every distinct record of the committed batches, typed: ids, status, customer, date, first_seen, copies.

    Records are distinct within a batch, so they are dealt out before they are compared,
    and more records make more tasks, not larger ones.
    """
    stored = _committed(spark, out, checkpoint)
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored.count() // RECORDS_A_TASK))
    records = (
        stored.repartition(tasks, *SALES_COLUMNS)
        .groupBy(*SALES_COLUMNS)
        .agg(F.min("first_seen").alias("first_seen"), F.sum("copies").alias("copies"))
    )
    typed = ["sales_order_id", "serial", "status", "customer_id", "sales_date"]
    return records.select(*[conformed_value(c).alias(c) for c in typed], "first_seen", "copies")
