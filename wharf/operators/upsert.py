"""Current device lines: merge restated sales records so each key holds its latest version.

A device line is identified by ``(sales_order_id, serial)``.  Files restate
lines (usually with a new status); the version in the latest file wins, ties
going to the greater ``source_file`` and then the greater ``line_no``.

The merge is an aggregation, not a window: ``max_by`` keeps one candidate per
key in each map task before the shuffle, so restatements collapse map-side and
no partition ever sorts a whole key group.  Because the winner is a maximum
over a total order, merging in any batch size or order gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from wharf.operators.conform import SALES_COLUMNS
from wharf.sinks.tables import quote_ident

DEVICE_KEY = ["sales_order_id", "serial"]
VERSION_ORDER = ["file_time", "source_file", "line_no"]
#: Merges after which superseded versions are left behind, and the table property that counts them.
COMPACT_AFTER, MERGES = 32, "wharf.merges"


def latest_versions(conformed: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per device line key with the values of its winning version.

    ``values`` names the columns a caller needs (default: all).  Naming them
    matters at scale: the winner is carried as one struct through the
    shuffle, and Catalyst cannot prune fields out of it afterwards, so only
    the named columns are scanned and shuffled.
    """
    if values is None:
        value_cols = [c for c in conformed.columns if c not in DEVICE_KEY]
    else:
        value_cols = list(dict.fromkeys(VERSION_ORDER + [c for c in values if c not in DEVICE_KEY]))
    keyed = conformed.where(F.col("sales_order_id").isNotNull() & F.col("serial").isNotNull())
    winner = F.max_by(
        F.struct(*[F.col(f"`{c}`") for c in value_cols]),
        F.struct(*[F.col(c) for c in VERSION_ORDER]),
    )
    return (
        keyed.groupBy(*DEVICE_KEY)
        .agg(winner.alias("w"))
        .select(*DEVICE_KEY, *[F.col("w").getField(c).alias(c) for c in value_cols])
    )


UPSERT_COLUMNS = [
    "sales_order_id", "serial", "status", "sku", "customer_id", "quantity",
    "price_sold_per_device", "sold_currency", "sales_date", "source_file", "file_time",
]


def current_for_upsert(conformed: DataFrame) -> DataFrame:
    """Latest versions carrying exactly the published columns."""
    return upsert_view(latest_versions(conformed, UPSERT_COLUMNS))


def upsert_view(current: DataFrame) -> DataFrame:
    """The published columns of the current-device-lines table."""
    return current.select(*UPSERT_COLUMNS)


def merge_into_table(spark: SparkSession, table: str, updates: DataFrame, location_root: str, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Merge ``updates`` (conformed records) into ``table``, which shows the latest version of every device line.

    A merge adds the batch's device lines to ``<table>__versions`` and touches
    nothing stored before, so its cost follows the batch, and a run that stops loses
    no line: merging the batch again gives the same table. ``table`` itself is a view
    that picks the later version of each line, so batches may come in any size or
    order. Every ``compact_after`` merges, superseded versions are left behind.
    """
    versions = _versions_of(table)
    others = [c for c in updates.columns if c not in DEVICE_KEY]
    incoming = updates.where(" and ".join(f"{c} is not null" for c in DEVICE_KEY)).select(*DEVICE_KEY, *[F.col(quote_ident(c)) for c in others])
    if not spark.catalog.tableExists(versions):
        incoming.limit(0).write.option("path", _new_folder(location_root)).saveAsTable(versions)
        values = ", ".join(map(quote_ident, others))
        keys, order = ", ".join(DEVICE_KEY), ", ".join(VERSION_ORDER)
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {keys}, w.* FROM (SELECT {keys}, max_by(struct({values}), struct({order})) AS w "
                  f"FROM {versions} GROUP BY {keys})")
    incoming.write.insertInto(versions)
    merges = int(spark.sql(f"SHOW TBLPROPERTIES {versions}").where(F.col("key") == MERGES).agg(F.max("value")).first()[0] or 0) + 1
    if merges >= compact_after:
        compact(spark, table, location_root)
        merges = 0
    spark.sql(f"ALTER TABLE {versions} SET TBLPROPERTIES ('{MERGES}' = '{merges}')")
    return spark.table(table)


def merged_lines(spark: SparkSession, table: str, values: list[str]) -> DataFrame:
    """The named columns of a merged table; reads and shuffles less than the same columns of its view."""
    return latest_versions(spark.table(_versions_of(table)), values)


def compact(spark: SparkSession, table: str, location_root: str) -> None:
    """Write the latest version of every line to a new folder, then let the table read that one; the old folder stays."""
    folder = _new_folder(location_root)
    versions = _versions_of(table)
    spark.table(table).select(*spark.table(versions).columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {versions} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(versions)


def _versions_of(table: str) -> str:
    return f"{table[:-1]}__versions`" if table.endswith("`") else f"{table}__versions"


def _new_folder(location_root: str) -> str:
    return f"{location_root.rstrip('/')}/versions-{uuid.uuid4().hex[:12]}"


# Versions of one key inside one file are first reduced in chunks of this many lines.
HISTORY_CHUNK_LINES = 65536


def _period_starts(conformed: DataFrame) -> DataFrame:
    """Versions that start a status period, with the version order and the previous period's status.

    A device line restated very many times must not land in one task, so the
    work is done in two passes.  Within a file, versions are ordered by
    ``line_no``; pass one windows over (key, file, line chunk), which is
    bounded, and keeps only the chunk's first version and the versions whose
    status differs from the one before.  Dropped versions repeat the status of
    a kept one, so pass two, a window per key over the kept versions only, sees
    the same status changes as a window over every version would.
    """
    keyed = conformed.where(F.col("sales_order_id").isNotNull() & F.col("serial").isNotNull()).select(
        *DEVICE_KEY, "status", *VERSION_ORDER,
        F.floor(F.col("line_no") / HISTORY_CHUNK_LINES).alias("_chunk"),
    )
    in_chunk = Window.partitionBy(*DEVICE_KEY, "source_file", "_chunk").orderBy("file_time", "line_no")
    kept = keyed.select(
        *DEVICE_KEY, "status", *VERSION_ORDER,
        ((F.row_number().over(in_chunk) == 1) | ~F.lag("status").over(in_chunk).eqNullSafe(F.col("status"))).alias("_keep"),
    ).where("_keep")
    w = Window.partitionBy(*DEVICE_KEY).orderBy(*[F.col(c) for c in VERSION_ORDER])
    first = F.row_number().over(w) == 1
    prev = F.lag("status").over(w)
    return kept.select(
        *DEVICE_KEY, "status", *VERSION_ORDER, first.alias("is_first"), prev.alias("prev_status"),
        (first | ~prev.eqNullSafe(F.col("status"))).alias("_start"),
    ).where("_start").drop("_start")


def status_history(conformed: DataFrame) -> DataFrame:
    """One period per status change of each device line, oldest first.

    Versions are ordered as the merge orders them.  Runs of consecutive
    versions with the same status (null equal to null) form one period, which
    starts at the ``file_time`` of its first version and ends where the next
    period starts.  See ``_period_starts`` for how a hot key stays spread.
    """
    starts = _period_starts(conformed)
    w = Window.partitionBy(*DEVICE_KEY).orderBy(*[F.col(c) for c in VERSION_ORDER])
    nxt = F.lead("file_time").over(w)
    return starts.select(
        *DEVICE_KEY,
        F.col("file_time").alias("valid_from"),
        nxt.alias("valid_to"),
        "status",
        nxt.isNull().alias("is_current"),
    )


def status_transitions(conformed: DataFrame) -> DataFrame:
    """How often restatements move a device line from one status to another (null is a status too)."""
    return (
        _period_starts(conformed)
        .where(~F.col("is_first"))
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count("*").alias("transitions"), F.count_distinct(*DEVICE_KEY).alias("lines"))
    )


__all__ = ["DEVICE_KEY", "SALES_COLUMNS", "latest_versions", "merge_into_table", "status_history", "status_transitions",
           "upsert_view"]


def month_end_status(conformed: DataFrame) -> DataFrame:
    """Device lines and devices per month and status, as the files received by each month's end told it.

    Of a line's versions in a month only the last matters.  It adds the line to
    its status from that month on and takes it away from the status it had, so
    running sums over months give every month end without restating lines.
    """
    dated = conformed.withColumn("month", F.trunc("file_time", "month"))
    first, last = dated.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return dated.limit(0).select("month", "status", F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("devices"))
    monthly = dated.where("sales_order_id is not null and serial is not null").groupBy(*DEVICE_KEY, "month").agg(
        F.max_by(F.struct("status", F.coalesce("quantity", F.lit(0)).alias("devices")), F.struct(*VERSION_ORDER)).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*DEVICE_KEY).orderBy("month"))
    step = lambda state, sign: F.struct(state["status"].alias("status"), F.lit(sign).cast("bigint").alias("lines"),
                                        (state["devices"] * sign).cast("bigint").alias("devices"))
    moves = monthly.withColumn("before", before).select("month", F.inline(F.when(
        F.col("before").isNotNull(), F.array(step(F.col("now"), 1), step(F.col("before"), -1))).otherwise(F.array(step(F.col("now"), 1)))))
    totals = moves.groupBy("month", "status").agg(F.sum("lines").alias("lines"), F.sum("devices").alias("devices"))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    calendar = totals.select("status").distinct().select(months.alias("month"), "status", F.lit(0).cast("bigint").alias("lines"),
                                                         F.lit(0).cast("bigint").alias("devices"))
    so_far = Window.partitionBy("status").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return totals.union(calendar).groupBy("month", "status").agg(F.sum("lines").alias("lines"), F.sum("devices").alias("devices")) \
        .select("month", "status", F.sum("lines").over(so_far).alias("lines"), F.sum("devices").over(so_far).alias("devices")) \
        .where("lines > 0")
