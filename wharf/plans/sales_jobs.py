"""Jobs over the raw sales records table.

Each job takes a Spark session and the folder that holds the warehouse's
input tables (``salesdata``, ``target_columns``, ...), reads what it needs and
returns a DataFrame.  Nothing is collected except a declared schema.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.schema import declared_columns
from wharf.operators import quality, sales_reports, upsert
from wharf.operators.conform import SALES_COLUMNS, conform_sales
from wharf.operators.upsert import (UPSERT_COLUMNS, latest_versions, merge_into_table, merged_lines, status_history, status_transitions,
                                    upsert_view)
from wharf.session import new_work_dir
from wharf.sinks.tables import quote_ident
from wharf.tables import read_table


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "salesdata")


def conformed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sales record typed to the declared schema, lineage kept."""
    return conform_sales(raw_sales(spark, tables_dir))


def current_lines(spark: SparkSession, tables_dir: str, values: list[str] | None = None) -> DataFrame:
    """Latest version of every device line (the named conformed values, or all of them)."""
    return latest_versions(conformed_sales(spark, tables_dir), values)


def upsert_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a catalog table of device lines: load the earlier half of the files, then merge the later half into it."""
    work = new_work_dir(spark, "sales-upsert")
    db = "wharf_sales_" + work.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    sales = conformed_sales(spark, tables_dir)
    times = sales.select(F.unix_micros(F.col("file_time").cast("timestamp")).alias("at"))
    middle = times.agg(F.percentile_approx("at", 0.5)).first()[0] or 0
    late = F.coalesce(F.unix_micros(F.col("file_time").cast("timestamp")) > middle, F.lit(False))
    for batch in (sales.where(~late), sales.where(late)):
        merge_into_table(spark, f"`{db}`.`device_lines`", batch, work)
    return upsert_view(merged_lines(spark, f"`{db}`.`device_lines`", UPSERT_COLUMNS))


def pending_bin_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.bin_stock(current_lines(spark, tables_dir, ["status", "bin_id", "quantity"]))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["quantity", "price_sold_per_device", "sold_currency", "status"]
    return sales_reports.order_totals(current_lines(spark, tables_dir, cols))


def return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.return_rate_by_sku(current_lines(spark, tables_dir, ["sku", "status"]))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["status", "category", "grade", "sold_currency", "quantity"]
    return sales_reports.revenue_cube(current_lines(spark, tables_dir, cols))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month of first purchase bought again in every later month."""
    return sales_reports.customer_retention(current_lines(spark, tables_dir, ["status", "customer_id", "sales_date"]))


def device_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_history(conformed_sales(spark, tables_dir))


def status_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of device lines (from, to)."""
    return status_transitions(conformed_sales(spark, tables_dir))


def month_end_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.month_end_status(conformed_sales(spark, tables_dir))


def customer_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.hot_key_share(conformed_sales(spark, tables_dir))


def sku_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.sku_dimension(conformed_sales(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.late_arrivals(conformed_sales(spark, tables_dir))


def monthly_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.distinct_customers_approx(conformed_sales(spark, tables_dir))


def price_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.price_quantiles_approx(conformed_sales(spark, tables_dir))


def sales_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.path_partitions(raw_sales(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(raw_sales(spark, tables_dir))


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile_approx(raw_sales(spark, tables_dir))


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sales_date_formats(raw_sales(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_records(raw_sales(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_files(raw_sales(spark, tables_dir))


def inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.inferred_schema(raw_sales(spark, tables_dir), SALES_COLUMNS)


def schema_from_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_from_data(raw_sales(spark, tables_dir), SALES_COLUMNS)


def width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    declared = declared_columns(read_table(spark, tables_dir, "target_columns"), "salesdata")
    return quality.width_violations(conformed_sales(spark, tables_dir), declared)


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let each task write to so many partitions at a time; Spark otherwise sorts all rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def quarantine(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Split raw sales into loadable rows and rejects in one pass; register both, return the rejects.

    Each row is conformed and checked once and written partitioned by
    outcome; the typed target table and the quarantine table (raw cells, the
    first failing column and its reason) are catalog tables over the two
    partitions, so the input is scanned a single time for both.
    """
    raw = raw_sales(spark, tables_dir)
    declared = declared_columns(read_table(spark, tables_dir, "target_columns"), "salesdata")
    column, reason = quality.reject_reason([t for t in declared if t.name in raw.columns])
    work = new_work_dir(spark, "sales-quarantine")
    db = database or "wharf_quarantine_" + work.rsplit("-", 1)[-1]
    checked = raw.select("*", column.alias("reject_column"), reason.alias("reject_reason"))
    flagged = conform_sales(checked, keep=SALES_COLUMNS + ["reject_column", "reject_reason"]).select(
        "*", F.when(F.col("raw_reject_reason").isNull(), "good").otherwise("reject").alias("outcome"))
    with _open_files(spark, 2):
        flagged.write.partitionBy("outcome").parquet(work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`salesdata`")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`salesdata_quarantine`")
    columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in flagged.drop("outcome").schema)
    for table, outcome in (("salesdata", "good"), ("salesdata_quarantine", "reject")):  # either may have no row
        spark.sql(f"CREATE TABLE `{db}`.`{table}` ({columns}) USING parquet LOCATION '{work}/outcome={outcome}'")
    rejects = spark.table(f"`{db}`.`salesdata_quarantine`")
    return rejects.select("source_file", "line_no", F.col("raw_reject_column").alias("column_name"),
                          F.col("raw_reject_reason").alias("reason"))


def stage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales cells as CSV, one folder per month partition, and read them back."""
    from wharf.sinks.stage import read_staged, stage_records

    raw = raw_sales(spark, tables_dir)
    part = F.regexp_extract("source_file", r"^landing/salesdata/(.*)/[^/]*$", 1)
    folder = new_work_dir(spark, "stage") + "/salesdata"
    stage_records(raw.select(*SALES_COLUMNS, F.when(part != "", part).alias("partition_0")), folder, "partition_0")
    back = read_staged(spark, folder, SALES_COLUMNS, "partition_0")
    return back.select("partition_0", "sales_order_id", "serial", "description", "status")
