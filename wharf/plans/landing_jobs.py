"""Jobs over a landing zone of CSV files (``{root}/landing/<dataset>/...``).

These read the dimension files (customers, countries), the weekly FX file and
the monthly costs file with Spark's CSV reader, and combine them with the
sales facts for USD reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.names import column_names_of, table_name_of
from wharf.operators import costs, dimensions, fx, revenue
from wharf.operators.upsert import latest_versions
from wharf.sources.csv import Dialect, read_csv, read_written
from wharf.sources.files import csv_files, first_lines, list_files

CUSTOMER_FOLDER = "landing/customer_table"
COUNTRY_FOLDER = "landing/country_table"
FX_FILE = "landing/fx_table/FX_Table.csv"
COSTS_FILE = "landing/costs/costs.csv"


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The zone's CSV inputs: path, dataset folder and size in bytes."""
    return csv_files(list_files(spark, root)).select("path", "dataset", "bytes")


def landing_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset folder: CSV files, bytes, and the oldest and newest landing time (UTC clock)."""
    files = csv_files(list_files(spark, root)).where(F.col("dataset").isNotNull())
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    landed = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("modified_at").cast("timestamp_ntz"))
    return files.groupBy("dataset").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"),
        F.min(landed).alias("oldest"), F.max(landed).alias("newest"),
    )


def customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Customer files parsed with their header: ``id`` and ``customer_name`` exactly as written."""
    return read_written(spark, f"{root.rstrip('/')}/{CUSTOMER_FOLDER}", ["id", "customer_name"])


def country_rows_headerless(spark: SparkSession, root: str) -> DataFrame:
    """Country files with no header declared: every record, header line included, as col0..col3."""
    return read_written(spark, f"{root.rstrip('/')}/{COUNTRY_FOLDER}", [f"col{i}" for i in range(4)], Dialect(header=False))


def countries(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.country_dimension(
        read_written(spark, f"{root.rstrip('/')}/{COUNTRY_FOLDER}", ["id", "city", "country", "sales_channel"]))


def customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.clean_customer_ids(customer_records(spark, root))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.customer_dimension(customer_records(spark, root))


def customer_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.name_conflicts(customer_records(spark, root))


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return fx.read_fx(spark, f"{root.rstrip('/')}/{FX_FILE}")


def costs_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_csv(spark, f"{root.rstrip('/')}/{COSTS_FILE}")


def file_names(spark: SparkSession, root: str) -> DataFrame:
    """Per ``.csv`` / ``.CSV`` file: the table name the loader gives it and its header's column names."""
    files = list_files(spark, root).where(F.col("path").endswith(".csv") | F.col("path").endswith(".CSV"))
    heads = first_lines(spark, root, files)
    return files.join(heads, "path", "left").select(
        "path",
        table_name_of(F.col("path")).alias("table_name"),
        F.when(F.col("bytes") > 0, column_names_of(F.col("first_line"))).alias("columns"),
    )


def sales_with_fx(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return fx.sales_fx_asof(conformed, fx_rates(spark, root))


# Columns of a current line that the revenue reports use.
REVENUE_COLUMNS = ["status", "sold_currency", "sales_date", "quantity", "price_sold_per_device", "country_id",
                   "customer_id", "category", "key_product", "cost_currency", "cost_per_device"]


def sold_lines(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return revenue.sold_lines_usd(latest_versions(conformed, REVENUE_COLUMNS), fx_rates(spark, root))


def revenue_by_country_month(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return revenue.revenue_by_country_month(sold_lines(spark, root, conformed))


def margin_by_product(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return revenue.margin_by_product(sold_lines(spark, root, conformed), fx_rates(spark, root))


def monthly_profit(spark: SparkSession, root: str, conformed: DataFrame, summary_label: str | None) -> DataFrame:
    return revenue.monthly_profit(sold_lines(spark, root, conformed), fx_rates(spark, root), costs_month_over_month(spark, root, summary_label))


def top_customers(spark: SparkSession, root: str, conformed: DataFrame, k: int = 20) -> DataFrame:
    names = dimensions.customer_names(customer_records(spark, root))
    return revenue.top_customers(sold_lines(spark, root, conformed), names, k)


def sales_by_channel(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return revenue.sales_by_channel(sold_lines(spark, root, conformed), countries(spark, root))


def weekly_revenue(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return revenue.weekly_revenue(sold_lines(spark, root, conformed))


def orphan_keys(spark: SparkSession, root: str, conformed: DataFrame) -> DataFrame:
    return dimensions.orphan_keys(conformed, countries(spark, root), customer_ids(spark, root))


def summary_check(spark: SparkSession, root: str, summary_label: str | None) -> DataFrame:
    return costs.summary_check(costs_raw(spark, root), summary_label)


def costs_long(spark: SparkSession, root: str, summary_label: str | None) -> DataFrame:
    return costs.costs_long(costs.monthly_costs(costs_raw(spark, root), summary_label))


def costs_month_over_month(spark: SparkSession, root: str, summary_label: str | None) -> DataFrame:
    return costs.month_over_month(costs.monthly_costs(costs_raw(spark, root), summary_label))
