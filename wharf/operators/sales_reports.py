"""Reports over conformed sales records and current device lines.

Each function takes DataFrames and returns a DataFrame.  Grouped results are
hash aggregations with a partial (map-side) step, so a hot customer or SKU is
pre-aggregated inside every map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOLD = "sold"


def bin_stock(current: DataFrame) -> DataFrame:
    """Devices still held per warehouse bin: current lines whose status is pending."""
    return (
        current.where((F.col("status") == "pending") & F.col("bin_id").isNotNull())
        .groupBy("bin_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("devices"))
    )


def order_totals(current: DataFrame) -> DataFrame:
    """Per sales order: lines, devices, amount in the sold currency, currency count, status mix.

    An amount that doesn't fit a bigint is null.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    return current.groupBy("sales_order_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("devices"),
        F.try_sum(exact("quantity") * exact("price_sold_per_device")).try_cast("bigint").alias("amount"),
        # A handful of currencies per order: a set per group keeps this to one shuffle.
        F.size(F.collect_set("sold_currency")).cast("bigint").alias("currencies"),
        F.array_join(F.array_sort(F.collect_set("status")), ",").alias("status_mix"),
    )


def return_rate_by_sku(current: DataFrame) -> DataFrame:
    """Per SKU: current lines, how many ended returned or cancelled, and the return rate."""
    returned = F.count_if(F.col("status") == "returned")
    return (
        current.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count("*").alias("lines"),
            returned.alias("returned"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
        .withColumn("return_rate", F.try_divide(F.col("returned"), F.col("lines")))
    )


def revenue_cube(current: DataFrame) -> DataFrame:
    """Sold devices over every combination of category, grade and sold currency.

    ``level`` counts the rolled-up columns, so a genuine null category (level 0)
    is told apart from the category subtotal row (level 1 or more).
    """
    sold = current.where(F.col("status") == SOLD).select(
        F.lower(F.col("category")).alias("category"), "grade", "sold_currency", "quantity"
    )
    return sold.cube("category", "grade", "sold_currency").agg(
        (F.grouping("category") + F.grouping("grade") + F.grouping("sold_currency")).cast("int").alias("level"),
        F.sum("quantity").alias("devices"),
        F.count("*").alias("lines"),
    ).select("category", "grade", "sold_currency", "level", "devices", "lines")


def hot_key_share(conformed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all sales records (null ids grouped together).

    The total is a scalar subquery, so no single task ever holds every group.
    """
    total = conformed.select(F.count("*")).scalar()
    return (
        conformed.groupBy("customer_id")
        .agg(F.count("*").alias("rows"))
        .withColumn("share", F.try_divide(F.col("rows"), total))
        .where(F.col("share") >= F.lit(min_share))
    )


def sku_dimension(conformed: DataFrame) -> DataFrame:
    """One row per SKU with its most frequent category, subcategory, family and key product.

    Attribute values are counted per (sku, attribute, value) with a partial
    aggregate, then the winner per (sku, attribute) is the value with the
    highest count, ties to the smallest value.
    """
    attrs = ["category", "subcategory", "product_family", "key_product"]
    base = conformed.where(F.col("sku").isNotNull())
    totals = base.groupBy("sku").agg(
        F.count("*").alias("rows"), F.size(F.collect_set("category")).cast("bigint").alias("variants")
    )
    long = base.select(
        "sku",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in attrs])).alias("kv"),
    ).select("sku", "kv.attr", "kv.value").where(F.col("value").isNotNull())
    counted = long.groupBy("sku", "attr", "value").agg(F.count("*").alias("n"))
    best = (
        counted.groupBy("sku")
        .pivot("attr", attrs)
        .agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))))
    )
    return totals.join(best, "sku", "left").select("sku", *attrs, "rows", "variants")


def late_arrivals(conformed: DataFrame, late_after_days: int = 45) -> DataFrame:
    """How late records land: per sale month, rows, rows over the lateness limit and the worst lag."""
    dated = conformed.where(F.col("sales_date").isNotNull()).select(
        F.trunc("sales_date", "month").alias("sale_month"),
        F.datediff(F.to_date("file_time"), F.col("sales_date")).alias("lag_days"),
    )
    return dated.groupBy("sale_month").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def distinct_customers_approx(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per sale month (HyperLogLog++, mergeable per partition)."""
    return (
        conformed.where(F.col("customer_id").isNotNull() & F.col("sales_date").isNotNull())
        .groupBy(F.trunc("sales_date", "month").alias("sale_month"))
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def price_quantiles_approx(conformed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per sold currency (rank error about 1/accuracy of n)."""
    q = F.percentile_approx("price_sold_per_device", [0.25, 0.5, 0.75], accuracy)
    return (
        conformed.where(F.col("price_sold_per_device").isNotNull() & F.col("sold_currency").isNotNull())
        .groupBy("sold_currency")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "sold_currency", "n",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        )
    )


def path_partitions(raw: DataFrame, dataset_folder: str = "landing/salesdata") -> DataFrame:
    """Records and files per month folder (``partition_0``) of the sales landing folder."""
    part = F.regexp_extract("source_file", "^" + dataset_folder.rstrip("/") + "/(.*)/[^/]*$", 1)
    return (
        raw.select(F.when(part != "", part).alias("partition_0"), "source_file")
        .groupBy("partition_0")
        .agg(F.count("*").alias("records"), F.count_distinct("source_file").alias("files"))
    )


def customer_retention(current: DataFrame) -> DataFrame:
    """Per month of first purchase (``cohort``) and each month from then on: how many of those customers bought in it.

    Months in which nobody of a cohort bought are included, up to the latest month of
    any sale. ``retention`` is the share of the cohort's customers.
    """
    bought = current.where((F.col("status") == SOLD) & F.col("customer_id").isNotNull() & F.col("sales_date").isNotNull())
    months = bought.groupBy("customer_id").agg(F.collect_set(F.trunc("sales_date", "month")).alias("months"))
    counts = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    # From here on there is a row for two months at most, whatever the number of customers.
    latest = F.max("month").over(Window.partitionBy(F.lit(0)))
    grid = counts.withColumn("latest", latest).where("month = cohort") \
        .select("cohort", F.explode(F.expr("sequence(cohort, latest, interval 1 month)")).alias("month"), F.col("customers").alias("cohort_size"))
    found = F.coalesce("customers", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left") \
        .select("cohort", "month", "cohort_size", found.alias("customers"), (found / F.col("cohort_size")).alias("retention"))
