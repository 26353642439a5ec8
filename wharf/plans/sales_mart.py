"""The reporting layer: customer, country and product dimensions, and a fact table of current device lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.fx import attach_usd_rate
from wharf.operators.sales_reports import sku_dimension
from wharf.operators.upsert import DEVICE_KEY, latest_versions
from wharf.plans import landing_jobs
from wharf.sinks.tables import quote_ident

LINE_VALUES = ["status", "sales_date", "sku", "customer_id", "country_id", "quantity", "price_sold_per_device", "sold_currency",
               "cost_per_device", "cost_currency"]


def build_sales_mart(spark: SparkSession, root: str, conformed: DataFrame, database: str, folder: str) -> DataFrame:
    """Write ``customers``, ``countries``, ``products`` and ``device_lines`` to ``database`` and return the last.

    There is one fact per device line, whatever its status. Names and product
    values come from the dimensions, and are null where these lack the key;
    amounts are in USD at the sale date and null if any factor is unknown.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        table = f"{quote_ident(database)}.{quote_ident(name)}"
        df.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(table)
        return spark.table(table)

    customers = stored(landing_jobs.customer_dimension(spark, root), "customers")
    countries = stored(landing_jobs.countries(spark, root).where("country_id is not null").groupBy("country_id")
                       .agg(F.min(F.struct("country", "sales_channel", "city")).alias("c")).select("country_id", "c.*"), "countries")
    products = stored(sku_dimension(conformed), "products")
    rates = landing_jobs.fx_rates(spark, root)
    lines = attach_usd_rate(latest_versions(conformed, LINE_VALUES), rates, "sold_currency", "sales_date")
    lines = attach_usd_rate(lines, rates, "cost_currency", "sales_date", prefix="cost_")
    usd = lambda price, rate: F.col("quantity").cast("double") * F.col(price) * F.col(rate)
    facts = lines.join(customers.select("customer_id", "customer_name"), "customer_id", "left") \
        .join(countries.drop("city"), "country_id", "left").join(products.select("sku", "category", "key_product"), "sku", "left") \
        .select(*DEVICE_KEY, "status", "sales_date", "sku", "category", "key_product", "customer_id", "customer_name", "country_id",
                "country", "sales_channel", "quantity", usd("price_sold_per_device", "usd_rate").alias("revenue_usd"),
                usd("cost_per_device", "cost_usd_rate").alias("cost_usd"))
    return stored(facts, "device_lines")
