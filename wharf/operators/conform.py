"""Conform raw sales records to the declared warehouse types.

Raw sales files hold text: padded, lower-cased, quoted ids, several date
formats, ``N/A`` amounts.  ``conform_sales`` is one narrow projection that
turns each raw record into typed values; a value that does not convert becomes
null and the record is kept.  It never shuffles, so it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.cells import blank_to_null, clean_id, sales_date

# The 19 columns of a sales CSV file, in file order (the declared target order).
SALES_COLUMNS = [
    "category", "subcategory", "product_family", "key_product", "sku",
    "description", "grade", "country_id", "cost_currency", "cost_per_device",
    "sales_date", "sold_currency", "price_sold_per_device", "status",
    "customer_id", "quantity", "sales_order_id", "serial", "bin_id",
]

# Sales columns declared BIGINT.
SALES_BIGINT_COLUMNS = [
    "country_id", "cost_per_device", "price_sold_per_device", "customer_id",
    "quantity", "sales_order_id", "serial",
]

# Text columns normalised for case: currency codes upper, status lower.
UPPER_CASE_COLUMNS = ["cost_currency", "sold_currency"]
LOWER_CASE_COLUMNS = ["status"]

# Where a record came from; carried through unchanged.
LINEAGE_COLUMNS = ["source_file", "line_no", "file_time"]


def conformed_value(name: str, raw: Column | None = None) -> Column:
    """The typed value of one sales column from its raw cell."""
    raw = F.col(f"`{name}`") if raw is None else raw
    if name in SALES_BIGINT_COLUMNS:
        return clean_id(raw)
    cell = blank_to_null(raw)
    if name == "sales_date":
        return sales_date(cell)
    if name in UPPER_CASE_COLUMNS:
        return F.upper(cell)
    if name in LOWER_CASE_COLUMNS:
        return F.lower(cell)
    return cell


def conform_sales(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed sales records: one row per raw record, lineage columns kept.

    ``keep`` lists extra raw columns to carry (for instance the raw cells a
    duplicate check needs); by default only the lineage columns are carried.
    """
    lineage = [c for c in LINEAGE_COLUMNS if c in raw.columns]
    extra = [F.col(c).alias(f"raw_{c}") for c in (keep or [])]
    return raw.select(
        *[F.col(c) for c in lineage],
        *[conformed_value(c).alias(c) for c in SALES_COLUMNS],
        *extra,
    )
