"""Monthly database costs: summary row split, long form and month-over-month change.

The costs file has a first column ``Instance type`` that holds a total row
label and then month starts, one column per instance type, and a last
``Total costs($)`` column.  The total row would double every sum, so it is set
apart and checked against the detail rows instead of being loaded with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wharf.functions.cells import blank_to_null, col_of, parse_date_as, strict_double

TOTAL_SUFFIX = "($)"


def lower_names(df: DataFrame) -> DataFrame:
    """Column names lower-cased, keeping spaces, dots and ``($)``."""
    return df.toDF(*[c.lower() for c in df.columns])


def split_summary(raw: DataFrame, summary_label: str | None) -> tuple[DataFrame, DataFrame]:
    """(detail rows, summary rows): a row whose first cell equals ``summary_label`` is a summary."""
    first = col_of(raw.columns[0])
    if summary_label is None:
        return raw, raw.where(F.lit(False))
    is_summary = first.eqNullSafe(F.lit(summary_label))
    return raw.where(~is_summary), raw.where(is_summary)


def summary_check(raw: DataFrame, summary_label: str | None, tolerance: float = 1e-6) -> DataFrame:
    """Per cost column: sum over detail rows, the summary row's value, and whether they agree."""
    df = lower_names(raw)
    value_cols = df.columns[1:]
    first = col_of(df.columns[0])
    is_summary = first.eqNullSafe(F.lit(summary_label))
    aggs = []
    for i, c in enumerate(value_cols):
        v = strict_double(blank_to_null(c))
        aggs += [F.sum(F.when(~is_summary, v)).alias(f"d{i}"), F.max(F.when(is_summary, v)).alias(f"s{i}")]
    one = df.agg(*aggs)
    items = []
    for i, c in enumerate(value_cols):
        d, s = F.col(f"d{i}"), F.col(f"s{i}")
        items.append(F.struct(
            F.lit(c).alias("column_name"), d.alias("detail_sum"), s.alias("summary_value"),
            (F.abs(d - s) <= F.lit(tolerance) * F.abs(s)).alias("agrees"),
        ))
    return one.select(F.inline(F.array(*items)))


def monthly_costs(raw: DataFrame, summary_label: str | None, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Detail rows typed: ``month`` plus every cost column as double under lower-cased names."""
    detail, _ = split_summary(lower_names(raw), summary_label)
    first = detail.columns[0]
    return detail.select(
        parse_date_as(blank_to_null(first), date_format).alias("month"),
        *[strict_double(blank_to_null(c)).alias(c) for c in detail.columns[1:]],
    )


def costs_long(monthly: DataFrame, total_column: str = "total costs($)") -> DataFrame:
    """One row per (month, instance_type) for every instance column except the total."""
    cols = [c for c in monthly.columns if c not in ("month", total_column)]
    items = [
        F.struct(
            F.lit(c[: -len(TOTAL_SUFFIX)] if c.endswith(TOTAL_SUFFIX) else c).alias("instance_type"),
            col_of(c).alias("cost"),
        )
        for c in cols
    ]
    return monthly.select("month", F.explode(F.array(*items)).alias("kv")).select("month", "kv.instance_type", "kv.cost")


def month_over_month(monthly: DataFrame, total_column: str = "total costs($)") -> DataFrame:
    """Total cost per month with the previous month's total, the change and a running total.

    The input has one row per month, so the ordered window spans a calendar,
    not a data-sized group.
    """
    w = Window.orderBy("month")
    t = monthly.select("month", col_of(total_column).alias("total"))
    return t.select(
        "month", "total",
        F.lag("total").over(w).alias("prev_total"),
        (F.col("total") - F.lag("total").over(w)).alias("change"),
        F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
    )
