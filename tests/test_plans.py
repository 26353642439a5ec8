"""Plan shapes that matter at scale, read from ``explain()``."""

import contextlib
import io

from wharf.plans import sales_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_reports_scan_only_the_columns_they_use(spark, tables_dir):
    plan = plan_of(sales_jobs.order_totals(spark, tables_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "price_sold_per_device" in scan


def test_profiles_need_no_shuffle_of_rows(spark, tables_dir):
    plan = plan_of(sales_jobs.null_profile(spark, tables_dir))
    # One global aggregate: only the single-partition exchange of partial results appears.
    assert "hashpartitioning" not in plan
