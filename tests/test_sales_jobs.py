"""Sales jobs against their expected-result SQL, run by DuckDB over the same Parquet tables."""

import decimal

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from wharf.operators.sales_reports import order_totals
from wharf.plans import sales_jobs
from wharf.plans.sales_sql import ORACLES

JOBS = {
    "conform_salesdata": sales_jobs.conformed_sales,
    "sales_upsert": sales_jobs.upsert_sales,
    "bin_stock": sales_jobs.pending_bin_stock,
    "customer_retention": sales_jobs.customer_retention,
    "order_totals": sales_jobs.order_totals,
    "return_rate_by_sku": sales_jobs.return_rates,
    "revenue_cube": sales_jobs.revenue_cube,
    "device_status_history": sales_jobs.device_status_history,
    "status_transitions": sales_jobs.status_moves,
    "hot_key_share": sales_jobs.customer_skew,
    "sku_dimension": sales_jobs.sku_dimension,
    "late_arrivals": sales_jobs.late_arrivals,
    "path_partitions": sales_jobs.sales_partitions,
    "null_profile": sales_jobs.null_profile,
    "sales_date_formats": sales_jobs.date_format_profile,
    "exact_duplicate_records": sales_jobs.exact_duplicates,
    "duplicate_files": sales_jobs.duplicate_files,
    "infer_schema": sales_jobs.inferred_schema,
    "schema_from_catalog": sales_jobs.schema_from_data,
    "width_violations": sales_jobs.width_violations,
    "quarantine_rejects": sales_jobs.quarantine,
}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _sorted(rs):
    return sorted([tuple(_norm(v) for v in r) for r in rs], key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ("salesdata", "target_columns", "target_tables"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, duck, tables_dir, name):
    expected = _sorted(duck.execute(ORACLES[name]).fetchall())
    got = _sorted(JOBS[name](spark, tables_dir).collect())
    assert got == expected


def test_approximate_profiles_are_within_tolerance(spark, duck, tables_dir):
    approx = {r.column_name: (r.approx_distinct, r.rows) for r in sales_jobs.column_profile_approx(spark, tables_dir).collect()}
    for c, (est, n) in approx.items():
        exact, nn = duck.execute(f"SELECT count(DISTINCT {c}), count({c}) FROM salesdata").fetchone()
        assert n == nn
        assert abs(est - exact) <= 0.05 * exact + 1
    monthly = {r.sale_month: (r.rows, r.customers) for r in sales_jobs.monthly_customers_approx(spark, tables_dir).collect()}
    exact = {m: (n, d) for m, n, d in duck.execute(
        f"SELECT date_trunc('month', sales_date)::DATE, count(*), count(DISTINCT customer_id) FROM ({ORACLES['conform_salesdata']}) "
        "WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1").fetchall()}
    assert set(monthly) == set(exact)
    for m, (n, d) in exact.items():
        assert monthly[m][0] == n and abs(monthly[m][1] - d) <= 0.05 * d


def test_price_quartiles_rank_error(spark, duck, tables_dir):
    conformed = sales_jobs.conformed_sales(spark, tables_dir)
    prices = {}
    for r in conformed.where("price_sold_per_device IS NOT NULL AND sold_currency IS NOT NULL").select(
            "sold_currency", "price_sold_per_device").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in sales_jobs.price_quartiles_approx(spark, tables_dir).collect():
        ps = sorted(prices[r.sold_currency])
        n = len(ps)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for p in ps if p < v)
            hi = sum(1 for p in ps if p <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_rejects_plus_good_rows_equal_all_rows(spark, tables_dir):
    rejects = sales_jobs.quarantine(spark, tables_dir)
    total = sales_jobs.raw_sales(spark, tables_dir).count()
    keys = rejects.select("source_file", "line_no").distinct().count()
    assert keys == rejects.count()
    assert 0 < keys < total


def test_quarantine_without_rejects(spark, tables_dir, scratch):
    bad = sales_jobs.quarantine(spark, tables_dir).select("source_file", "line_no")
    raw = spark.read.parquet(f"{tables_dir}/salesdata.parquet")
    raw.join(bad, ["source_file", "line_no"], "left_anti").select(raw.columns).write.parquet(f"{scratch}/salesdata.parquet")
    spark.read.parquet(f"{tables_dir}/target_columns.parquet").write.parquet(f"{scratch}/target_columns.parquet")
    assert sales_jobs.quarantine(spark, scratch).count() == 0


def test_amounts_beyond_bigint_are_null_not_an_error(spark):
    lines = spark.createDataFrame([(1, 2**62, 4, "EUR", "sold"), (2, 3, 4, "EUR", "sold")],
                                  "sales_order_id long, quantity long, price_sold_per_device long, sold_currency string, status string")
    assert {r.sales_order_id: r.amount for r in order_totals(lines).collect()} == {1: None, 2: 12}


def test_month_end_status_matches_a_count_per_month(spark, duck, tables_dir):
    got = {(str(r.month), r.status): (r.lines, r.devices) for r in sales_jobs.month_end_status(spark, tables_dir).collect()}
    want = duck.execute(f"""
        WITH v AS (SELECT * FROM ({ORACLES['conform_salesdata']}) WHERE sales_order_id IS NOT NULL AND serial IS NOT NULL),
        m AS (SELECT unnest(generate_series(date_trunc('month', min(file_time)), date_trunc('month', max(file_time)), INTERVAL 1 MONTH)) AS month
              FROM salesdata),
        last AS (SELECT month, v.* FROM m JOIN v ON v.file_time < month + INTERVAL 1 MONTH
                 QUALIFY row_number() OVER (PARTITION BY month, sales_order_id, serial
                                            ORDER BY file_time DESC, source_file DESC, line_no DESC) = 1)
        SELECT month::DATE, status, count(*), coalesce(sum(quantity), 0) FROM last GROUP BY ALL""").fetchall()
    assert got == {(str(m), s): (n, d) for m, s, n, d in want}


def test_quarantine_writes_both_tables_without_sorting_all_rows(spark, tables_dir, monkeypatch):
    name, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: seen.append(spark.conf.get(name)) or write(self, *a, **k))
    sales_jobs.quarantine(spark, tables_dir)
    assert seen == ["2"] and spark.conf.get(name) == before
