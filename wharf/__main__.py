"""Command line: run the loader or a sales report.

    python -m wharf crawl     --zone ROOT [--database DB]
    python -m wharf load      --zone ROOT --tables DIR --database DB --work DIR
    python -m wharf reconcile --zone ROOT --tables DIR --database DB --work DIR
    python -m wharf ingest    --zone ROOT --tables DIR --database DB --work DIR
    python -m wharf clean-load --zone ROOT --tables DIR --database DB --work DIR
    python -m wharf report NAME --tables DIR --out PATH

``--zone`` is the folder holding ``landing/``; ``--tables`` holds the input
tables as Parquet (``target_tables``, ``target_columns``, ``salesdata``).
Load and count reports are printed whole, or written as Parquet with ``--out``;
the rows of a sales report are always written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from wharf.plans import clean_load, loader, sales_jobs
from wharf.sources import crawl as crawler
from wharf.tables import read_table

REPORTS = {
    "conformed-sales": sales_jobs.conformed_sales,
    "current-lines": sales_jobs.current_lines,
    "order-totals": sales_jobs.order_totals,
    "bin-stock": sales_jobs.pending_bin_stock,
    "return-rates": sales_jobs.return_rates,
    "revenue-cube": sales_jobs.revenue_cube,
    "status-history": sales_jobs.device_status_history,
    "customer-skew": sales_jobs.customer_skew,
    "sku-dimension": sales_jobs.sku_dimension,
    "late-arrivals": sales_jobs.late_arrivals,
    "null-profile": sales_jobs.null_profile,
    "column-profile": sales_jobs.column_profile_approx,
    "date-formats": sales_jobs.date_format_profile,
    "exact-duplicates": sales_jobs.exact_duplicates,
    "duplicate-files": sales_jobs.duplicate_files,
    "inferred-schema": sales_jobs.inferred_schema,
    "schema-from-data": sales_jobs.schema_from_data,
    "width-violations": sales_jobs.width_violations,
    "quarantine": sales_jobs.quarantine,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m wharf", description="CSV landing zone to warehouse tables.")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("crawl", help="infer and register one catalog table per dataset folder")
    c.add_argument("--zone", required=True)
    c.add_argument("--database", default="landing_raw")
    for name in ("load", "reconcile", "ingest", "clean-load"):
        s = sub.add_parser(name)
        s.add_argument("--zone", required=True)
        s.add_argument("--tables", required=True)
        s.add_argument("--database", required=True)
        s.add_argument("--work", required=True, help="folder for target tables (shared storage on a cluster)")
        s.add_argument("--out")
    r = sub.add_parser("report", help="a sales report over the input tables")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True, help="folder to write the rows to, as Parquet")
    return p


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run one command and return its result DataFrame."""
    args = _parser().parse_args(argv)
    if args.command == "crawl":
        tables = crawler.crawl(spark, args.zone)
        for t in tables:
            crawler.register(spark, args.database, t)
        return crawler.crawl_report(spark, tables)
    if args.command == "report":
        return REPORTS[args.name](spark, args.tables)
    registry = read_table(spark, args.tables, "target_tables")
    specs = loader.read_registry(registry, read_table(spark, args.tables, "target_columns"))
    targets = f"{args.work.rstrip('/')}/targets"
    if args.command == "load":
        return loader.load_all(spark, args.zone, specs, args.database, targets)
    if args.command == "reconcile":
        loader.require_loaded(loader.load_all(spark, args.zone, specs, args.database, targets))
        rec = loader.reconcile(loader.source_line_counts(spark, args.zone),
                               loader.target_counts(spark, specs, args.database))
        return loader.apply_exemptions(rec, registry)
    if args.command == "ingest":
        return loader.ingest(spark, args.zone, specs, registry, args.database, args.work)
    return clean_load.clean_load(spark, args.zone, specs, args.database, targets)


def main(argv: list[str] | None = None) -> int:
    """Run a command; the exit code is 1 if a table failed to load or a checked count is wrong."""
    from wharf.session import build_session

    argv = sys.argv[1:] if argv is None else argv
    args = _parser().parse_args(argv)
    result = run(build_session(), argv)
    if getattr(args, "out", None):
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(truncate=False, n=result.count())
    try:
        if args.command == "load":
            loader.require_loaded(result)
        if args.command in ("reconcile", "ingest"):
            loader.require_counts(result)
    except loader.LoadError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
