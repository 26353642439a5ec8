"""The crawl reproduces the declared warehouse schemas of the four dimension and rate files.

The landing files are written out from the ``landing_files`` table; with
detection only (no cleaning), the inferred columns and types equal the
declared ``target_columns``, and the two files whose ids are sometimes quoted
are read without a header (their header line becomes a data row).
"""

import os

import pyarrow.parquet as pq

from tests.conftest import write_bytes
from wharf.sources.crawl import crawl

SPARK_TYPE = {"VARCHAR": "string", "BIGINT": "bigint", "DOUBLE PRECISION": "double"}


def test_crawl_matches_declared_schemas(spark, tables_dir, scratch):
    for r in pq.read_table(os.path.join(tables_dir, "landing_files.parquet")).to_pylist():
        write_bytes(scratch, r["path"], r["body"].encode("utf-8"))
    crawled = {t.name: t for t in crawl(spark, scratch)}
    declared = {}
    for r in pq.read_table(os.path.join(tables_dir, "target_columns.parquet")).to_pylist():
        declared.setdefault(r["table_name"], {})[r["position"]] = (r["column_name"], SPARK_TYPE[r["declared_type"]])
    for name in ("costs", "country_table", "customer_table", "fx_table"):
        want = [declared[name][p] for p in sorted(declared[name])]
        assert crawled[name].columns == want, name
    assert not crawled["country_table"].has_header and not crawled["customer_table"].has_header
    assert crawled["costs"].has_header and crawled["fx_table"].has_header
