"""Duplicate detection and status history on made-up files, including copies and hot keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from wharf.operators.conform import SALES_COLUMNS, conform_sales
from wharf.operators.upsert import HISTORY_CHUNK_LINES, status_history


def raw_frame(spark, files):
    """files: {path: (file_time, [(order, serial, status, description), ...])}"""
    data = []
    for path, (t, recs) in files.items():
        for i, (order, serial, status, desc) in enumerate(recs):
            cells = {c: None for c in SALES_COLUMNS}
            cells.update(sales_order_id=order, serial=serial, status=status, description=desc)
            data.append((path, i + 2, t, *[cells[c] for c in SALES_COLUMNS]))
    schema = "source_file string, line_no long, file_time timestamp, " + ", ".join(f"`{c}` string" for c in SALES_COLUMNS)
    return spark.createDataFrame(data, schema)


T = dt.datetime


def test_status_history_with_a_hot_key_across_chunks(spark):
    # One device line restated many times in one file, across a chunk boundary,
    # plus a second file: sold ... returned ... returned | sold.
    n = HISTORY_CHUNK_LINES + 10
    statuses = ["sold"] * (HISTORY_CHUNK_LINES - 5) + ["returned"] * 15
    big = [("7", "7", s, None) for s in statuses]
    files = {"f/big.csv": (T(2023, 1, 1), big), "f/next.csv": (T(2023, 2, 1), [("7", "7", "sold", None)])}
    conformed = conform_sales(raw_frame(spark, files))
    got = [(r.valid_from, r.valid_to, r.status, r.is_current) for r in status_history(conformed).orderBy("valid_from", "status").collect()]
    assert len(statuses) == n
    assert got == [(T(2023, 1, 1), T(2023, 2, 1), "returned", False), (T(2023, 1, 1), T(2023, 1, 1), "sold", False),
                   (T(2023, 2, 1), None, "sold", True)]


@pytest.fixture()
def no_small_tables(spark):
    """Spark takes no table for small enough to broadcast by itself, as with large inputs."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)
