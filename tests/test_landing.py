"""Landing-zone sources and the loader on a small zone of raw files built byte by byte.

All names and values below are made up for the tests.
"""

from dataclasses import replace

import pytest

from tests.conftest import rows, srt, write_bytes
from wharf.plans import landing_jobs as lj
from wharf.plans.clean_load import clean_load
from wharf.sources import crawl as crawler
from wharf.sources.files import csv_files, line_counts, list_files, record_counts

BOM = "﻿".encode("utf-8")


@pytest.fixture(scope="module")
def zone(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("zone"))
    write_bytes(root, "landing/customer_table/Customer_Table.csv",
                b"id,customer_name\r\n1,Alpha\r\n'2',\"Beta, Ltd\"\r\n3,O'Neil & Co\r\n'4',\"Say \"\"hi\"\"\"\r\n5,Alpha")
    write_bytes(root, "landing/customer_table/empty.csv", b"")
    write_bytes(root, "landing/customer_table/header_only.csv", b"id,customer_name\r\n")
    write_bytes(root, "landing/country_table/Country_Table.csv",
                b"id,city,country,sales_channel\r\n7,Oslo,NO,B2B\r\n'14',Rome,IT,B2C\r\n21,Rome,IT,B2C\r\n")
    write_bytes(root, "landing/costs/costs.csv",
                BOM + b'"Instance type","db.a($)","db.b($)","Total costs($)"\n"Instance type total","3","5","8"\n'
                      b'"2022-01-01","1","2","3"\n"2022-02-01","2","3","5"')
    write_bytes(root, "landing/costs/extra.CSV", b"x\n1\n")
    write_bytes(root, "landing/sales/2023-01/s1.csv", b'a,n\nx,1\n"multi\nline",2\n')
    write_bytes(root, "landing/misc/a.b.csv", b"x,y\n1,2\n'3,4\n5\n6,7,8\n")
    write_bytes(root, "landing/notes/readme.txt", b"not a csv\n")
    return root


def test_manifest_lists_csv_only_with_sizes(spark, zone):
    m = {r.path: (r.dataset, r.bytes) for r in lj.manifest(spark, zone).collect()}
    assert "landing/costs/extra.CSV" not in m and "landing/notes/readme.txt" not in m
    assert m["landing/customer_table/empty.csv"] == ("customer_table", 0)
    assert m["landing/misc/a.b.csv"] == ("misc", 21)


def test_line_and_record_counts(spark, zone):
    files = csv_files(list_files(spark, zone))
    lines = {r.path: r.lines for r in line_counts(spark, zone, files).collect()}
    records = {r.path: r.records for r in record_counts(spark, zone, files).collect()}
    assert lines["landing/customer_table/Customer_Table.csv"] == 6
    assert lines["landing/customer_table/empty.csv"] == 0
    assert lines["landing/sales/2023-01/s1.csv"] == 4
    assert records["landing/sales/2023-01/s1.csv"] == 2
    assert records["landing/customer_table/header_only.csv"] == 0
    assert records["landing/customer_table/empty.csv"] == 0


def test_customer_scan_and_cleaning(spark, zone):
    got = rows(lj.customer_records(spark, zone))
    assert got == srt([("1", "Alpha"), ("'2'", "Beta, Ltd"), ("3", "O'Neil & Co"), ("'4'", 'Say "hi"'), ("5", "Alpha")])
    ids = {r.customer_id for r in lj.customer_ids(spark, zone).collect()}
    assert ids == {1, 2, 3, 4, 5}
    dim = {r.customer_id: (r.records, r.quoted) for r in lj.customer_dimension(spark, zone).collect()}
    assert dim[2] == (1, 1) and dim[1] == (1, 0)
    conflicts = rows(lj.customer_name_conflicts(spark, zone))
    assert conflicts == [("Alpha", 2, "1,5")]


def test_country_with_and_without_header(spark, zone):
    assert rows(lj.countries(spark, zone)) == srt([(7, "Oslo", "NO", "B2B"), (14, "Rome", "IT", "B2C"), (21, "Rome", "IT", "B2C")])
    headerless = rows(lj.country_rows_headerless(spark, zone))
    assert ("id", "city", "country", "sales_channel") in headerless and len(headerless) == 4


def test_costs_summary_split(spark, zone):
    check = {r.column_name: (r.detail_sum, r.summary_value, r.agrees) for r in lj.summary_check(spark, zone, "Instance type total").collect()}
    assert check == {"db.a($)": (3.0, 3.0, True), "db.b($)": (5.0, 5.0, True), "total costs($)": (8.0, 8.0, True)}
    long = rows(lj.costs_long(spark, zone, "Instance type total"))
    assert [r[1] for r in long] == ["db.a", "db.b", "db.a", "db.b"]
    mom = rows(lj.costs_month_over_month(spark, zone, "Instance type total"))
    assert [(r[1], r[2], r[3], r[4]) for r in mom] == [(3.0, None, None, 3.0), (5.0, 3.0, 2.0, 8.0)]


def test_names(spark, zone):
    names = {r.path: (r.table_name, r.columns) for r in lj.file_names(spark, zone).collect()}
    assert names["landing/misc/a.b.csv"] == ("a_b", "x|y")
    assert names["landing/costs/extra.CSV"] == ("extra", "x")
    assert names["landing/costs/costs.csv"] == ("costs", "instance type|db.a($)|db.b($)|total costs($)")
    assert names["landing/customer_table/empty.csv"] == ("empty", None)


def test_crawl_detects_headers_and_types(spark, zone):
    tables = {t.name: t for t in crawler.crawl(spark, zone)}
    assert tables["costs"].has_header
    assert tables["costs"].columns[1] == ("db.a($)", "bigint")
    assert tables["costs"].columns[-1] == ("partition_0", "string")
    # Quoted ids make the only numeric-looking column text, so no header can be told apart.
    assert not tables["customer_table"].has_header
    assert tables["customer_table"].columns[0] == ("col0", "string")


def test_empty_and_missing_cells(spark, scratch):
    write_bytes(scratch, "landing/country_table/a.csv", b'id,city,country,sales_channel\n1,,"",B2B\n2,Rome\n')
    got = {r.col0: (r.col1, r.col2, r.col3) for r in lj.country_rows_headerless(spark, scratch).collect()}
    assert got["1"] == ("", "", "B2B") and got["2"] == ("Rome", None, None)


def test_file_names_are_decoded_once_a_file(spark, scratch):
    write_bytes(scratch, "landing/x/a+b %41.csv", b"h\n1\n2\n")
    counted = record_counts(spark, scratch, csv_files(list_files(spark, scratch)))
    assert ".file_path AS _groupingexpression" in counted._jdf.queryExecution().executedPlan().toString().replace("`", "")
    assert rows(counted) == [("landing/x/a+b %41.csv", 2)]
