"""The command line runs a report and the loader."""

import pytest

from tests.conftest import write_bytes
from wharf.__main__ import main, run


def test_report_command(spark, tables_dir):
    df = run(spark, ["report", "inferred-schema", "--tables", tables_dir, "--out", "unused"])
    assert df.count() == 19


@pytest.mark.parametrize("body, code", [(b"month,n\n2022,1\n", 0), (b"n,month\n1,2022\n", 1)])
def test_exit_code_tells_whether_the_load_worked(spark, scratch, body, code):
    write_bytes(scratch, "zone/landing/t/a.csv", body)
    spark.createDataFrame([("t", 1, "landing/t", True, "assert", None, None, None)],
                          "table_name string, load_order int, source_folder string, has_header boolean, count_check string, "
                          "date_column string, date_format string, summary_label string").write.parquet(f"{scratch}/tables/target_tables.parquet")
    spark.createDataFrame([("t", 1, "month", "VARCHAR", 9), ("t", 2, "n", "BIGINT", None), ("t", 3, "partition_0", "VARCHAR", 9)],
                          "table_name string, position int, column_name string, declared_type string, max_chars int") \
        .write.parquet(f"{scratch}/tables/target_columns.parquet")
    assert main(["load", "--zone", f"{scratch}/zone", "--tables", f"{scratch}/tables", "--database", f"t_code_{code}",
                 "--work", f"{scratch}/w"]) == code
