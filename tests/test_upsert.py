"""Latest-version merge: the result does not depend on batch size or order."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from wharf.operators.conform import conform_sales
from wharf.operators.upsert import UPSERT_COLUMNS, latest_versions, merge_into_table, merged_lines, status_history, upsert_view


def test_merge_in_batches_equals_one_merge(spark, tables_dir, scratch):
    conformed = conform_sales(spark.read.parquet(f"{tables_dir}/salesdata.parquet"))
    once = rows(upsert_view(latest_versions(conformed)))
    files = sorted(r[0] for r in conformed.select("source_file").distinct().collect())
    spark.sql("CREATE DATABASE IF NOT EXISTS t_upsert")
    for f in reversed(files):  # newest files first: order must not matter
        merge_into_table(spark, "t_upsert.lines", conformed.where(F.col("source_file") == f), scratch, compact_after=3)
        if f == files[0]:
            merge_into_table(spark, "t_upsert.lines", conformed.where(F.col("source_file") == f), scratch)  # as after a stopped run
    assert rows(upsert_view(spark.table("t_upsert.lines"))) == once
    assert rows(upsert_view(merged_lines(spark, "t_upsert.lines", UPSERT_COLUMNS))) == once
    assert spark.table("t_upsert.lines__versions").count() < latest_versions(conformed).count() + conformed.count()


def test_a_merge_leaves_stored_files_alone(spark, tables_dir, scratch):
    conformed = conform_sales(spark.read.parquet(f"{tables_dir}/salesdata.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS t_touch")
    merge_into_table(spark, "t_touch.lines", conformed, scratch)
    files = lambda: {r.f: r.n for r in spark.table("t_touch.lines__versions").groupBy(F.col("_metadata.file_path").alias("f")).agg(F.count("*").alias("n")).collect()}
    before, lines = files(), spark.table("t_touch.lines").count()
    one = conformed.where("sales_order_id is not null and serial is not null").limit(1)
    broken = one.withColumn("status", F.raise_error(F.lit("stopped while writing")))
    with pytest.raises(Exception, match="stopped while writing"):
        merge_into_table(spark, "t_touch.lines", broken, scratch)
    assert files() == before
    merge_into_table(spark, "t_touch.lines", one.withColumn("file_time", F.col("file_time") + F.expr("interval 9 years"))
                     .withColumn("status", F.lit("found")), scratch)
    added = {f: n for f, n in files().items() if f not in before}
    assert before.items() <= files().items() and sum(added.values()) == 1
    assert spark.table("t_touch.lines").where("status = 'found'").count() == 1
    assert spark.table("t_touch.lines").count() == lines == latest_versions(conformed).count()


def test_status_history_periods(spark):
    # Made-up restatements of one device line across three files.
    data = [("f1", 2, "2023-01-01 00:00:00", "sold"), ("f2", 2, "2023-02-01 00:00:00", "sold"),
            ("f3", 2, "2023-03-01 00:00:00", "returned")]
    df = spark.createDataFrame(data, "source_file string, line_no long, t string, status string").select(
        "source_file", "line_no", F.to_timestamp("t").alias("file_time"), "status",
        F.lit(1).cast("bigint").alias("sales_order_id"), F.lit(9).cast("bigint").alias("serial"))
    periods = [(str(r.valid_from), str(r.valid_to), r.status, r.is_current) for r in
               status_history(df).orderBy("valid_from").collect()]
    assert periods == [("2023-01-01 00:00:00", "2023-03-01 00:00:00", "sold", False),
                       ("2023-03-01 00:00:00", "None", "returned", True)]
