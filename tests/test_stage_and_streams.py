"""CSV staging round trip and the two streaming jobs, on made-up sales records."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows, srt, write_bytes
from wharf.operators.conform import SALES_COLUMNS
from wharf.sinks.stage import read_staged, stage_records
from wharf.streaming import sales_stream
from wharf.streaming.sales_stream import distinct_records, loaded_sales, run_distinct_records, run_incremental_ingest


def record(order, serial, status="sold", desc="plain"):
    cells = {c: None for c in SALES_COLUMNS}
    cells.update(sales_order_id=order, serial=serial, status=status, description=desc, customer_id="'100100'",
                 sales_date="2023-01-05", quantity="1")
    return [cells[c] for c in SALES_COLUMNS]


def test_stage_round_trip_keeps_awkward_text(spark, scratch):
    odd = ['say "hi", ok', "line one\nline two", "  padded  ", "crlf\r\nend", ",", '"']
    data = [record(str(i), str(i), desc=d) + ["2023-0" + str(i % 2 + 1)] for i, d in enumerate(odd)]
    data.append(record("9", None, status=None, desc=None) + [None])
    schema = ", ".join(f"`{c}` string" for c in SALES_COLUMNS + ["partition_0"])
    df = spark.createDataFrame(data, schema)
    folder = stage_records(df, os.path.join(scratch, "salesdata"), "partition_0")
    back = read_staged(spark, folder, SALES_COLUMNS, "partition_0")
    assert rows(back.select(*SALES_COLUMNS, "partition_0")) == srt(data)
    folders = sorted(n for n in os.listdir(folder) if n.startswith("partition_0="))
    assert folders == ["partition_0=2023-01", "partition_0=2023-02", "partition_0=__HIVE_DEFAULT_PARTITION__"]


def write_sales_file(folder, name, recs, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(SALES_COLUMNS) + "\n")
        for r in recs:
            f.write(",".join("" if v is None else ('"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\r\n') else v)
                             for v in r) + "\n")
    os.utime(path, (mtime, mtime))


def test_incremental_ingest_survives_a_stop_and_loads_each_file_once(spark, scratch):
    inbox = os.path.join(scratch, "inbox", "landing", "salesdata", "2023-01")
    target, ckpt = os.path.join(scratch, "target"), os.path.join(scratch, "ckpt")
    write_sales_file(inbox, "a.csv", [record("1", "1"), record("2", "2", desc="two\nlines")], 1_700_000_000)
    write_sales_file(inbox, "b.csv", [record("3", "3")], 1_700_000_100)

    class Stop(RuntimeError):
        pass

    def stop(batch_id):
        raise Stop(batch_id)

    with pytest.raises(Exception):
        run_incremental_ingest(spark, os.path.join(scratch, "inbox"), target, ckpt, max_files_per_trigger=1,
                               after_batch_written=stop)
    run_incremental_ingest(spark, os.path.join(scratch, "inbox"), target, ckpt, max_files_per_trigger=1)
    # The same content under another name is a new file.
    shutil.copy(os.path.join(inbox, "b.csv"), os.path.join(inbox, "c.csv"))
    run_incremental_ingest(spark, os.path.join(scratch, "inbox"), target, ckpt, max_files_per_trigger=1)
    got = rows(loaded_sales(spark, target, ckpt).select("source_file", "line_no", "sales_order_id", "customer_id"))
    base = "landing/salesdata/2023-01/"
    assert got == srt([(base + "a.csv", 2, 1, 100100), (base + "a.csv", 3, 2, 100100),
                       (base + "b.csv", 2, 3, 100100), (base + "c.csv", 2, 3, 100100)])


def test_distinct_records_stream_counts_copies_across_files(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    write_sales_file(inbox, "a.csv", [record("1", "1"), record("1", "1"), record("2", "2")], 1_700_000_000)
    run_distinct_records(spark, inbox, out, ckpt)
    write_sales_file(inbox, "b.csv", [record("1", "1"), record("2", "2", status="returned")], 1_700_000_500)
    run_distinct_records(spark, inbox, out, ckpt)
    got = rows(distinct_records(spark, out, ckpt).select("sales_order_id", "status", "copies",
                                                          F.col("first_seen").cast("timestamp").cast("long")))
    assert got == srt([(1, "sold", 3, 1_700_000_000), (2, "sold", 1, 1_700_000_000), (2, "returned", 1, 1_700_000_500)])


def test_batches_count_after_spark_has_dropped_their_commits(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    for i in range(9):
        write_sales_file(inbox, f"{i}.csv", [record(str(i), "1")], 1_700_000_000 + i)
    kept = spark.conf.get("spark.sql.streaming.minBatchesToRetain")
    spark.conf.set("spark.sql.streaming.minBatchesToRetain", "3")
    try:
        run_incremental_ingest(spark, inbox, f"{scratch}/all", f"{scratch}/c1", max_files_per_trigger=1)
        run_distinct_records(spark, inbox, f"{scratch}/distinct", f"{scratch}/c2", max_files_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.streaming.minBatchesToRetain", kept)
    commits = [n for n in os.listdir(f"{scratch}/c1/commits") if n.isdigit()]
    assert len(commits) < 9
    # Made up: a batch that was written but never committed.
    shutil.copytree(f"{scratch}/all/batch_id=0", f"{scratch}/all/batch_id=9")
    assert sorted(r[0] for r in loaded_sales(spark, f"{scratch}/all", f"{scratch}/c1").select("sales_order_id").collect()) == list(range(9))
    assert sorted(r[0] for r in distinct_records(spark, f"{scratch}/distinct", f"{scratch}/c2").select("sales_order_id").collect()) == list(range(9))


def test_small_files_are_taken_many_at_a_time(spark, scratch, monkeypatch):
    inbox, target, ckpt = (f"{scratch}/{x}" for x in ("inbox", "target", "ckpt"))
    one = ",".join(SALES_COLUMNS) + "\n" + "," * (len(SALES_COLUMNS) - 1) + "B1\n"
    for i in range(40):
        write_bytes(inbox, f"a{i}.csv", one.encode())
    run_incremental_ingest(spark, inbox, target, ckpt)
    assert len(glob.glob(f"{target}/batch_id=*")) == 1
    monkeypatch.setattr(sales_stream, "BATCH_BYTES", len(one))
    for i in range(2):
        write_bytes(inbox, f"b{i}.csv", one.encode())
    run_incremental_ingest(spark, inbox, target, ckpt)
    assert len(glob.glob(f"{target}/batch_id=*")) == 3
    assert loaded_sales(spark, target, ckpt).count() == 42


def test_more_distinct_records_are_compared_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(sales_stream, "RECORDS_A_TASK", 2)
    write_sales_file(f"{scratch}/inbox", "a.csv", [record(str(i), "1") for i in range(40)], 1_700_000_000)
    run_distinct_records(spark, f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt")
    found = distinct_records(spark, f"{scratch}/out", f"{scratch}/ckpt")
    assert found.rdd.getNumPartitions() == 20
    assert sorted(r.sales_order_id for r in found.collect()) == list(range(40))
