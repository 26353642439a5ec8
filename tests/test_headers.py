"""Files whose headers differ, and reading no more of a file than its first line."""

import io

from tests.conftest import rows, srt, write_bytes
from wharf.sources import crawl
from wharf.sources.files import HEAD_BYTES, head_of
from wharf.sources.headers import register_by_header


def test_cells_land_under_their_header_names(spark, scratch):
    write_bytes(scratch, "landing/x/b/1.csv", b"id,Name,note\r\n1,\"a,b\",\"x\ny\"\r\n2,c\r\n")
    write_bytes(scratch, "landing/x/2 +%.csv", b"\xef\xbb\xbfNOTE,\"ID\"\nn3,3\nn3,3\n")
    write_bytes(scratch, "landing/x/3.csv", b"W,id,,Id,name\nw,4,blank,other,d,too long\n")
    write_bytes(scratch, "landing/x/4.csv", b"")
    write_bytes(scratch, "landing/x/5.csv", b"only\n")
    table = spark.table(register_by_header(spark, "t_headers", "x", scratch, "landing/x"))
    assert table.columns == ["_source_file", "note", "id", "w", "col2", "id_2", "name", "only"]
    one, two, three = "landing/x/b/1.csv", "landing/x/2 +%.csv", "landing/x/3.csv"
    assert rows(table) == srt([(one, "x\ny", "1", None, None, None, "a,b", None), (one, None, "2", None, None, None, "c", None),
                               (two, "n3", "3", None, None, None, None, None), (two, "n3", "3", None, None, None, None, None),
                               (three, None, "4", "w", "blank", "other", "d", None)])


def test_only_the_head_of_a_file_is_read():
    stream = io.BytesIO(b"a,b\r\n" + b"1,2\n" * 1_000_000)
    assert head_of(stream) == b"a,b" and stream.tell() == HEAD_BYTES
    assert head_of(io.BytesIO(b"x" * 200_000 + b"\nrest")) == b"x" * 200_000
    assert head_of(io.BytesIO(b"")) is None and head_of(io.BytesIO(b"\n")) == b"" and head_of(io.BytesIO(b"last")) == b"last"


def test_repeated_header_names_and_bad_folders_dont_stop_a_crawl(spark, scratch):
    write_bytes(scratch, "landing/twice/1.csv", b"id,ID,partition_0,v\n1,2,x,3\n")
    write_bytes(scratch, "landing/good/1.csv", b"a,b\n1,2\n")
    tables = crawl.crawl(spark, scratch)
    bad = crawl.CrawledTable("bad", f"{scratch}/landing/good", True, [("a", "no such type"), ("partition_0", "string")])
    errors = crawl.register_all(spark, "t_crawl_names", [bad, *tables])
    assert list(errors) == ["bad"]
    assert spark.table("t_crawl_names.twice").columns == ["id", "id_2", "partition_0_2", "v", "partition_0"]
    assert rows(spark.table("t_crawl_names.twice")) == [(1, 2, "x", 3, None)]
    assert rows(spark.table("t_crawl_names.good")) == [(1, 2, None)]
