"""Targets whose columns and types come from their own files."""

from datetime import date

from tests.conftest import rows, srt, write_bytes
from wharf.plans import derived_load
from wharf.plans.derived_load import column_types, load_derived


def test_types_follow_from_all_cells(spark, scratch):
    write_bytes(scratch, "landing/mixed/b.csv", b"\xef\xbb\xbfID,Day,day,Amount,Note,,Big\r\n'7',2024-02-29,01/02/2024, 1.5 ,  as is  ,x,9223372036854775807\r\n"
                b"8,,31/12/2023,2e3,'q',,9223372036854775808,too long\r\n")
    write_bytes(scratch, "landing/mixed/sub/c.csv", b"other,names,are,skipped\n+9,2023-01-01,02/02/2024\n , ,,,\"a\nb\"\n")
    write_bytes(scratch, "landing/mixed/a.csv", b"")
    write_bytes(scratch, "landing/days/1.csv", b"both,unreal,none\n2024-01-02,2023-02-29,\n02/01/2024,2024-01-01,  \n")
    write_bytes(scratch, "landing/wide-text/1.csv", b"t\n" + b"x" * 513 + b"\n")
    write_bytes(scratch, "landing/empty/1.csv", b"")
    write_bytes(scratch, "landing/other/1.CSV", b"a\n1\n")
    report = load_derived(spark, scratch, "t_derived", f"{scratch}/targets")
    assert rows(report) == srt([
        ("mixed", 1, "id", "bigint", None, 4, 3), ("mixed", 2, "day", "date", None, 4, 2), ("mixed", 3, "day_2", "date", None, 4, 3),
        ("mixed", 4, "amount", "double", None, 4, 2), ("mixed", 5, "note", "string", 256, 4, 3), ("mixed", 6, "col5", "string", 256, 4, 1),
        ("mixed", 7, "big", "double", None, 4, 2),
        ("days", 1, "both", "string", 256, 2, 2), ("days", 2, "unreal", "string", 256, 2, 2), ("days", 3, "none", "string", 256, 2, 0),
        ("wide_text", 1, "t", "string", 1024, 1, 1)])
    assert rows(spark.table("t_derived.mixed").select("id", "day", "day_2", "amount", "note")) == srt([
        (7, date(2024, 2, 29), date(2024, 2, 1), 1.5, "  as is  "), (8, None, date(2023, 12, 31), 2000.0, "'q'"),
        (9, date(2023, 1, 1), date(2024, 2, 2), None, None), (None, None, None, None, "a\nb")])


def test_a_zone_without_files_gives_an_empty_report(spark, scratch):
    write_bytes(scratch, "landing/x/readme.txt", b"no data\n")
    assert load_derived(spark, scratch, "t_derived", f"{scratch}/targets").count() == 0


def test_a_folder_is_searched_for_its_own_columns_only(spark, scratch, monkeypatch):
    write_bytes(scratch, "landing/narrow/1.csv", b"a\n1\n2\n3\n")
    write_bytes(scratch, "landing/wide/1.csv", b"a,b,c,d\n1,2,3,4\n")
    seen = []
    monkeypatch.setattr(derived_load, "column_types", lambda cells: seen.append(cells.count()) or column_types(cells))
    assert derived_load.load_derived(spark, scratch, "t_own_columns", f"{scratch}/targets").count() == 5
    assert seen == [3 * 1 + 1 * 4]
