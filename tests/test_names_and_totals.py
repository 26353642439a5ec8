"""Similar names, renamed columns and total rows against plain Python."""

import random

import numpy as np
import pytest

from tests.conftest import rows, srt, write_bytes
from wharf.operators.renames import renamed_columns
from wharf.operators.similar_names import similar_customers, similar_names
from wharf.operators.total_rows import find_total_rows, rows_summed
from wharf.sources.crawl import crawl


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_similar_pair_is_found_once(spark):
    pick = random.Random(4)
    names = ["".join(pick.choice("abÉ") for _ in range(pick.randrange(0, 7))) for _ in range(60)]
    names += ["Lim & Söhne Handel", "lim & söhne handel", "Lm & Söhne Handl", "Lim & Söhne Handel GmbH", "O'Neil, Inc", "ONeil Inc", "x" * 90, "x" * 88]
    expected = {(a, b, edits(a.lower(), b.lower())) for a in names for b in names if a < b and edits(a.lower(), b.lower()) <= 2}
    table = spark.createDataFrame([(n,) for n in [*names, *names[:9], None]], "name string")
    assert rows(similar_names(table)) == srt(expected)
    people = [(1, " Ann "), (2, "Ann"), (None, "Ann"), (3, "Anne"), (3, "Anne"), (4, " "), (5, None)]
    assert rows(similar_customers(spark.createDataFrame(people, "customer_id bigint, customer_name string"))) == [("Ann", "Anne", 1, 2, 1)]


def test_renamed_columns_are_told_from_lost_ones(spark):
    old = spark.createDataFrame([(i, f" V{i % 400} ", f"'{i}'", "gone", 1) for i in range(4000)], "id int, kind string, code string, lost string, same int")
    new = spark.createDataFrame([(f"v{i % 500}", str(i + 1000), "web", i) for i in range(4000)], "sort string, number string, channel string, same int")
    exact = {"id": ("number", 3000 / 5000), "kind": ("sort", 400 / 500), "code": ("number", 3000 / 5000), "lost": (None, None)}
    assert {r.column_name: (r.new_name, r.score) for r in renamed_columns(spark, old, new).collect()} == exact
    for r in renamed_columns(spark, old, new, k=1024).where("column_name != 'lost'").collect():
        # Now the sketches are smaller than the columns.
        assert r.new_name == exact[r.column_name][0] and r.score == pytest.approx(exact[r.column_name][1], rel=0.1)
    assert rows(renamed_columns(spark, old.limit(0), new))[0][1:] == (None, None)


def plain(numbers):
    """The longest run next to each row that adds up to it, by trying all runs."""
    found = []
    for t, total in enumerate(numbers):
        best = 0
        for side in (numbers[:t][::-1], numbers[t + 1:]):
            sums = [0.0] * len(total)
            for n, row in enumerate(side, 1):
                if None in row or None in total:
                    break
                sums = [s + v for s, v in zip(sums, row)]
                if n > 1 and any(total) and all(abs(s - v) <= 1e-6 * abs(v) + 1e-12 for s, v in zip(sums, total)):
                    best = max(best, n)
        found.append(best)
    return found


def test_totals_agree_with_trying_all_runs():
    pick = random.Random(9)
    for _ in range(300):
        table = [[pick.choice([None, 0, 0, 1, 1, 2, 3, -1, 0.5]) if pick.random() < 0.2 else pick.choice([0, 1, 2]) for _ in range(2)] for _ in range(12)]
        numbers = np.array([[np.nan if v is None else v for v in row] for row in table], float)
        assert rows_summed(numbers).tolist() == plain(table)
    assert rows_summed(np.zeros((0, 2))).tolist() == []


def test_totals_are_found_in_files(spark, scratch):
    write_bytes(scratch, "landing/a/1.csv", b"k,x,y\nAll,3.3,30\nm,1.1,10\n\"n\nn\",2.2,20\nlast,9,9\n")
    write_bytes(scratch, "landing/a/2.csv", b"k,x,y\nm,1,1\nn,2,\no,3,3\np,4,4\nsum,7,7\n")
    write_bytes(scratch, "landing/b/1.csv", b"k,x\na,1\nb,2\nc,3\n")
    found = find_total_rows(spark, scratch, crawl(spark, scratch))
    assert rows(found) == srt([("landing/a/1.csv", 2, "All", 2), ("landing/a/2.csv", 6, "sum", 2)])


def test_the_index_of_names_is_never_broadcast(spark):
    plan = similar_names(spark.createDataFrame([("Ann",), ("Anna",)], "name string"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_records_are_searched_for_totals_where_they_are_read(spark, scratch):
    for n in range(5):
        write_bytes(scratch, f"landing/a/{n}.csv", b"k,x,y\n" + b"m,1,10\n" * (n + 2) + b"sum,%d,%d0\n" % (n + 2, n + 2))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = find_total_rows(spark, scratch, crawl(spark, scratch))
        assert rows(found) == [(f"landing/a/{n}.csv", n + 4, "sum", n + 2) for n in range(5)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
