"""Comparing tables by value, finding keys, and refreshing by changed files, against plain Python."""

import os

from tests.conftest import rows, srt
from wharf.operators.keys import find_keys


def test_keys_and_links_are_found_without_names(spark):
    people = [(str(i) if i % 5 else f" '{i}' ", f"n{i % 40}", "") for i in range(50)]
    orders = [(str(i), str(i % 45) if i % 9 else None, str(i % 60)) for i in range(3000)]
    single = [("1",)]
    tables = {"people": spark.createDataFrame(people, "x string, name string, empty string"),
              "orders": spark.createDataFrame(orders, "x string, buyer string, far string"),
              "single": spark.createDataFrame(single, "only string")}
    keys, links = find_keys(spark, tables)
    assert rows(keys) == [("orders", "x"), ("people", "x")]
    assert rows(links) == srt([("people", "x", "orders", "x", 50, 50, 1.0), ("orders", "buyer", "people", "x", 40, 40, 1.0),
                               ("single", "only", "orders", "x", 1, 1, 1.0), ("single", "only", "people", "x", 1, 1, 1.0)])
    assert [t.count() for t in find_keys(spark, {"single": tables["single"]})] == [0, 0]
