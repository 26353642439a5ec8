"""Find the columns that identify a table's rows, and the columns of other tables that refer to them.

Approximate counts and samples of values only propose; every key and every link
that is reported has been counted over all rows. Column names play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.cells import blank_to_null, col_of, unquote
from wharf.session import new_work_dir

#: Relative error of approximate distinct counts, and distinct values per column that propose links.
COUNT_ERROR, SAMPLE_VALUES = 0.02, 2_000
#: How far a sample's share may lie below the exact one: six standard deviations of a share of 0.9.
SAMPLE_SLACK = 0.05
LEAST_SHARE = 0.9


def key_value(column: str) -> Column:
    """A cell as keys are compared: trimmed, one pair of single quotes removed, blank as null."""
    return blank_to_null(unquote(F.trim(col_of(column))))


def _profile(tables: dict[str, DataFrame]) -> dict[tuple[str, str], tuple[int, int, int]]:
    """Per column: its table's rows, its filled cells, and about how many distinct values it has."""
    found = {}
    for name, rows in tables.items():
        cells = rows.select(F.posexplode(F.array(*[key_value(c) for c in rows.columns])).alias("at", "value"))
        for r in cells.groupBy("at").agg(F.count("*"), F.count("value"), F.approx_count_distinct("value", COUNT_ERROR)).collect():
            found[name, rows.columns[r.at]] = tuple(r)[1:]
    return found


def _values(tables: dict[str, DataFrame], columns: dict[tuple[str, str], float]) -> DataFrame:
    """Distinct (``table_name``, ``column_name``, ``value``) of the given columns, each with a share of its values, picked by hash."""
    parts = []
    for name, rows in tables.items():
        chosen = [(c, share) for (t, c), share in columns.items() if t == name]
        if chosen:
            cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), key_value(c).alias("value"), F.lit(share).alias("share")) for c, share in chosen]))
            parts.append(rows.select(F.lit(name).alias("table_name"), cells))
    picked = F.pmod(F.xxhash64("value"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    return reduce(DataFrame.union, parts).where(F.col("value").isNotNull() & picked).drop("share").distinct()


def find_keys(spark: SparkSession, tables: dict[str, DataFrame], least_share: float = LEAST_SHARE) -> tuple[DataFrame, DataFrame]:
    """Keys of ``tables`` (columns of text), and the columns of other tables that refer to them.

    A key is never null and never repeats a value; its table has at least two rows.
    A column refers to a key if at least ``least_share`` of its distinct values occur
    there. Returns (``table_name``, ``column_name``) and (``table_name``,
    ``column_name``, ``key_table``, ``key_column``, ``distinct_values``,
    ``matched_values``, ``match_share``).
    """
    work = new_work_dir(spark, "keys")
    profile = _profile(tables)
    likely = {c: 1.0 for c, (rows, filled, about) in profile.items() if rows >= 2 and filled == rows and about >= rows * (1 - 6 * COUNT_ERROR)}
    links = "table_name string, column_name string, key_table string, key_column string, distinct_values bigint, matched_values bigint, match_share double"
    if not likely:
        return spark.createDataFrame([], "table_name string, column_name string"), spark.createDataFrame([], links)
    _values(tables, likely).write.parquet(f"{work}/likely")
    values = spark.read.parquet(f"{work}/likely")
    keys = [(r.table_name, r.column_name) for r in values.groupBy("table_name", "column_name").count().collect()
            if r["count"] == profile[r.table_name, r.column_name][0]]
    found = spark.createDataFrame(keys, "table_name string, column_name string")
    key_values = values.join(F.broadcast(found), ["table_name", "column_name"]) \
        .select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "value")
    column = ["table_name", "column_name"]

    def matches(cells: DataFrame) -> DataFrame:
        sizes = cells.groupBy(*column).agg(F.count("*").alias("distinct_values"))
        return cells.join(key_values, "value").where("table_name != key_table").groupBy(*column, "key_table", "key_column") \
            .agg(F.count("*").alias("matched_values")).join(sizes, column) \
            .withColumn("match_share", F.col("matched_values") / F.col("distinct_values"))

    filled = {c: min(1.0, SAMPLE_VALUES / max(1, about)) for c, (_, n, about) in profile.items() if n}
    sampled = matches(_values(tables, filled)).where(F.col("match_share") >= least_share - SAMPLE_SLACK).select(*column).distinct().collect()
    proposed = {(r.table_name, r.column_name): 1.0 for r in sampled}
    if not proposed:
        return found, spark.createDataFrame([], links)
    exact = matches(_values(tables, proposed)).where(F.col("match_share") >= least_share)
    return found, exact.select(*column, "key_table", "key_column", "distinct_values", "matched_values", "match_share")
