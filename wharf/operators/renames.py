"""Tell renamed columns from lost ones by the values they hold.

Each column is summed up by its k smallest value hashes. The share of hashes that
two columns have in common among the k smallest of both estimates how alike their
sets of values are, so columns are compared by a few thousand numbers each, whatever
the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.cells import col_of, unquote

#: Hashes kept per column: the standard error of a similarity s is the root of s (1 - s) / k.
SKETCH_VALUES = 16_384
LEAST_SIMILARITY = 0.2


def column_sketches(rows: DataFrame, columns: list[str], k: int = SKETCH_VALUES) -> dict[str, list[int]]:
    """The ``k`` smallest hashes of the distinct values of each column, in order.

    Values are compared trimmed, without one pair of single quotes and in lower
    case; null is no value. Hashes are first thinned to a range that holds k of
    them by an approximate count, so only about 2k a column are sorted.
    """
    if not columns:
        return {}
    value = lambda c: F.lower(unquote(F.trim(col_of(c).cast("string"))))
    hashes = rows.select(F.posexplode(F.array(*[value(c) for c in columns])).alias("at", "value")).where("value is not null") \
        .select("at", F.xxhash64("value").alias("h"))
    about = {r.at: r.n for r in hashes.groupBy("at").agg(F.approx_count_distinct("h").alias("n")).collect()}
    shares = F.array(*[F.lit(min(1.0, 2 * k / max(1, about.get(i, 0)))) for i in range(len(columns))])
    # Thinned by the hash's distance from its least value, as the smallest are wanted.
    low = hashes.where((F.col("h") / 2.0 ** 64 + 0.5) <= F.get(shares, F.col("at"))).distinct()
    found = {c: [] for c in columns}
    for r in low.groupBy("at").agg(F.slice(F.array_sort(F.collect_list("h")), 1, k).alias("h")).collect():
        found[columns[r.at]] = r.h
    return found


def similarity(a: list[int], b: list[int], k: int = SKETCH_VALUES) -> float:
    """Estimated share of the values of two columns that both have; exact where both together have at most ``k`` values."""
    both = set(a) & set(b)
    smallest = sorted(set(a) | set(b))[:k]
    return sum(h in both for h in smallest) / len(smallest) if smallest else 0.0


def renamed_columns(spark: SparkSession, old: DataFrame, new: DataFrame, least: float = LEAST_SIMILARITY, k: int = SKETCH_VALUES) -> DataFrame:
    """Each column that only ``old`` has, with the added column of ``new`` that holds the most similar values.

    Returns ``column_name``, ``new_name`` and ``score``; the latter two are null
    where no similarity reaches ``least``. Names play no part, but of equally similar
    columns the first in ``new`` is taken.
    """
    missing = [c for c in old.columns if c not in new.columns]
    added = [c for c in new.columns if c not in old.columns]
    ours, theirs = column_sketches(old, missing, k), column_sketches(new, added, k)
    found = []
    for c in missing:
        score, name = max(((similarity(ours[c], theirs[a], k), a) for a in added), key=lambda s: s[0], default=(0.0, None))
        found.append((c, name, score) if score >= least and name else (c, None, None))
    return spark.createDataFrame(found, "column_name string, new_name string, score double")
