"""Dealing rows that share a key to bounded cells, so that every pair of them still meets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_ROWS = 20_000


def cells(keyed: DataFrame, row: list[str], most: int = CELL_ROWS) -> DataFrame:
    """The columns ``row`` of ``keyed`` with ``cell`` (bigint), ``part`` and ``across``.

    Rows with equal ``key`` (bigint) share a cell. A key with more than ``most``
    rows is cut into parts, and there is a cell for each part and for each two
    parts. In the latter (``across``), only rows of different parts are new to
    each other.
    """
    hot = keyed.groupBy("key").count().where(F.col("count") > most) \
        .select("key", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    return keyed.join(hot, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.hash(*row), F.col("parts"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select(*row, F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                "part", (F.col("part") != F.col("other")).alias("across"))
