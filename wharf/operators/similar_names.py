"""Find names that differ by few typing errors without comparing every pair.

Two names within two edits have a text in common that each becomes by losing at
most two of its characters. The index holds hashes of all such texts; names that
share one are compared, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _deleted(texts: Column) -> Column:
    """Every text of an array, and what is left of it without any one of its characters."""
    shorter = lambda t: F.transform(F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t))))
    return F.array_distinct(F.flatten(F.transform(texts, shorter)))


def similar_names(names: DataFrame, name_col: str = "name") -> DataFrame:
    """Every pair of different names that, in lower case, are at most two edits apart.

    An edit inserts, deletes or replaces one character. Returns ``name_a`` (the
    smaller by code points), ``name_b`` and ``edits``. Null names are left out, and
    repeated ones count once.
    """
    written = names.select(F.col(f"`{name_col}`").alias("name")).where("name is not null").distinct().withColumn("low", F.lower("name"))
    texts = written.select("low").distinct()
    spread = texts.repartition(4 * names.sparkSession.sparkContext.defaultParallelism, "low")
    keys = spread.select("low", F.explode(F.array_distinct(F.transform(_deleted(_deleted(F.array("low"))), lambda t: F.xxhash64(t)))).alias("key"))
    # A name has hundreds of keys, which Spark's size estimate leaves out: it would take the index for small and broadcast it.
    met = keys.withColumnRenamed("low", "x").hint("merge").join(keys.withColumnRenamed("low", "y"), "key").where("x < y").select("x", "y").distinct()
    near = met.withColumn("edits", F.levenshtein("x", "y", EDITS)).where("edits >= 0")
    same = texts.select(F.col("low").alias("x"), F.col("low").alias("y"), F.lit(0).alias("edits"))
    pairs = near.union(same).join(written.select(F.col("name").alias("a"), F.col("low").alias("x")), "x") \
        .join(written.select(F.col("name").alias("b"), F.col("low").alias("y")), "y").where("x != y or a < b")
    return pairs.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "edits")


def similar_customers(customers: DataFrame) -> DataFrame:
    """``similar_names`` over ``customer_name`` (trimmed, blank ones left out), with how many ``customer_id`` carry each name."""
    named = customers.select("customer_id", F.trim("customer_name").alias("name")).where("name != ''")
    ids = named.groupBy("name").agg(F.count_distinct("customer_id").alias("ids"))
    return similar_names(named).join(ids.select(F.col("name").alias("name_a"), F.col("ids").alias("ids_a")), "name_a") \
        .join(ids.select(F.col("name").alias("name_b"), F.col("ids").alias("ids_b")), "name_b") \
        .select("name_a", "name_b", "edits", "ids_a", "ids_b")
