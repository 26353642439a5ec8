"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often in the mix: the source's
target over its size. Running along the source's documents, these expected
copies are summed from a random start, and a document is taken once for every
whole number the sum crosses. Documents stand in order of size, so large and
small ones are taken in proportion and the words taken stay within about one
large document of the target.

A source may hold a large part of all rows. Its documents are therefore counted
in cells (a narrow range of sizes and a hash of the id); only the cells' counts
are summed per source, and each document's place is its cell's start plus its
place in the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.session import new_work_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17
#: Sizes per doubling that share a cell, and parts that each range of sizes is dealt to.
STEPS, PARTS = 8, 32


def n_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``target`` for every row of ``sizes`` (``source``, ``source_size``), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn. They share
    ``share`` times all words by weight, but none gets more than ``most`` times
    its size; what is over is shared again by weight. So each gets its weight
    times one common level, or its ceiling where that is lower.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    everyone = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     (F.row_number().over(in_order) - 1) % len(weights) + 1)) \
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most))) \
        .withColumn("wanted", F.sum("source_size").over(everyone) * F.lit(float(share)))
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").isNull(), "source")
    lower = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("wanted") - F.coalesce(F.sum("ceiling").over(lower), F.lit(0.0))) \
        / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(lower), F.lit(0)))
    # the first source in this order whose ceiling isn't below the level fixes it; of equal ones it has the highest
    free = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"),
                  F.struct((F.col("ceiling") / F.col("weight")).alias("ratio"), (-F.col("level")).alias("below")))
    return ranked.withColumn("level", level).withColumn("level", -F.min(free).over(everyone)["below"]) \
        .select("source", "source_size",
                F.least("ceiling", F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling"))).alias("target"))


def plan_mix(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = SEED, row_col: str | None = None, **shares) -> DataFrame:
    """How often the mix takes each document: id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    The same table and seed give the same mix, however the rows are spread. Null
    and blank texts have size 0 and add no words; a null source is a source of
    its own; repeated rows are documents of their own. ``row_col``, if given, tells
    rows with equal ids apart; it orders them and is returned too.
    """
    work = new_work_dir(spark, "mix")
    size = F.col("size")
    row = ["row"] if row_col else []
    docs.select(*[F.col(row_col).alias(r) for r in row], F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size")) \
        .select("*", F.floor(F.log2(size + 1) * STEPS).cast("int").alias("range"),
                F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)).cast("int").alias("part")) \
        .write.parquet(f"{work}/sizes")
    sized = spark.read.parquet(f"{work}/sizes")
    cell = ["source", "range", "part"]
    counts = sized.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    goals = targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    before = Window.partitionBy("source").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("size", F.xxhash64("id", F.lit(seed)), "id", *row))
    same = lambda a, b, names: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    placed = sized.withColumn("place", place).alias("d").join(starts.alias("c"), same("d", "c", cell)) \
        .select(*[f"d.{r}" for r in row], "d.id", "d.source", "d.size", (F.col("start") + F.col("place")).alias("place"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # a multiple of a power of two, so that a rate of exactly 2 always crosses two whole numbers
    offset = F.pmod(F.xxhash64("s.source", F.lit(seed)), F.lit(1 << 16)) / F.lit(float(1 << 16))
    copies = F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)
    return placed.alias("d").join(goals.alias("s"), same("d", "s", ["source"])) \
        .select(*[F.col(f"d.{r}").alias(row_col) for r in row], F.col("d.id").alias(id_col), "d.source", "size", "source_size",
                "target", copies.cast("long").alias("copies"))


def mix(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = SEED, **shares) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Rows are told apart by a key of their own, so those that share an id, or have
    none, are each taken as planned. All columns stay, whatever their names. The key starts with a hash of the text, which
    keeps the choice among them the same however the rows are spread.
    """
    work = new_work_dir(spark, "mixed-docs")
    inner = [f"c{i}" for i in range(len(docs.columns))]
    named = dict(zip(docs.columns, inner))
    docs.toDF(*inner).withColumn("row", F.struct(F.xxhash64(named[text_col]).alias("text"), F.monotonically_increasing_id().alias("number"))) \
        .write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    planned = plan_mix(spark, rows, named[id_col], named[text_col], named[source_col], seed, "row", **shares).where("copies > 0").select("row", "copies")
    return rows.join(planned, "row").withColumn("n", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*inner).toDF(*docs.columns)
