"""Clean, deduplicate, mix and encode a document corpus, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the stage
before it kept. All but the last return the columns of ``documents``; the last
returns token counts and digests for every row of the mixed corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wharf.llm import bpe, language, mixing, near_dedup, quality_rules
from wharf.session import new_work_dir
from wharf.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that neither the base rules nor the rules learned from the labels reject."""
    rules = quality_rules.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a language: text with letters that one language codes clearly best."""
    return language.keep_known(docs, language.fit(docs), LEAST_LANGUAGE_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHashes of three-word shingles are linked by three or fewer bits."""
    return near_dedup.drop_near_duplicates(spark, docs, shingle_words=3, radius=3)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(spark, docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text they decode to."""
    return bpe.encoding_digests(docs, bpe.vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_quality),
    ("language id", known_language),
    ("near duplicates", without_near_duplicates),
    ("mix sources", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written to the session's shared folder."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
