"""The corpus jobs: each applies one operator to its whole input table and reports a row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import (bpe, collocations, fingerprints, language, line_dedup, mixing, near_dedup, quality_rules, token_store, toxicity, url_trust,
                       web_archive, whitening)
from wharf.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_dedup.near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for every document."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"), bpe.vocabulary())


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from compressed token files."""
    return token_store.store_tokens(spark, read_table(spark, tables_dir, "documents"), bpe.vocabulary())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base and the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge(docs, quality_rules.fit(docs, read_table(spark, tables_dir, "labels")))


def _held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, that no classifier learns from; rows without id aren't in it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~_held_out()))
    return toxicity.score(docs, model, ["doc_id"]).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(~_held_out())), ["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside the size and the target of its source."""
    return mixing.plan_mix(spark, read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def fingerprints_under_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy and of the next document."""
    return fingerprints.fingerprint_report(spark, read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the trust its host has in the link graph."""
    return url_trust.judge_pages(spark, read_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and record type of every page, read back from the web archive written for it."""
    return web_archive.archive_pages(spark, read_table(spark, tables_dir, "pages"))


def phrase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(spark, read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, lines dropped because later documents hold them too, and a digest of what stays."""
    found = line_dedup.line_report(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the leading principal components."""
    return whitening.whiten(spark, read_table(spark, tables_dir, "embeddings"))
