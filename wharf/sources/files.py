"""File manifests, first lines, and line / record counts for a landing zone.

Everything is read through Spark's own file sources, so a landing zone may lie
in any store that Spark reads.  Paths in results are relative to the landing
root (``landing/<dataset>/...``) and spelled as stored, so reports do not depend
on where the zone is mounted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
LANDING_DATASET = r"^landing/([^/]+)/"
#: Reader options for all ``.csv`` files at any depth of a folder.
CSV_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
#: Bytes read at once while looking for the end of a file's first line.
HEAD_BYTES = 1 << 16


def _strip_scheme(path: str) -> str:
    return re.sub(SCHEME, "", path).rstrip("/")


def relative_path(full_path: Column, root: str) -> Column:
    """``full_path`` relative to ``root``, whatever URI scheme either carries."""
    bare = F.regexp_replace(full_path, SCHEME, "")
    prefix = _strip_scheme(root) + "/"
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


def stored_path(encoded: str = "_metadata.file_path") -> Column:
    """The file a row was read from, spelled as stored (Spark's metadata has it URL-encoded)."""
    return F.url_decode(F.replace(F.col(encoded), F.lit("+"), F.lit("%2B")))


def row_path(root: str) -> Column:
    """The file a row was read from, relative to ``root``."""
    return relative_path(stored_path(), root)


def literal(path: str) -> str:
    """A path for a reader in which no character is a wildcard."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def dataset_of(path: Column) -> Column:
    """The folder right under ``landing/`` that names a file's dataset (null outside one)."""
    d = F.regexp_extract(path, LANDING_DATASET, 1)
    return F.when(d != "", d)


def file_name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _modified(spark: SparkSession, path: str) -> float:
    """Modification time of one file in seconds, from the store's own listing."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).getModificationTime() / 1000


def _index_names(found: DataFrame) -> DataFrame:
    """``full_path`` of every file in the index of ``found``; the names don't pass through Python."""
    spark, jvm = found.sparkSession, found.sparkSession._jvm
    index = found._jdf.inputFiles()
    names = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(index))
    jvm.java.lang.System.arraycopy(index, 0, names, 0, len(index))
    rows = spark._jsparkSession.createDataset(jvm.java.util.Arrays.asList(names), jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(rows.toDF(), spark).select(F.url_decode(F.regexp_replace("value", r"\+", "%2B")).alias("full_path"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (any depth): ``path`` (relative), ``full_path``, ``bytes``, ``modified_at``.

    Names, sizes and times come from the file index of Spark's binary source,
    which reads no content when none is selected.  A scan skips zero-byte files;
    those are taken from the index itself.  Hidden files (names starting with
    ``_`` or ``.``) are skipped, as Spark's file sources skip them.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(literal(root))
    filled = found.select(F.col("path").alias("full_path"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at"))
    names = _index_names(found)
    bare = lambda df: df.withColumn("bare", F.regexp_replace("full_path", SCHEME, ""))
    empty = [(r.full_path, 0, _modified(spark, r.full_path))
             for r in bare(names).join(bare(filled).select("bare"), "bare", "left_anti").collect()]
    listed = filled.union(spark.createDataFrame(empty, "full_path string, bytes bigint, modified_at double")
                          .withColumn("modified_at", F.timestamp_seconds("modified_at")))
    return listed.select(relative_path(F.col("full_path"), root).alias("path"), "full_path", "bytes", "modified_at")


def csv_files(manifest: DataFrame) -> DataFrame:
    """Files whose name ends in ``.csv`` (case-sensitive), with their dataset folder."""
    return manifest.where(F.col("path").endswith(".csv")).withColumn("dataset", dataset_of(F.col("path")))


def _counted(files: DataFrame, rows: DataFrame, root: str, name: str) -> DataFrame:
    # Names are decoded once a file, not once a row.
    per_file = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias(name)) \
        .select(relative_path(stored_path("file"), root).alias("path"), name)
    return files.join(per_file, "path", "left").select("path", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def line_counts(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Physical lines of each of the ``.csv`` ``files``: text ended by LF, or a non-empty remainder; CR stays in its line.

    The text source splits large files across tasks and the per-file count
    is a partial aggregate, so no file is ever read by one task whole.
    Zero-byte files count 0 lines.
    """
    return _counted(files, spark.read.options(lineSep="\n", **CSV_FILES).text(literal(root)), root, "lines")


def record_counts(spark: SparkSession, root: str, files: DataFrame, header: bool = True) -> DataFrame:
    """CSV records of each of the ``.csv`` ``files`` (quoted newlines stay inside a record), one header per file left out."""
    rows = spark.read.schema("c0 string").options(header=str(header).lower(), multiLine="true", escape='"', enforceSchema="true",
                                                  **CSV_FILES).csv(literal(root))
    return _counted(files, rows, root, "records")


def open_stored(path: str) -> fs.NativeFile:
    """A stream over one stored file, in any store that Arrow can open; ``s3a`` means the same store as ``s3``."""
    store, inside = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", re.sub(r"^s3a://", "s3://", path)))
    return store.open_input_stream(inside)


def head_of(stream: BinaryIO) -> bytes | None:
    """The first line of a file without its line end; null if the file is empty. Reads on in small steps until the line ends."""
    head = b""
    while b"\n" not in head and (more := stream.read(HEAD_BYTES)):
        head += more
    return re.sub(rb"\r\Z", b"", head.split(b"\n", 1)[0]) if head else None


def first_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The first physical line of each of ``files`` (CR/LF removed) as ``first_line``; null for an empty file.

    Tasks open a share of the files each and read only their heads.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for path in batch.column(1).to_pylist():
                with open_stored(path) as stream:
                    lines.append(head_of(stream))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.binary())], ["path", "line"])

    heads = files.select("path", "full_path").repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, "path string, line binary")
    return heads.select("path", F.col("line").cast("string").alias("first_line"))
