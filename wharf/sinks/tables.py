"""Writing targets: full-refresh Parquet tables, JDBC tables, staged dataset folders.

A full refresh never leaves a half-written or doubled table: rows are written
to a fresh folder first, and only then is the catalog entry dropped and
recreated over that folder with the declared columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.schema import TargetColumn


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def declared_ddl(columns: list[TargetColumn]) -> str:
    """Spark DDL for declared columns; VARCHAR widths are kept as column comments."""
    parts = []
    for c in columns:
        comment = f" COMMENT 'VARCHAR({c.max_chars})'" if c.declared_type == "VARCHAR" and c.max_chars else ""
        parts.append(f"{quote_ident(c.name)} {c.spark_type}{comment}")
    return ", ".join(parts)


def replace_table(spark: SparkSession, df: DataFrame, table: str, columns: list[TargetColumn],
                  location_root: str) -> str:
    """Drop and recreate ``table`` from its declared columns, holding exactly the rows of ``df``.

    ``df`` must already carry the declared names and types, in order.
    """
    location = f"{location_root.rstrip('/')}/{table.split('.')[-1].strip('`')}-{uuid.uuid4().hex[:12]}"
    df.select(*[F.col(quote_ident(c.name)).cast(c.spark_type).alias(c.name) for c in columns]) \
        .write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({declared_ddl(columns)}) USING parquet LOCATION '{location}'")
    return location


def jdbc_column_types(columns: list[TargetColumn]) -> str:
    """``createTableColumnTypes`` for declared columns: VARCHAR(n), BIGINT, DATE, DOUBLE PRECISION."""
    parts = []
    for c in columns:
        if c.declared_type == "VARCHAR":
            parts.append(f"{quote_ident(c.name)} VARCHAR({c.max_chars or 256})")
        elif c.declared_type in ("BIGINT", "DATE"):
            parts.append(f"{quote_ident(c.name)} {c.declared_type}")
        else:
            parts.append(f"{quote_ident(c.name)} DOUBLE PRECISION")
    return ", ".join(parts)


def write_jdbc(df: DataFrame, table: str, columns: list[TargetColumn], url: str,
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Replace ``table`` in a JDBC database with the rows of ``df`` and the declared column types.

    ``mode("overwrite")`` drops and recreates the table; ``numPartitions``
    bounds the number of concurrent connections the write opens.
    """
    writer = (
        df.select(*[F.col(quote_ident(c.name)).cast(c.spark_type).alias(c.name) for c in columns])
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", jdbc_column_types(columns))
        .option("batchsize", str(batch_size))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_row_count(spark: SparkSession, table: str, url: str, properties: dict[str, str] | None = None) -> int:
    """``COUNT(*)`` evaluated inside the database, not by pulling rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return int(reader.load().first()[0])


def copy_files(spark: SparkSession, pairs: DataFrame) -> int:
    """Copy files (``src``, ``dst`` full paths) in Spark tasks, streaming bytes; returns files copied.

    On a local file system the modification time is carried over, so file
    sources that order by landing time see the original order.
    """

    def copy(batches):
        import re

        import pandas as pd
        from pyarrow import fs as pafs

        n = 0
        for pdf in batches:
            for src, dst in zip(pdf["src"], pdf["dst"]):
                # Arrow knows Spark's s3a:// as s3://, and local files by their bare path.
                bare = [re.sub(r"^file:/+", "/", re.sub(r"^s3a://", "s3://", uri)) for uri in (src, dst)]
                (sfs, spath), (dfs, dpath) = map(pafs.FileSystem.from_uri, bare)
                dfs.create_dir(dpath.rsplit("/", 1)[0], recursive=True)
                pafs.copy_files(spath, dpath, source_filesystem=sfs, destination_filesystem=dfs)
                if type(dfs).__name__ == "LocalFileSystem":
                    import os

                    mtime = sfs.get_file_info(spath).mtime
                    if mtime is not None:
                        os.utime(dpath, (mtime.timestamp(), mtime.timestamp()))
                n += 1
        yield pd.DataFrame({"files": [n]})

    out = pairs.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(copy, "files long")
    return out.agg(F.sum("files")).first()[0] or 0
