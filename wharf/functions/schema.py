"""Type inference and declared-schema helpers over raw text columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.cells import col_of, is_bigint_text, is_number_text

BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"


def type_counts(raw: DataFrame, columns: list[str]) -> list[F.Column]:
    """Aggregate expressions counting, per column, non-null cells and non-bigint / non-number cells."""
    exprs = []
    for i, c in enumerate(columns):
        cell = col_of(c)
        exprs += [
            F.count(cell).alias(f"n_{i}"),
            F.count_if(cell.isNotNull() & ~is_bigint_text(cell)).alias(f"nb_{i}"),
            F.count_if(cell.isNotNull() & ~is_number_text(cell)).alias(f"nd_{i}"),
        ]
    return exprs


def inferred_type(n: F.Column, not_bigint: F.Column, not_number: F.Column) -> F.Column:
    """bigint if every non-null cell is an integer, else double if every one is a number, else string."""
    return (
        F.when(n == 0, F.lit(STRING))
        .when(not_bigint == 0, F.lit(BIGINT))
        .when(not_number == 0, F.lit(DOUBLE))
        .otherwise(F.lit(STRING))
    )


def infer_types(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: position (1-based), column_name and the inferred data_type.

    The whole inference is one aggregation pass producing a single row, which
    is then unpivoted; nothing is collected.
    """
    agg = raw.agg(*type_counts(raw, columns))
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            inferred_type(F.col(f"n_{i}"), F.col(f"nb_{i}"), F.col(f"nd_{i}")).alias("data_type"),
        )
        for i, c in enumerate(columns)
    ])
    return agg.select(F.inline(rows))


def width_for(max_chars: F.Column, start: int = 256) -> F.Column:
    """The VARCHAR width: ``start`` doubled until it holds ``max_chars`` characters."""
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(max_chars, F.lit(1)) / F.lit(start))))
    return (F.lit(start) * F.pow(F.lit(2), doublings)).cast("int")


@dataclass(frozen=True)
class TargetColumn:
    """One declared column of a warehouse target table."""

    position: int
    name: str
    declared_type: str
    max_chars: int | None

    @property
    def spark_type(self) -> str:
        return {"BIGINT": "bigint", "DOUBLE PRECISION": "double", "DATE": "date"}.get(self.declared_type, "string")


def declared_columns(target_columns: DataFrame, table: str) -> list[TargetColumn]:
    """The declared columns of ``table`` in position order (a schema: a few dozen rows)."""
    rows = (
        target_columns.where(F.col("table_name") == table)
        .select("position", "column_name", "declared_type", "max_chars")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [TargetColumn(r.position, r.column_name, r.declared_type, r.max_chars) for r in rows]
