"""Violation counts for the constraints that a relational database would enforce.

Each function returns rows of ``column_name``, ``constraint_type`` and ``violations``, even when the count is 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _violation_columns(
    column: str, constraint_type: str, violations: Column
) -> list[Column]:
    return [
        F.lit(column).alias("column_name"),
        F.lit(constraint_type).alias("constraint_type"),
        F.coalesce(violations, F.lit(0)).alias("violations"),
    ]


def count_row_violations(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count violations in a single scan. ``checks`` maps (column, constraint type) to a violation condition."""
    results = (
        F.struct(*_violation_columns(*key, F.count_if(is_violated)))
        for key, is_violated in checks.items()
    )
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def count_key_violations(
    df: DataFrame,
    column: str,
    scope: Sequence[str] = (),
    constraint_type: str = "primary_key",
) -> DataFrame:
    """Count duplicate non-null values within ``scope``, excluding the first occurrence of each."""
    key_counts = df.groupBy(column, *scope).agg(F.count(column).alias("_rows"))
    return key_counts.filter("_rows > 1").agg(
        *_violation_columns(column, constraint_type, F.sum(F.col("_rows") - 1))
    )


def count_foreign_key_violations(
    df: DataFrame, column: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Count rows whose non-null foreign key has no parent. Aggregating before the join avoids skew from hot keys."""
    child_counts = df.groupBy(column).agg(F.count(column).alias("_rows"))
    orphans = child_counts.join(
        parents.select(F.col(parent_key).alias(column)).distinct(), column, "left_anti"
    )
    return orphans.agg(*_violation_columns(column, "foreign_key", F.sum("_rows")))
