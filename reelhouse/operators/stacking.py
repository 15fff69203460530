"""Helpers for combining constant rows, tables or table row counts into a single DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_constant_df(spark: SparkSession, *rows: Mapping[str, Column]) -> DataFrame:
    """Create a small DataFrame from rows of literals.

    Uses the ``inline`` generator because the optimizer would otherwise fold the constants into a join
    condition, resulting in a nested loop join.
    """
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union the tables, prepending a ``label_column`` with the name of each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def combine_single_row_tables(*tables: DataFrame) -> DataFrame:
    """Combine single-row tables with different columns into one row."""
    unioned_df = union_tables(tables)
    return unioned_df.agg(
        *(F.max(column).alias(column) for column in unioned_df.columns)
    )


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_constant_df(
        spark, *({"table_name": F.lit(name), "rows": F.lit(0)} for name in tables)
    )
    unit_counts = (df.select(F.lit(name), F.lit(1)) for name, df in tables.items())
    return (
        reduce(DataFrame.union, unit_counts, zero_counts)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )
