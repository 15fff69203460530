"""Ranks, row numbers and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint

SortOrder = Sequence[Column | str]

# Number of sampled rows up to and including the cutoff key in limit_with_row_numbers.
LIMIT_SAMPLE_SIZE = 60


class NumberedRows(NamedTuple):
    """Rows numbered from 1 and stored in that order, along with the row count."""

    rows: DataFrame
    size: int


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group shuffles
    at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group_cols, order, 1).drop("place")


def number_rows(rows: DataFrame, order: SortOrder, name: str) -> NumberedRows:
    """Assign consecutive row numbers starting at 1. ``order`` must define a total order.

    The rows are sorted into range partitions and checkpointed, which fixes the sampled boundaries. Each partition
    is numbered locally, then offset by the row counts of earlier partitions. Only partition stats are collected.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    aggs = [F.expr("coalesce(min(_tick), 0) as first_tick"), F.expr("count(*) as size")]
    observation = Observation()
    sorted_df = rows.orderBy(*order).withColumns(id_cols)
    partitioned = checkpoint(
        sorted_df.observe(
            observation, F.expr("coalesce(max(_range), 0) as last_range"), *aggs
        )
    )
    metrics = tuple(observation.get.values())
    partition_stats = (
        [metrics]
        if metrics[0] == 0
        else sorted(partitioned.groupBy("_range").agg(*aggs).collect())
    )
    offsets, total_rows = [0] * (metrics[0] + 1), 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += row_count
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return NumberedRows(
        partitioned.withColumn(name, F.col("_tick") + offset).drop(*id_cols), total_rows
    )


def limit_with_row_numbers(
    rows: DataFrame, order: Sequence[str], n: int | None, name: str
) -> NumberedRows:
    """Return the first ``n`` rows sorted ascending by ``order``, numbered from 1, or all rows if ``n`` is None.

    A plain limit would send ``n`` rows from every partition to a single task. Instead, a small sample estimates
    a cutoff key with about ``3 * n`` rows below it, and only those rows are sorted. Falls back to a full sort
    if the cutoff yields too few rows.
    """
    if n is None:
        return number_rows(rows, order, name)
    sort_key = F.struct(*order)
    sample = rows.select(sort_key.alias("key")).sample(
        min(1.0, LIMIT_SAMPLE_SIZE / (3 * n + 1)), seed=0
    )
    smallest_keys = sample.orderBy("key").limit(LIMIT_SAMPLE_SIZE)
    cutoff = checkpoint(
        smallest_keys.agg(F.count("*").alias("size"), F.max("key").alias("key"))
    )
    if cutoff.first()["size"] == LIMIT_SAMPLE_SIZE:
        numbered = number_rows(
            rows.filter(sort_key <= cutoff.select("key").scalar()), order, name
        )
        if numbered.size >= n:
            return NumberedRows(numbered.rows.filter(F.col(name) <= n), n)
    numbered = number_rows(rows, order, name)
    return NumberedRows(numbered.rows.filter(F.col(name) <= n), min(numbered.size, n))


def in_first_fraction(numbered: NumberedRows, name: str, fraction: float) -> Column:
    """Check whether a row is in the first ``fraction`` of rows. The floating-point cutoff is truncated."""
    return F.col(name) <= int(numbered.size * fraction)


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each non-null measure, within each group.

    Each group is range-partitioned into slices by ``order``. Each slice is summed independently and offset by
    the totals of earlier slices, so windows over a whole group process only one row per slice.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order)
    sliced = checkpoint(
        partitioned.withColumn(
            "_slice", F.struct(*group_cols, F.spark_partition_id().alias("_range"))
        )
    )
    group_window = Window.partitionBy(
        *(f"_slice.{column}" for column in group_cols)
    ).orderBy("_slice._range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_slice",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"overall_{name}")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        sliced.join(slice_offsets, "_slice").withColumns(running_totals).drop("_slice")
    )


def rank_distinct_values(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct value, with its ``first_rank``, ``last_rank`` and ``group_size``."""
    histogram = rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    order = F.desc(value_col) if descending else F.asc(value_col)
    return with_running_totals(
        histogram, group_cols, [order], {"rows": F.col("_ties")}
    ).select(
        *group_cols,
        value_col,
        (F.col("running_rows") - F.col("_ties") + 1).alias("first_rank"),
        F.col("running_rows").alias("last_rank"),
        F.col("overall_rows").alias("group_size"),
    )


def compute_order_statistics(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact quantiles per group, ignoring nulls. Each of ``rank_fns`` maps the group size to a rank."""
    ranked = rank_distinct_values(
        rows.filter(F.col(value_col).isNotNull()), group_cols, value_col
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("first_rank"), F.col("last_rank")), F.col(value_col)
            )
        )

    return ranked.groupBy(*group_cols).agg(
        *(
            get_value_at_rank(rank_fn(F.col("group_size"))).alias(name)
            for name, rank_fn in rank_fns.items()
        )
    )
