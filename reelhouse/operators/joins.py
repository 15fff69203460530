"""Joins for large tables with heavily skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize, repartition_for_fanout

BLOCK_SIZE = 1_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys`` and an optional ``condition``, allowing skewed keys to be split.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
    shuffle and no later step relies on the join's partitioning. That is not the case when ``lookup_df`` was
    just grouped by the key, or when the result is grouped by it next. Adding the key's hash to the join
    keys forces a dedicated shuffle. Spark still broadcasts ``lookup_df`` if it is small enough.
    """
    right_aliases = {key: f"_their_{key}" for key in (*keys, "_key_hash")}
    left = rows.withColumn("_key_hash", F.hash(*keys))
    right = lookup_df.withColumn("_key_hash", F.hash(*keys)).withColumnsRenamed(
        right_aliases
    )
    keys_match = reduce(
        and_,
        (F.col(key) == F.col(right_key) for key, right_key in right_aliases.items()),
    )
    joined = left.join(
        right, keys_match if condition is None else keys_match & condition, how
    )
    return joined.drop("_key_hash", *right_aliases.values())


def salted_join(
    rows: DataFrame, right: DataFrame, key: str, key_size: str, row_id: str
) -> DataFrame:
    """Run a salted inner join for high fan-out keys, where input size greatly understates the work.

    Both sides must carry the key's row count in the ``key_size`` column. ``rows`` is salted by ``row_id`` into
    blocks of about :data:`BLOCK_SIZE` rows, and ``right`` is replicated to every block of its key.
    """
    block_count = F.ceil(F.col(key_size) / BLOCK_SIZE).cast("int")
    salted = rows.withColumn("_block", F.pmod(F.hash(row_id), block_count))
    replicated = right.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), block_count - 1))
    ).drop(key_size)
    return (
        repartition_for_fanout(salted, key, "_block")
        .join(repartition_for_fanout(replicated, key, "_block"), [key, "_block"])
        .drop("_block")
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run an inner join on keys that may be skewed on both sides. Each side is read twice.

    Each key's rows are counted and hashed by ID into blocks of about :data:`BLOCK_SIZE` rows. Every pair of left
    and right blocks is joined in its own grid cell, and a key's cells are assigned to partitions round-robin.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = {
        "_rows": F.count_if(F.col("_is_left")),
        "_columns": F.count_if(~F.col("_is_left")),
    }
    grids = tagged_keys.groupBy(*keys).agg(
        *(F.ceil(count / BLOCK_SIZE).alias(name) for name, count in counts.items())
    )
    grids = materialize(grids.filter("_rows > 0 and _columns > 0"))
    partition_count = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_cell(
        rows: DataFrame, grid_row: Column, grid_column: Column
    ) -> DataFrame:
        assigned = lookup_join(rows, grids, keys).select(
            "*", grid_row.alias("_row"), grid_column.alias("_column")
        )
        partition_id = F.pmod(
            F.hash(*keys) + F.expr("_row * _columns + _column"), F.lit(partition_count)
        ).cast("int")
        return (
            assigned.withColumn("_task", partition_id)
            .drop(*counts)
            .repartitionById(partition_count, "_task")
        )

    def hash_to_block(block_count_col: str, row_id: str) -> Column:
        return F.pmod(F.xxhash64(row_id), F.col(block_count_col))

    def explode_blocks(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))

    cell_cols = ["_row", "_column", "_task"]
    left_cells = partition_by_cell(
        left, hash_to_block("_rows", left_id), explode_blocks("_columns")
    )
    return left_cells.join(
        partition_by_cell(
            right, explode_blocks("_rows"), hash_to_block("_columns", right_id)
        ),
        [*keys, *cell_cols],
    ).drop(*cell_cols)


def point_in_time_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: Column,
    known_at: Column | None = None,
) -> DataFrame:
    """Join each row to the version of its ``key`` with ``effective_start <= event_time < effective_end``.

    Unmatched rows are kept, with nulls. If ``known_at`` is given, the dimension is read as of that time:
    versions created later are ignored, and the version current at the time is treated as open-ended.
    """
    is_visible = F.lit(True)
    if known_at is not None:
        event_time = F.when(event_time > known_at, known_at).otherwise(event_time)
        is_visible = F.col("_created").isNull() | (F.col("_created") <= known_at)
    aliases = {
        "effective_start": "_start",
        "effective_end": "_end",
        "created_at": "_created",
    }
    is_valid = (
        (F.col("_start") <= event_time) & (event_time < F.col("_end")) & is_visible
    )
    return lookup_join(
        rows, versions.withColumnsRenamed(aliases), [key], "left", is_valid
    ).drop(*aliases.values())


def semi_join_parents(
    children: DataFrame, foreign_key: str, parents: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose ``foreign_key`` matches a parent's ``key``. Duplicate parents do not duplicate rows."""
    parent_keys = parents.select(F.col(key).alias(foreign_key)).distinct()
    return lookup_join(children, parent_keys, [foreign_key], "left_semi")
