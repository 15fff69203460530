"""Merge operations that take a keyed table and return its updated state. Keys must be unique and non-null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ordering import SortOrder
from reelhouse.operators.sifting import prefilter_matches


def replace_by_key(
    target: DataFrame, touched: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the rows whose key appears in ``touched``, then insert ``replacements``.

    Only ``target`` rows that may match are shuffled. ``target`` is scanned repeatedly, so read it from storage.
    """
    candidates, untouched = prefilter_matches(target, touched, keys)
    retained = candidates.join(touched.selectExpr(*keys), list(keys), "left_anti")
    return (
        replacements.selectExpr(*target.columns)
        .unionByName(retained)
        .unionByName(untouched)
    )


def build_upsert_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Build the rows to upsert. Existing keys take the ``update`` columns from ``batch`` and keep the rest."""
    preserved_cols = [
        column for column in target.columns if column not in (*keys, *update)
    ]
    existing = target.select(*keys, F.struct(*preserved_cols).alias("_stored"))
    is_new = F.col("_stored").isNull()
    values = {
        column: F.when(is_new, F.col(column)).otherwise(F.col("_stored")[column])
        for column in preserved_cols
    }
    return batch.join(existing, list(keys), "left").withColumns(values).drop("_stored")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new rows and overwrite the ``update`` columns (default: all) of existing rows, even with nulls."""
    upsert_rows = (
        batch if update is None else build_upsert_rows(target, batch, keys, update)
    )
    return replace_by_key(target, batch, upsert_rows, keys)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row of the same key, or null for the first row.

    Intended for history tables with one row per key and load, where window partitions stay small.
    """
    return df.withColumn(
        "previous",
        F.lag(F.struct(*columns)).over(Window.partitionBy(*keys).orderBy(*order)),
    )


def has_changed(*columns: str) -> Column:
    """Check whether a row from :func:`with_previous_row` has a previous row that differs (null-safe comparison)."""
    previous_values = F.struct(
        *(F.col("previous")[column].alias(column) for column in columns)
    )
    return F.col("previous").isNotNull() & (F.struct(*columns) != previous_values)


def diff_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key that differs, using a null-safe comparison that excludes the ``ignore`` columns.

    Each row has an ``action`` and the structs ``old`` and ``new``, which are null where that side is missing.
    """
    values = F.struct(*(column for column in old.columns if column not in keys))
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    before, after = F.col("old"), F.col("new")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    is_changed = ~before.dropFields(*keys, *ignore).eqNullSafe(
        after.dropFields(*keys, *ignore)
    )
    return joined.filter(is_changed).withColumn("action", action)


def apply_diff(target: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the inserts, updates and deletes produced by :func:`diff_tables`."""
    return replace_by_key(
        target,
        diff,
        diff.filter(F.col("action") != "delete").select(*keys, "new.*"),
        keys,
    )
