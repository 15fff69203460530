"""Slowly changing dimensions (SCD) and their surrogate keys.

Updates have one row per business key and ``batch_at``. Merging several batches at once gives the same
result, including surrogate keys, as merging them one at a time in chronological order. The target
dimension must include the unknown member.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.times import END_OF_TIME, START_OF_TIME, timestamp_literal
from reelhouse.operators.merge import (
    has_changed,
    replace_by_key,
    upsert,
    with_previous_row,
)
from reelhouse.operators.ordering import NumberedRows, SortOrder, number_rows
from reelhouse.operators.sifting import prefilter_matches
from reelhouse.operators.stacking import create_constant_df

# Surrogate and business keys of the unknown member, used for facts with no matching dimension row.
UNKNOWN_KEY = -1
UNKNOWN_ID = "UNKNOWN"


def assign_surrogate_keys(
    rows: DataFrame, key_col: str, order: SortOrder, last_key: int = 0
) -> DataFrame:
    """Fill missing keys in ``key_col`` with consecutive integers after ``last_key``, sorted by ``order``."""
    if key_col not in rows.columns:
        rows = rows.withColumn(key_col, F.lit(None).cast("bigint"))
    numbered = number_rows(
        rows, [F.col(key_col).asc_nulls_first(), *order], "_position"
    ).rows
    return numbered.withColumn(
        key_col, F.coalesce(key_col, F.col("_position") + last_key)
    ).drop("_position")


@dataclass(frozen=True)
class Dimension:
    """A dimension's key columns and attributes. ``attributes`` maps each name to its unknown-member value."""

    surrogate_key: str
    business_key: str
    attributes: Mapping[str, object]

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        """Return the unknown member row, which is all the dimension contains before its first load."""
        return create_constant_df(spark, self._unknown_values())

    def ensure_unknown_member(self, members: DataFrame) -> DataFrame:
        """Add the unknown member if it is absent."""
        if members.filter(F.col(self.surrogate_key) == UNKNOWN_KEY).isEmpty():
            return members.unionByName(self.unknown_member(members.sparkSession))
        return members

    def _unknown_values(self) -> dict[str, Column]:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        return {
            self.surrogate_key: F.lit(UNKNOWN_KEY).cast("bigint"),
            self.business_key: F.lit(UNKNOWN_ID),
            **{name: F.lit(value) for name, value in self.attributes.items()},
            "created_at": null_timestamp,
            "updated_at": null_timestamp,
        }


class Type1Dimension(Dimension):
    """SCD Type 1: one row per business key, holding its latest attributes."""

    def merge(self, members: DataFrame, updates: DataFrame, last_key: int) -> DataFrame:
        """Overwrite the attributes and ``updated_at`` of existing members, and insert new members.

        Only new business keys are sorted and numbered. Attributes may contain long text, so they are joined later.
        """
        key = self.business_key
        new_keys = (
            updates.join(members, key, "left_anti")
            .groupBy(key)
            .agg(F.min("batch_at").alias("created_at"))
        )
        numbered = assign_surrogate_keys(
            new_keys, self.surrogate_key, ["created_at", key], last_key
        )
        existing = prefilter_matches(members, updates, [key]).suspects
        return self._overwrite(
            members, numbered.unionByName(existing.select(*numbered.columns)), updates
        )

    def before(
        self, members: DataFrame, at: Column, prior_updates: DataFrame
    ) -> DataFrame:
        """Rebuild the dimension as it was before the batch at ``at``, using the updates up to that point."""
        prior_members = members.filter(F.col("created_at") < at).unionByName(
            self.unknown_member(members.sparkSession)
        )
        return self._overwrite(prior_members, prior_members, prior_updates)

    def _overwrite(
        self, members: DataFrame, key_lookup: DataFrame, updates: DataFrame
    ) -> DataFrame:
        key = self.business_key
        latest = updates.groupBy(key).agg(
            *(F.max_by(name, "batch_at").alias(name) for name in self.attributes),
            F.max("batch_at").alias("updated_at"),
        )
        keyed = latest.join(
            key_lookup.select(key, self.surrogate_key, "created_at"), key
        )
        return replace_by_key(members, updates, keyed, [key])

    def attach_keys(self, rows: DataFrame, members: DataFrame) -> DataFrame:
        """Look up each row's surrogate key, falling back to the unknown member for unmatched business keys."""
        keyed = rows.join(
            members.select(self.business_key, self.surrogate_key),
            self.business_key,
            "left",
        )
        return keyed.withColumn(
            self.surrogate_key, F.coalesce(self.surrogate_key, F.lit(UNKNOWN_KEY))
        )


class Type2Dimension(Dimension):
    """SCD Type 2: one row per version, valid from ``effective_start`` (inclusive) to ``effective_end`` (exclusive).

    Each key's first version is backdated to ``START_OF_TIME`` so that events predating the load still match it.
    """

    def detect_changes(self, updates: DataFrame) -> DataFrame:
        """Add the ``previous`` update's attributes and a ``change_type``: new, changed or unchanged."""
        lagged = with_previous_row(
            updates, [self.business_key], ["batch_at"], list(self.attributes)
        )
        change_type = F.when(F.col("previous").isNull(), "new").when(
            has_changed(*self.attributes), "changed"
        )
        return lagged.withColumn("change_type", change_type.otherwise("unchanged"))

    def extend(self, current: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the ``current`` versions, closed if changed, plus all new versions with null surrogate keys."""
        incoming = updates.select(self.business_key, *self.attributes, "batch_at")
        # A stored version has a null batch_at, so it sorts first for its business key.
        history_window = Window.partitionBy(self.business_key).orderBy("batch_at")
        changes = self.detect_changes(
            current.unionByName(incoming, allowMissingColumns=True)
        )
        row_number = F.row_number().over(history_window)
        closed_at = F.lead("batch_at").over(history_window)
        opened_at = F.when(row_number == 1, timestamp_literal(START_OF_TIME)).otherwise(
            F.col("batch_at")
        )
        return changes.filter(F.col("change_type") != "unchanged").select(
            self.surrogate_key,
            self.business_key,
            (
                F.coalesce(F.max("version").over(history_window), F.lit(1))
                + row_number
                - 1
            ).alias("version"),
            *self.attributes,
            F.coalesce("effective_start", opened_at).alias("effective_start"),
            F.coalesce(closed_at, timestamp_literal(END_OF_TIME)).alias(
                "effective_end"
            ),
            closed_at.isNull().alias("is_current"),
            F.coalesce("batch_at", "created_at").alias("created_at"),
            F.coalesce(closed_at, "batch_at", "updated_at").alias("updated_at"),
        )

    def changes(
        self, versions: DataFrame, updates: DataFrame, last_key: int
    ) -> NumberedRows:
        """Return the versions closed or created by ``updates``, assigning surrogate keys to the new ones."""
        key = F.col(self.surrogate_key)
        current = versions.filter("is_current").join(
            updates, self.business_key, "left_semi"
        )
        changed = self.extend(current, updates).filter(
            key.isNull() | ~F.col("is_current")
        )
        rows, row_count = number_rows(
            changed,
            [key.asc_nulls_first(), "created_at", self.business_key],
            "_position",
        )
        keyed = rows.withColumn(
            self.surrogate_key, F.coalesce(key, F.col("_position") + last_key)
        )
        return NumberedRows(keyed.drop("_position"), row_count)

    def merge(
        self, versions: DataFrame, updates: DataFrame, last_key: int
    ) -> DataFrame:
        """Close versions whose attributes changed, and insert their new versions and any new members."""
        return upsert(
            versions,
            self.changes(versions, updates, last_key).rows,
            [self.surrogate_key],
        )

    def before(self, versions: DataFrame, at: Column) -> DataFrame:
        """Roll back to before the batch at ``at``: drop versions created since and reopen the ones they replaced."""
        created_at = F.col("created_at")
        was_open = F.col("effective_end") >= at
        resets = {
            "effective_end": timestamp_literal(END_OF_TIME),
            "is_current": True,
            "updated_at": created_at,
        }
        prior = versions.filter(created_at.isNull() | (created_at < at))
        return prior.withColumns(
            {
                name: F.when(was_open, resets[name]).otherwise(F.col(name))
                for name in resets
            }
        )

    def _unknown_values(self) -> dict[str, Column]:
        return super()._unknown_values() | {
            "version": F.lit(1),
            "effective_start": timestamp_literal(START_OF_TIME),
            "effective_end": timestamp_literal(END_OF_TIME),
            "is_current": F.lit(True),
        }
