"""Rule-based validation: flag rows, explain rejections and summarize the outcome of each rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordering import first_per_group

MESSAGE_TERMINATOR = "; "


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule for one column. Rules may share a ``message``; only ``logged`` ones appear in the rule log.

    ``broken`` is true for rows that fail, and a null result counts as a pass. It is None for the key
    uniqueness rule, the only one that cannot be evaluated on a single row.
    """

    column: str
    rule_type: str
    message: str
    broken: Column | None = None
    logged: bool = True

    @property
    def flag(self) -> str:
        """The name of the temporary column that flags rows violating this rule."""
        return f"_fails_{self.column}_{self.rule_type}"

    @cached_property
    def label(self) -> Column:
        """The struct that identifies this rule in checked rows and in the rule log."""
        return F.struct(
            F.lit(self.column).alias("column_name"),
            F.lit(self.rule_type).alias("rule_type"),
        )


@dataclass(frozen=True, eq=False)
class RuleSet:
    """The validation rules for a table, in the order their messages are reported.

    For each ``key`` within a ``scope``, the row with the lowest ``order`` is the first occurrence, even if
    another rule rejects it, and later rows are duplicates. Null keys are never treated as duplicates, so
    one of the rules must reject them.
    """

    rules: Sequence[Rule]
    key: str
    scope: str
    order: str

    def check(self, df: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """Add a ``broken_rules`` array and a ``reject_reason`` string, both empty for valid rows.

        ``earlier`` holds the key, scope and order columns of previously checked rows.

        Duplicate keys are found by aggregating and joining back, since a window would shuffle all rows for
        a key to a single task.
        """
        group_cols = [self.key, self.scope]
        key_occurrences = df.select(*group_cols, self.order)
        if earlier is not None:
            key_occurrences = key_occurrences.unionByName(
                earlier.select(*group_cols, self.order)
            )
        duplicate_keys = (
            key_occurrences.groupBy(*group_cols)
            .agg(F.min(self.order).alias("_first"), F.count(self.key).alias("_copies"))
            .filter("_copies > 1")
            .drop("_copies")
        )
        flagged = lookup_join(
            df.withColumns(self._row_flags), duplicate_keys, group_cols, "left"
        )
        return flagged.withColumns(self._verdict).drop("_first", *self._row_flags)

    def check_unrepeated(self, df: DataFrame) -> DataFrame:
        """Like :meth:`check`, but without a shuffle, for keys known to be unique within their scope."""
        flagged = df.withColumns({**self._row_flags, "_first": F.col(self.order)})
        return flagged.withColumns(self._verdict).drop("_first", *self._row_flags)

    def keep_valid(self, df: DataFrame) -> DataFrame:
        """Return the rows :meth:`check` would accept, in a single pass that drops duplicates before the shuffle."""
        flagged = df.withColumn("_broken", self._breaks_row_rule)
        return (
            first_per_group(flagged, [self.key, self.scope], [self.order])
            .filter("not _broken")
            .drop("_broken")
        )

    def keep_valid_unrepeated(self, df: DataFrame) -> DataFrame:
        """Like :meth:`keep_valid`, but without a shuffle, for keys known to be unique within their scope."""
        # Use explode instead of a filter: predicate pushdown would recompute the tested columns for every rule.
        singleton_if_valid = F.when(~self._breaks_row_rule, F.array(F.lit(True)))
        return df.withColumn("_valid", F.explode(singleton_if_valid)).drop("_valid")

    def summarize(self, checked_df: DataFrame, scopes: DataFrame) -> DataFrame:
        """Return the failure count and status per logged rule and row of ``scopes``, including scopes with no data."""
        logged_labels = F.array(*(rule.label for rule in self.rules if rule.logged))
        zero_counts = scopes.select(
            "*", F.inline(logged_labels), F.lit(0).alias("_failed")
        )
        failures = checked_df.select(
            *scopes.columns, F.inline("broken_rules"), F.lit(1).alias("_failed")
        )
        return (
            zero_counts.unionByName(failures)
            .groupBy(*scopes.columns, "column_name", "rule_type")
            .agg(
                F.sum("_failed").alias("failed_records_count"),
                (F.min("_failed") == 0).alias("_logged"),
            )
            .filter("_logged")
            .drop("_logged")
            .withColumn(
                "status",
                F.when(F.col("failed_records_count") > 0, "failed").otherwise("passed"),
            )
        )

    @cached_property
    def _row_flags(self) -> dict[str, Column]:
        return {
            rule.flag: F.coalesce(rule.broken, F.lit(False))
            for rule in self.rules
            if rule.broken is not None
        }

    @cached_property
    def _breaks_row_rule(self) -> Column:
        return reduce(or_, self._row_flags.values())

    @cached_property
    def _verdict(self) -> dict[str, Column]:
        is_duplicate = F.col(self.order) > F.col("_first")
        violations = {
            rule: is_duplicate if rule.broken is None else F.col(rule.flag)
            for rule in self.rules
        }
        messages = (
            F.when(
                reduce(
                    or_,
                    (
                        violations[rule]
                        for rule in self.rules
                        if rule.message == message
                    ),
                ),
                message + MESSAGE_TERMINATOR,
            )
            for message in dict.fromkeys(rule.message for rule in self.rules)
        )
        labels = (
            F.when(violations[rule], F.array(rule.label)).otherwise(F.array())
            for rule in self.rules
        )
        return {
            "broken_rules": F.concat(*labels),
            "reject_reason": F.concat_ws("", *messages),
        }


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows that pass every rule."""
    return checked_df.filter("reject_reason = ''")


def filter_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows that fail at least one rule."""
    return checked_df.filter("reject_reason != ''")
