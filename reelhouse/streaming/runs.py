"""Streaming job that maintains the current status of each run.

Spark's keyed state holds the event IDs already seen and a fixed number of milestones and counts per run.
Micro-batches therefore do not rescan event history, and per-run state does not grow with the number of events.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.model.runs import FAILURE, START, run_landmarks
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.stacking import union_with_source_label
from reelhouse.plans.upserts import upsert_stored
from reelhouse.session import materialize, run_concurrently
from reelhouse.sources.store import Transaction, Table, TableStore, weekly_partition
from reelhouse.streaming.runner import start_exactly_once_stream

# Failures that precede their run's first start event. They are only counted if an earlier start arrives late.
EARLY_FAILURES = Table(
    "run_failures_before_start",
    "event_id bigint, run_id string, event_at timestamp_ntz",
)
RUN_STATUS = Table(
    "run_board",
    "run_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz, attempts bigint, failures bigint",
    part=weekly_partition("start_time"),
)


def maintain_run_status(
    events: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`RUN_STATUS`, handling late, out-of-order and duplicate events."""
    is_start, is_failure = (
        F.col("event_type") == event_type for event_type in (START, FAILURE)
    )
    unique_events = events.select(
        "event_id", "run_id", "event_type", "event_at"
    ).dropDuplicates(["event_id"])
    counts = F.count_if(is_start).alias("attempts"), F.count_if(is_failure).alias(
        "failures"
    )
    updates = {
        "run": run_landmarks(unique_events, *counts),
        "failure": events.filter(is_failure).select(*EARLY_FAILURES.schema.names),
    }
    return start_exactly_once_stream(
        union_with_source_label(updates, "kind"),
        store,
        "run_board",
        _apply_updates,
        interval,
    )


def _apply_updates(txn: Transaction, rows: DataFrame) -> None:
    updates = materialize(rows, txn.spark)
    runs = updates.filter("kind = 'run' and first_start is not null")
    failures = (
        EARLY_FAILURES.conform(updates.filter("kind = 'failure'"))
        .union(txn.read(EARLY_FAILURES))
        .distinct()
    )
    is_after_start = F.struct("event_at", "event_id") > F.col("first_start")
    early_failures = materialize(
        lookup_join(
            failures,
            runs.select("run_id", "first_start"),
            ["run_id"],
            "left_anti",
            is_after_start,
        )
    )
    run_status = runs.join(early_failures.groupBy("run_id").count(), "run_id", "left")
    run_status = run_status.withColumn(
        "failures", F.col("failures") - F.coalesce("count", F.lit(0))
    )
    run_concurrently(
        txn.spark,
        partial(txn.replace, EARLY_FAILURES, early_failures),
        partial(upsert_stored, txn, RUN_STATUS, run_status, ["run_id"], touched=runs),
    )
