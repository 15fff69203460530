"""Batches and the lineage columns that link each row to its batch."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.times import timestamp_literal
from reelhouse.operators.stacking import create_constant_df, union_tables
from reelhouse.sources.store import empty_table

INITIAL = "initial"
INCREMENTAL = "incremental"
BATCH_TYPES = (INITIAL, INCREMENTAL)


@dataclass(frozen=True, order=True)
class Batch:
    """A single load of the feeds. Its timestamp determines batch order and replaces wall-clock time in all audit
    columns, so reruns write identical rows."""

    at: datetime
    id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.id):
            raise ValueError(
                f"A batch id names a folder, so it may hold only letters, digits and _.-: {self.id!r}"
            )
        if self.at.tzinfo is not None:
            raise ValueError("A batch time has no zone.")

    @classmethod
    def from_time(cls, at: datetime) -> "Batch":
        """Create a batch whose id is derived from its timestamp, in the same format as :func:`batch_id_from_time`."""
        return cls(
            at, f"batch_{at:%Y%m%d_%H%M%S}" + f".{at:%f}".rstrip("0").rstrip(".")
        )


def batch_id_from_time(at: Column) -> Column:
    """Derive a batch id, such as ``batch_20240212_020000``, from a timestamp column."""
    batch_id = F.concat(F.lit("batch_"), at.cast("string"))
    for old, new in {"-": "", " ": "_", ":": ""}.items():
        batch_id = F.replace(batch_id, F.lit(old), F.lit(new))
    return batch_id


def batch_ids(batches: Iterable[Batch]) -> list[str]:
    """Return the ids of ``batches``, preserving order."""
    return [batch.id for batch in batches]


def latest_batch_time(batches: Sequence[Batch]) -> Column:
    """Return the latest batch timestamp as a literal, or null if ``batches`` is empty."""
    return (
        timestamp_literal(max(batches).at)
        if batches
        else F.lit(None).cast("timestamp_ntz")
    )


def add_lineage(
    df: DataFrame, source_file: Column, batch: Batch | None = None
) -> DataFrame:
    """Add ``batch_id``, ``source_file`` and ``loaded_at``. Without a ``batch``, ``df`` must contain ``batch_at``."""
    batch_at = timestamp_literal(batch.at) if batch else F.col("batch_at")
    batch_id = F.lit(batch.id) if batch else batch_id_from_time(batch_at)
    return df.withColumns(
        {
            "batch_at": batch_at,
            "batch_id": batch_id,
            "source_file": source_file,
            "loaded_at": batch_at,
        }
    )


def batch_times(tables: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct ``batch_at`` values across all tables."""
    return union_tables(df.select("batch_at") for df in tables).distinct()


def list_batches(tables: Iterable[DataFrame]) -> list[Batch]:
    """List the batches across all tables, oldest first. Collects only one row per load, regardless of its size."""
    return sorted(
        Batch.from_time(row.batch_at) for row in batch_times(tables).collect()
    )


def batch_table(spark: SparkSession, batches: Sequence[Batch]) -> DataFrame:
    """Create a DataFrame with the ``batch_id`` and ``batch_at`` of each batch."""
    if not batches:
        return empty_table(spark, "batch_id string, batch_at timestamp_ntz")
    rows = (
        {"batch_id": F.lit(batch.id), "batch_at": timestamp_literal(batch.at)}
        for batch in batches
    )
    return create_constant_df(spark, *rows)
