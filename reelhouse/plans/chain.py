"""The load pipeline as four scheduler tasks: seed, bronze, silver and gold.

Each task reopens the warehouse and shares only storage and the trigger with the others, so the tasks
can run as separate applications. Rerunning a task immediately is idempotent.
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelhouse.model.batches import INITIAL, Batch
from reelhouse.plans.progress import Layer
from reelhouse.plans.seeding import SUBSET_SIZE, dumps_fingerprint, seed_sources
from reelhouse.plans.warehouse import run_load
from reelhouse.sources.store import TableStore

RETRY_DELAY_SECONDS = 60

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trigger:
    """Parameters that the scheduler passes to every task in a pipeline run."""

    dumps_folder: str
    warehouse_folder: str
    batch: Batch
    batch_type: str = INITIAL
    reset: bool = False
    size: int | None = SUBSET_SIZE


Task = Callable[[SparkSession, Trigger], None]


def seed_task(spark: SparkSession, trigger: Trigger) -> None:
    """Split the source dumps into deliveries, unless already seeded from the same files and size.

    The deliveries are stored alongside the warehouse tables and are preserved across resets.
    """
    seed_store = _get_seed_store(spark, trigger)
    fingerprint = [dumps_fingerprint(spark, trigger.dumps_folder), trigger.size]
    if seed_store.progress.get("origin") == fingerprint:
        return
    with seed_store.publishing() as txn:
        txn.progress.update(origin=fingerprint, folder=uuid.uuid4().hex)
        seed_sources(
            spark,
            trigger.dumps_folder,
            f"{txn.root}/{txn.progress['folder']}",
            trigger.size,
        )


def bronze_task(spark: SparkSession, trigger: Trigger) -> None:
    """Load the latest seeded delivery for the trigger's batch type, resetting the warehouse first if requested."""
    _run_layer(spark, trigger, Layer.BRONZE, trigger.reset)


def silver_task(spark: SparkSession, trigger: Trigger) -> None:
    """Validate the bronze rows of the trigger's batch and load them into silver."""
    _run_layer(spark, trigger, Layer.SILVER)


def gold_task(spark: SparkSession, trigger: Trigger) -> None:
    """Update the star schema and marts with the trigger's batch."""
    _run_layer(spark, trigger, Layer.GOLD)


TASKS: Mapping[str, Task] = {
    "seed": seed_task,
    "bronze": bronze_task,
    "silver": silver_task,
    "gold": gold_task,
}


def run_chain(
    spark: SparkSession,
    trigger: Trigger,
    tasks: Mapping[str, Task] = TASKS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the tasks in order. A failed task is retried once; if it fails again, downstream tasks do not run."""
    for name, task in tasks.items():
        try:
            task(spark, trigger)
        except Exception:
            logger.warning(
                "The %s task failed and will be retried once.", name, exc_info=True
            )
            time.sleep(retry_delay)
            task(spark, trigger)


def _get_seed_store(spark: SparkSession, trigger: Trigger) -> TableStore:
    return TableStore(spark, f"{trigger.warehouse_folder}/seeds")


def _run_layer(
    spark: SparkSession, trigger: Trigger, layer: Layer, reset: bool = False
) -> None:
    seed_store = _get_seed_store(spark, trigger)
    if "folder" not in seed_store.progress:
        raise FileNotFoundError(f"Nothing has been seeded in {seed_store.root}.")
    delivery_path = (
        f"{seed_store.root}/{seed_store.progress['folder']}/{trigger.batch_type}"
    )
    run_load(
        TableStore(spark, trigger.warehouse_folder),
        delivery_path,
        trigger.batch,
        trigger.batch_type,
        layer,
        reset,
    )
