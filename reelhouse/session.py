"""Sessions, shared scratch storage and concurrent Spark actions."""

import tempfile
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 12
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")

# Tables are mostly ids and text, which compress poorly with Spark's default codec.
PARQUET_CODEC = "zstd"

# These settings only reduce runtime and storage; they do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("reelhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may fall back to a temporary folder of its machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="reelhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder."""
    folder = filesystem.new_owned_folder_path(get_shared_folder(spark), purpose)
    _working_folders.get([]).append(folder)
    return folder


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. No result may still depend on them."""
    folders: list[str] = []
    token = _working_folders.set(folders)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for folder in folders:
            filesystem.remove_if_owned(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back with ``spark`` or their own session.

    Unlike a checkpoint, the result supports column pruning and gives the planner accurate size
    statistics, which matters when it is joined repeatedly.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    folder = new_scratch_path(spark, "rows")
    with working_copies(spark):
        rows = build()
        rows.write.parquet(folder, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(folder)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it would coalesce a small input into too few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(action, item) for item in items)),
            strict=True,
        )
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
