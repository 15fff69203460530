"""Seed deliveries, load them into a warehouse, and publish or inspect the result."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from reelhouse.model.batches import BATCH_TYPES, INITIAL, Batch
from reelhouse.model.history import History
from reelhouse.model.tables import GOLD, WAREHOUSE, export_folder
from reelhouse.operators.stacking import count_rows_per_table
from reelhouse.plans.chain import TASKS, Trigger, run_chain
from reelhouse.plans.corrections import roll_back_batch
from reelhouse.plans.progress import find_batch
from reelhouse.plans.publish import publish_gold, verify_published
from reelhouse.plans.run_log import run_errors, run_records
from reelhouse.plans.seeding import SUBSET_SIZE, seed_sources
from reelhouse.plans.views import register_views
from reelhouse.plans.warehouse import (
    ALL_LAYERS,
    STEPS,
    leftovers,
    run_backlog,
    run_load,
)
from reelhouse.session import build_session
from reelhouse.sources.jdbc import Database
from reelhouse.sources.store import TableStore

Command = Callable[[SparkSession, argparse.Namespace], None]


def seed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cut the source dumps into an initial and an incremental delivery."""
    seed_sources(spark, options.dumps, options.target, options.size)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one CSV delivery through all layers or one of them."""
    store = TableStore(spark, options.warehouse)
    batch = _resolve_batch(store, options)
    print(f"Loading {batch.id} at {batch.at}")
    counters = run_load(
        store, options.delivery, batch, options.batch_type, options.step, options.reset
    )
    print(json.dumps(counters._asdict()))


def chain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the four tasks from dumps to marts, or just one of them."""
    batch = _resolve_batch(TableStore(spark, options.warehouse), options)
    trigger = Trigger(
        options.dumps,
        options.warehouse,
        batch,
        options.batch_type,
        options.reset,
        options.size,
    )
    print(f"Loading {batch.id} at {batch.at}")
    if options.task:
        TASKS[options.task](spark, trigger)
    else:
        run_chain(spark, trigger)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, in one pass, all batches of the Parquet feed logs that the warehouse lacks."""
    history = History.read(spark, options.feeds)
    print(
        json.dumps(
            run_backlog(
                TableStore(spark, options.warehouse), history.raw, history.batches
            )._asdict()
        )
    )


def withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a loaded batch out of the validated and star layers, correcting all later history."""
    store = TableStore(spark, options.warehouse)
    if (batch := find_batch(store, options.batch_id)) is None:
        raise ValueError(f"The warehouse has no batch {options.batch_id}.")
    roll_back_batch(store, batch)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse's tables and show its first rows."""
    register_views(TableStore(spark, options.warehouse))
    spark.sql(options.statement).show(options.rows, truncate=False)


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the star and marts to a SQL database and read them back."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    store = TableStore(spark, options.warehouse)
    database = Database(options.url, properties, options.connections)
    publish_gold(store, database)
    verify_published(store, database).show(truncate=False)


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the size of each table, the latest runs and errors, and where the CSV exports are."""
    store = TableStore(spark, options.warehouse)
    count_rows_per_table({table.name: store.read(table) for table in WAREHOUSE}).show(
        truncate=False
    )
    run_records(store).orderBy("start_time", ascending=False).show(truncate=False)
    run_errors(store).drop("stack_trace").orderBy("created_at", ascending=False).show(
        truncate=120
    )
    for table in GOLD:
        print(table.name, f"{store.root}/{export_folder(table)}")


def retired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that the newest release no longer uses, for a retention job to remove."""
    print(*leftovers(TableStore(spark, options.warehouse)), sep="\n")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command. A failure is raised, so the process ends with a status other than 0."""
    logging.basicConfig(level=logging.WARNING)
    options = _build_parser().parse_args(arguments)
    options.command(build_session(), options)


def _resolve_batch(store: TableStore, options: argparse.Namespace) -> Batch:
    """The batch that the options name. A known id keeps its time, and a new batch is timed now."""
    if (
        options.batch_id
        and not options.at
        and (known := find_batch(store, options.batch_id))
    ):
        return known
    at = options.at or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    return Batch(at, options.batch_id) if options.batch_id else Batch.from_time(at)


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )

    seeded = argparse.ArgumentParser(add_help=False)
    seeded.add_argument(
        "--dumps",
        required=True,
        help="the folder of the three dumps, as CSV or Parquet feed logs",
    )
    seeded.add_argument(
        "--size",
        type=int,
        default=SUBSET_SIZE,
        help="how many videos, and comments, to keep",
    )
    seeded.add_argument(
        "--full",
        dest="size",
        action="store_const",
        const=None,
        help="keep all rows but orphans",
    )

    batched = argparse.ArgumentParser(add_help=False)
    batched.add_argument("--batch-type", choices=BATCH_TYPES, default=INITIAL)
    batched.add_argument(
        "--batch-id", help="give the same id to retry a batch or to run its next step"
    )
    batched.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the time of the batch (default: now, in UTC)",
    )
    batched.add_argument(
        "--reset",
        action="store_true",
        help="empty the warehouse before an initial batch",
    )

    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=shared,
        )
        added.set_defaults(command=command)
        return added

    add(seed, seeded).add_argument(
        "--target", required=True, help="a new folder for the two deliveries"
    )
    loading = add(load, stored, batched)
    loading.add_argument(
        "--delivery", help="the folder of the CSV files; only the raw layer reads it"
    )
    loading.add_argument("--step", choices=STEPS, default=ALL_LAYERS)
    add(chain, stored, seeded, batched).add_argument("--task", choices=TASKS)
    add(backfill, stored).add_argument(
        "--feeds", required=True, help="the folder of the Parquet feed logs"
    )
    publishing = add(publish, stored)
    publishing.add_argument("--url", required=True, help="the JDBC address")
    publishing.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the login",
    )
    publishing.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )
    add(withdraw, stored).add_argument("--batch-id", required=True)
    querying = add(sql, stored)
    querying.add_argument("statement")
    querying.add_argument("--rows", type=int, default=50, help="how many rows to show")
    add(status, stored)
    add(retired, stored)
    return parser
