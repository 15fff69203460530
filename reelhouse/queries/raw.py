"""Seed data generation and bronze layer ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import parse_timestamp
from reelhouse.functions.text import null_if_token
from reelhouse.model.feeds import COMMENTS, FEEDS, VIDEOS
from reelhouse.model.history import History
from reelhouse.model.tables import FEED_FILES, FILE_RECORDS, LOAD_WATERMARKS
from reelhouse.operators.stacking import union_with_source_label
from reelhouse.plans.bronze import load_bronze
from reelhouse.plans.file_ingest import (
    extract_feed_records,
    ingest_files,
    validate_files,
    unpivot_records,
)
from reelhouse.plans.incremental import filter_after_watermark
from reelhouse.plans.seeding import SUBSET_SIZE, seed_sources
from reelhouse.reports.loads import raw_volumes
from reelhouse.session import new_scratch_path
from reelhouse.sources.csv_text import explode_records
from reelhouse.sources.parquet import read_input
from reelhouse.sources.store import TableStore


def seed_sources_subset(
    spark: SparkSession, folder: str, size: int | None = SUBSET_SIZE
) -> DataFrame:
    """Split a consistent subset of the dumps into two CSV batches and return each selected row's batch assignment."""
    seeds = seed_sources(spark, folder, new_scratch_path(spark, "seeds"), size)
    return union_with_source_label(
        {
            feed.name: df.select("row_no", "seed_position", "batch_type")
            for feed, df in seeds.items()
        },
        "feed",
    )


def seed_sources_full(spark: SparkSession, folder: str) -> DataFrame:
    """Split the full dumps, excluding orphan rows, into two CSV batches and return each row's batch assignment."""
    return seed_sources_subset(spark, folder, size=None)


def bronze_stage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load all batches into the bronze layer, reload the last one, and report the resulting volumes per batch."""
    history = History.read(spark, folder)
    store = TableStore.scratch(spark)
    load_bronze(store, history.raw, history.batches)
    load_bronze(store, history.raw, history.batches[-1:])
    return raw_volumes(store, history.batches)


def bronze_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load status, record count and missing columns of each source file."""
    validated_files = validate_files(read_input(spark, folder, FEED_FILES))
    return validated_files.select(
        "file_id", "file_name", "status", "record_count", "absent_columns"
    )


def bronze_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the source files into the three bronze tables and return one row per stored value."""
    store = TableStore.scratch(spark)
    with store.publishing() as draft:
        ingest_files(draft, read_input(spark, folder, FEED_FILES))
    return unpivot_records(
        {feed: store.read(table) for feed, table in FILE_RECORDS.items()}
    )


def dump_nullable_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the source files to one row per value, converting common missing-value tokens to null."""
    records = explode_records(validate_files(read_input(spark, folder, FEED_FILES)))
    values = unpivot_records(
        {feed: extract_feed_records(records, feed) for feed in FEEDS}
    )
    return values.select(
        "file_id",
        "record_no",
        "column_name",
        null_if_token(F.col("raw_value")).alias("dump_value"),
    )


def high_water_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Select the video and comment rows scraped after their feed's high watermark."""
    watermarks = read_input(spark, folder, LOAD_WATERMARKS)
    grab_date = parse_timestamp(F.col("grabdate")).alias("grab_date")
    new_rows_by_feed = {
        feed.name: filter_after_watermark(
            df.select("row_no", grab_date), "grab_date", watermarks, feed.name
        )
        for feed, df in History.read(spark, folder, VIDEOS, COMMENTS).raw.items()
    }
    return union_with_source_label(new_rows_by_feed, "feed")
