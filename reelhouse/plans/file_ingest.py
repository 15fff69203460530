"""Bronze ingestion for data delivered as a table of unparsed files whose headers are subject to schema drift."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.model.batches import add_lineage
from reelhouse.model.feeds import FEEDS, Feed
from reelhouse.model.history import History
from reelhouse.model.tables import FILE_RECORDS, REFUSED_FILES
from reelhouse.operators.ordering import number_rows
from reelhouse.operators.stacking import union_tables
from reelhouse.session import checkpoint, map_concurrently, run_concurrently
from reelhouse.sources.csv_text import LOADED, explode_records, parse_files
from reelhouse.sources.store import Transaction, StoreSnapshot


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each file and validate it against the schema of the feed that matches its file name."""
    return parse_files(files, {feed.file_name: feed.headers for feed in FEEDS})


def extract_feed_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's exploded records, with a string column for each declared header."""
    feed_records = records.filter(
        (F.col("file_name") == feed.file_name) & F.col("record_no").isNotNull()
    )
    return feed_records.withColumns(
        {name: F.col("values")[index] for index, name in enumerate(feed.sources)}
    ).drop("values")


def ingest_files(txn: Transaction, files: DataFrame) -> None:
    """Append records from valid files to the three bronze tables, and log the other files as rejected."""
    records = add_lineage(
        checkpoint(explode_records(validate_files(files))), F.col("file_name")
    )
    run_concurrently(
        txn.spark,
        partial(
            txn.write_parts, REFUSED_FILES, records.filter(F.col("status") != LOADED)
        ),
        *(
            partial(
                txn.write_parts, FILE_RECORDS[feed], extract_feed_records(records, feed)
            )
            for feed in FEEDS
        ),
    )


def build_ingested_history(snapshot: StoreSnapshot) -> History:
    """Return the ingested records as a raw history for downstream layers, ordered by batch, file and record."""

    def read_numbered_records(feed: Feed) -> DataFrame:
        return number_rows(
            snapshot.read(FILE_RECORDS[feed]),
            ["batch_at", "file_id", "record_no"],
            "row_no",
        ).rows

    return History(map_concurrently(snapshot.spark, read_numbered_records, FEEDS))


def unpivot_records(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Unpivot the records of all feeds into one table with a row per file, record and declared column."""
    return union_tables(
        df.unpivot(
            ["file_id", "record_no"], feed.sources, "column_name", "raw_value"
        ).select(
            "file_id",
            "record_no",
            "column_name",
            F.lit(feed.name).alias("feed"),
            "raw_value",
        )
        for feed, df in records_by_feed.items()
    )
