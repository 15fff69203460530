"""Readers for input tables stored as ``<name>.parquet``, either a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.store import Table


def input_path(folder: str, table: Table) -> str:
    """Return the path of an input table."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(input_path(folder, table))


def stream_input(
    spark: SparkSession, folder: str, table: Table, files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table.name}.parquet}}")
