"""Shared helpers for corpus operators: input tables, document keys and bounded sampling.

A corpus is a table with an integer ``doc_id`` and a string ``text``. Null text is treated as empty. Other
columns are never read, regardless of name, and operators that filter a corpus pass them through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import materialize_and_clean_up, default_setting

DOC_KEY_COLUMNS = ["id", "variant"]
# Replaces a null doc_id, so null ids sort first.
NULL_ID_SENTINEL = -(2**63)

_SAMPLE_BUCKETS = 2**40


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def doc_key_columns() -> list[Column]:
    """Return the non-null :data:`DOC_KEY_COLUMNS`: the id, and a hash that distinguishes texts sharing an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.hash(text_or_empty()).alias("variant")]


def original_id() -> Column:
    """Restore ``doc_id`` from the ``id`` key column, mapping the sentinel back to null."""
    return F.nullif(F.col("id"), F.lit(NULL_ID_SENTINEL)).alias("doc_id")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes, for fitting a model.

    Prefilters on the hash to about twice that many rows to keep the final sort small.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_BUCKETS))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(bucket < fraction * _SAMPLE_BUCKETS)
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    return checkpoint_and_cleanup(df.sparkSession, lambda: df)


def checkpoint_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up the intermediate tables it materialized."""
    with default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return materialize_and_clean_up(spark, build)
