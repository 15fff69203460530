"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.model.tables import FEED_LOG, LOAD_WATERMARKS, RUN_EVENTS
from reelhouse.queries.definitions import (
    SQL_FOLDER,
    load_definitions,
    build_standalone_sql,
)

INPUT_TABLES = (
    "channel_feed",
    "video_feed",
    "comment_feed",
    "feed_files",
    "run_events",
    "load_marks",
)
INPUT_TABLES += ("imported_channels", "imported_videos", "imported_facts")
DEFINITIONS = load_definitions(SQL_FOLDER)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_inputs(data_dir, **records):
    """Write input tables from dicts. Missing values are null, omitted tables are empty, and ``row_no`` starts at 0."""
    for table in (*FEED_LOG.values(), RUN_EVENTS, LOAD_WATERMARKS):
        rows = [
            {"row_no": row_no, **row}
            for row_no, row in enumerate(records.get(table.name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
            Path(data_dir, f"{table.name}.parquet"),
        )
    return str(data_dir)


def evaluate_expression(spark, column_fn, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        row[1]
        for row in sorted(df.select("position", column_fn(df["value"])).collect())
    ]


@cache
def database(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def run_reference_sql(data_dir, name):
    """Return the DuckDB relation for reference query ``name`` over the input tables in ``data_dir``."""
    return database(str(data_dir)).sql(build_standalone_sql(name, DEFINITIONS))


def get_reference_records(data_dir, name):
    relation = run_reference_sql(data_dir, name)
    return [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not any(isinstance(value, float) for row in expected for value in row):
        assert Counter(actual) == Counter(expected)
        return

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    assert sorted(map(non_float_key, actual)) == sorted(map(non_float_key, expected))
    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key),
        sorted(expected, key=non_float_key),
        strict=True,
    ):
        assert all(
            a == b or math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_reference(df, data_dir, name, ignore=()):
    """Assert that ``df`` matches reference query ``name`` on the query's columns, except those in ``ignore``."""
    relation = run_reference_sql(data_dir, name)
    column_indices = [
        index for index, column in enumerate(relation.columns) if column not in ignore
    ]
    expected = [[row[index] for index in column_indices] for row in relation.fetchall()]
    assert_same_rows(
        df.select(*(relation.columns[index] for index in column_indices)).collect(),
        expected,
    )


@contextmanager
def session_settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
