"""Test both CSV readers against Python's ``csv`` module and with round trips. Malformed files are synthetic."""

import csv
import io
import itertools
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from reelhouse.model.feeds import FEEDS
from reelhouse.model.tables import FEED_LOG
from reelhouse.queries import raw
from reelhouse.sources.csv_files import read_csv_text, write_csv
from reelhouse.sources.exports import exporting, read_export
from tests.support import assert_same_rows, session_settings, create_df

HEADERS = {feed.file_name: feed.headers for feed in FEEDS}


def parse_locally(file_name, text):
    """Return a file's status, missing columns and records, with values in declared column order."""
    if file_name not in HEADERS:
        return "ignored", None, None
    lines = [
        line
        for line in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if line
    ]
    if not lines:
        return "empty", None, None
    header = [column.strip() for column in lines[0]]
    if len(set(header)) < len(header) or set(header) - set(HEADERS[file_name]):
        return "bad_header", None, None
    if any(len(line) > len(header) for line in lines):
        return "bad_record", None, None
    records = [
        dict(
            itertools.zip_longest(
                header, (value.rstrip("\r") for value in line), fillvalue=""
            )
        )
        for line in lines[1:]
    ]
    missing_columns = ",".join(
        column for column in HEADERS[file_name] if column not in header
    )
    return (
        "loaded",
        missing_columns,
        [[record.get(column) for column in HEADERS[file_name]] for record in records],
    )


def parse_delivered_files(data_dir):
    files = pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist()
    return [
        (file, *parse_locally(file["file_name"], file["csv_text"])) for file in files
    ]


def expected_record_values(data_dir):
    return [
        (
            file["file_id"],
            record_no,
            column.lower(),
            file["file_name"].removesuffix(".csv"),
            value,
        )
        for file, _, _, records in parse_delivered_files(data_dir)
        for record_no, record in enumerate(records or [], 1)
        for column, value in zip(HEADERS[file["file_name"]], record, strict=True)
    ]


def expected_volumes(data_dir):
    volumes = {}
    for file, _, _, records in parse_delivered_files(data_dir):
        if records:
            key = (file["batch_at"], file["file_name"].removesuffix(".csv"))
            n_files, n_rows, n_chars = volumes.get(key, (0, 0, 0))
            volumes[key] = (
                n_files + 1,
                n_rows + len(records),
                n_chars + sum(len(v or "") for r in records for v in r),
            )
    return [(*key, *volume) for key, volume in volumes.items()]


@pytest.fixture(params=["128m", "3000"])
def either_split(spark, request):
    """Run once with unsplit files and once with all but the smallest files split across partitions."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.parametrize(
    ("text", "status"),
    [
        ("A,C\n1,2\n", "bad_header"),
        ("A,B,A\n1\n", "bad_header"),
        ("A,B\n1,2,\n", "bad_record"),
        ("A\n1,\n", "bad_record"),
        ('A,B\n"open,1\n2,3\n', "bad_quoting"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, either_split, tmp_path, text, status
):
    Path(tmp_path, "good.csv").write_text("A,B\n1,2\n")
    Path(tmp_path, "bad.csv").write_text(text)
    with pytest.raises(PySparkException, match=f"bad.csv: {status}"):
        read_csv_text(spark, str(tmp_path), ["A", "B"]).collect()


@pytest.mark.parametrize("split_bytes", [3, 7, 40, 2**27])
def test_parsed_rows_are_independent_of_split_size(spark, tmp_path, split_bytes):
    text = '\n\r\nA,B\n5" disk,"a" \n"p\0""q",3" disk\n"one\n\n,""\ntwo","\n"\n\n",\n","x\n"y\nlast'
    Path(tmp_path, "odd.csv").write_text(text, newline="")
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        rows = (
            read_csv_text(spark, str(tmp_path), ["A", "B"])
            .drop("source_file")
            .collect()
        )
    assert sorted(rows) == [
        (4, '5" disk', "a "),
        (5, 'p\0"q', '3" disk'),
        (6, 'one\n\n,"\ntwo', "\n"),
        (12, ",\n", "x\ny"),
        (15, "last", ""),
    ]


def test_random_quoting_matches_python_csv_reader(spark, either_split, tmp_path):
    headers = [f"C{i}" for i in range(40)]
    text = (
        ",".join(headers)
        + "\n"
        + "".join(Random(0).choices('aa"",\n', k=20_000))
        + 'x"\n'
    )
    Path(tmp_path, "noise.csv").write_text(text)
    records = [record for record in csv.reader(io.StringIO(text)) if record][1:]
    rows = read_csv_text(spark, str(tmp_path), headers).collect()
    assert [list(row[1:-1]) for row in sorted(rows)] == [
        (record + [""] * 40)[:40] for record in records
    ]


@pytest.fixture(scope="module")
def troublesome_texts():
    alphabet = ["a", ",", '"', "\\", "\r", "\n", " ", "#", "\0", "\ufeff", "😀"]
    return [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_csv_round_trip_strips_only_trailing_carriage_returns(
    spark, either_split, tmp_path, troublesome_texts
):
    write_csv(
        create_df(
            spark,
            "A string, B string",
            zip(troublesome_texts, troublesome_texts, strict=True),
        ),
        f"{tmp_path}/out",
    )
    df = (
        read_csv_text(spark, f"{tmp_path}/out", ["A", "B"])
        .orderBy("row_no")
        .select("a", "b")
    )
    assert df.collect() == [(text.rstrip("\r"),) * 2 for text in troublesome_texts]


def test_export_round_trip_is_lossless(spark, tmp_path, troublesome_texts):
    ddl = "a string, b string"
    rows = [*zip(troublesome_texts, troublesome_texts, strict=True), (None, None)]
    with exporting(spark, str(tmp_path)) as exports:
        exports.replace("texts", create_df(spark, ddl, rows))
    assert_same_rows(read_export(spark, f"{tmp_path}/texts", ddl).collect(), rows)
