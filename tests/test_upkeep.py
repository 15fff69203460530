"""Tests for fixed-path CSV exports, storage cleanup, reloads and batch removal, verified against files on disk."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelhouse.model import tables
from reelhouse.session import materialize_and_clean_up, materialize, run_concurrently
from reelhouse.sources import filesystem
from reelhouse.sources.exports import exporting
from reelhouse.sources.store import Table

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def read_csv_column(folder, column):
    """Return a column's sorted values from all CSV files under a folder, read independently of reelhouse."""
    files = Path(folder).rglob("*.csv")
    return sorted(
        row[column]
        for path in files
        for row in csv.DictReader(path.open(encoding="utf-8", newline=""))
    )


def make_video_row(video_id, batch_at, views="1"):
    return {"id": video_id, "channelid": "A", "viewscount": views, "batch_at": batch_at}


def reset_write_cache(monkeypatch):
    """Simulate a restart by clearing the record of paths created by this process."""
    monkeypatch.setattr(filesystem, "_made_here", set())


@pytest.mark.parametrize("same_process", [True, False])
def test_smaller_export_replaces_larger_export_and_preserves_other_files(
    spark, tmp_path, monkeypatch, same_process
):
    with exporting(spark, str(tmp_path)) as exports:
        exports.replace("out", spark.range(0, 6, 1, 3))
    (tmp_path / "out" / "notes.txt").write_text("mine")
    if not same_process:
        reset_write_cache(monkeypatch)
    with exporting(spark, str(tmp_path)) as exports:
        exports.replace("out", spark.range(7, 9, 1, 1))
    assert read_csv_column(tmp_path, "id") == ["7", "8"]
    assert spark.read.csv(f"{tmp_path}/out/*.csv", header=True).count() == 2
    assert len(list(tmp_path.rglob("*.csv"))) == (1 if same_process else 3)
    assert (tmp_path / "out" / "notes.txt").read_text() == "mine"


def test_materialized_files_from_all_threads_are_cleaned_up(spark):
    files = []

    def build():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        files.extend(materialized_df.inputFiles())
        return materialized_df

    assert materialize_and_clean_up(spark, build).count() == 3
    assert files and not any(filesystem.exists(spark, path) for path in files)


def copy_without_batch(source_dir, target_dir, batch_at):
    for feed_log in tables.FEED_LOG.values():
        table = pq.read_table(f"{source_dir}/{feed_log.name}.parquet")
        pq.write_table(
            table.filter(pc.field("batch_at") != batch_at),
            f"{target_dir}/{feed_log.name}.parquet",
        )
    return target_dir
