"""Tests for table store commits, scratch storage and the database sink."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from reelhouse import session
from reelhouse.plans.upserts import upsert_stored
from reelhouse.sources.store import Table, TableStore
from tests.support import assert_same_rows, create_df

ITEMS = Table("items", "id bigint, batch_id string", serial="id")


def write(store, rows, replacing=()):
    with store.publishing() as txn:
        return txn.write_parts(
            ITEMS, create_df(store.spark, ITEMS.ddl, rows), replacing
        )


def test_overwrite_replaces_or_clears_only_listed_partitions(spark, store):
    assert write(store, [(1, "a"), (2, "b"), (9, "c")]) == 3
    unchanged_paths = store.folders(ITEMS, ["a"])
    assert write(store, [(3, "b")], replacing=["b", "c"]) == 1
    reopened_store = TableStore(spark, store.root)
    assert_same_rows(reopened_store.read(ITEMS).collect(), [(1, "a"), (3, "b")])
    assert reopened_store.read(ITEMS, ["b"]).collect() == [(3, "b")]
    assert reopened_store.folders(ITEMS, ["a"]) == unchanged_paths
    assert reopened_store.last_key(ITEMS) == 9


def test_upsert_rewrites_only_partitions_with_affected_keys(spark, store):
    write(store, [(1, "a"), (2, "b"), (3, "b"), (4, "c")])
    unchanged_paths = store.folders(ITEMS, ["a"])
    batch_df = create_df(spark, ITEMS.ddl, [(2, "d"), (5, "d")])
    affected_keys_df = create_df(spark, "id bigint", [(2,), (4,), (5,)])
    for _ in range(2):
        with store.publishing() as txn:
            assert (
                upsert_stored(txn, ITEMS, batch_df, ["id"], touched=affected_keys_df)
                == 2
            )
        assert_same_rows(
            store.read(ITEMS).collect(), [(1, "a"), (2, "d"), (3, "b"), (5, "d")]
        )
        assert (store.parts(ITEMS), store.folders(ITEMS, ["a"])) == (
            ["a", "b", "d"],
            unchanged_paths,
        )


def test_failed_transaction_is_not_visible_to_readers(spark, store):
    write(store, [(1, "a")])
    with pytest.raises(ZeroDivisionError), store.publishing() as txn:
        txn.replace(ITEMS, create_df(spark, ITEMS.ddl, [(2, "b")]))
        txn.progress["note"] = "half done"
        assert txn.read(ITEMS).collect() == [(2, "b")]
        raise ZeroDivisionError
    for reader in (store, TableStore(spark, store.root)):
        assert (
            reader.read(ITEMS).collect(),
            reader.progress,
            reader.last_key(ITEMS),
        ) == ([(1, "a")], {}, 1)


def test_pinned_snapshot_remains_readable_after_reset(spark, store):
    write(store, [(1, "a")])
    snapshot = store.pinned()
    log_dir = store.log_folder("runs")
    assert store.retired_folders() == []
    store.reset()
    assert snapshot.read(ITEMS).count() == 1
    assert TableStore(spark, store.root).read(ITEMS).count() == 0
    assert store.log_folder("runs") != log_dir
    assert store.retired_folders() == [
        str(Path(folder).parent) for folder in snapshot.folders(ITEMS)
    ]


def test_stale_writer_cannot_overwrite_committed_snapshot(spark, store):
    stale_store = TableStore(spark, store.root)
    write(store, [(1, "a")])
    with pytest.raises(FileExistsError):
        write(stale_store, [(2, "b")])


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session.new_scratch_path(mock_spark, "rows").startswith(
        "hdfs:///shared/rows-"
    )
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)
