"""Tests for merge-on-read upserts, which mark superseded rows as deleted instead of rewriting unchanged rows."""

import shutil

import pytest

from reelhouse.plans.upserts import upsert_batch
from reelhouse.sources import store as storage
from reelhouse.sources.store import Table, TableStore
from tests.support import assert_same_rows, create_df

ITEMS = Table("items", "id bigint, name string, batch_id string")


def items(ids, batch_id, name=None):
    return [(key, name, batch_id) for key in ids]


def load(store, rows, update=None):
    with store.publishing() as txn:
        batch_df = create_df(store.spark, ITEMS.ddl, rows).coalesce(1)
        return upsert_batch(
            txn, ITEMS, batch_df, ["id"], {row[2] for row in rows}, update
        )


def test_only_superseded_rows_are_marked_deleted_across_files_and_blocks(
    spark, store, tmp_path
):
    initial_rows = items(range(5_000), "a", "old") + items(
        range(5_000, 10_000), "b", "old"
    )
    updated_ids = (0, 2_047, 2_048, 9_999)
    assert load(store, initial_rows) == 10_000
    initial_snapshot = store.pinned()
    assert load(store, items([*updated_ids, 10_000], "c")) == 1
    expected = [row for row in initial_rows if row[0] not in updated_ids] + items(
        [*updated_ids, 10_000], "c"
    )
    assert_same_rows(store.read(ITEMS).collect(), expected)
    assert_same_rows(initial_snapshot.read(ITEMS).collect(), initial_rows)
    assert store.read(ITEMS).filter("id = 2048").collect() == items([2_048], "c")
    assert [store.read(ITEMS, [partition]).count() for partition in "abcd"] == [
        4_997,
        4_999,
        5,
        0,
    ]
    assert store.read_all_files(ITEMS).count() == 10_005

    copied_store = TableStore(
        spark, str(shutil.copytree(store.root, tmp_path / "elsewhere"))
    )
    assert_same_rows(copied_store.read(ITEMS).collect(), expected)

    store.compact([ITEMS])
    store.reclaim()
    assert_same_rows(store.read(ITEMS).collect(), expected)
    assert_same_rows(store.read_all_files(ITEMS).collect(), expected)


def test_upsert_batch_is_idempotent(store):
    load(store, items(range(9), "a", "old"))
    for expected_inserts in (1, 0):
        assert (
            load(store, items([8, 9], "b", "new"), update=["batch_id"])
            == expected_inserts
        )
        assert_same_rows(
            store.read(ITEMS).collect(),
            [*items(range(8), "a", "old"), (8, "old", "b"), (9, "new", "b")],
        )


def test_insert_only_batch_marks_no_rows_deleted(store):
    assert [
        load(store, items([1, 2], "a")),
        load(store, items([3], "b")),
        load(store, []),
    ] == [2, 1, 0]
    assert not store.has_struck_rows(ITEMS)
    assert_same_rows(store.read(ITEMS).collect(), items([1, 2], "a") + items([3], "b"))


@pytest.mark.parametrize(
    ("resent", "list_bytes"), [(7, storage.STRUCK_LIST_BYTES), (1, 0)]
)
def test_table_is_rewritten_when_deleted_rows_exceed_threshold(
    store, monkeypatch, resent, list_bytes
):
    load(store, items(range(10), "a"))
    load(store, items([9], "b"))
    assert store.has_struck_rows(ITEMS)
    monkeypatch.setattr(storage, "STRUCK_LIST_BYTES", list_bytes)
    assert load(store, items([*range(resent), 10], "c")) == 1
    store.reclaim()
    expected = (
        items(range(resent, 9), "a")
        + items([9], "b")
        + items([*range(resent), 10], "c")
    )
    assert_same_rows(store.read(ITEMS).collect(), expected)
    assert_same_rows(store.read_all_files(ITEMS).collect(), expected)
