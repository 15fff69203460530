"""End-to-end load tests from source CSV files to marts, covering retries, resets and individual steps."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelhouse.functions.text import NULL_TOKENS
from reelhouse.model import tables
from reelhouse.model.batches import Batch
from reelhouse.model.feeds import FEEDS
from reelhouse.plans.chain import Trigger, run_chain, seed_task
from reelhouse.plans.progress import Layer, LoadOrderError, register_layer_load
from reelhouse.sources.store import TableStore
from tests.support import get_reference_records

FIRST = Batch(datetime(2020, 1, 1), "b1")
SECOND = Batch(datetime(2020, 6, 1), "b2")

VIDEO_HEADER = (
    "Id,ChannelId,Title,CategoryId,Length,ViewsCount,LikesCount,DislikesCount,GrabDate"
)
# Channel A is renamed, channel X arrives after its video, and five synthetic rows are invalid.
DELIVERIES = {
    "b1/channels.csv": ["Id,Name", "A,Zeta", "B,Beta"],
    "b1/videos.csv": [
        VIDEO_HEADER,
        "v1,A,One,Music,100,1K,100,10,2019-11-01",
        "v2,A,Two,Music,,0,5,0,2019-11-01",
        "v3,X,,,30,32,1,0,2019-11-01",
    ],
    "b1/comments.csv": ["Id,VideoId", "c1,v1", "c2,v1"],
    "b2/channels.csv": ["Name,Id", "Alpha,A", "Late,X", "Nameless,"],
    "b2/videos.csv": [
        VIDEO_HEADER,
        "v1,A,One HD,Music,100,2K,150,10,2020-06-01",
        ",A,No id,Music,1,1,1,1,2020-06-01",
        "v8,A,Negative,Music,1,-1000,1,1,2020-06-01",
        "v9,A,Endless,Music,forever,1,1,1,2020-06-01",
    ],
    "b2/comments.csv": ["Id,VideoId", "c3,v1", "c4,v3", ",v1"],
}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    for name, lines in DELIVERIES.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text("\r\n".join(lines), newline="")
    return root


def read_csv_records(folders):
    files = [path for folder in folders for path in sorted(Path(folder).glob("*.csv"))]
    return [
        record
        for path in files
        for record in csv.DictReader(path.open(encoding="utf-8", newline=""))
    ]


@pytest.mark.parametrize(
    ("done", "refused"),
    [
        ([], (Layer.SILVER, [SECOND])),
        ([], (Layer.GOLD, [FIRST])),
        ([(Layer.SILVER, [FIRST, SECOND])], (Layer.SILVER, [FIRST])),
        ([], (Layer.BRONZE, [Batch(FIRST.at, "other")])),
        ([], (Layer.BRONZE, [Batch(datetime(2021, 1, 1), FIRST.id)])),
    ],
)
def test_rejects_skipped_replayed_or_conflicting_batches(store, done, refused):
    with store.publishing() as txn:
        for layer, batches in [(Layer.BRONZE, [FIRST, SECOND]), *done]:
            register_layer_load(txn, layer, batches)
        with pytest.raises(LoadOrderError):
            register_layer_load(txn, *refused)


@pytest.mark.parametrize(
    ("failures", "calls"), [(1, ["flaky", "flaky", "next"]), (2, ["flaky", "flaky"])]
)
def test_run_chain_retries_once_before_aborting(spark, failures, calls):
    actual_calls = []

    def flaky_task(spark, trigger):
        actual_calls.append("flaky")
        if len(actual_calls) <= failures:
            raise TimeoutError

    tasks = {
        "flaky": flaky_task,
        "next": lambda spark, trigger: actual_calls.append("next"),
    }
    try:
        run_chain(spark, Trigger("", "", FIRST), tasks, retry_delay=0)
    except TimeoutError:
        assert failures == 2
    assert actual_calls == calls


def test_seeding_fails_when_dump_is_missing(spark, store, tmp_path):
    (tmp_path / "channels.csv").write_text("Id\nA\n")
    with pytest.raises(FileNotFoundError, match="videos"):
        seed_task(spark, Trigger(str(tmp_path), store.root, FIRST))


def test_seeding_reruns_only_when_dumps_change(spark, store, tmp_path):
    def seed_and_get_path():
        seed_task(spark, Trigger(str(tmp_path), store.root, FIRST, size=None))
        return TableStore(spark, f"{store.root}/seeds").progress["folder"]

    for feed in FEEDS:
        (tmp_path / feed.file_name).write_text("Id\nA\n")
    initial_path = seed_and_get_path()
    assert seed_and_get_path() == initial_path
    (tmp_path / "channels.csv").write_text("Id\nA\nB\n")
    assert seed_and_get_path() != initial_path


def read_feed_log(input_dir, feed):
    return {
        row["row_no"]: row
        for row in pq.read_table(
            f"{input_dir}/{tables.FEED_LOG[feed].name}.parquet"
        ).to_pylist()
    }


def get_expected_seed_rows(input_dir, feed):
    """Yield the reference record and expected output values for each of a feed's seeded rows, in seed order."""
    feed_log = read_feed_log(input_dir, feed)
    records = [
        record
        for record in get_reference_records(input_dir, "seed_sources_subset")
        if record["feed"] == feed.name
    ]
    for record in sorted(records, key=lambda record: record["seed_position"]):
        values = (
            (feed_log[record["row_no"]][column] or "").rstrip("\r")
            for column in feed.sources
        )
        yield record, ["" if value in NULL_TOKENS else value for value in values]
