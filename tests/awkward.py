"""Generators for input tables that combine edge cases. All values, including the corrupt ones, are synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from reelhouse.model.feeds import CHANNELS, COMMENTS, FEEDS, VIDEOS
from reelhouse.model.tables import FEED_LOG

# The second timestamp falls in New York's DST gap, and the third is later within the same second.
BATCH_TIMES = [
    datetime(2024, 3, 1, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 250_000),
    datetime(2024, 3, 20),
]

MISSING_VALUES = [None, "", " ", "nan", " nan\u3000", "\r", "\r\r"]
TEXTS = [
    "a",
    "A",
    " a ",
    "NA",
    "None",
    "\\N",
    'say "hi", \\',
    "two\r\nlines\r",
    "#hash",
    "\uffff",
    "😀",
    "é" * 254 + " xy",
]
VALID_COUNTS = [
    "0",
    "7",
    "32",
    "1,234",
    "4.1M",
    " 2.5 k ",
    "1e3",
    "-0.4",
    "9.",
    "",
    None,
    "4B",
    "3\r",
]
INVALID_COUNTS = ["-5", "7d", "1e30", "2_500", "M", "nan", "9223372036854775808"]
VALID_DATES = [
    "2024-02-28 05:00:00.000",
    "2024-03-09T02:30:00",
    " 2024-03-10 02:30:00\r",
    "2024-03-10 02:30:00.25",
    "2024-03-11 02:30:00.000001",
    "2024-03-15",
    "2024-04-02 23:59:59",
    "1899-12-31 23:00:00",
    "1900-01-01",
    None,
]
INVALID_DATES = [
    "2024-02-30",
    "2024",
    " ",
    "1677-12-31",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:00Z",
]
RELATIVE_TIMES = [
    "3 weeks ago",
    "1 DAY AGO (Edited)",
    "999 years ago",
    "1000 days ago",
    "2 hours  ago",
    "0 second ago",
    None,
]


def _make_column_values(rng):
    def make_sampler(common, rare, rare_rate=0.08):
        return lambda: rng.choice(rare if rng.random() < rare_rate else common)

    def make_id_sampler(prefix, count):
        base_ids = [f"{prefix}{index}" for index in range(count)]
        return make_sampler(
            [
                *base_ids,
                "UNKNOWN",
                f" {prefix}0\t",
                f"{prefix}0".upper(),
                "NA",
                "x" * 255,
                "x" * 256,
            ],
            MISSING_VALUES,
        )

    text = make_sampler(TEXTS, MISSING_VALUES, 0.2)
    count = make_sampler(VALID_COUNTS, INVALID_COUNTS, 0.04)
    date = make_sampler(VALID_DATES, INVALID_DATES)
    tracked_attribute = make_sampler(["one", " one", "One"], [None], 0.2)
    # Two 9e18 values overflow a bigint sum, and a single one overflows a rate calculation.
    huge_count = make_sampler(VALID_COUNTS, [*INVALID_COUNTS, *["9e18"] * 7], 0.15)
    return {
        CHANNELS: [
            make_id_sampler("c", 14),
            tracked_attribute,
            make_sampler(["k"], [None]),
            text,
            make_sampler(["t"], ["T"]),
            make_id_sampler("u", 25),
        ],
        VIDEOS: [
            make_id_sampler("v", 70),
            text,
            text,
            make_sampler(
                ["0", "239.995", "240", "1.2e3", "", "-0.0", "1e-400", ".005"],
                ["-0.001", "1e10", "2K", " "],
            ),
            count,
            make_sampler(["a, B,b", " ,Ä,ä\u3000,x y", "nan,b"], MISSING_VALUES, 0.2),
            huge_count,
            make_sampler(
                ["Music", "music", "News, Local"], ["UNKNOWN", *MISSING_VALUES], 0.2
            ),
            count,
            text,
            make_sampler(["True", "False"], [" TRUE ", "1", None], 0.3),
            make_id_sampler("c", 17),
            date,
        ],
        COMMENTS: [
            make_id_sampler("m", 350),
            text,
            text,
            make_id_sampler("c", 30),
            lambda: rng.choice(RELATIVE_TIMES),
            huge_count,
            make_id_sampler("v", 75),
            date,
        ],
    }


def _generate_feed_log(rng, feed, samplers, num_rows, batch_times):
    """Generate a feed log whose row numbers have gaps, can be negative and are independent of the batch."""
    return pa.table(
        {
            "row_no": pa.array(
                rng.sample(range(-num_rows, 2 * num_rows), num_rows), pa.int64()
            ),
            "batch_at": pa.array(
                [rng.choice(batch_times) for _ in range(num_rows)], pa.timestamp("us")
            ),
            **{
                name: pa.array([sampler() for _ in range(num_rows)], pa.string())
                for name, sampler in zip(feed.sources, samplers, strict=True)
            },
        }
    )


def generate_csv_file(rng, feed, samplers):
    """Generate correctly quoted CSV text with schema drift, ragged rows, blank lines and LF or CRLF line endings."""

    def format_row(values):
        def format_field(value):
            needs_quotes = any(char in value for char in ',"\r\n') or rng.random() < 0.1
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        return ",".join(format_field(value or "") for value in values)

    column_order = rng.sample(
        range(len(samplers)), len(samplers) - rng.choice([0, 0, 1, 3])
    )
    header = [rng.choice(["", "", " "]) + feed.headers[index] for index in column_order]
    header += rng.choice([[]] * 12 + [["Extra"], [header[0]], [""]])
    lines = [""] * rng.choice([0, 0, 0, 1]) + [format_row(header)]
    for _ in range(rng.randrange(6)):
        values = [samplers[index]() for index in column_order]
        lines.append(
            format_row(rng.choice([values] * 20 + [values[:2], [], [], [*values, ""]]))
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _generate_feed_files(rng, samplers_by_feed):
    files = [
        (feed.file_name, generate_csv_file(rng, feed, samplers_by_feed[feed]))
        for feed in FEEDS
        for _ in range(20)
    ]
    files += [
        files[0],
        ("videos.csv", ""),
        ("videos.csv", "\ufeff\r\n\n"),
        ("Videos.csv", files[25][1]),
    ]
    return pa.Table.from_pylist(
        [
            {
                "file_id": index - 5,
                "batch_at": rng.choice(BATCH_TIMES),
                "file_name": name,
                "csv_text": text,
            }
            for index, (name, text) in enumerate(files)
        ]
    )


def _generate_imported_star(rng):
    keys = [None, -1, *range(12)]
    ids = [None, "", "a", "A", "a "]
    times = [None, *BATCH_TIMES]
    scd_columns = {
        "effective_start": times,
        "effective_end": times,
        "is_current": [None, True, False],
    }
    versions = list(pa.array([None, 1, 2, 4], pa.int32()))
    choices_by_table = {
        "imported_channels": {
            "channel_sk": keys[:9],
            "channel_id": ids,
            "version": versions,
        }
        | scd_columns,
        "imported_videos": {"video_sk": keys[:9], "video_id": ids},
        "imported_facts": {
            "fact_key": keys,
            "video_sk": keys,
            "channel_sk": keys,
            "batch_at": times,
        },
    }
    return {
        name: pa.table(
            {"row_no": range(60)}
            | {
                column: rng.choices(values, k=60)
                for column, values in column_choices.items()
            }
        )
        for name, column_choices in choices_by_table.items()
    }
