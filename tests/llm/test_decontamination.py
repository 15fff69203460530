"""Test benchmark overlap detection against a brute-force sliding-window search."""

import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from reelhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text("a", 13)),
    (2, generate_text("b", 40)),
    (3, generate_text("c", 9)),
    (4, generate_text("d", 7)),
]
BENCHMARK_ITEMS += [(5, None), (None, generate_text("e", 20))]


def replace_words(text, positions):
    return " ".join(
        "changed" if index in positions else word
        for index, word in enumerate(text.split())
    )


TEXTS = [
    *(
        replace_words(BENCHMARK_ITEMS[0][1], positions)
        for num_edits in (2, 3)
        for positions in combinations(range(13), num_edits)
    ),
    f"{generate_text(1, 30)} {BENCHMARK_ITEMS[1][1].upper().replace(' ', ', ')}! {generate_text(2, 30)}",
    " ".join(BENCHMARK_ITEMS[1][1].split()[10:23])
    + " "
    + generate_text(3, 20)
    + " "
    + BENCHMARK_ITEMS[1][1],
    f"{generate_text(4, 9)} {' '.join(BENCHMARK_ITEMS[1][1].split()[5:15])} {generate_text(5, 9)}",
    *(f"{generate_text(6, 3)} {item}" for _, item in BENCHMARK_ITEMS),
    replace_words(BENCHMARK_ITEMS[2][1], [8]),
    f"{generate_text(7, 20_000)} {BENCHMARK_ITEMS[0][1]}",
]
ROWS = [
    *enumerate(TEXTS),
    (0, TEXTS[0]),
    (None, BENCHMARK_ITEMS[1][1]),
    *EDGE_CASE_ROWS,
]


def brute_force_matches():
    def hash_words(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    match_starts = {}
    for doc_id, text in set(ROWS):
        for item_id, item in BENCHMARK_ITEMS:
            doc_hashes = hash_words(text)
            item_hashes = hash_words(item)
            if 8 <= (width := min(len(item_hashes), 13)) <= len(doc_hashes):
                mismatches = (
                    sliding_window_view(doc_hashes, width)[:, None]
                    != sliding_window_view(item_hashes, width)
                ).sum(2)
                for start, item_start in np.argwhere(
                    mismatches <= 2 * (width == 13)
                ).tolist():
                    match_starts.setdefault(
                        (doc_id, item_id, start - item_start, width), []
                    ).append(start)
    return to_sorted_tuples(
        (doc, item, min(starts), max(starts) + n, min(starts) - offset)
        for (doc, item, offset, n), starts in match_starts.items()
    )


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]], "item_id long, text string"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_finds_all_overlaps_with_and_without_broadcast(
    spark, items, max_broadcast_bytes
):
    assert (
        to_sorted_tuples(
            find_overlaps(
                make_corpus(spark, ROWS), items, max_broadcast_bytes=max_broadcast_bytes
            )
        )
        == brute_force_matches()
    )


def test_flag_and_drop_contaminated_are_consistent(spark, items):
    clean_rows = [
        (1, generate_text(1, 50)),
        (2, None),
        (None, ""),
        (3, BENCHMARK_ITEMS[3][1]),
        (3, BENCHMARK_ITEMS[3][1]),
    ]
    docs_df = make_corpus(
        spark, [*clean_rows, (1, f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}")]
    )
    expected_flags = [
        *((doc_id, False, 0, 0) for doc_id, _ in clean_rows),
        (1, True, 2, 40),
    ]
    assert to_sorted_tuples(flag_contaminated(docs_df, items)) == to_sorted_tuples(
        expected_flags
    )
    assert to_sorted_tuples(drop_contaminated(docs_df, items)) == to_sorted_tuples(
        make_corpus(spark, clean_rows)
    )


def test_handles_empty_tables(spark, items):
    assert flag_contaminated(make_corpus(spark, []), items).collect() == []
    assert drop_contaminated(make_corpus(spark, ROWS[:3]), items.limit(0)).count() == 3


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError):
        OverlapRule(masks=("111111",))
