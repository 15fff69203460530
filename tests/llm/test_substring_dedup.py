"""Test substring deduplication against a brute-force reference that tracks every window seen."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.burrows_wheeler import bounded_lcp, suffix_array
from reelhouse.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)


def brute_force_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        flags = ["k"] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                flags[start : start + min_length] = "r" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, flag in zip(data, flags, strict=True) if flag == "k"
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            ("k" + "".join(flags)).count("kr"),
            retained_bytes,
        )
    return to_sorted_tuples(results[row] for row in rows)


def run_substring_dedup(spark, rows, min_length, **options):
    results = remove_repeats(make_corpus(spark, rows), min_length, **options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept)) for row in results
    )


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 20)
)
def test_bounded_lcp_is_exact_up_to_limit(values, limit):
    text = np.array(values, np.uint8)
    suffix_order = suffix_array(text, limit)
    prefixes = [(values * (limit + 1))[start : start + limit] for start in suffix_order]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(prefixes, prefixes[1:], strict=False)
        ),
    ]
    assert bounded_lcp(text[suffix_order - 1], limit).tolist() == expected


def test_matches_brute_force_on_repetitive_text_and_edge_cases(spark):
    passage = generate_text("passage", 60)
    line = generate_text("line", 12)
    original = generate_text("original", 300)
    texts = [
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 5)}"
            for n in range(1, 9)
        ),
        *(
            f"{generate_text(n % 7, 15)} {line} {generate_text(n % 5, 15)}"
            for n in range(40)
        ),
        *(original[: 37 * n] + "#" + original[37 * n :] for n in range(40)),
        *[generate_text("copy", 80)] * 50,
        *("a" * size for size in (99, 100, 101, 102, 103, 104, 105, 3000)),
        "xyz" * 40,
        "é" * 51,
        generate_text("self", 20) * 2,
        generate_text("long", 40_000)[32_000:70_000],
    ]
    rows = [*zip(range(len(texts), 0, -1), texts, strict=True), *EDGE_CASE_ROWS]
    assert run_substring_dedup(spark, rows, 100, crowd=4) == brute_force_dedup(
        rows, 100
    )


def test_small_alphabet_matches_do_not_cross_document_boundaries(spark):
    rng = np.random.default_rng(1)
    rows = [(n, "".join(rng.choice(list("ab"), rng.integers(60)))) for n in range(150)]
    assert run_substring_dedup(spark, rows, 13) == brute_force_dedup(rows, 13)


def test_handles_empty_corpus(spark):
    assert run_substring_dedup(spark, [], 100) == []


def test_rejects_invalid_min_length(spark):
    with pytest.raises(ValueError):
        remove_repeats(make_corpus(spark, []), 1)
