"""Test secret detection against a Python regex reference implementation. All credentials are fake."""

import math
import re
from collections import Counter
from random import Random

from reelhouse.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, find_secrets
from tests.llm.support import EDGE_CASE_ROWS, to_sorted_tuples, make_corpus

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def reference_secret_spans(text):
    findings = [
        ("assign", match)
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    for name, alphabet, window_size, min_bits in CHARACTER_CLASSES:
        for match in re.finditer(f"[{re.escape(alphabet)}]+", text):
            max_entropy = max(
                (
                    entropy(match[0][start : start + window_size])
                    for start in range(len(match[0]) - window_size + 1)
                ),
                default=0,
            )
            if round(max_entropy, 6) >= min_bits and not any(
                re.search(pattern, match[0]) for pattern in ALLOW_LIST
            ):
                findings.append((name, match))
    return sorted(
        ((kind, *match.span()) for kind, match in findings), key=lambda span: span[1]
    )


def run_secret_scan(spark, rows):
    return to_sorted_tuples(
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(make_corpus(spark, rows)).collect()
    )


def test_matches_reference_on_random_and_edge_case_rows(spark):
    rng = Random(0)

    def generate_fragment():
        random_chars = "".join(
            rng.choices(
                rng.choice(CHARACTER_CLASSES).alphabet[: rng.choice([4, 16, 99])], k=45
            )
        )
        literals = [
            "Token",
            "API_KEY",
            "paſſword",
            "=",
            ": ",
            '"',
            "AKIA",
            " ",
            " ",
            "😀",
            "\n",
            "token=abc",
            "secret=",
        ]
        return rng.choice(
            [
                rng.choice(literals),
                rng.choice(literals),
                random_chars[: rng.randint(3, 45)],
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(size))
        for size in [*range(150), 5_000]
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[99]), *EDGE_CASE_ROWS]
    assert run_secret_scan(spark, rows) == to_sorted_tuples(
        (doc_id, reference_secret_spans(text or "")) for doc_id, text in rows
    )


def test_spans_match_hand_computed_values(spark):
    texts = [
        "😀 passwd: 'hunter2'",
        "token=token: longvalue",
        "a" * 50 + "q7Zr2LwX9bKt4VnY8sHd3MfP" + "a" * 50,
        "3f2b8c1e-9d4a-4e7f-b6c5-0a1d2e3f4b5c EXAMPLEq7Zr2LwX9bKt4VnY8sHd docs/2024/quick-brown-fox-jumps",
    ]
    expected = [
        [("assign", 2, 18)],
        [],
        [("entropy_base64", 0, 124), ("hex", 74, 124)],
        [],
    ]
    expected[2].insert(0, ("hex", 0, 50))
    assert run_secret_scan(spark, list(enumerate(texts))) == list(enumerate(expected))


def test_handles_empty_corpus(spark):
    assert run_secret_scan(spark, []) == []
