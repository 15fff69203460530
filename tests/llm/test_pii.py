"""Test PII patterns and the tagger's numerical correctness and held-out accuracy. All values are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.pii import (
    OVERLAP,
    WINDOW,
    find_pii,
    fit_pii_tagger,
    detect_spans,
    resolve_span_overlaps,
    redact_pii,
)
from reelhouse.llm.pii_examples import generate_weak_examples
from reelhouse.llm.pii_patterns import Span, find_verified_spans
from reelhouse.llm.tagger import (
    PADDING,
    Tagger,
    best_span_gain,
    loss_and_gradients,
    lstm_steps,
    init_tagger,
    viterbi,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)

FRAGMENTS = [*"a@.+- (é7", "1.2", ".0255", ".256", "@b.c", "4111 1111", "1111", "+49"]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        generate_weak_examples(
            make_corpus(
                spark,
                [*((n, generate_text(n, 100)) for n in range(600)), *EDGE_CASE_ROWS],
            )
        )
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20))
def test_patterns_match_reference_implementation(fragments):
    assert find_verified_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_verified_spans(
            "a" * 500_000 + "@ " + "9" * 500_000 + ".1.1.1 " + "1" * 500_000
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    small_tagger = Tagger(
        *(
            weights + rng.normal(0, 0.3, weights.shape)
            for weights in init_tagger(2, rng, 3, 2)
        )
    )
    tags = np.array([[0, 4], [1, 0], [2, 3], [2, 4], [0, 1]])
    batch = rng.integers(4, size=(5, 2)), tags, rng.normal(size=(2, 3, 2))
    loss, gradients, _ = loss_and_gradients(small_tagger, *batch)
    for name, weights, gradient in zip(
        Tagger._fields, small_tagger, gradients, strict=True
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        perturbed_loss = loss_and_gradients(
            small_tagger._replace(**{name: weights + step}), *batch
        )[0]
        assert perturbed_loss - loss == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_viterbi_finds_best_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert np.array_equal(
        viterbi(emissions, transitions), paths[path_scores.argmax(axis=0)].T
    )


def test_span_gain_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    transitions = (
        init_tagger(2, rng)._replace(transitions=rng.normal(size=(5, 5))).moves()
    )
    emissions = rng.normal(size=(8, 5, 2000))
    emissions[:, 0] += rng.uniform(0, 6, 2000)
    emissions[-1, 0] = 1e4
    is_candidate = best_span_gain(emissions, transitions) > 0
    emissions[0] += transitions[0][:, None]
    has_span = viterbi(emissions, transitions).any(axis=0)
    assert has_span.any() and is_candidate[has_span].all() and not is_candidate.all()


def test_padded_window_emissions_match_training_emissions():
    untrained_tagger = init_tagger(2, np.random.default_rng(0))
    symbols = np.arange(40, 50)[:, None]
    padded = np.pad(symbols, ((0, 5), (0, 0)), constant_values=PADDING)
    assert np.allclose(
        untrained_tagger.emissions(padded)[:10],
        untrained_tagger.emissions(symbols),
        atol=1e-6,
    )
    direction_scores = untrained_tagger.readout @ np.array(
        [hidden for *_, hidden in lstm_steps(untrained_tagger, symbols)]
    )
    assert np.allclose(
        untrained_tagger.emissions(symbols),
        direction_scores[:, 0] + direction_scores[::-1, 1],
        atol=1e-6,
    )


def test_resolves_span_overlaps_by_total_weight():
    partial_spans = [(Span("email", 0, 12), 5.0), (Span("email", 8, 20), 5.0)]
    conflicting_spans = [
        (Span("ip", 30, 40), 4.0),
        (Span("card", 35, 50), 7.0),
        (Span("phone", 45, 55), 4.0),
    ]
    discarded_spans = [(Span("ssn", 60, 62), 9.0), (Span("ip", 70, 80), 9.0)]
    resolved_spans = resolve_span_overlaps(
        partial_spans + conflicting_spans + discarded_spans, [Span("card", 79, 95)]
    )
    assert resolved_spans == [("email", 0, 20), ("ip", 30, 40), ("phone", 45, 55)]


def test_held_out_accuracy(spark, tagger):
    examples = generate_weak_examples(
        make_corpus(spark, [(n, generate_text(n, 100)) for n in range(5000, 5060)])
    ).collect()
    expected = {
        (index, *span) for index, row in enumerate(examples) for span in row.spans
    }
    predictions = detect_spans([row.text for row in examples], tagger)
    actual = {
        (index, *span[:3]) for index, spans in enumerate(predictions) for span in spans
    }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_detects_value_once_across_window_boundaries(tagger):
    value = "(555) 010-4477"
    starts = range(WINDOW - OVERLAP - 20, WINDOW + 5)
    texts = [
        f"{generate_text(1, 200)[: start - 1]} {value} {generate_text(2, 200)}"
        for start in starts
    ]
    assert detect_spans(texts, tagger) == [
        [("phone", start, start + len(value), False)] for start in starts
    ]


def test_redaction_changes_only_pii(spark, tagger):
    pii_text = "😀 to jo@mail.example.org, from 10.0.0.1 and 4111 1111 1111 1111 the 555-010-4477 of"
    redacted_text = "😀 to [EMAIL], from [IP] and [CARD] the [PHONE] of"
    rows, expected = (
        [(1, text), (2, f"{generate_text(1, 9000)} {text}"), *EDGE_CASE_ROWS]
        for text in (pii_text, redacted_text)
    )
    assert to_sorted_tuples(
        redact_pii(make_corpus(spark, rows), tagger)
    ) == to_sorted_tuples(make_corpus(spark, expected))
    assert to_sorted_tuples(
        find_pii(make_corpus(spark, EDGE_CASE_ROWS), tagger)
    ) == to_sorted_tuples((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)


def test_handles_empty_corpus(spark):
    empty_corpus_tagger = fit_pii_tagger(
        generate_weak_examples(make_corpus(spark, [])), steps=50
    )
    assert find_pii(make_corpus(spark, []), empty_corpus_tagger).collect() == []
    assert detect_spans([generate_text(1, 200)], empty_corpus_tagger) == [[]]
