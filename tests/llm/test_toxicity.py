"""Test maximal segments against brute force and the toxicity model on held-out documents. Insults are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.segments import fit_null_distribution, find_maximal_segments
from reelhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text

INSULTS = ["grok", "snarf", "blorp", "wug"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_max_segments(scores, start, stop):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, stop + 1), 2)
    ]
    total, _, left, right = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_max_segments(scores, start, left),
        (left, right, total),
        *reference_max_segments(scores, right, stop),
    ]


def generate_toxic_text(seed):
    rng = Random(seed)
    words = generate_text(seed, 120).split()
    for _ in range(4):
        words.insert(rng.randrange(120), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 120))
        for n in range(400)
    ]
    near_duplicates = [
        (1000 + n, f"{generate_toxic_text('copied')} {n}") for n in range(100)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        *((n, 1) for n, _ in near_duplicates),
    ]
    edge_case_labels = [
        (None, 1),
        (901, 1),
        (902, None),
        (905, 0),
        (905, 0),
        (906, 0),
        (5555, 1),
    ]
    docs_df = make_corpus(spark, rows + near_duplicates + EDGE_CASE_ROWS)
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=25))
def test_maximal_segments_match_reference(scores):
    positive_scores = [
        (index, score) for index, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, -1) == reference_max_segments(
        scores, 0, len(scores)
    )


def test_null_distribution_matches_empirical_tail_probability():
    scores = 2 + np.random.default_rng(0).exponential(2, 5_000)
    null_dist = fit_null_distribution(scores.tolist(), 1_000_000, 2)
    assert null_dist.p_value(8, 100) == pytest.approx(
        (scores >= 8).sum() / 10_000, rel=0.15
    )
    assert (
        null_dist.surprise([], 0)
        == 0
        < null_dist.surprise([8], 100)
        < null_dist.surprise([8, 8], 100)
    )


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert sorted(model.lexicon.log_odds) == sorted(INSULTS)


def test_classifies_held_out_documents(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 120))
        for n in range(2000, 2100)
    ]
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in score_toxicity(make_corpus(spark, rows), model).collect()
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"İ😀 {generate_text(1, 9000)} Grok, you wug blorp! {generate_text(2, 9000)} snarf snarf SNARF"
    passages = score_toxicity(make_corpus(spark, [(1, text)]), model).first().passages
    assert [text[passage.start : passage.end] for passage in passages] == [
        "Grok, you wug blorp",
        "snarf snarf SNARF",
    ]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored = score_toxicity(make_corpus(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 and not row.passages for row in scored
    )


def test_fit_and_score_handle_empty_inputs(spark):
    empty_model = fit_toxicity(
        make_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_corpus(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(make_corpus(spark, [(1, generate_toxic_text(1))]), empty_model)
        .first()
        .score
        < 0.5
    )
