"""Passage- and document-level toxicity detection, trained on document-level labels only.

Tokens that are significantly more frequent in toxic documents are scored by their log-odds; all others share one
small negative score. Every maximal scoring segment is a candidate passage. A null distribution of segment scores is
fitted on clean documents, and logistic regression converts a document's surprise under that distribution into a
probability. Both are fitted on out-of-fold scores, so no document is scored by a lexicon that was trained on it.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.binding import let
from reelhouse.llm.corpus import bounded_sample, checkpoint, texts
from reelhouse.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    fit_null_distribution,
    find_maximal_segments,
)
from reelhouse.llm.tasks import Columns, Slices, map_rows, map_slices, iter_rows
from reelhouse.operators.ordering import first_per_group

FOLDS = 5
# Pseudocount per token, split between the classes in proportion to their size.
PRIOR_STRENGTH = 2.0
MIN_LOG_ODDS = 2.5
# Minimum log-likelihood ratio for a token to enter the lexicon, against the null hypothesis of equal class rates.
MIN_EVIDENCE = 8.0

_TOKEN = re.compile(r"\w+")
_MIN_HASHES = 3


class Lexicon(NamedTuple):
    """The log-odds of toxic tokens, and the ``background`` score for all other tokens."""

    log_odds: dict[str, float]
    background: float

    def segments(self, tokens: list[str]) -> list[Segment]:
        """Return the maximal scoring segments of a token sequence."""
        scores = self.log_odds
        return find_maximal_segments(
            [(i, scores[token]) for i, token in enumerate(tokens) if token in scores],
            self.background,
        )


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of its segment scores and a logistic model over ``log(1 + surprise)``."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_tokens: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id``, ``toxic``), sampled down to at most ``max_documents``.

    The lexicon has at most ``max_tokens`` entries. Null labels and ids are ignored, and an id with several labels
    is toxic if any of them is. Near-duplicates count once, so that a heavily duplicated text cannot inflate the
    scores of its benign tokens. If either class has no examples, the lexicon is empty and all texts score the same.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sample = bounded_sample(
        labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic")),
        "doc_id",
        max_documents,
    )
    labelled = checkpoint(texts(docs).join(F.broadcast(sample), "doc_id"))
    examples = checkpoint(
        _deduplicate_examples(labelled).select(
            "text", "toxic", F.pmod(F.hash("text"), F.lit(FOLDS))
        )
    )
    tokens, counts, totals = _count_candidates(examples, max_tokens)
    all_counts = counts.sum(1)
    all_totals = totals.sum(0)
    lexicons = [
        _build_lexicon(tokens, all_counts - counts[:, fold], all_totals - totals[fold])
        for fold in range(FOLDS)
    ]
    lexicons_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(lexicon) for lexicon in lexicons]
    )

    def score_out_of_fold(text: str, toxic: bool, fold: int) -> Iterator[tuple]:
        doc_tokens = _tokenize(text)
        yield toxic, len(doc_tokens), [
            segment.score
            for segment in Lexicon(*lexicons_bc.value[fold]).segments(doc_tokens)
        ]

    scored_rows = sorted(
        map_rows(
            examples,
            score_out_of_fold,
            "toxic boolean, size long, scores array<double>",
        ).collect()
    )
    clean_rows = [row for row in scored_rows if not row.toxic]
    null_dist = fit_null_distribution(
        [score for row in clean_rows for score in row.scores],
        sum(row.size for row in clean_rows),
        MIN_LOG_ODDS,
    )
    log_surprises = np.log1p(
        [null_dist.surprise(row.scores, row.size) for row in scored_rows]
    )
    coefficients = _fit_logistic(
        log_surprises, np.array([row.toxic for row in scored_rows], float)
    )
    return ToxicityModel(
        _build_lexicon(tokens, all_counts, all_totals), null_dist, *coefficients
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the toxic ``passages`` for each input row.

    A passage has ``start`` and ``end`` offsets in code points, its ``log_odds`` and a ``p_value`` of at most
    ``significance``. Each row is scored independently on its full text, so duplicate rows and null ids need no
    special handling and there is no shuffle. A null or empty text has no passages and gets the same score as any
    text without toxic tokens.
    """
    log_odds_bc = docs.sparkSession.sparkContext.broadcast(model.lexicon.log_odds)
    background, (null_dist, intercept, slope) = model.lexicon.background, model[1:]

    def score_document(doc_id: int | None, text: str) -> Iterator[tuple]:
        tokens = _tokenize(text)
        segments = Lexicon(log_odds_bc.value, background).segments(tokens)
        logit = intercept + slope * math.log1p(
            null_dist.surprise([segment.score for segment in segments], len(tokens))
        )
        significant = [
            (*segment, p)
            for segment in segments
            if (p := null_dist.p_value(segment.score, len(tokens))) <= significance
        ]
        spans = [match.span() for match in _TOKEN.finditer(text)] if significant else []
        passages = [
            (spans[start][0], spans[stop - 1][1], log_odds, p)
            for start, stop, log_odds, p in significant
        ]
        yield doc_id, (1 + math.tanh(logit / 2)) / 2, passages

    passage_type = "struct<start: int, end: int, log_odds: double, p_value: double>"
    return map_rows(
        texts(docs),
        score_document,
        f"doc_id long, score double, passages array<{passage_type}>",
    )


def _tokenize(text: str) -> list[str]:
    return " ".join(_TOKEN.findall(text)).lower().split()


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one row per id, then drop near-duplicates that share a word-trigram MinHash with a smaller id."""

    def compute_signature(words: Column) -> Column:
        trigrams = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        seeds = F.sequence(F.lit(1), F.lit(_MIN_HASHES))
        full_trigrams = F.slice(trigrams, 1, F.greatest(F.size(words) - 2, F.lit(1)))
        return let(
            full_trigrams,
            lambda hashes: F.transform(seeds, lambda seed: _minhash(hashes, seed)),
        )

    key_cols = ["doc_id", F.xxhash64("text").alias("text_hash")]
    signatures = labelled.select(
        *key_cols, let(F.split("text", r"\s+"), compute_signature).alias("min_hashes")
    )
    deduped = first_per_group(signatures, ["doc_id"], ["text_hash"])
    for index in range(_MIN_HASHES):
        deduped = first_per_group(
            deduped.withColumn("family", F.col("min_hashes")[index]),
            ["family"],
            ["doc_id"],
        )
    deduped_keys = F.broadcast(deduped.select("doc_id", "text_hash"))
    return (
        labelled.select(*key_cols, "text", "toxic")
        .join(deduped_keys, deduped_keys.columns)
        .select("text", "toxic")
        .distinct()
    )


def _minhash(hashes: Column, seed: Column) -> Column:
    return F.array_min(F.transform(hashes, lambda value: F.xxhash64(seed, value)))


def _count_candidates(
    examples: DataFrame, max_tokens: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the top candidate toxic tokens, their counts by fold and class, and the totals over all tokens."""
    count_cols = [f"cell_{index}" for index in range(2 * FOLDS)]
    counts = checkpoint(
        map_slices(examples, _count_tokens, "token string, cell int, documents int")
        .groupBy("token")
        .agg(
            *(
                F.sum(F.expr(f"if(cell = {index}, documents, 0)")).alias(name)
                for index, name in enumerate(count_cols)
            )
        )
    )
    totals = np.array(
        [total or 0 for total in counts.groupBy().sum(*count_cols).first()]
    ).reshape(FOLDS, 2)
    clean, toxic = (sum(map(F.col, count_cols[label::2])) for label in (0, 1))
    clean_total, toxic_total = totals.sum(0).astype(float).tolist()
    candidates = counts.filter(
        (toxic > 1)
        & (toxic * clean_total > math.exp(MIN_LOG_ODDS) / 2 * clean * toxic_total)
    )
    rows = candidates.orderBy(toxic.desc(), "token").limit(max_tokens).collect()
    return (
        [row.token for row in rows],
        np.array([row[1:] for row in rows]).reshape(-1, FOLDS, 2),
        totals,
    )


def _count_tokens(batches: Slices) -> Iterator[Columns]:
    """Count document frequencies by fold and class, so that repetition within a text adds no weight."""
    for batch in batches:
        counts_by_cell: defaultdict[int, Counter] = defaultdict(Counter)
        for text, toxic, fold in iter_rows(batch):
            counts_by_cell[2 * fold + toxic].update(set(_tokenize(text)))
        for cell, counts in counts_by_cell.items():
            yield [list(counts), np.full(len(counts), cell), list(counts.values())]


def _build_lexicon(
    tokens: list[str], counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon of posterior log-odds under a Dirichlet prior from per-token and total (clean, toxic) counts."""
    if not totals.all():
        return Lexicon({}, -1.0)
    class_proportions = totals / totals.sum()
    prior = PRIOR_STRENGTH * class_proportions
    clean_rate, toxic_rate = ((counts + prior) / (totals + prior * (len(tokens) + 1))).T
    log_odds = np.log(toxic_rate / clean_rate)
    expected = np.maximum(counts.sum(1, keepdims=True), 1) * class_proportions
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
    selected = np.flatnonzero(
        (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    background = math.log(
        (1 - toxic_rate[selected].sum()) / (1 - clean_rate[selected].sum())
    )
    return Lexicon(
        {tokens[index]: float(log_odds[index]) for index in selected}, background
    )


def _fit_logistic(feature: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the intercept and slope with bounded Newton steps, under a weak prior that toxic documents are rare."""
    design = np.column_stack([np.ones(len(feature)), feature])
    prior = np.array([-2.0, 1.0])
    precision = 0.1
    weights = prior.copy()
    for _ in range(100):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + precision * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (predicted - labels) + precision * (weights - prior)
        )
        weights -= step / max(1.0, np.abs(step).max())
    return weights.tolist()
