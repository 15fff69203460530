"""PII detection and redaction.

Regex patterns reliably detect the standard formats. A character-level tagger scans each text in overlapping windows
to catch what the patterns miss, such as obfuscated addresses, national phone formats and mistyped card numbers.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.corpus import bounded_sample, checkpoint, text_or_empty, texts
from reelhouse.llm.pii_patterns import KINDS, Span, find_verified_spans
from reelhouse.llm.tagger import PADDING, Tagger, encode_text, train_tagger
from reelhouse.llm.tasks import (
    Columns,
    Slices,
    map_slices,
    run_start_mask,
    slice_batches,
)

WINDOW = 512
OVERLAP = 64
# Minimum length in characters of any PII value, e.g. "a@b.de".
MIN_SPAN = 6

_INFERENCE_BATCH_SIZE = 528
_TRAINING_WINDOW = 72
_TRAINING_BATCH_SIZE = 32


def fit_pii_tagger(
    examples: DataFrame, max_examples: int = 20_000, steps: int = 800
) -> Tagger:
    """Train a tagger on up to ``max_examples`` sampled short texts and their ``spans`` (``kind``, ``start``, ``end``).

    Null ``spans`` are treated as empty. With no examples, the tagger learns to predict no spans.
    """
    examples_df = checkpoint(examples.select(text_or_empty().alias("text"), "spans"))
    char_ids, tags = [encode_text(" " * _TRAINING_WINDOW)], [
        np.zeros(_TRAINING_WINDOW, np.int64)
    ]
    for text, spans in bounded_sample(examples_df, "text", max_examples).collect():
        char_ids.append(encode_text(text + "\n"))
        tags.append(np.zeros(len(text) + 1, np.int64))
        for span in spans or ():
            span_tags = tags[-1][span["start"] : span["end"]]
            kind_idx = KINDS.index(span["kind"])
            if not span_tags.any():
                span_tags[:1], span_tags[1:] = 2 * kind_idx + 1, 2 * kind_idx + 2
    char_ids, tags = np.concatenate(char_ids), np.concatenate(tags)

    def sample_batch(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        starts = rng.integers(
            len(char_ids) - _TRAINING_WINDOW + 1, size=_TRAINING_BATCH_SIZE
        )
        indices = np.arange(_TRAINING_WINDOW)[:, None] + starts
        return char_ids[indices], tags[indices]

    return train_tagger(sample_batch, len(KINDS), steps)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row, as code point offsets sorted by kind and start.

    A span is ``verified`` if a pattern detected it. Tagger spans never overlap verified spans or each other. Each
    row is processed independently and in full, so duplicate rows and null ids need no special handling and there
    is no shuffle. Null or empty text yields no spans.
    """

    def detect_in_batches(batches: Slices) -> Iterator[Columns]:
        for batch in batches:
            yield [batch["doc_id"], detect_spans(batch["text"].to_pylist(), tagger)]

    span_schema = "struct<kind: string, start: int, end: int, verified: boolean>"
    return map_slices(
        texts(docs), detect_in_batches, f"doc_id long, spans array<{span_schema}>"
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows are kept. Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    @F.arrow_udf("string")
    def redact_udf(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for batch in slice_batches([pa.record_batch([column], ["text"])]):
            raw_texts = batch["text"].to_pylist()
            spans_per_doc = detect_spans([text or "" for text in raw_texts], tagger)
            chunks.append(
                pa.array(map(_redact_spans, raw_texts, spans_per_doc), pa.string())
            )
        return pa.concat_arrays(chunks)

    return docs.withColumn("text", redact_udf(F.col("text").cast("string")))


def detect_spans(
    documents: list[str], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each document as (kind, start, end, verified) tuples."""
    spans_per_doc = []
    for text, candidates in zip(
        documents, _predict_candidate_spans(documents, tagger), strict=True
    ):
        verified = find_verified_spans(text)
        spans = [
            *((*span, True) for span in verified),
            *((*span, False) for span in resolve_span_overlaps(candidates, verified)),
        ]
        spans_per_doc.append(
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        )
    return spans_per_doc


def _predict_candidate_spans(
    documents: list[str], tagger: Tagger
) -> list[list[tuple[Span, float]]]:
    """Decode the scored windows and return the weighted candidate spans of each document.

    Spans entirely within a window's outer half of an overlap are skipped, as the adjacent window has more context.
    """
    candidates: list[list[tuple[Span, float]]] = [[] for _ in documents]
    for batch in batched(
        _score_candidate_windows(documents, tagger), _INFERENCE_BATCH_SIZE
    ):
        windows, scores = zip(*batch, strict=True)
        for (size, doc_idx, offset), (tags, margins) in zip(
            windows, tagger.decode(scores), strict=True
        ):
            core_start = OVERLAP // 2 if offset else 0
            core_end = (
                size - OVERLAP // 2 if offset + size < len(documents[doc_idx]) else size
            )
            boundaries = np.flatnonzero(
                run_start_mask((tags + 1) // 2) | (tags % 2 == 1)
            ).tolist()
            for start, end in zip(boundaries, boundaries[1:], strict=False):
                if tags[start] and end > core_start and start < core_end:
                    span = Span(
                        KINDS[(tags[start] - 1) // 2], offset + start, offset + end
                    )
                    candidates[doc_idx].append((span, float(margins[start:end].sum())))
    return candidates


def _score_candidate_windows(
    documents: list[str], tagger: Tagger
) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
    """Score windows in length-sorted batches, yielding ((size, doc_idx, start), scores) for those that may have PII."""
    char_ids = [encode_text(text) for text in documents]
    windows = [
        (min(WINDOW, len(text) - start), doc_idx, start)
        for doc_idx, text in enumerate(documents)
        for start in range(0, max(len(text) - OVERLAP, bool(text)), WINDOW - OVERLAP)
    ]
    for batch in batched(sorted(windows, reverse=True), _INFERENCE_BATCH_SIZE):
        padded = np.full((len(batch), batch[0][0] + 1), PADDING, np.uint8)
        for row, (size, doc_idx, start) in zip(padded, batch, strict=True):
            row[:size] = char_ids[doc_idx][start : start + size]
        for idx, scores in tagger.screen(np.ascontiguousarray(padded.T)):
            yield batch[idx], scores


def resolve_span_overlaps(
    candidates: list[tuple[Span, float]], verified: list[Span]
) -> list[Span]:
    """Select non-overlapping spans for a document from the weighted candidates of all its windows.

    Overlapping spans of the same kind refer to one value and are merged. Among those that overlap no ``verified``
    span, weighted interval scheduling selects the maximum-weight disjoint set. Ties go to earlier spans.
    """
    if not candidates:
        return []
    merged: list[tuple[Span, float]] = []
    for span, weight in sorted(candidates):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_weight = merged.pop()
            new_fraction = max(span.end - prev_span.end, 0) / (span.end - span.start)
            span, weight = (
                prev_span._replace(end=max(prev_span.end, span.end)),
                prev_weight + new_fraction * weight,
            )
        merged.append((span, weight))
    verified_mask = np.zeros(max(span.end for span, _ in merged), bool)
    for span in verified:
        verified_mask[span.start : span.end] = True
    eligible = sorted(
        (span.end, span, weight)
        for span, weight in merged
        if span.end - span.start >= MIN_SPAN
        and not verified_mask[span.start : span.end].any()
    )
    ends = [end for end, _, _ in eligible]
    best_weights = [0.0]
    for _, span, weight in eligible:
        best_weights.append(
            max(best_weights[-1], weight + best_weights[bisect_right(ends, span.start)])
        )
    selected, remaining = [], len(eligible)
    while remaining:
        if best_weights[remaining] > best_weights[remaining - 1]:
            selected.append(eligible[remaining - 1][1])
            remaining = bisect_right(ends, selected[-1].start)
        else:
            remaining -= 1
    return selected[::-1]


def _redact_spans(
    text: str | None, spans: list[tuple[str, int, int, bool]]
) -> str | None:
    if not spans:
        return text
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
