"""Extract the main text from web pages.

Boosted trees predict the log-odds that each node contains main text. A node can only contain main text if its
parent does, so the prediction for a page is the highest-scoring set of nodes that includes all their ancestors.
"""

from collections.abc import Iterator
from itertools import compress, pairwise
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from reelhouse.llm.corpus import bounded_sample, checkpoint, text_or_empty
from reelhouse.llm.dom import HINT_BITS, TEXT, Forest, Page
from reelhouse.llm.layouts import LayoutGenerator
from reelhouse.llm.tasks import Columns, Slices, map_rows, map_slices
from reelhouse.session import repartition_for_fanout

_NODE_FIELDS = "features binary, label boolean"
_PAGE_SLICE_BYTES = 1 << 20


def annotated_nodes(pages: DataFrame) -> DataFrame:
    """Build training nodes from ``html`` annotated with ``data-main="1"`` (main content) and ``"0"`` (exclusions)."""

    def label_nodes(html: str) -> Iterator[tuple]:
        forest = Forest([Page(html)])
        return _labelled_nodes(forest, forest.labels)

    return map_rows(pages.select(text_or_empty("html")), label_nodes, _NODE_FIELDS)


def self_labelled_nodes(
    pages: DataFrame, max_pages: int = 250, layouts_per_page: int = 4
) -> DataFrame:
    """Build weakly labelled training nodes from a sample of at most ``max_pages`` unannotated pages.

    Text inside ``<article>`` or ``<main>`` with no boilerplate hint is labelled as main text. For augmentation, that
    text (or all of the page's text, if there is none) is also rendered in ``layouts_per_page`` synthetic layouts.
    """

    def label_nodes(html: str) -> Iterator[tuple]:
        forest = Forest([Page(html)])
        in_landmark = forest.inherited(
            forest.has_tag("article") | forest.has_tag("main")
        )
        hints = forest.inherited(forest.hints) & ~(
            HINT_BITS["header"] * forest.inherited(forest.has_tag("h1"))
        )
        is_main = in_landmark & (hints == HINT_BITS["content"])
        if is_main.any():
            yield from _labelled_nodes(forest, is_main)
        if blocks := [
            text
            for text in compress(forest.texts, is_main | ~is_main.any())
            if text.strip()
        ]:
            generator = LayoutGenerator(blocks, Random(html))
            for _ in range(layouts_per_page):
                variant = Forest([Page(generator.page())])
                yield from _labelled_nodes(variant, variant.labels)

    sample = bounded_sample(
        pages.select(text_or_empty("html").alias("html")), "html", max_pages
    )
    return map_rows(repartition_for_fanout(sample), label_nodes, _NODE_FIELDS)


def fit_extractor(nodes: DataFrame, max_nodes: int = 100_000) -> BoostedTrees:
    """Fit boosted trees on up to ``max_nodes`` distinct training nodes. A model fit on no nodes drops all text."""
    sample = bounded_sample(
        checkpoint(nodes.distinct()), "features", max_nodes
    ).toArrow()
    num_features = len(Forest([Page("")]).features())
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.uint8
    ).reshape(-1, num_features)
    return fit_boosted_trees(
        np.ascontiguousarray(features.T), sample["label"].to_numpy()
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

    Character references are decoded, blocks are joined in document order, and whitespace is collapsed to single
    spaces. Each page is processed independently and in full, so duplicate rows and null ids need no special handling
    and there is no shuffle. Null, empty and all-boilerplate pages yield an empty string, as does a keep/drop tie.
    """

    def extract(batches: Slices) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["page_id"],
                batch["url"],
                predict_main_texts(batch["html"].to_pylist(), model),
            ]

    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return map_slices(
        df, extract, "page_id long, url string, text string", _PAGE_SLICE_BYTES
    )


def predict_main_texts(html_pages: list[str], model: BoostedTrees) -> list[str]:
    """Predict the main text of each page in a non-empty list."""
    forest = Forest([Page(html) for html in html_pages])
    keep_mask = select_best_subtrees(forest, model.log_odds(forest.features())).tolist()
    # Replace dropped text with a space so the surrounding words stay separated.
    texts = [
        text if keep else text and " "
        for text, keep in zip(forest.texts, keep_mask, strict=True)
    ]
    return [
        " ".join("".join(texts[start:stop]).split())
        for start, stop in pairwise(forest.bounds)
    ]


def select_best_subtrees(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring set of nodes in which every selected node's parent is also selected."""
    best_scores = log_odds.astype(float)
    for nodes in reversed(forest.generations):
        np.add.at(best_scores, forest.parents[nodes], np.maximum(best_scores[nodes], 0))
    return forest.inherited(best_scores > 0, np.logical_and)


def _labelled_nodes(forest: Forest, is_main: np.ndarray) -> Iterator[tuple]:
    has_main_text = forest.subtree_sums(is_main & forest.has_tag(TEXT)) > 0
    return zip(
        map(np.ndarray.tobytes, forest.features().T),
        has_main_text.tolist(),
        strict=True,
    )
