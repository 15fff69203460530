"""Test main-text extraction on hand-written pages not seen in training. All page content is synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.boosting import fit_boosted_trees
from reelhouse.llm.dom import Forest, Page
from reelhouse.llm.html_extraction import (
    annotated_nodes,
    select_best_subtrees,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    self_labelled_nodes,
)
from tests.llm.support import to_sorted_tuples, generate_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 35)
NOISE = generate_text(3, 40)
LINKS = "".join(f'<a href="/{n}">{generate_text(n, 2)}</a> ' for n in range(6))
STORY = f"<h1>A title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article></main><footer>{NOISE}</footer>",
    f'<div id="menu">{LINKS}</div><div class="entry-content">{STORY}</div><div class="sideBar"><p>{NOISE}</div>',
    f'<div class="cookie-banner"><p>{NOISE}</div><article>{STORY}<div class="ad">{NOISE}</div></article>',
    f'<article>{STORY}<section id="comments">{f"<article><p>{NOISE}</article>" * 30}</section></article>',
    f'<div class="has-sidebar"><article>{STORY}</article><aside><p>{NOISE}</p></aside></div>',
    f"<main>{STORY}<form><p>{NOISE}<label>Name</label><input><button>Send</button></form></main>",
    f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div>",
    f"<table><tr><td>{LINKS}<td>{STORY}</table>",
    f"<title>No</title><script>x='</p>'</script><!-- no --><article>{STORY}<p hidden>no<![bad[x]]></article><p",
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        {name: F.lit(name) for name in ("text", "features", "label")}
    )


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_extractor(
        self_labelled_nodes(
            spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
        )
    )


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(model, number):
    assert predict_main_texts([LAYOUTS[number]], model) == [f"A title {ONE} Part {TWO}"]


def test_normalizes_markup_entities_and_whitespace(model):
    html = f"<article><h1> A &amp; B&#33; </h1><p><b>un</b>cut\n\t<a href=x>link</a><br>{ONE}"
    html += "<ul><li>x y<li>z w</ul></article>"
    assert predict_main_texts([html], model) == [f"A & B! uncut link {ONE} x y z w"]


def test_handles_edge_case_pages(spark, model):
    short_html = f"<article><p>{ONE}</article>"
    long_html = f"<article>{f'<p><b>{TWO}<br>' * 3000}</article>"
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", short_html, ONE),
        (3, "u", short_html, ONE),
        (3, "u", short_html, ONE),
    ]
    cases += [
        (4, "u", long_html, " ".join([TWO] * 3000)),
        (5, "u", "<div>" * 3000, ""),
        (6, "u", f"<nav>{LINKS}</nav>", ""),
    ]
    actual_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), model
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_empty_table(spark):
    assert (
        extract_main_text(
            make_pages_df(spark, []),
            fit_extractor(self_labelled_nodes(make_pages_df(spark, []))),
        ).collect()
        == []
    )


def test_extractor_learns_from_annotations(spark):
    template = '<article>{}</article><aside data-main="1">{}</aside>'
    rows = [
        (n, None, template.format(generate_text(n, n), generate_text(n, 40 - n)))
        for n in range(1, 40)
    ]
    model = fit_extractor(annotated_nodes(make_pages_df(spark, rows)))
    assert predict_main_texts(
        [f"<article>{NOISE}</article><aside>{TWO}</aside>"], model
    ) == [TWO]


def test_subtree_selection_matches_brute_force():
    forest = Forest([Page("<div><p>a</p><div><p>b</p>c</div></div><p>d</p>")])
    selections = np.array(list(product([False, True], repeat=len(forest.parents))))
    valid_selections = selections[
        (selections <= selections[:, forest.parents]).all(axis=1)
    ]
    for scores in np.random.default_rng(0).normal(size=(50, len(forest.parents))):
        assert np.array_equal(
            select_best_subtrees(forest, scores),
            valid_selections[(valid_selections @ scores).argmax()],
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(32, size=(5, 3000), dtype=np.uint8)
    labels = (features[0] > 9) ^ (features[3] > 20)
    model = fit_boosted_trees(features[:, :2000], labels[:2000], trees=20)
    assert ((model.log_odds(features[:, 2000:]) > 0) == labels[2000:]).mean() > 0.99
