"""Test quality rules against reference SQL and hand-written cases."""

from importlib.resources import files

import duckdb

from reelhouse.llm.quality import Threshold, assess_quality, drop_low_quality
from reelhouse.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)

HIGH_QUALITY_TEXT = generate_text("good", 100)


def test_quality_results_match_reference_sql_and_labels(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.sql(
            files("reelhouse.llm").joinpath("sql/quality_counts.sql").read_text()
        )
        results_df = quality_verdicts(spark, sample)
        assert to_sorted_tuples(
            results_df.select(expected.columns)
        ) == to_sorted_tuples(expected.fetchall())
    labelled_df = results_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).filter("not base_failed")
    assert (
        labelled_df.filter("kept != (quality = 1)").count()
        <= 0.02 * labelled_df.count()
    )


def test_counts_match_hand_computed_values(spark):
    texts = [
        None,
        "é😀 x\x0by",
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "#<\n\n \n#<\n \n#<\r",
    ]
    counts = (
        assess_quality(make_corpus(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[1:6] for row in counts] == [
        (0, 0, 0, 0, 0),
        (2, 5, 0, 0, 0),
        (5, 5, 0, 0, 0),
        (6, 6, 0, 0, 6),
        (11, 11, 0, 0, 10),
        (3, 6, 6, 1, 0),
    ]


def test_each_rule_flags_its_violation(spark):
    cases = {
        "too_short": generate_text(1, 9),
        "repeated_words": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
        "word_length": f"{HIGH_QUALITY_TEXT} {'x' * 2000}",
        "symbols": HIGH_QUALITY_TEXT.replace(" ", " | "),
        "few_stop_words": HIGH_QUALITY_TEXT.replace(" ", "x "),
        "few_letters": HIGH_QUALITY_TEXT
        + "".join(f" {n}" for n in range(10_000, 10_200)),
        "shouting": generate_text(1, 40).upper(),
        "repeated_lines": "\n".join(
            f"{generate_text(n, 20)}\nmenu\nhome" for n in range(8)
        ),
        "bullet_lines": "\n".join(f"- {generate_text(n, 10)}" for n in range(9)),
        "cut_off_lines": "\n".join(f"{generate_text(n, 10)}..." for n in range(9)),
        "short_lines": "\n".join(dict.fromkeys(HIGH_QUALITY_TEXT.split())),
    }
    results = (
        assess_quality(
            make_corpus(spark, list(enumerate([*cases.values(), HIGH_QUALITY_TEXT])))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in results] == [*([name] for name in cases), []]


def test_threshold_bounds_are_inclusive(spark):
    docs_df = make_corpus(
        spark, [(size, generate_text(1, size)) for size in (2, 3, 4, 5)]
    )
    assert to_sorted_tuples(
        drop_low_quality(docs_df, [Threshold("size", "n_words", low=3, high=4)]).select(
            "doc_id"
        )
    ) == [(3,), (4,)]


def test_handles_edge_case_rows_and_empty_corpus(spark):
    expected_rows = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 10]
    assert to_sorted_tuples(
        drop_low_quality(make_corpus(spark, EDGE_CASE_ROWS))
    ) == to_sorted_tuples(make_corpus(spark, expected_rows))
    assert assess_quality(make_corpus(spark, [])).collect() == []
