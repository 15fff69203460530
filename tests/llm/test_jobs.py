"""Test the built-in jobs and the corpus pipeline. The email address in the test document is fake."""

import html
import re
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import queries
from reelhouse.llm.corpus import bounded_sample
from reelhouse.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)


def write_tables(spark, data_dir, rows):
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_filters_documents_and_redacts_pii(spark, tmp_path):
    clean_rows = [(1, generate_text(1, 3000)), (2, generate_text(2, 80))]
    dirty_rows = [
        (3, generate_text(3, 80).replace(" ", "$$ ")),
        (4, clean_rows[1][1]),
        (5, clean_rows[0][1] + " more"),
    ]
    dirty_rows += [
        (6, f"{generate_text(6, 50)} {generate_text('item', 30)}"),
        (7, f"{generate_text(7, 50)} jo@mail.example.org the end"),
    ]
    chunks_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    )
    token_ids_by_doc = {}
    for chunk in chunks_df.orderBy("start").collect():
        token_ids_by_doc.setdefault((chunk.doc_id, chunk.doc_tokens), []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    valid_edge_cases = {
        row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 10
    }
    expected = [
        *clean_rows,
        (7, f"{generate_text(7, 50)} [EMAIL] the end"),
        *valid_edge_cases,
    ]
    assert to_sorted_tuples(
        (doc_id, tokenizer.decode(ids[:-1]))
        for (doc_id, _), ids in token_ids_by_doc.items()
    ) == to_sorted_tuples(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        queries.quality_verdicts,
        queries.secret_findings,
        queries.benchmark_contamination,
    ],
)
def test_native_expression_jobs_use_no_python_udfs(spark, sample, capsys, job):
    job(spark, sample).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert job is queries.benchmark_contamination or "Exchange" not in plan


def test_secret_findings_hash_and_count_base_spans(spark, data_root):
    rows = queries.secret_findings(spark, str(data_root / "sf0.01")).collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)


def test_toxicity_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted)
        for row in scored_df.where("held_out and toxic + predicted > 0").collect()
    ]
    assert outcomes.count((1, 1)) > 0.9 * len(outcomes)


def test_extracts_articles_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    for row in (
        queries.page_main_texts(spark, data_dir).join(pages_df, "page_id").collect()
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        assert row.text == " ".join(
            html.unescape(article).split()
        ) and row.n_chars == len(row.text)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_sorted_tuples(
            bounded_sample(spark.range(0, 5_000, 1, num_partitions), "id", 100)
        )
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]
