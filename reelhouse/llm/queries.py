"""Predefined jobs that run each corpus operator on a folder of tables and return row-level results.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Large outputs, such as
cleaned bytes and token ids, are summarized by size and checksum.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.corpus import read_table
from reelhouse.llm.decontamination import flag_contaminated
from reelhouse.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    self_labelled_nodes,
)
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.pii import find_pii, fit_pii_tagger
from reelhouse.llm.pii_examples import generate_weak_examples
from reelhouse.llm.quality import assess_quality
from reelhouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from reelhouse.llm.simhash import near_duplicate_groups
from reelhouse.llm.substring_dedup import remove_repeats
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.tokenizing import vocabulary_path
from reelhouse.llm.toxicity import fit_toxicity, score_toxicity
from reelhouse.session import new_scratch_path


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, reporting the amount removed per document and a digest of the remainder."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_table(spark, folder, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, using a model trained with 20% of the labels held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups_df = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, radius=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the location of each document chunk."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(
        docs,
        vocabulary_path("byte_bpe_50k.json"),
        end_id=1,
        capacity=2048,
        keep_ids=False,
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and filter result; ``base_failed`` flags too-short or repetitive text."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return assess_quality(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the pattern-matched ones."""
    findings_df = find_secrets(read_table(spark, folder, "documents"))
    return _summarize_spans(
        findings_df,
        F.filter("spans", lambda span: span["kind"].isin(*SECRET_PATTERNS)),
        SECRET_PATTERNS,
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files to shared scratch storage, then read them back and summarize each document."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on a sample of the same pages."""
    pages_df = read_table(spark, folder, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_extractor(self_labelled_nodes(pages_df))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the pattern-verified ones."""
    docs = read_table(spark, folder, "documents")
    findings_df = find_pii(docs, fit_pii_tagger(generate_weak_examples(docs)))
    return _summarize_spans(
        findings_df,
        F.filter("spans", lambda span: span["verified"]),
        ["email", "ip", "card", "phone"],
    )


def _summarize_spans(
    findings_df: DataFrame, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
