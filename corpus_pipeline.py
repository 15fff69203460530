"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Every stage takes the Spark session, the previous stage's output and the input table directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.corpus import checkpoint_and_cleanup, read_table
from reelhouse.llm.decontamination import drop_contaminated
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.pii import fit_pii_tagger, redact_pii
from reelhouse.llm.pii_examples import generate_weak_examples
from reelhouse.llm.quality import drop_low_quality
from reelhouse.llm.simhash import drop_near_duplicates
from reelhouse.llm.tokenizing import vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = redact_pii(docs, fit_pii_tagger(generate_weak_examples(docs)))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning each chunk's token ids and position.

    Null text is encoded as a single end-of-document token.
    """
    return pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), end_id=1, capacity=2048
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory.

    Every stage processes the full text, returns empty output for empty input, and ignores unknown columns.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
