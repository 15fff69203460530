"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import functions as F

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = "id variant offset bytes words seed position fingerprint row ids spans score kept start place".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we yo zé".split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, about a quarter of which are English stop words."""
    rng = Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n "),
    (904, "😀 漢字 ÉTÉ x \x00 y"),
    (None, generate_text("no id", 40)),
    (None, None),
    (905, generate_text("twice", 40)),
    (905, generate_text("twice", 40)),
    (906, generate_text("one id", 30)),
    (906, generate_text("another text", 30)),
    (-7, generate_text("long", 40_000)),
]


def make_corpus(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return docs_df.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            **{name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES},
        }
    )


def to_sorted_tuples(rows):
    """Convert rows or a DataFrame to a list of tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
