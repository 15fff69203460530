"""Weakly labelled training data for the PII tagger, for corpora without annotations.

Corpus excerpts are labelled with the regex patterns. Synthetic values are inserted between their words so the
tagger also learns from formats the patterns miss and from hard negatives that only resemble PII.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame

from reelhouse.llm.corpus import bounded_sample, texts
from reelhouse.llm.pii_patterns import Span, find_pattern_spans
from reelhouse.llm.tasks import map_rows

# _fill_template replaces # with a random digit and {name} with a generated value.
PII_TEMPLATES = {
    "email": (
        "{user}@{host}.{domain}",
        "{user}@{host}.{host}.{domain}",
        "{user} [at] {host} [dot] {domain}",
        "{user}[at]{host}[dot]{domain}",
        "{user}(at){host}.{domain}",
        "{user} (at) {host} (dot) {domain}",
        "{user} @ {host}.{domain}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}[.]{byte}[.]{byte}[.]{byte}",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "{hex}:{hex}::{hex}:{hex}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "## ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "#.#",
    "#.#.",
    "#.##.#",
    "v#.#.##",
    "##%",
    "$##.##",
    "#,###,###",
    "(####)",
    "[##]",
    "####-####",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "+##",
    "# + ##",
    "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}",
    '{word} = "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}"',
    "{hex}{hex}-{hex}-{hex}-{hex}-{hex}{hex}{hex}",
    "{word}_{word}={key}",
    "{key}",
    "{noise}",
    "{noise}",
    "@{word}",
    "{host}.{domain}",
    "https://www.{host}.{domain}/{word}/###",
    "[{word}]",
    "({word})",
    "{word}-{word}",
)

_EXCERPT_CHARS = 120
_PLACEHOLDER = re.compile(r"#|\{(\w+)\}")


def generate_weak_examples(
    docs: DataFrame, max_documents: int = 1_000, excerpts_per_document: int = 12
) -> DataFrame:
    """Generate (``text``, ``spans``) rows from up to ``max_documents`` sampled documents, skipping empty texts."""

    def generate_doc_examples(doc_id: int | None, text: str) -> Iterator[tuple]:
        rng = Random(f"{doc_id} {text}")
        words = re.findall("[a-z]{2,12}", text) or [string.ascii_lowercase[:5]]
        pattern_spans = list(find_pattern_spans(text))
        for excerpt_idx in range(excerpts_per_document if text else 0):
            use_match = excerpt_idx < min(
                len(pattern_spans), excerpts_per_document // 4
            )
            midpoint = (
                rng.choice(pattern_spans).start
                if use_match
                else rng.randrange(len(text))
            )
            excerpt, spans = _extract_excerpt(text, pattern_spans, midpoint)
            if not spans and rng.random() < 0.85:
                excerpt, spans = _inject_synthetic_values(excerpt, words, rng)
            yield excerpt, spans

    sample_df = bounded_sample(texts(docs), "doc_id", max_documents)
    return map_rows(
        sample_df,
        generate_doc_examples,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _extract_excerpt(
    text: str, spans: list[Span], midpoint: int
) -> tuple[str, list[Span]]:
    """Return the excerpt around ``midpoint``, widened to avoid splitting a span, and its excerpt-relative spans."""
    start, end = max(0, midpoint - _EXCERPT_CHARS // 2), midpoint + _EXCERPT_CHARS // 2
    overlapping = [span for span in spans if span.end > start and span.start < end]
    start, end = min([start, *(span.start for span in overlapping)]), max(
        [end, *(span.end for span in overlapping)]
    )
    return text[start:end], [
        Span(span.kind, span.start - start, span.end - start) for span in overlapping
    ]


def _inject_synthetic_values(
    excerpt: str, words: list[str], rng: Random
) -> tuple[str, list[Span]]:
    """Insert a few synthetic PII values or hard negatives between words, and return the text and its PII spans."""
    tokens = [(token, None) for token in excerpt.split(" ")]
    for _ in range(rng.randint(1, 4)):
        kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.55 else None
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), words, rng
        )
        tokens.insert(
            rng.randint(0, len(tokens)),
            (value.upper() if excerpt.isupper() else value, kind),
        )
    text, spans = "", []
    for token, kind in tokens:
        if kind:
            prefix, suffix = rng.choice(
                [*[("", "")] * 8, ("", "."), ("", ","), ("<", ">"), ('"', '"')]
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + token)))
            token = prefix + token + suffix
        text += token + " "
    return text[:-1], spans


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        None: lambda: rng.choice(string.digits),
        "word": lambda: rng.choice(
            [rng.choice(words), random_string(string.ascii_lowercase, 2, 9)]
        ),
        "user": lambda: _fill_template(
            rng.choice(["{word}", "{word}.{word}", "{word}_{word}", "{word}##"]),
            words,
            rng,
        ),
        "host": lambda: _fill_template(
            rng.choice(["{word}", "{word}", "{word}#", "{word}-{word}"]), words, rng
        ),
        "domain": lambda: rng.choice(
            ["com", "org", "net", "edu", "de", "fr", "es", "io"]
        ),
        "byte": lambda: str(rng.randrange(rng.choice([20, 256, 256]))),
        "hex": lambda: random_string("0123456789abcdef", 4, 4),
        "key": lambda: random_string(
            rng.choice([string.ascii_letters, string.ascii_uppercase]) + string.digits,
            8,
            32,
        ),
        "noise": lambda: random_string(
            string.ascii_letters + string.digits + string.punctuation.replace("@", ""),
            1,
            12,
        ),
    }
    return _PLACEHOLDER.sub(lambda match: generators[match[1]](), template)
