"""Secret detection by regex patterns and Shannon entropy, using only native Spark expressions."""

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.binding import let
from reelhouse.llm.corpus import text_or_empty

# Patterns that are always reported: assignments to credential-like names, access key ids and long hex strings.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

# High-entropy false positives: placeholders, UUIDs, integrity hashes, alphabets, and words or paths.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefgh|01234567",
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^(?=[^/_-]*[/_-])(?!.*([a-z][0-9]+[a-z]|[A-Z]))",
)

# Sums of logarithms are stored as fixed-point integers to avoid floating-point drift as the window slides.
_FIXED_POINT_SCALE = 10**9


class CharacterClass(NamedTuple):
    """A rule that flags runs of ``alphabet`` where any ``window`` characters reach ``min_bits`` entropy per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row, as code point offsets.

    Spans are sorted by start, with ties broken by kind: :data:`SECRET_PATTERNS` in order, then ``char_classes``.
    Spans of different kinds may overlap. Runs containing an ``allow_list`` match are excluded from entropy
    detection. Each row is scanned independently and in full, so duplicate rows and null ids need no special
    handling and there is no shuffle. Null or empty text yields no spans.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, SECRET_PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def make_entropy_filter(char_class: CharacterClass) -> Callable[[Column], Column]:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return lambda match: ~match.rlike(allow_pattern) & (
            max_window_entropy(match, char_class) >= char_class.min_bits
        )

    detectors = [
        *(
            (name, pattern, has_min_value_length if name == "assign" else F.isnotnull)
            for name, pattern in SECRET_PATTERNS.items()
        ),
        *(
            (
                rule.name,
                f"[{re.escape(rule.alphabet)}]{{{rule.window},}}",
                make_entropy_filter(rule),
            )
            for rule in char_classes
        ),
    ]

    def find_spans(
        text: Column,
        rank: int,
        kind: str,
        pattern: str,
        predicate: Callable[[Column], Column],
    ) -> Column:
        findings = F.filter(
            find_matches_with_offsets(text, pattern),
            lambda candidate: predicate(candidate["match"]),
        )
        return F.transform(
            findings,
            lambda finding: F.struct(
                finding["start"].alias("start"),
                F.lit(rank).alias("rank"),
                F.struct(
                    F.lit(kind).alias("kind"),
                    finding.start.alias("start"),
                    finding.end.alias("end"),
                ).alias("span"),
            ),
        )

    def find_all_spans(text: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(
                    find_spans(text, rank, *detector)
                    for rank, detector in enumerate(detectors)
                )
            )
        )["span"]

    return docs.select("doc_id", let(text_or_empty(), find_all_spans).alias("spans"))


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as (``match``, ``start``, ``end``) structs.

    The pattern must never produce an empty match. Spark does not expose match offsets, so they are computed as a
    cumulative sum of the lengths of the matches and the gaps before them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _prefix_sums,
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, ends).otherwise(F.array()),
            lambda match, end: F.struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array with a Hillis-Steele scan, avoiding quadratic-time array appends."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, idx: x + F.coalesce(F.get(sums, idx - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    ``candidate`` must be at least one window long. A window of size ``w`` has entropy ``log2(w) - mass / w``,
    where ``mass`` is the sum of ``n * log2(n)`` over its character counts. Each step changes only the counts of
    the characters entering and leaving the window.
    """
    mass_by_count = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(char_class.window + 1)
    ]
    mass_deltas = F.lit(
        [
            after - before
            for before, after in zip(mass_by_count, mass_by_count[1:], strict=False)
        ]
    ).cast("array<long>")

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            mass.cast("long").alias("mass"),
            min_mass.cast("long").alias("least"),
        )

    def find_min_mass(char_ids: Column) -> Column:
        def slide_window(acc: Column, idx: Column) -> Column:
            entering = char_ids[idx]
            leaving = F.coalesce(F.get(char_ids, idx - char_class.window), F.lit(-1))
            removed_mass = F.when(
                leaving >= 0, mass_deltas[acc["counts"][leaving] - 1]
            ).otherwise(0)
            mass = (
                acc["mass"]
                - removed_mass
                + mass_deltas[
                    acc["counts"][entering] - (entering == leaving).cast("int")
                ]
            )
            counts = F.transform(
                acc["counts"],
                lambda n, char_id: n
                + (char_id == entering).cast("int")
                - (char_id == leaving).cast("int"),
            )
            return make_state(
                counts,
                mass,
                F.when(idx >= char_class.window - 1, F.least(acc["least"], mass)),
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(char_ids) - 1), initial_state, slide_window
        )["least"]

    chars = F.regexp_extract_all(candidate, F.lit("."), 0)
    char_ids = F.transform(
        chars, lambda char: F.instr(F.lit(char_class.alphabet), char) - 1
    )
    return F.round(
        math.log2(char_class.window)
        - let(char_ids, find_min_mass) / (char_class.window * _FIXED_POINT_SCALE),
        6,
    )
