"""Regex-based detection of PII in standard formats, with validation rules for each kind."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn")

# (*SKIP) does not affect the matches. It stops the engine from retrying a long failed run at every character.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGITS = "0123456789"


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass size validation, ordered by kind and start."""
    has_digit = any(digit in text for digit in _DIGITS)
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if _has_valid_size(kind, match[0])
            )


def find_verified_spans(text: str) -> list[Span]:
    """Return the spans from :func:`find_pattern_spans`, excluding card numbers that fail the Luhn check."""
    return [
        span
        for span in find_pattern_spans(text)
        if span.kind != "card" or _passes_luhn(text[span.start : span.end])
    ]


def _has_valid_size(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    n_digits = sum(map(value.count, _DIGITS))
    return {"card": 16 <= n_digits <= 19, "phone": 8 <= n_digits <= 15}.get(kind, True)


def _passes_luhn(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char in _DIGITS]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
