"""Column expressions for normalizing scraped text."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.binding import let

COLUMN_WIDTH = 255

# Unicode White_Space and the four information separators, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV dumps.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _has_printable_ends(text: Column) -> Column:
    """Check whether the first and last bytes are visible ASCII, which rules out padding without decoding the text."""
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    return text.between("!", "~") & last_byte.between("!", "~")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean(text: Column) -> Column:
    """Strip whitespace, returning null if the result is empty or exactly ``nan``."""
    cleaned = let(strip(text), lambda stripped: null_if_token(stripped, ("", "nan")))
    return F.when(_has_printable_ends(text) & (text != "nan"), text).otherwise(cleaned)


def clean_and_cut(text: Column, width: int = COLUMN_WIDTH) -> Column:
    """Clean the text and truncate it to ``width`` code points, as stored in key and name columns."""
    return F.substring(clean(text), 1, width)


def exceeds_width(text: Column, width: int = COLUMN_WIDTH) -> Column:
    """Check whether the cleaned text is longer than ``width``. Never returns null."""
    return F.when(
        F.octet_length(text) > width, F.length(strip(text)) > width
    ).otherwise(False)


def drop_trailing_crs(text: Column) -> Column:
    """Remove trailing carriage returns left by CRLF line endings."""
    return F.when(text.endswith("\r"), F.rtrim(text, F.lit("\r"))).otherwise(text)


def is_missing(text: Column) -> Column:
    """Check whether the text is null, empty or only carriage returns. Other whitespace counts as a value."""
    return text.isNull() | (drop_trailing_crs(text) == "")


def null_if_token(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null (case-sensitive, no trimming)."""
    return F.when(~text.isin(*_literals(tokens)), text)


@cache
def _literals(values: tuple[str, ...]) -> list[Column]:
    return [F.lit(value) for value in values]
