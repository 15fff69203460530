"""Parsers that convert scraped text to typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelhouse.functions.binding import let
from reelhouse.functions.text import clean, is_missing, strip

# Spark's casts also accept "7d", "0x1p4", "inf", a bare year and time zone offsets, so validate with a regex first.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
YEARS_1678_TO_2261 = r"(?:167[89]|16[89]\d|1[789]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
ISO_TIMESTAMP = (
    rf"^{YEARS_1678_TO_2261}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)?\z"
)

# Multiplier for each abbreviated count suffix.
COUNT_SUFFIX_MULTIPLIERS = {"K": 1e3, "k": 1e3, "M": 1e6, "m": 1e6, "B": 1e9, "b": 1e9}

# Seconds per relative age unit, assuming 30-day months and 365-day years.
AGE_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 7 * 86_400,
    "month": 30 * 86_400,
    "year": 365 * 86_400,
}


def _match_or_null(text: Column, pattern: str) -> Column:
    """Return the stripped text if it matches ``pattern``, otherwise null.

    Most values need no stripping, so the raw text is tried first.
    """
    stripped_match = let(
        strip(text), lambda stripped: F.when(stripped.rlike(pattern), stripped)
    )
    return F.when(text.rlike(pattern), text).otherwise(stripped_match)


def parse_count(text: Column) -> Column:
    """Parse counts such as ``1,234``, ``500.0`` or ``2.7M``. Null and blank text return 0.

    The number is scaled as a binary float and truncated, so ``4.1M`` is 4,099,999.
    """

    def parse_abbreviated(stripped: Column) -> Column:
        multipliers = F.create_map(
            *(F.lit(item) for pair in COUNT_SUFFIX_MULTIPLIERS.items() for item in pair)
        )
        multiplier = F.coalesce(
            F.try_element_at(multipliers, F.substring(stripped, -1, 1)), F.lit(1.0)
        )
        number = _match_or_null(
            F.regexp_replace(
                stripped, rf",|[{''.join(COUNT_SUFFIX_MULTIPLIERS)}]\z", ""
            ),
            PLAIN_NUMBER,
        )
        return F.when(stripped != "", number.cast("double") * multiplier).otherwise(0.0)

    scaled = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).otherwise(
        let(strip(text), parse_abbreviated)
    )
    # The cast clamps 2^63 to the maximum bigint; adding and subtracting 1 makes only that value overflow to null.
    return F.try_add(scaled.try_cast("bigint"), F.lit(1)) - 1


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a plain number exactly as ``data_type``, rounding half away from zero. Missing values return 0."""

    def guard_magnitude(number: Column) -> Column:
        # Rescaling a decimal such as 1e-999999999 would stall or fail the task, so check the range as a double first.
        magnitude = F.abs(number.cast("double"))
        lower_bound = 10.0 ** -(data_type.scale + 1)
        upper_bound = 10.0**data_type.precision
        return F.when(magnitude < lower_bound, "0").when(
            magnitude < upper_bound, number
        )

    number = F.when(text.rlike(r"^\d++\.?\d*+\z"), text).when(is_missing(text), "0")
    return number.otherwise(
        let(_match_or_null(text, PLAIN_NUMBER), guard_magnitude)
    ).try_cast(data_type)


def is_negative_number(text: Column) -> Column:
    """Check whether a plain number is negative before rounding. ``-0.0`` is not negative."""
    return text.contains("-") & strip(text).rlike(r"^-[0.]*+[1-9]")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp with no time zone and a year between 1678 and 2261."""
    return _match_or_null(text, ISO_TIMESTAMP).try_cast("timestamp_ntz")


def parse_flag(text: Column) -> Column:
    """Parse a boolean. Only ``true`` (case-insensitive) is true; ``1``, ``yes`` and null are false."""
    return F.coalesce(clean(text).rlike(r"(?i)^true\z"), F.lit(False))


def parse_age(text: Column) -> Column:
    """Parse a relative age such as ``3 weeks ago (edited)`` as a day-time interval."""
    pattern = (
        rf"(?i)^\d{{1,3}} (?:{'|'.join(AGE_UNIT_SECONDS)})s? ago(?: \(edited\))?\z"
    )
    lowercase_units = (
        F.when(text.contains(unit), seconds)
        for unit, seconds in AGE_UNIT_SECONDS.items()
    )
    ignorecase_units = (
        F.when(text.rlike(f"(?i){unit}"), seconds)
        for unit, seconds in AGE_UNIT_SECONDS.items()
    )
    age_seconds = F.substring_index(text, " ", 1).try_cast("bigint") * F.coalesce(
        *lowercase_units, *ignorecase_units
    )
    return F.expr("INTERVAL 1 SECOND") * F.when(text.rlike(pattern), age_seconds)
