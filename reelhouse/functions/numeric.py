"""Exact sums and ratios of non-negative measures. Results that overflow their type are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def widen_to_decimal(column: Column | str) -> Column:
    """Cast a bigint to decimal to prevent overflow in additions and sums."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def rounded_ratio(
    numerator: Column, denominator: Column, data_type: DecimalType
) -> Column:
    """Divide two decimals exactly and round half up once. Return null if the denominator is 0.

    Decimal division followed by a cast rounds twice, which can round up values just below the midpoint.
    Integer division on values scaled to the last decimal place avoids this double rounding.
    """
    scale_factor = 10**data_type.scale
    in_range = numerator < denominator * 10 ** (data_type.precision - data_type.scale)
    scaled_quotient = F.call_function(
        "div", numerator * (2 * scale_factor) + denominator, denominator * 2
    )
    return F.when(
        in_range, (widen_to_decimal(scaled_quotient) / scale_factor).try_cast(data_type)
    )


def rounded_mean(column: str, data_type: DecimalType) -> Column:
    """Aggregate a decimal column's non-null values to their exact mean, rounded half up once."""
    total = F.sum(F.col(column).cast(DecimalType(18, data_type.scale)))
    return rounded_ratio(total, widen_to_decimal(F.count(column)), data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
