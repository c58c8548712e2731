"""Integer parsing and exact arithmetic that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"
_COUNT = "decimal(19,0)"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a base-10 integer; return null on whitespace, fractions, non-numbers or overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def square_and_divide(value: Column, count: Column) -> Column:
    """Compute ``value² / count`` for integers as a sortable struct of ``whole`` and ``fraction``.

    Once the square exceeds 2^53, doubles would break exact ties and collapse close values. To avoid
    computing the square, write ``value = q·count + r``; the ratio is ``q·(value + r) + r²/count``.
    ``whole`` is null if it needs more than 38 digits.
    """
    value = F.abs(value.cast(WIDE_INTEGER))
    count = count.cast(_COUNT)
    quotient, remainder = _divmod(value, count)
    carry, fraction_numerator = _divmod(remainder * remainder, count)
    return F.struct(
        F.try_add(F.try_multiply(quotient, value + remainder), carry).alias("whole"),
        (fraction_numerator / count).alias("fraction"),
    )


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    remainder = dividend % divisor
    return ((dividend - remainder) / divisor).cast(WIDE_INTEGER), remainder
