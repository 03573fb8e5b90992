"""Column expressions for parsing, aggregating and formatting monetary amounts.

Amounts are decimals with a scale of 5, so sums do not depend on partitioning. Every parser returns null
for non-numeric text or a magnitude of 10^13 or more; the caller decides whether to treat that as zero
or reject the row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    regexp_extract,
    replace,
    stddev_pop,
    try_divide,
    when,
)

from quarterbook.functions import ColumnOrName, as_column
from quarterbook.functions.text import matches
from quarterbook.schemas import AMOUNT_TYPE, PERCENT_TYPE, TOTAL_TYPE

_PLAIN_NUMBER_PATTERN = "[0-9.,-]++"
_PADDED_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number that uses a decimal point, allowing a sign, an exponent and surrounding whitespace."""
    text = as_column(text)
    return _cast_amount(text, text)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount from a delimited statement: ``1.234,56``, ``1234,56`` or ``1234.56``."""
    text = as_column(text)
    return _cast_amount(text, _normalize_decimal_comma(text))


def parse_grouped_amount(text: ColumnOrName) -> Column:
    """Parse an amount from a workbook text cell, where dots are always thousands separators: ``1.234`` is 1234."""
    text = as_column(text)
    return _cast_amount(text, _normalize_separators(text))


def parse_strict_amount(text: ColumnOrName) -> Column:
    """Parse an amount for the warehouse, which accepts only digits, dots, commas and minus signs."""
    text = as_column(text)
    return when(
        matches(text, _PLAIN_NUMBER_PATTERN),
        _normalize_decimal_comma(text).try_cast(AMOUNT_TYPE),
    )


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts, or zero if it has none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def mean_amount(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of a group's amounts, computed from their exact sum, or null if it has none."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def stddev_amount(amount: ColumnOrName) -> Column:
    """Return the population standard deviation of a group's amounts.

    Returns exactly zero when all amounts are equal, since merging partial aggregates can add floating-point error.
    """
    return when(F.min(amount) == F.max(amount), 0.0).otherwise(stddev_pop(amount))


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount with five decimal places and no thousands separators."""
    return as_column(amount).cast(TOTAL_TYPE).cast("string")


def percent_growth(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the percent change, rounded half away from zero to two decimal places.

    Returns null unless ``previous`` is positive. Decimal division already rounds, and double rounding can change
    the result, so the quotient is first truncated exactly to three decimal places.
    """
    previous = as_column(previous)
    current = as_column(current)
    scaled_delta = (current - previous) * 100_000
    thousandths = ((scaled_delta - scaled_delta % previous) / previous).cast(
        "decimal(30,0)"
    )
    return when(previous > 0, (thousandths / 1000).cast(PERCENT_TYPE))


def _normalize_separators(text: Column) -> Column:
    return replace(replace(text, lit(".")), lit(","), lit("."))


def _normalize_decimal_comma(text: Column) -> Column:
    return when(text.contains(","), _normalize_separators(text)).otherwise(text)


def _cast_amount(raw: Column, normalized: Column) -> Column:
    """Cast plain numeric text (the common case) directly, and validate anything else against a pattern first."""
    number = regexp_extract(normalized, _PADDED_NUMBER_PATTERN, 1)
    # A decimal cast would expand 1e-999999999 digit by digit and treat 0e99 as an overflow.
    is_near_zero = F.abs(number.try_cast("double")) < 1e-6
    return (
        when(matches(raw, _PLAIN_NUMBER_PATTERN), normalized)
        .when(is_near_zero, "0")
        .otherwise(number)
        .try_cast(AMOUNT_TYPE)
    )
