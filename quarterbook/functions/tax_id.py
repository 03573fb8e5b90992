"""Normalization and validation of the CNPJ, a company tax id with twelve base digits and two check digits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, when

from quarterbook.functions import ColumnOrName
from quarterbook.functions.text import digits_only, matches, null_to_empty

TAX_ID_LENGTH = 14

# Modulo-11 weights for computing the first and second check digits from the preceding digits.
CHECK_DIGIT_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)


def normalize_tax_id(text: ColumnOrName) -> Column:
    """Remove non-digit characters from a tax id. Null becomes an empty string."""
    return null_to_empty(digits_only(text))


def is_full_length(digits: ColumnOrName) -> Column:
    """Check whether a normalized tax id has exactly 14 digits."""
    return length(digits) == TAX_ID_LENGTH


def is_repeated_digit(digits: ColumnOrName) -> Column:
    """Check whether a tax id is a single repeated digit, a common placeholder in required form fields."""
    return matches(digits, r"([0-9])\1*+")


def validate_tax_id(col_name: str) -> Column:
    """Return the validation status of the ``normalize_tax_id`` output in column ``col_name``.

    The status is the first failure among ``missing``, ``length``, ``all_equal`` and ``check_digit``, or ``valid``.
    """
    return (
        when(
            _has_valid_check_digits(col_name)
            & is_full_length(col_name)
            & ~is_repeated_digit(col_name),
            "valid",
        )
        .when(col(col_name) == "", "missing")
        .when(~is_full_length(col_name), "length")
        .when(is_repeated_digit(col_name), "all_equal")
        .otherwise("check_digit")
    )


def _has_valid_check_digits(col_name: str) -> Column:
    """Verify both check digits using integer arithmetic, which is much faster than extracting substrings."""
    number = f"try_cast(`{col_name}` AS bigint)"
    digit_exprs = [
        f"{number} DIV {10**power} % 10" for power in range(TAX_ID_LENGTH - 1, 0, -1)
    ]
    weighted_sums = [
        " + ".join(f"{digit} * {weight}" for digit, weight in zip(digit_exprs, weights))
        for weights in CHECK_DIGIT_WEIGHTS
    ]
    first_check, second_check = (
        f"pmod(-({weighted_sum}), 11) % 10" for weighted_sum in weighted_sums
    )
    return expr(f"{first_check} * 10 + {second_check} = {number} % 100")
