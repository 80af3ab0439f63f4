"""Numeric string parsing and operations on feature and logit vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Capture groups: sign, integer part, fractional part, exponent.
DECIMAL_PATTERN = (
    r"^ *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
PLAIN_DECIMAL_PATTERN = r"^[0-9]{1,18}(?:\.[0-9]*)?\z"


def parse_bigint(text: str) -> Column:
    """Parse a decimal string such as ``12.0`` or `` -1.2e3`` as a bigint, truncating the fraction; null if invalid.

    The decimal point is shifted with string operations because casting via double or decimal would corrupt long ids.
    """
    sign, integer, fraction, exponent = (
        f"regexp_extract({text}, r'{DECIMAL_PATTERN}', {n})" for n in (1, 2, 3, 4)
    )
    digits = f"ltrim('0', concat({integer}, {fraction}))"
    n_integer_digits = f"length({digits}) - length({fraction}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    shifted = f"concat({sign}, '0', rpad({digits}, int(greatest(0, least(20, {n_integer_digits}))), '0'))"
    return expr(
        f"""CASE WHEN {text} RLIKE r'{PLAIN_DECIMAL_PATTERN}' THEN bigint(substring_index({text}, '.', 1))
                 WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({shifted} AS BIGINT) END"""
    )


def is_finite_vector(vector: str, length: int) -> Column:
    """Check that an array has exactly ``length`` elements and none is null, NaN or infinite."""
    # array_contains returns null, not false, for an array with a null element.
    return expr(
        f"""size({vector}) = {length} AND NOT array_contains({vector}, float('NaN'))
            AND array_min({vector}) > float('-inf') AND array_max({vector}) < float('inf')"""
    )


def argmax(vector: str = "logits") -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return expr(f"array_position({vector}, array_max({vector})) - 1")


def cross_entropy(logits: str, label: str, n_classes: int) -> Column:
    """Compute ``ln(sum(exp(logits))) - logits[label]``, subtracting the max logit for numerical stability."""
    max_logit = f"double(array_max({logits}))"
    sum_exp = " + ".join(
        f"exp(get({logits}, {index}) - {max_logit})" for index in range(n_classes)
    )
    return expr(f"ln({sum_exp}) + ({max_logit} - get({logits}, int({label})))")
