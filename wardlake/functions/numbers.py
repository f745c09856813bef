"""Column expressions for numeric values that may be strings, NaN or far out of range."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    exp,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    when,
)

_MAX_EXACT_INTEGER = 2**53


def is_plain_decimal(text: Column) -> Column:
    """Return whether ``text`` is a plain decimal number. Rejects values like ``<0.5``, ``7,2``, ``NaN`` and `` 88``."""
    return text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z")


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(number), number)


def clip(number: Column, low: float, high: float) -> Column:
    """Clip a number to ``[low, high]``. Non-finite values become null."""
    return when(
        is_finite(number), least(greatest(number, lit(float(low))), lit(float(high)))
    )


def interval_label(number: Column, width: float = 10.0) -> Column:
    """Mask a number with its bin label, such as ``120.0-130.0``. Non-finite values become null."""
    if not width > 0:
        raise ValueError("the interval width must be positive")
    quotient = number / width
    # floor() returns a bigint, which overflows for very large doubles. Those are already integers, so skip it.
    low = (
        when(F.abs(quotient) < _MAX_EXACT_INTEGER, floor(quotient)).otherwise(quotient)
        * width
    )
    high = low + width
    decimals = max(1, -Decimal(str(width)).as_tuple().exponent)
    label = format_string(f"%.{decimals}f-%.{decimals}f", low, high)
    if float(width).is_integer():
        # Casting integer bounds to strings gives the same label several times faster.
        bound_strings = [bound.cast("bigint").cast("string") for bound in (low, high)]
        in_exact_range = F.abs(number) + width < _MAX_EXACT_INTEGER
        label = when(
            in_exact_range,
            concat(bound_strings[0], lit(".0-"), bound_strings[1], lit(".0")),
        ).otherwise(label)
    return when(is_finite(number), label)


def dot(left: str, right: str, dimension: int) -> Column:
    """Return the dot product of two fixed-length array columns. The sum is unrolled so that it supports codegen."""
    return expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(dimension))
    )


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
