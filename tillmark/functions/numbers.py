"""Numeric expressions that return null instead of raising on invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    lit,
    pmod,
    rint,
    try_divide,
    try_subtract,
    when,
)

from tillmark.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_finite_non_negative(value: ColumnOrName) -> Column:
    """Return whether ``value`` is finite and non-negative, e.g. a duration, weight or distance."""
    value = as_column(value)
    return (value >= 0) & (value < math.inf)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating toward zero; ``/`` would cast them to double."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def round_to_hundredths(value: ColumnOrName, digits: int) -> Column:
    """Round a double's decimal representation to two places and return integer hundredths.

    Ties round away from zero. Results with more than ``digits`` digits (at most 15) are null. Most
    amounts already have two decimal places and take a fast path that skips the decimal cast.
    """
    value = as_column(value)
    scaled = rint(value * 100)
    is_exact = (F.abs(scaled) < 10**digits) & (scaled / 100 == value)
    rounded = value.try_cast(f"decimal({digits},2)") * 100
    return when(is_exact, scaled.cast("bigint")).otherwise(rounded.cast("bigint"))


def cents_to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to an exact ``decimal(19,2)`` amount, which is wide enough for any bigint."""
    return (as_column(cents).cast("decimal(19,0)") * expr("0.01")).cast("decimal(19,2)")


def min_max_scale(value: ColumnOrName, min_value: Column, max_value: Column) -> Column:
    """Scale an integer from [``min_value``, ``max_value``] to [0, 1]; null if the two are equal."""

    def subtract_min(number: Column) -> Column:
        return coalesce(
            try_subtract(number, min_value), number.cast("double") - min_value
        )

    return try_divide(subtract_min(as_column(value)), subtract_min(max_value))


def fixed_width_bucket(value: ColumnOrName, step: float, buckets: int) -> Column:
    """Return the 1-based bucket of width ``step``; 0 if negative, ``buckets + 1`` on overflow."""
    value = as_column(value)
    bucket = (
        when(value < 0, 0)
        .when(value < step * buckets, floor(value / step) + 1)
        .when(value <= math.inf, buckets + 1)
    )
    return bucket.cast("int")
