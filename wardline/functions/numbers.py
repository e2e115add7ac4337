"""Arithmetic that is safe for nulls and zero denominators, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log1p, nanvl, when


def fill_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio(
    numerator: Column, denominator: Column, undefined: float | None = None
) -> Column:
    """Return the quotient if the denominator is positive, otherwise `undefined`."""
    return when(denominator > 0, numerator / denominator).otherwise(undefined)


def sum_where(condition: Column, weight: Column | int = 1) -> Column:
    """Sum `weight` over rows matching the condition. The result is null only for empty input."""
    return F.sum(when(condition, weight).otherwise(0))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ln(1 + e^value) without overflowing for large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
