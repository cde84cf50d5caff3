"""Conditional sums, ratios and percentages. A ratio is null when its denominator is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum `amount` where `condition` is true, like `count_if` for pre-aggregated rows."""
    return F.sum(F.when(condition, amount).otherwise(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, rounded half up to two decimal places.

    Uses integer arithmetic because, as a double, an exact tie such as 0.575 can round either way.
    """
    hundredths = F.call_function(
        "div", numerator * 200 + denominator, F.nullifzero(denominator) * 2
    )
    return hundredths / 100


def rounded_percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two decimal places."""
    return rounded_ratio(count * 100, total)


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, without rounding."""
    return F.try_divide(count * 100.0, total)
