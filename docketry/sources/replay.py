"""Split a log into batches so it can be replayed as separate incremental runs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_range_filters(
    df: DataFrame, order_column: str, num_ranges: int = 2
) -> list[Column]:
    """Build filters for `num_ranges` consecutive ranges of `order_column` with similar row counts.

    Together, the filters match every row exactly once.
    """
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    split_points = (
        df.agg(F.percentile_approx(order_column, quantiles)).first()[0]
        if quantiles
        else []
    )
    bounds = [None, *(split_points or [0] * len(quantiles)), None]
    return [
        (F.lit(True) if low is None else F.col(order_column) > low)
        & (F.lit(True) if high is None else F.col(order_column) <= high)
        for low, high in pairwise(bounds)
    ]
