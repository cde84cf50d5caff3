"""Top-k row selection per key.

Spark applies the limit of a ranking window both before and after the shuffle, so each input task
shuffles only its top rows for a key, however skewed that key is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def parse_sort_order(*names: str) -> list[Column]:
    """Build sort expressions from column names. A leading '-' means descending; nulls sort last."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in names
    ]


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `k` rows per key, ranked from 1 in column `place`. Null is a valid key."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).where(F.col(place) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to `order_by`. Null is a valid key."""
    return top_k_per_key(df, keys, order_by, 1, place="_place").drop("_place")
