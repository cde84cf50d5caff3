"""Predict a line's service type from its other columns.

The model is a back-off table: it predicts the most frequent type for the most specific feature
combination with enough support in the training data. It uses only counts, so it trains in one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import join_on
from docketry.operators.ranking import parse_sort_order
from docketry.runtime import map_in_parallel, materialise

FEATURES = ("function", "unit", "service_category")


def predict_types(
    training: DataFrame, lines: DataFrame, min_support: int = 20
) -> DataFrame:
    """Add `predicted_type` to `lines`. It is null only if `training` has no rows.

    Use all `FEATURES` when their most frequent type has at least `min_support` training lines.
    Otherwise back off by dropping trailing features one at a time, requiring only one line.
    """
    backoff_levels = ((FEATURES, min_support), (FEATURES[:2], 1), (FEATURES[:1], 1))
    counts = materialise(training.groupBy(*FEATURES, "service_type").count())
    type_totals = counts.groupBy("service_type").agg(F.sum("count").alias("lines"))
    fallback = (
        type_totals.orderBy(parse_sort_order("-lines", "service_type"))
        .select("service_type")
        .limit(1)
    )

    lookup_tables = map_in_parallel(
        counts.sparkSession,
        lambda level: materialise(_most_frequent_type(counts, *level)),
        backoff_levels,
    )
    prediction_columns = []
    for (features, _), table in zip(backoff_levels, lookup_tables):
        prediction_columns.append(f"guess_from_{len(features)}")
        table = table.withColumnRenamed("guess", prediction_columns[-1])
        lines = join_on(lines, table, how="left", null_safe=features)
    prediction = F.coalesce(*prediction_columns, fallback.scalar())
    return lines.withColumn("predicted_type", prediction).drop(*prediction_columns)


def predict_held_out(lines: DataFrame, first_held_out_year: int = 2026) -> DataFrame:
    """Train on labelled lines from earlier years and predict the rest, deduplicating both sets."""
    is_training = (F.col("funding_year") < first_held_out_year) & F.col(
        "service_type"
    ).isNotNull()
    columns = ["row_id", "service_type", *FEATURES]
    training = lines.where(is_training).select(*columns).distinct()
    held_out = lines.where(~is_training.eqNullSafe(True)).select(*columns).distinct()
    return predict_types(training, held_out).select(
        "row_id", "service_type", "predicted_type"
    )


def _most_frequent_type(
    counts: DataFrame, features: tuple[str, ...], min_support: int
) -> DataFrame:
    type_counts = counts.groupBy(*features, "service_type").agg(
        F.sum("count").alias("lines")
    )
    most_frequent = F.min_by("service_type", F.struct(-F.col("lines"), "service_type"))
    supported = type_counts.where(F.col("lines") >= min_support)
    return supported.groupBy(*features).agg(most_frequent.alias("guess"))
