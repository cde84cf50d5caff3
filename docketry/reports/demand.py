"""Service demand reports, built from the staged headers and lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.ratios import percent
from docketry.functions.text import folded
from docketry.models.mart import matched_line_counts, with_line_counts
from docketry.operators.itemsets import frequent_itemsets
from docketry.operators.joins import with_group_total
from docketry.operators.ranking import parse_sort_order, top_k_per_key
from docketry.runtime import union_all

CUBE_HEADER_COLUMNS = ("funding_year", "billed_entity_state", "applicant_type")


def mart_cube(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Cube line and distinct application counts by year, state, applicant type and category.

    `rolled_up` is the grouping ID, with bits 8, 4, 2 and 1 set when the respective dimension is
    rolled up. An application has one year, state and type, so its count is additive across them
    and the cube can run on pre-aggregated totals. It can have several categories, so rollups
    across categories use the header counts instead.
    """
    dimensions = [*CUBE_HEADER_COLUMNS, "service_category"]
    application_count = F.count("application_number")
    category_totals_df = (
        with_line_counts(headers, lines, ["service_category"])
        .groupBy(*dimensions)
        .agg(
            F.sum("line_items").alias("line_items"),
            application_count.alias("in_category"),
        )
    )
    header_totals_df = headers.groupBy(*CUBE_HEADER_COLUMNS).agg(
        application_count.alias("in_any_category")
    )
    category_applications = F.when(
        F.grouping("service_category") == 0, F.sum("in_category")
    )
    return (
        union_all([category_totals_df, header_totals_df])
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_items").alias("line_items"),
            category_applications.otherwise(F.sum("in_any_category")).alias(
                "applications"
            ),
        )
        .where(F.col("applications").isNotNull())
        .select("rolled_up", *dimensions, "line_items", "applications")
    )


def rank_entities_by_state(
    headers: DataFrame, lines: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` billed entities by line count for each year and state.

    Entities are grouped by entity number (`ben`) so that name variants do not split their totals.
    The displayed name comes from the latest header, so `headers` must include `row_id`.
    """
    partition_cols = ["funding_year", "billed_entity_state"]
    entity_totals_df = (
        with_line_counts(headers.dropna(subset=[*partition_cols, "ben"]), lines)
        .groupBy(*partition_cols, "ben")
        .agg(
            F.max_by("billed_entity_name", "row_id").alias("billed_entity_name"),
            F.count("*").alias("headers"),
            F.sum("line_items").alias("line_items"),
        )
    )
    ranked_df = top_k_per_key(
        entity_totals_df, partition_cols, parse_sort_order("-line_items", "ben"), k
    )
    return ranked_df.select(
        *partition_cols, "place", "ben", "billed_entity_name", "headers", "line_items"
    )


def manufacturer_share(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute manufacturer share of lines by year and service type, ignoring case and padding."""
    group_cols = ["funding_year", "service_type"]
    valid_lines = lines.withColumn("manufacturer", folded("manufacturer")).where(
        (F.col("manufacturer") != "") & F.col("service_type").isNotNull()
    )
    counts_df = (
        matched_line_counts(headers, valid_lines, ["service_type", "manufacturer"])
        .groupBy(*group_cols, "manufacturer")
        .agg(
            F.sum("line_items").alias("line_items"), F.count("*").alias("applications")
        )
    )
    share = percent(F.col("line_items"), F.col("total"))
    return (
        with_group_total(counts_df, "line_items", group_cols)
        .withColumn("share_pct", share)
        .drop("total")
    )


def function_bundles(
    lines: DataFrame, min_percent: float = 5, max_size: int = 4
) -> DataFrame:
    """Find sets of functions requested together by at least `min_percent` of applications."""
    basket_items_df = lines.select("application_number", "function").toDF(
        "basket", "item"
    )
    return frequent_itemsets(basket_items_df, min_percent, max_size).select(
        F.array_join("items", " | ").alias("functions"),
        F.size("items").alias("size"),
        "baskets",
        "support",
        "lift",
    )
