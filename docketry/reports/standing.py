"""The seven standard reports published after every refresh.

Reports that read the mart expect a `line_items` column holding the number of lines each row
represents, so they work on both the stored mart and the output of `with_line_counts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.ratios import rounded_percent, rounded_ratio, sum_where
from docketry.models.mart import in_latest_year, with_line_counts
from docketry.models.versions import versions_seen
from docketry.operators.joins import with_group_total
from docketry.operators.ranking import parse_sort_order
from docketry.schema import HEADERS
from docketry.storage.store import Store, read_completed_table

# The two service categories that the programme funds.
CATEGORY_ONE = "Category 1"
CATEGORY_TWO = "Category 2"

# Sort order for each report. Group keys break ties so that top-k results are deterministic.
REPORT_SORT_ORDER = {
    "volume_by_year": ("-funding_year",),
    "top_service_types": ("-request_count", "service_type"),
    "category_split": ("-funding_year",),
    "top_states": ("-application_count", "billed_entity_state"),
    "missing_state_audit": ("applications_with_null_state",),
    "amendment_rate": ("-funding_year",),
    "top_billed_entities": (
        "-total_line_items",
        "billed_entity_name",
        "billed_entity_state",
    ),
}


def volume_by_year(
    headers: DataFrame, lines: DataFrame, match_version: bool = False
) -> DataFrame:
    """Return yearly application counts and mean lines per application, including those with 0."""
    mean_lines = rounded_ratio(F.sum("line_items"), F.count("*"))
    return (
        with_line_counts(headers, lines, match_version=match_version)
        .groupBy("funding_year")
        .agg(
            F.count("application_number").alias("unique_applications"),
            mean_lines.alias("avg_line_items_per_application"),
        )
        .orderBy(parse_sort_order(*REPORT_SORT_ORDER["volume_by_year"]))
    )


def top_service_types(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` service types by line count and their share of lines with a type."""
    counts_df = (
        mart.where(F.col("service_type").isNotNull())
        .groupBy("service_type")
        .agg(F.sum("line_items").alias("request_count"))
    )
    share = rounded_percent(F.col("request_count"), F.col("total"))
    return (
        with_group_total(counts_df, "request_count")
        .select("service_type", "request_count", share.alias("percentage"))
        .orderBy(parse_sort_order(*REPORT_SORT_ORDER["top_service_types"]))
        .limit(k)
    )


def category_split(mart: DataFrame) -> DataFrame:
    """Return yearly line counts for the two funded categories and their shares of the sum."""
    category = F.col("service_category")
    line_items = F.col("line_items")
    cat1_count = sum_where(category == CATEGORY_ONE, line_items)
    cat2_count = sum_where(category == CATEGORY_TWO, line_items)
    return (
        mart.where(category.isin(CATEGORY_ONE, CATEGORY_TWO))
        .groupBy("funding_year")
        .agg(
            cat1_count.alias("category_one_count"),
            cat2_count.alias("category_two_count"),
            rounded_percent(cat1_count, cat1_count + cat2_count).alias(
                "category_one_pct"
            ),
            rounded_percent(cat2_count, cat1_count + cat2_count).alias(
                "category_two_pct"
            ),
        )
        .orderBy(parse_sort_order(*REPORT_SORT_ORDER["category_split"]))
    )


def top_states(headers: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` states with the most applications.

    Staged headers are already deduplicated, so no distinct count is needed.
    """
    return (
        headers.where(F.col("billed_entity_state").isNotNull())
        .groupBy("billed_entity_state")
        .agg(F.count("application_number").alias("application_count"))
        .orderBy(parse_sort_order(*REPORT_SORT_ORDER["top_states"]))
        .limit(k)
    )


def missing_state_audit(headers: DataFrame) -> DataFrame:
    """Return the count and percentage of applications with a null state."""
    null_state_count = F.count_if(F.col("billed_entity_state").isNull())
    return headers.agg(
        null_state_count.alias("applications_with_null_state"),
        rounded_percent(null_state_count, F.count("*")).alias("percentage"),
    )


def amendment_rate(raw_headers: DataFrame) -> DataFrame:
    """Return the yearly share of amended filings. Only raw headers retain both versions."""
    amended_count = F.count_if("amended")
    return (
        versions_seen(raw_headers)
        .groupBy("funding_year")
        .agg(
            F.count("*").alias("total_applications"),
            amended_count.alias("amended_applications"),
            rounded_percent(amended_count, F.count("*")).alias("amendment_rate_pct"),
        )
        .orderBy(parse_sort_order(*REPORT_SORT_ORDER["amendment_rate"]))
    )


def top_billed_entities(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` entities, keyed by name and state, by lines with a service type."""
    line_count = sum_where(F.col("service_type").isNotNull(), F.col("line_items"))
    return (
        mart.where(F.col("billed_entity_name").isNotNull())
        .groupBy("billed_entity_name", "billed_entity_state")
        .agg(line_count.alias("total_line_items"))
        .orderBy(parse_sort_order(*REPORT_SORT_ORDER["top_billed_entities"]))
        .limit(k)
    )


def all_reports(store: Store) -> dict[str, DataFrame]:
    """Return all standard reports for an existing store, keyed by name, without modifying it."""
    raw_headers = store.records(HEADERS)
    headers = read_completed_table(store.staged_headers)
    lines = read_completed_table(store.staged_lines)
    mart = read_completed_table(store.mart).withColumn("line_items", F.lit(1))
    latest_year_mart = mart.where(in_latest_year(headers))
    return {
        "volume_by_year": volume_by_year(headers, lines),
        "top_service_types": top_service_types(latest_year_mart),
        "category_split": category_split(mart),
        "top_states": top_states(headers),
        "missing_state_audit": missing_state_audit(headers),
        "amendment_rate": amendment_rate(raw_headers),
        "top_billed_entities": top_billed_entities(latest_year_mart),
    }
