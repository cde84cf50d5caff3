"""Diagnostics for records dropped in staging and for referential integrity failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import parse_date_prefix
from docketry.functions.ratios import rounded_percent, sum_where
from docketry.functions.text import fingerprint
from docketry.functions.years import funding_year
from docketry.models.mart import count_lines
from docketry.models.staging import stage_headers, version_rank
from docketry.operators.joins import join_on
from docketry.operators.multisets import find_duplicate_values
from docketry.operators.quantiles import exact_median
from docketry.runtime import materialise
from docketry.schema import FILING_KEY, HEADER_COLUMNS, Dataset


def diagnose_orphan_lines(raw_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count staged lines with no staged header per filing, and classify the `reason`."""
    orphans = count_lines(lines).join(
        stage_headers(raw_headers), FILING_KEY, "left_anti"
    )
    header_years = raw_headers.groupBy("application_number").agg(
        F.collect_set(funding_year()).alias("years")
    )
    reason = (
        F.when(F.isnull("application_number") | F.isnull("funding_year"), "null_key")
        .when(F.isnull("years"), "no_header")
        .when(
            F.array_contains("years", F.col("funding_year")), "header_lost_in_staging"
        )
        .otherwise("year_mismatch")
    )
    return orphans.join(header_years, "application_number", "left").select(
        *FILING_KEY, reason.alias("reason"), F.col("line_items").alias("orphan_lines")
    )


def version_conflicts(raw_headers: DataFrame) -> DataFrame:
    """Find applications that have a tie for the top-ranked version or span multiple years."""
    records = (
        raw_headers.where(F.col("application_number").isNotNull())
        .select(
            "row_id",
            "application_number",
            version_rank().alias("rank"),
            funding_year().alias("year"),
            fingerprint(HEADER_COLUMNS).alias("content"),
        )
        .distinct()
    )
    content_counts = records.groupBy(
        "application_number", "rank", "year", "content"
    ).count()
    rank_stats = content_counts.groupBy("application_number", "rank").agg(
        F.sum("count").alias("rank_records"),
        F.count("*").alias("rank_contents"),
        F.collect_set("year").alias("rank_years"),
    )
    distinct_years = F.array_distinct(F.flatten(F.collect_list("rank_years")))
    return (
        rank_stats.groupBy("application_number")
        .agg(
            F.sum("rank_records").alias("records"),
            F.min("rank").alias("best_rank"),
            F.min_by("rank_records", "rank").alias("tied_records"),
            F.min_by("rank_contents", "rank").alias("tied_contents"),
            F.size(distinct_years).cast("long").alias("years"),
        )
        .where((F.col("tied_records") > 1) | (F.col("years") > 1))
    )


def find_duplicate_rows(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Find rows with identical content. `refetched` counts duplicates that also repeat a `row_id`.

    A row hash narrows the search to a few candidates, which are then compared on all data columns.
    """
    hashed = records.withColumn("hash", F.xxhash64(*dataset.columns))
    return (
        hashed.join(find_duplicate_values(hashed, "hash"), "hash", "left_semi")
        .groupBy(*dataset.columns)
        .agg(F.count("*").alias("copies"), F.count_distinct("row_id").alias("records"))
        .where(F.col("copies") > 1)
        .withColumn("refetched", F.col("copies") - F.col("records"))
    )


def reconcile_line_counts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each year's lines as orphaned, matching the header's version, or from another version.

    `inflation_pct` measures how much superseded versions inflate the line count in the mart.
    """
    header_versions = headers.select(
        *FILING_KEY,
        F.col("form_version").alias("preferred"),
        F.lit(True).alias("has_header")
    )
    has_header = F.col("has_header")
    version_matches = F.col("form_version").eqNullSafe(F.col("preferred"))
    line_count = F.col("line_items")
    same_version_lines = sum_where(has_header & version_matches, line_count)
    other_version_lines = sum_where(has_header & ~version_matches, line_count)
    return (
        count_lines(lines, ["form_version"])
        .join(header_versions, FILING_KEY, "left")
        .groupBy("funding_year")
        .agg(
            F.sum("line_items").alias("raw_lines"),
            sum_where(has_header.isNull(), line_count).alias("orphan_lines"),
            same_version_lines.alias("same_version_lines"),
            other_version_lines.alias("other_version_lines"),
            rounded_percent(other_version_lines, same_version_lines).alias(
                "inflation_pct"
            ),
        )
    )


def filing_date_checks(headers: DataFrame) -> DataFrame:
    """Count headers with missing, unparseable or out-of-order dates per funding year.

    Also returns the median number of days from creation to certification.
    """
    created_date, certified_date, contract_date = map(
        F.col, ("created", "certified", "signable")
    )
    dates = headers.select(
        "funding_year",
        parse_date_prefix("created_datetime").alias("created"),
        parse_date_prefix("certified_datetime").alias("certified"),
        parse_date_prefix("allowable_contract_date").alias("signable"),
    )
    dates = materialise(
        dates.withColumn("days", F.datediff(certified_date, created_date))
    )
    any_missing = (
        created_date.isNull() | certified_date.isNull() | contract_date.isNull()
    )
    violation_counts = dates.groupBy("funding_year").agg(
        F.count("*").alias("headers"),
        F.count_if(any_missing).alias("missing_dates"),
        F.count_if(certified_date < created_date).alias("certified_before_created"),
        F.count_if(contract_date < certified_date).alias("contract_before_certified"),
    )
    valid_durations = dates.where(F.col("days") >= 0)
    medians = exact_median(
        valid_durations, ["funding_year"], "days", "median_days_to_certify"
    )
    return join_on(violation_counts, medians, how="left", null_safe=["funding_year"])
