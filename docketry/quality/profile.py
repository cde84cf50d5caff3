"""Data profiling for the raw tables: column statistics, outliers and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.ratios import percent, sum_where
from docketry.functions.text import DECIMAL_PATTERN, decimal_number, is_blank
from docketry.functions.years import funding_year
from docketry.operators.joins import join_on, with_group_total
from docketry.operators.quantiles import exact_percentiles
from docketry.runtime import materialise, union_all

DRIFT_COLUMNS = ("service_category", "service_type", "function", "manufacturer")


def column_profile(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per string column.

    Values are pre-aggregated so that each distinct value is evaluated only once.
    """
    value = F.col("value")
    value_count = F.col("count")
    unpivoted = records.unpivot([], list(columns), "column_name", "value")

    # Add a zero count for every column so that it still appears when the table is empty.
    zero_counts = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-value_count).alias("rarity"), value))
    )
    return (
        union_all([unpivoted.groupBy("column_name", value).count(), zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            sum_where(value.isNull(), value_count).alias("nulls"),
            sum_where(F.trim(value) == "", value_count).alias("blanks"),
            sum_where(value.rlike(DECIMAL_PATTERN), value_count).alias("numbers"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def compute_missing_value_trend(
    records: DataFrame, columns: Sequence[str], alert_threshold: int = 5
) -> DataFrame:
    """Compute each column's percentage of missing values per funding year.

    `alert` is set when the year-over-year change exceeds `alert_threshold` percentage points.
    """
    blank_counts = F.map_from_arrays(
        F.lit(list(columns)), F.array(*(F.count_if(is_blank(name)) for name in columns))
    )
    yearly_counts = (
        records.groupBy(funding_year().alias("year"))
        .agg(F.count("*").alias("row_count"), blank_counts.alias("blanks"))
        .where(F.col("year").isNotNull())
        .select(
            "year", "row_count", F.explode("blanks").alias("column_name", "missing")
        )
    )
    prev_year_window = (
        Window.partitionBy("column_name").orderBy("year").rangeBetween(-1, -1)
    )
    row_count = F.col("row_count")
    missing = F.col("missing")
    prev_row_count = F.max(row_count).over(prev_year_window)
    prev_missing = F.max(missing).over(prev_year_window)

    # Cross-multiply as decimals so that a change exactly at the threshold does not trigger an alert.
    row_count_decimal = row_count.cast("decimal(16)")
    prev_row_count_decimal = prev_row_count.cast("decimal(16)")
    scaled_change = (
        F.abs(missing * prev_row_count_decimal - prev_missing * row_count_decimal) * 100
    )
    return yearly_counts.select(
        F.col("year").alias("funding_year"),
        "column_name",
        row_count,
        missing,
        percent(missing, row_count).alias("missing_pct"),
        percent(prev_missing, prev_row_count).alias("previous_pct"),
        (scaled_change > row_count_decimal * prev_row_count_decimal * alert_threshold)
        .eqNullSafe(True)
        .alias("alert"),
    )


def compute_distribution_drift(
    lines: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the year-over-year total variation distance of each column's value distribution."""
    group_keys = ["column_name", "funding_year"]
    unpivoted = lines.where(F.col("funding_year").isNotNull()).unpivot(
        "funding_year", list(columns), "column_name", "value"
    )
    value_counts = with_group_total(
        unpivoted.groupBy(*group_keys, "value").count(), "count", group_keys
    )

    # Emit each share twice: as `now` for its own year and as `before` for the following year.
    share = F.col("count") / F.col("total")
    year_offset = F.col("age")
    paired_shares = (
        value_counts.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "column_name",
            (F.col("funding_year") + year_offset).alias("funding_year"),
            "value",
        )
        .agg(
            sum_where(year_offset == 0, share).alias("now"),
            sum_where(year_offset == 1, share).alias("before"),
        )
    )
    current_share = F.col("now")
    prev_share = F.col("before")
    return (
        paired_shares.groupBy(*group_keys)
        .agg(
            F.least(F.sum(F.abs(current_share - prev_share)) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(prev_share == 0).alias("new_values"),
            F.count_if(current_share == 0).alias("lost_values"),
            ((F.max(current_share) > 0) & (F.max(prev_share) > 0)).alias(
                "has_both_years"
            ),
        )
        .where("has_both_years")
        .drop("has_both_years")
    )


def quantity_outliers(raw_lines: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find quantity outliers per function and unit using Tukey's fences.

    An outlier is more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.
    """
    group_keys = ["function", "unit"]
    quantity, q1, q3 = map(F.col, ("quantity", "q1", "q3"))
    lines = raw_lines.select(
        "row_id",
        "application_number",
        *group_keys,
        decimal_number("quantity").alias("quantity")
    )
    deduplicated = lines.drop("application_number").distinct()
    quartiles = materialise(
        exact_percentiles(deduplicated, group_keys, "quantity", q1=25, q3=75)
    )
    margin = (q3 - q1) * iqr_multiplier
    side = F.when(quantity < q1 - margin, "low").when(quantity > q3 + margin, "high")
    flagged = join_on(lines, quartiles, null_safe=group_keys).withColumn("side", side)
    return flagged.where(F.col("side").isNotNull()).distinct()
