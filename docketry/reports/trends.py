"""Reports on filing activity over time, built from the staged headers.

Window functions run over aggregates by year, state or day, never over individual header rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import parse_date_prefix
from docketry.functions.ratios import percent


def state_yearly_trend(headers: DataFrame) -> DataFrame:
    """Return application counts for every state and year, with year-over-year growth and rank."""
    state = "billed_entity_state"
    year = F.col("funding_year")
    counts_df = (
        headers.dropna(subset=["application_number", "funding_year", state])
        .groupBy(state, year)
        .count()
    )
    series_df = counts_df.groupBy(state).agg(
        F.map_from_entries(F.collect_list(F.struct(year, "count"))).alias("by_year")
    )
    series_df = series_df.withColumn(
        "years", counts_df.agg(F.collect_set(year)).scalar()
    )
    current_count = F.zeroifnull(F.try_element_at("by_year", year))
    previous_count = F.when(
        F.array_contains("years", year - 1),
        F.zeroifnull(F.try_element_at("by_year", year - 1)),
    )
    return series_df.withColumn("funding_year", F.explode("years")).select(
        state,
        year,
        current_count.alias("applications"),
        previous_count.alias("previous_applications"),
        percent(current_count - previous_count, previous_count).alias("growth_pct"),
        F.rank()
        .over(Window.partitionBy(year).orderBy(current_count.desc()))
        .alias("state_rank"),
    )


def entity_retention(headers: DataFrame) -> DataFrame:
    """Compute entity retention by cohort (first filing year) and funding year.

    `returned_entities` counts the entities that filed again after a gap of at least one year.
    """
    year = F.col("funding_year")
    cohort = F.col("cohort_year")
    active_years_df = (
        headers.dropna(subset=["ben", "funding_year"])
        .groupBy("ben")
        .agg(F.min(year).alias("cohort_year"), F.collect_set(year).alias("years"))
        .withColumn("funding_year", F.explode("years"))
    )
    is_reactivated = (year > cohort) & ~F.array_contains("years", year - 1)
    counts_df = active_years_df.groupBy(cohort, year).agg(
        F.count("*").alias("active_entities"),
        F.count_if(is_reactivated).alias("returned_entities"),
    )
    cohort_size = F.max("active_entities").over(Window.partitionBy(cohort))
    return counts_df.select(
        cohort,
        year,
        "active_entities",
        cohort_size.alias("cohort_size"),
        percent(F.col("active_entities"), cohort_size).alias("retention_pct"),
        "returned_entities",
    )


def filing_season_curve(headers: DataFrame) -> DataFrame:
    """Count certified filings by funding year and day, with rolling 7-day and cumulative totals."""
    daily_counts_df = (
        headers.groupBy(
            "funding_year",
            parse_date_prefix("certified_datetime").alias("certified_date"),
        )
        .agg(F.count("*").alias("filings"))
        .dropna()
    )
    year_window = Window.partitionBy("funding_year")
    date_window = year_window.orderBy(F.unix_date("certified_date"))
    running_total = F.sum("filings").over(date_window)
    return daily_counts_df.withColumns(
        {
            "last_7_days": F.sum("filings").over(date_window.rangeBetween(-6, 0)),
            "to_date": running_total,
            "to_date_pct": percent(running_total, F.sum("filings").over(year_window)),
        }
    )
