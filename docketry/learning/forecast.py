"""Linear trend forecasts of yearly demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.models.mart import matched_line_counts


def forecast_demand(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Forecast next year's line count per state and service type from a least-squares trend.

    Every series covers all years in `headers`. Years with no lines contribute nothing to the
    regression sums, so the series do not need to be zero-filled.
    """
    series_key = ["billed_entity_state", "service_type"]
    year = F.col("funding_year")
    year_stats = _year_stats(headers)
    yearly_counts = (
        matched_line_counts(headers, lines, ["service_type"])
        .dropna(subset=series_key)
        .groupBy(*series_key, year)
        .agg(F.sum("line_items").alias("lines"))
        .withColumn("lever", year - year_stats["middle"])
    )
    sums = yearly_counts.groupBy(*series_key).agg(
        F.sum("lines").alias("total_lines"),
        F.sum(F.col("lever") * F.col("lines")).alias("moment"),
    )
    slope = F.zeroifnull(
        F.try_divide("moment", year_stats["variance"] * year_stats["years"])
    )
    mean_lines = F.col("total_lines") / year_stats["years"]
    forecast = mean_lines + slope * (year_stats["next"] - year_stats["middle"])
    return sums.select(
        *series_key,
        "total_lines",
        slope.alias("slope"),
        year_stats["next"].alias("forecast_year"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_lines"),
    )


def _year_stats(headers: DataFrame) -> Column:
    """Return the count, mean and variance of the distinct funding years, plus the next year."""
    year = F.col("funding_year")
    summary = F.struct(
        F.count(year).alias("years"),
        F.avg(year).alias("middle"),
        F.var_pop(year).alias("variance"),
        (F.max(year) + 1).alias("next"),
    )
    return headers.select(year).distinct().agg(summary).scalar()
