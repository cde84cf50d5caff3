"""Download metrics: resource sizes, failures and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import utc_hour
from docketry.functions.ratios import rounded_percent
from docketry.operators.quantiles import exact_percentiles
from docketry.sources.pages import PAGE_KEY, RESOURCE_KEY, with_record_count
from docketry.sources.protocol import HTTP_OK

TOO_MANY_REQUESTS = 429


def compute_resource_sizes(responses: DataFrame) -> DataFrame:
    """Per resource: its `pages`, those without a usable response, and its `record_count`."""
    valid_response_id = F.when(F.col("record_count").isNotNull(), F.col("response_id"))
    return (
        with_record_count(responses)
        .groupBy(*PAGE_KEY)
        .agg(F.min_by("record_count", valid_response_id).alias("records"))
        .groupBy(*RESOURCE_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("records").isNull()).alias("unread_pages"),
            F.zeroifnull(F.sum("records")).alias("record_count"),
        )
    )


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate requests, failures by type, error rate and latency per dataset and UTC hour."""
    group_keys = ["dataset", "hour_start"]
    requests = responses.withColumn("hour_start", utc_hour("requested_at"))
    status = F.col("http_status")
    is_failed = F.col("record_count").isNull()
    counts = (
        with_record_count(requests)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(status.isNull()).alias("no_response"),
            F.count_if(~status.isin(HTTP_OK, TOO_MANY_REQUESTS)).alias("http_errors"),
            F.count_if((status == HTTP_OK) & is_failed).alias("bad_bodies"),
            rounded_percent(F.count_if(is_failed), F.count("*")).alias("error_pct"),
        )
    )
    latencies = exact_percentiles(
        requests, group_keys, "elapsed_ms", median_ms=50, p95_ms=95
    )
    return counts.join(latencies, group_keys)
