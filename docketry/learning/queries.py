"""Machine learning queries over the stored records in an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.learning import amendments, anomalies, forecast, segments, service_types
from docketry.models.staging import get_staged_lines, get_staged_tables
from docketry.schema import HEADERS
from docketry.sources.extract import Extract


def predict_amendment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amendment probability of the latest year's filings, training on earlier years."""
    return amendments.score_latest_year(Extract(spark, data_dir).records(HEADERS))


def predict_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service type of unlabelled lines and of held-out lines from 2026 onwards."""
    return service_types.predict_held_out(get_staged_lines(Extract(spark, data_dir)))


def segment_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster billed entities into five segments by the mix of functions they request."""
    return segments.segment_entities(*get_staged_tables(Extract(spark, data_dir)))


def forecast_line_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's demand per state and service type from its linear trend."""
    return forecast.forecast_demand(*get_staged_tables(Extract(spark, data_dir)))


def unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all applications by an anomaly score based on size, mix, quantities and timing."""
    return anomalies.score_filing_anomalies(
        *get_staged_tables(Extract(spark, data_dir))
    )
