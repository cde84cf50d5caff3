"""Entry points that run the streaming jobs over the logs in an extract directory.

Each log is replayed into a landing directory in two chunks. The job terminates after the first
chunk and resumes from its checkpoint for the second.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketry.models.staging import get_staged_headers
from docketry.runtime import union_all
from docketry.schema import FILING_KEY, HEADERS, LINES
from docketry.sources.extract import Extract
from docketry.sources.replay import build_range_filters
from docketry.storage.store import (
    Store,
    create_scratch_store,
    create_store_from_extract,
)
from docketry.streaming.alerts import AmendmentAlerts, OrphanAlerts
from docketry.streaming.batches import read_landing
from docketry.streaming.headers import HeaderStaging
from docketry.streaming.lines import (
    HEADER_ATTRIBUTES,
    DailyActivity,
    LineEnrichment,
    ChangeDeduplicator,
)
from docketry.streaming.pages import PageIngest


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service lines at or after the year floor, ingesting each page exactly once."""
    responses_df = (
        Extract(spark, data_dir).responses().where(F.col("dataset") == LINES.name)
    )
    store = create_scratch_store(spark)
    job = PageIngest(store)
    _replay(store, job.start, "response_id", responses_df)
    return job.lines.read()


def stream_staged_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's preferred header after all inserts, updates and late records."""
    extract = Extract(spark, data_dir)
    store = create_store_from_extract(extract, HEADERS)
    _replay(
        store, HeaderStaging(store).start, "delivery_id", extract.deliveries(HEADERS)
    )
    return store.live_headers.read()


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line changes with duplicate deliveries removed."""
    store = create_scratch_store(spark)
    job = ChangeDeduplicator(store)
    _replay(store, job.start, "delivery_id", Extract(spark, data_dir).deliveries(LINES))
    return job.changes.read().drop("day")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line changes, including late arrivals, by event date and service category."""
    store = create_scratch_store(spark)
    job = DailyActivity(store)
    _replay(store, job.start, "delivery_id", Extract(spark, data_dir).deliveries(LINES))
    return job.totals.read().drop("month")


def stream_enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line change enriched with the attributes of its stored header, if any."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    job = LineEnrichment(store, get_staged_headers(extract))
    _replay(store, job.start, "delivery_id", extract.deliveries(LINES))
    columns = [
        "delivery_id",
        *FILING_KEY,
        "service_type",
        "matched",
        *HEADER_ATTRIBUTES,
    ]
    return job.all_lines().select(*columns)


def stream_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line changes of new applications that have no header within 24 hours."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    job = OrphanAlerts(store, extract.records(HEADERS))
    _replay(
        store,
        job.start,
        "batch_id",
        extract.deliveries(HEADERS),
        extract.deliveries(LINES),
    )
    return job.open_alerts.read().drop("batch_id", "moment")


def stream_amendment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newly amended filing with the delivery that triggered its alert."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    job = AmendmentAlerts(store, extract.records(HEADERS))
    _replay(store, job.start, "delivery_id", extract.deliveries(HEADERS))
    return job.alerts.read()


def _replay(
    store: Store,
    start_query: Callable[..., StreamingQuery],
    order_col: str,
    *log_dfs: DataFrame,
) -> None:
    logs_by_landing = {
        store.table(f"landing/{i}", log_df.schema): log_df
        for i, log_df in enumerate(log_dfs)
    }
    for range_filter in build_range_filters(
        union_all(log_df.select(order_col) for log_df in log_dfs), order_col
    ):
        for landing, log_df in logs_by_landing.items():
            landing.append_in_order(log_df.where(range_filter), order_col)
        start_query(*map(read_landing, logs_by_landing)).awaitTermination()
