"""Parallel, resumable download of paginated resources into a landing table of raw responses.

Offset pagination has no snapshot isolation and every request counts against a rate limit, so the
feed is read once and all other jobs read from the landing table.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from docketry.runtime import (
    materialise,
    new_scratch_path,
    create_local_dataframe,
    union_all,
)
from docketry.schema import RESPONSE_SCHEMA, Dataset, build_schema
from docketry.sources import client as client_module
from docketry.sources.client import Attempt, FeedClient, FeedError
from docketry.sources.monitoring import compute_resource_sizes
from docketry.sources.pages import (
    PAGE_KEY,
    RESOURCE_KEY,
    UNFINISHED_MARKER,
    read_records,
    with_record_count,
)
from docketry.sources.protocol import PAGE_SIZE
from docketry.storage.table import Table

# Pickle the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(client_module)

logger = logging.getLogger(__name__)

FIRST_WAVE_PAGES_PER_CONNECTION = 4
COUNT_RESULT_SCHEMA = build_schema(record_count=LongType(), count_error=StringType())

# A response body can be many megabytes. By default, Parquet buffers 100 rows before its first size
# check, and a reader would later hold that entire row group in memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class DownloadLimits:
    """Concurrency and batch size settings for a download.

    Pages are written in batches (waves), so an interruption or task failure loses at most one wave.
    Waves start small and double, up to about `wave_records` records. The total is not capped.
    """

    connections: int = 8
    wave_records: int = 10_000_000

    def waves(self, resources: DataFrame) -> Iterator[int]:
        """Yield the maximum number of pages per connection for each successive wave."""
        page_size = resources.agg(F.max("page_limit")).first()[0] or 1
        max_pages = max(self.wave_records // (page_size * self.connections), 1)
        num_pages = FIRST_WAVE_PAGES_PER_CONNECTION
        while True:
            yield (num_pages := min(num_pages, max_pages))
            num_pages *= 2


def build_resources_df(
    spark: SparkSession,
    resource_ids: Mapping[str, Sequence[str]],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build the `resources` argument of `download` from each dataset's resource ids."""
    rows = (
        {"dataset": dataset, "resource_id": resource_id, "page_limit": page_size}
        for dataset, ids in resource_ids.items()
        for resource_id in ids
    )
    return create_local_dataframe(
        spark, rows, _select_response_schema(*RESOURCE_KEY, "page_limit")
    )


def get_landing_table(
    spark: SparkSession, folder: str, schema: StructType = RESPONSE_SCHEMA
) -> Table:
    """Return the table of responses for one download. Use a separate folder for each new download."""
    return Table(spark, folder, schema, write_options=SMALL_ROW_GROUP_OPTIONS)


def get_count_table(landing: Table) -> Table:
    """Return the table of `fetch_source_counts` results from when the download was last started."""
    schema = StructType(
        [*_select_response_schema(*RESOURCE_KEY, "page_limit"), *COUNT_RESULT_SCHEMA]
    )
    return Table(landing.spark, f"{landing.path}/_download/counts", schema)


def fetch_source_counts(
    resources: DataFrame, client: FeedClient, connections: int = 8
) -> DataFrame:
    """Add each resource's `record_count` as reported by the feed, or a `count_error` on failure."""
    schema = StructType([*resources.schema, *COUNT_RESULT_SCHEMA])
    arrow_schema = to_arrow_schema(schema)

    def add_count(resource: dict) -> dict:
        try:
            return resource | {"record_count": client.count(resource["resource_id"])}
        except FeedError as error:
            return resource | {"count_error": str(error)}

    def fetch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(add_count, batch.to_pylist())], arrow_schema
            )

    return resources.repartition(connections, *RESOURCE_KEY).mapInArrow(
        fetch_counts, schema
    )


def download(
    resources: DataFrame,
    client: FeedClient,
    landing: Table,
    fields: Sequence[str] = (),
    pacing: DownloadLimits = DownloadLimits(),
) -> None:
    """Fetch the pages missing from `landing` and append every response, including failures.

    `resources` has the columns `dataset`, `resource_id` and `page_limit`. The source count lets a
    large resource be split across all connections, but it is only a hint: beyond it, or without it,
    pages are fetched sequentially until one is not full. A page that exhausts its retries does not
    fail the job, but loads reject the download until a later call fetches that page. An interrupted
    download is also rejected until it is resumed and completes.
    """
    marker_table = Table(
        landing.spark, f"{landing.path}/{UNFINISHED_MARKER}", landing.schema
    )
    marker_table.replace(
        resources.withColumns({"response_id": F.lit(-1), "page_offset": F.lit(-1)})
    )
    landed_pages = _get_landed_pages(landing.read())
    first_id = next_id = next_response_id(landed_pages)
    count_table = get_count_table(landing)
    count_table.replace(
        fetch_source_counts(
            _restore_page_sizes(resources, landed_pages), client, pacing.connections
        )
    )
    for (error,) in count_table.read().select("count_error").dropna().toLocalIterator():
        logger.warning("%s", error)

    def fetch_page(page: dict) -> tuple[list[Attempt], dict | None]:
        offset = page["page_offset"]
        limit = page["page_limit"]
        attempts = client.page(page["resource_id"], offset, limit, fields)
        should_continue = page["is_last"] and len(attempts[-1].records or ()) >= limit
        return attempts, (
            page | {"page_offset": offset + limit} if should_continue else None
        )

    for max_pages in pacing.waves(count_table.read()):
        wave_size = max_pages * pacing.connections
        pending = _get_pending_pages(
            count_table.read(), landed_pages, first_id, wave_size
        )
        wave = materialise(
            pending.orderBy("page_offset", *RESOURCE_KEY).limit(wave_size)
        )
        if wave.isEmpty():
            marker_table.clear()
            return
        new_pages = _get_landed_pages(
            download_wave(
                wave, fetch_page, landing, next_id, max_pages, pacing.connections
            )
        )
        landed_pages = materialise(landed_pages.union(new_pages))
        next_id = next_response_id(new_pages)


def download_wave(
    pages: DataFrame,
    fetch_page: Callable[[dict], tuple[list[Attempt], dict | None]],
    landing: Table,
    first_id: int,
    max_pages: int,
    connections: int,
) -> DataFrame:
    """Fetch `pages`, append the responses with ids starting at `first_id`, and read them back.

    `fetch_page` returns a page's attempts and the next page, if any. Up to `max_pages` consecutive
    pages are fetched for each input row.
    """
    schema = StructType(
        [field for field in landing.schema if field.name != "response_id"]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            for _ in range(max_pages):
                attempts, next_page = fetch_page(page)
                rows = [page | attempt._asdict() for attempt in attempts]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                if not (page := next_page):
                    break

    partitioned = pages.repartition(connections, *pages.columns).sortWithinPartitions(
        *pages.columns
    )
    responses = partitioned.mapInArrow(fetch_partition, schema)
    landing.append(
        responses.withColumn("response_id", F.monotonically_increasing_id() + first_id)
    )
    new_responses = landing.read().where(F.col("response_id") >= first_id)
    status_counts = dict(new_responses.groupBy("http_status").count().collect())
    logger.info("Landed responses by status: %s", status_counts)
    return new_responses


def fetch_records(
    resources: DataFrame,
    client: FeedClient,
    dataset: Dataset,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Fetch a dataset's records directly from the feed, for ad hoc queries without a store.

    If `fields` is given, only those fields are requested. Raises `FeedError` if any page fails.
    """
    spark = resources.sparkSession
    landing = get_landing_table(spark, new_scratch_path(spark, "landing"))
    download(resources.where(F.col("dataset") == dataset.name), client, landing, fields)
    failed_resource = (
        compute_resource_sizes(landing.read()).where(F.col("unread_pages") > 0).first()
    )
    if failed_resource:
        raise FeedError(
            f"Could not read all of {failed_resource.resource_id}. See {landing.path}."
        )
    return read_records(landing.read(), dataset, fields)


def _restore_page_sizes(resources: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Reuse each resumed resource's previous page size so new pages do not overlap landed ones."""
    previous_limits = landed_pages.groupBy(*RESOURCE_KEY).agg(
        F.max("page_limit").alias("used_limit")
    )
    joined = resources.join(previous_limits, RESOURCE_KEY, "left")
    return joined.select(
        *RESOURCE_KEY, F.coalesce("used_limit", "page_limit").alias("page_limit")
    )


def _get_landed_pages(responses: DataFrame) -> DataFrame:
    with_counts = with_record_count(responses)
    return materialise(
        with_counts.select(*PAGE_KEY, "page_limit", "response_id", "record_count")
    )


def next_response_id(responses: DataFrame) -> int:
    """Return the maximum `response_id` plus one, or 1 if there are no responses."""
    return responses.agg(F.zeroifnull(F.max("response_id")) + 1).first()[0]


def _get_pending_pages(
    source_counts: DataFrame, landed_pages: DataFrame, first_id: int, lookahead: int
) -> DataFrame:
    """Return pages that have no valid response and have not been attempted in the current run.

    The current run's response ids start at `first_id`. The result includes pages that failed in
    earlier runs, plus up to `lookahead` new pages per resource whose end has not been reached:
    those implied by its source count, or otherwise just the next page.
    """
    offset = F.col("page_offset")
    limit = F.col("page_limit")
    progress = landed_pages.groupBy(*RESOURCE_KEY).agg(
        F.max(offset + limit).alias("frontier"),
        F.bool_or(F.col("record_count") < limit).alias("has_ended"),
    )
    initial_progress = {"frontier": 0, "has_ended": False}
    resources = source_counts.join(progress, RESOURCE_KEY, "left").fillna(
        initial_progress
    )
    next_offset = F.col("frontier")
    max_offset = next_offset + (lookahead - 1) * limit.cast("long")
    end_offset = F.least(F.greatest("record_count", next_offset), max_offset)
    new_offsets = F.explode(F.sequence(next_offset, end_offset, limit.cast("long")))
    failed_pages = (
        landed_pages.groupBy(*PAGE_KEY)
        .agg(
            F.count("record_count").alias("answers"),
            F.max("response_id").alias("last_try"),
        )
        .where((F.col("answers") == 0) & (F.col("last_try") < first_id))
    )
    pending = union_all(
        [
            resources.where(~F.col("has_ended")).withColumn("page_offset", new_offsets),
            resources.join(failed_pages, RESOURCE_KEY),
        ]
    )
    is_last = (offset + limit > F.zeroifnull("record_count")) & (
        offset + limit >= next_offset
    )
    return pending.select(
        *PAGE_KEY, limit, (is_last & ~F.col("has_ended")).alias("is_last")
    )


def _select_response_schema(*names: str) -> StructType:
    return StructType([RESPONSE_SCHEMA[name] for name in names])
