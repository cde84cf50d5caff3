"""Replay logged downloads page by page, applying the feed's retry and end-of-data rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.graph import find_reachable_nodes
from docketry.operators.joins import lookup_join
from docketry.operators.ranking import top_k_per_key
from docketry.runtime import materialise
from docketry.schema import Dataset
from docketry.sources.pages import (
    PAGE_KEY,
    RESOURCE_KEY,
    explode_records,
    with_fields,
    with_record_count,
)
from docketry.sources.protocol import (
    MAX_ATTEMPTS,
    HTTP_OK,
    BACKOFF_SECONDS,
    RETRYABLE_STATUSES,
)

COMPLETE = "complete"
REFUSED = "refused"
GAVE_UP = "gave_up"
INCOMPLETE = "incomplete"


@dataclass(frozen=True)
class ScanResult:
    """The `pages` in `responses` that are reachable by paginating each resource from offset 0."""

    responses: DataFrame
    pages: DataFrame

    def outcomes(self) -> DataFrame:
        """Summarise each resource's outcome, last offset, pages, records, attempts and backoff time."""
        wait_seconds = F.get(F.lit([0, *accumulate(BACKOFF_SECONDS)]), F.col("tries"))
        return self.pages.groupBy(*RESOURCE_KEY).agg(
            F.max("outcome").alias("outcome"),
            F.max("page_offset").alias("last_offset"),
            F.count("record_count").alias("pages"),
            F.zeroifnull(F.sum("record_count")).alias("records"),
            F.sum("tries").alias("tries"),
            F.sum(wait_seconds).alias("wait_seconds"),
        )

    def records(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's records from fully downloaded resources only.

        The few excluded responses are filtered out after parsing to avoid shuffling response bodies.
        """
        complete_resources = self.pages.where(F.col("outcome") == COMPLETE).select(
            *RESOURCE_KEY
        )
        included_pages = lookup_join(
            self.pages, complete_resources, RESOURCE_KEY, "left_semi"
        )
        in_dataset = F.col("dataset") == dataset.name
        ok_responses = self.responses.where(
            in_dataset & (F.col("http_status") == HTTP_OK)
        )
        excluded_ids = ok_responses.select("response_id").join(
            included_pages, "response_id", "left_anti"
        )
        excluded_ids = materialise(
            excluded_ids.withColumn("is_undelivered", F.lit(True))
        )
        # Use an outer join because Spark would push an anti join down below the JSON parsing.
        parsed = with_fields(ok_responses, dataset.columns).join(
            excluded_ids, "response_id", "left"
        )
        return explode_records(parsed.where(F.col("is_undelivered").isNull()))


def scan_resources(responses: DataFrame) -> ScanResult:
    """Classify each page independently and in parallel, then find those reachable from offset 0."""
    pages = materialise(_get_linked_pages(materialise(_classify_pages(responses))))
    return ScanResult(responses, materialise(_get_reachable_pages(pages)))


def get_final_attempts(responses: DataFrame, page_key: Sequence[str]) -> DataFrame:
    """Return each page's final attempt under the retry policy, with `tries` and any `failure`.

    `responses` must have a `record_count` column that is null for invalid responses.
    """
    status = F.col("http_status")
    succeeded = F.col("record_count").isNotNull()
    attempts = top_k_per_key(
        responses, page_key, [F.col("response_id")], MAX_ATTEMPTS, place="tries"
    )
    is_non_retryable = ~status.isin(HTTP_OK, *RETRYABLE_STATUSES)
    attempt = F.struct(
        "tries", *(name for name in responses.columns if name not in page_key)
    )
    final_attempt = F.coalesce(
        F.min(F.when(succeeded | is_non_retryable, attempt)), F.max(attempt)
    )
    pages = (
        attempts.groupBy(*page_key)
        .agg(final_attempt.alias("last"))
        .select(*page_key, "last.*")
    )
    failure = (
        F.when(succeeded, None)
        .when(is_non_retryable, REFUSED)
        .when(F.col("tries") == MAX_ATTEMPTS, GAVE_UP)
        .otherwise(INCOMPLETE)
    )
    return pages.withColumn("failure", failure)


def _classify_pages(responses: DataFrame) -> DataFrame:
    """Return each logged page with its `tries` and either an `outcome` or the `step` to the next."""
    with_counts = with_record_count(responses.where(F.col("page_offset") >= 0))
    pages = get_final_attempts(with_counts.drop("requested_at", "elapsed_ms"), PAGE_KEY)
    limit = F.col("page_limit")
    has_next = (limit >= 1) & (F.col("record_count") >= limit)
    outcome = F.when(has_next, None).otherwise(F.coalesce("failure", F.lit(COMPLETE)))
    return pages.withColumns(
        {"outcome": outcome, "step": F.when(has_next, limit)}
    ).drop("failure")


def _get_linked_pages(pages: DataFrame) -> DataFrame:
    """Return the pages at offset 0 or linked from another page, marking missing ones incomplete."""
    target_offsets = F.array_compact(
        F.array(F.lit(0), F.try_add("page_offset", "step"))
    )
    expected_pages = pages.select(
        *RESOURCE_KEY, F.explode(target_offsets).alias("page_offset")
    ).distinct()
    outcome = F.when(F.col("tries").isNull(), INCOMPLETE).otherwise(F.col("outcome"))
    return (
        expected_pages.join(pages, PAGE_KEY, "left")
        .withColumn("outcome", outcome)
        .fillna({"tries": 0})
    )


def _get_reachable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages on each resource's pagination path from offset 0.

    If the steps before a resource's first terminal page sum to exactly that page's offset, the
    pages are contiguous and form the path. Graph traversal is only needed for resources with
    overlapping pages, for example after a change of page size.
    """
    offset = F.col("page_offset")
    terminal_pages = pages.where(F.col("outcome").isNotNull())
    end_offsets = terminal_pages.groupBy(*RESOURCE_KEY).agg(
        F.min(offset).alias("first_end")
    )
    leading_pages = lookup_join(pages, end_offsets, RESOURCE_KEY).where(
        offset <= F.col("first_end")
    )
    overlapping_resources = (
        leading_pages.groupBy(*RESOURCE_KEY)
        .agg((F.zeroifnull(F.sum("step")) != F.max(offset)).alias("overlaps"))
        .where("overlaps")
        .select(*RESOURCE_KEY, F.lit(0).cast("long").alias("node"))
    )
    leading_pages = leading_pages.drop("first_end")
    if overlapping_resources.isEmpty():
        return leading_pages
    overlapping_resources = materialise(overlapping_resources)
    edges = (
        pages.where(F.col("step").isNotNull())
        .join(overlapping_resources, RESOURCE_KEY, "left_semi")
        .select(
            *RESOURCE_KEY,
            offset.alias("source"),
            F.try_add(offset, "step").alias("target")
        )
    )
    reachable = find_reachable_nodes(
        overlapping_resources, edges, RESOURCE_KEY
    ).withColumnRenamed("node", "page_offset")
    return leading_pages.join(
        overlapping_resources, RESOURCE_KEY, "left_anti"
    ).unionByName(pages.join(reachable, PAGE_KEY, "left_semi"))
