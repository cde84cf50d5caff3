"""Incremental download using keyset pagination: each request fetches records above the highest id seen.

That id is the resource's watermark. Unlike an offset, it stays valid as the resource grows, so
each run fetches only new records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.graph import find_reachable_nodes
from docketry.operators.joins import lookup_join
from docketry.operators.ranking import first_per_key
from docketry.runtime import map_in_parallel, materialise, union_all
from docketry.schema import DATASETS, Dataset
from docketry.sources.client import Attempt, FeedClient, parse_long
from docketry.sources.download import DownloadLimits, download_wave, next_response_id
from docketry.sources.pages import RESOURCE_KEY, column_for, with_fields
from docketry.sources.protocol import ID_FIELD, LONG_PATTERN
from docketry.sources.scan import COMPLETE, INCOMPLETE, get_final_attempts
from docketry.storage.table import Table

RUN_KEY = [*RESOURCE_KEY, "run_number"]
REQUEST_KEY = [*RUN_KEY, "after_id"]
ATTEMPT_COLUMNS = [
    *REQUEST_KEY,
    "response_id",
    "http_status",
    "page_limit",
    "record_count",
]


@dataclass(frozen=True)
class IncrementalFetch:
    """The result of one or more incremental runs.

    `runs` has the `outcome`, `fetched` and `mark_after` per resource and run. `records` maps each
    dataset to its new records and those without a `row_id`, along with their resource and run.
    """

    runs: DataFrame
    records: dict[Dataset, DataFrame]


def download_past_watermarks(
    resources: DataFrame,
    client: FeedClient,
    landing: Table,
    run_number: int,
    pacing: DownloadLimits = DownloadLimits(),
) -> None:
    """Paginate each resource from its `after_id` to the end, appending every response to `landing`.

    Each request depends on the previous page, so resources are fetched in parallel and their pages
    sequentially. A failed resource keeps the pages already fetched and does not affect the others.
    """

    def fetch_page(page: dict) -> tuple[list[Attempt], dict | None]:
        attempts = client.page_after(
            page["resource_id"], page["after_id"], page["page_limit"]
        )
        records = attempts[-1].records or []
        watermark = max(
            (parse_long(record.get(ID_FIELD)) or 0 for record in records), default=0
        )
        has_next = watermark > page["after_id"] and len(records) >= page["page_limit"]
        return attempts, page | {"after_id": watermark} if has_next else None

    columns = [*REQUEST_KEY, "page_limit"]
    pending = materialise(
        resources.withColumn("run_number", F.lit(run_number)).select(*columns)
    )
    for max_pages in pacing.waves(pending):
        if pending.isEmpty():
            return
        first_id = next_response_id(landing.read())
        new_responses = download_wave(
            pending, fetch_page, landing, first_id, max_pages, pacing.connections
        )
        watermarks = _compute_response_watermarks(_explode_responses(new_responses, ()))
        unfinished = first_per_key(
            watermarks, RESOURCE_KEY, [F.desc("response_id")]
        ).where(_has_next_page())
        pending = materialise(
            unfinished.withColumn("after_id", F.col("mark")).select(*columns)
        )


def resolve_incremental_runs(
    responses: DataFrame, watermarks: DataFrame
) -> IncrementalFetch:
    """Replay logged runs in order, starting each from the previous run's watermark.

    `watermarks` has each resource's last finished `run_number` and its `mark_after`. Runs up to and
    including that one are skipped, and a resource without a row starts at 0. Each page is parsed
    once and classified independently. Reachable pages are then found in O(log n) iterations.
    """
    checkpoints = watermarks.select(
        *RESOURCE_KEY, F.col("run_number").alias("last_run"), "mark_after"
    )
    runs = responses.select(*RUN_KEY).distinct().join(checkpoints, RESOURCE_KEY, "left")
    runs = runs.where(F.col("dataset").isin([dataset.name for dataset in DATASETS]))
    runs = materialise(runs.where("last_run IS NULL OR run_number > last_run"))
    first_run = runs.agg(F.min("run_number")).first()[0]

    def parse_dataset(dataset: Dataset) -> DataFrame:
        dataset_responses = responses.where(F.col("dataset") == dataset.name)
        dataset_responses = dataset_responses.where(F.col("run_number") >= first_run)
        return materialise(_explode_responses(dataset_responses, dataset.columns))

    records = dict(
        zip(DATASETS, map_in_parallel(responses.sparkSession, parse_dataset, DATASETS))
    )
    pages = materialise(
        get_final_attempts(
            union_all(map(_compute_response_watermarks, records.values())), REQUEST_KEY
        )
    )
    requests = materialise(_path(pages, runs))
    run_summary = requests.groupBy(*RUN_KEY).agg(
        F.max("outcome").alias("outcome"),
        F.zeroifnull(F.sum("record_count")).alias("fetched"),
        F.max("mark").alias("mark_after"),
    )
    return IncrementalFetch(
        run_summary,
        {
            dataset: _select_new_records(records[dataset], requests)
            for dataset in DATASETS
        },
    )


def _explode_responses(responses: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return one row per record, plus a row with a null `place` for each response with no records."""
    parsed = with_fields(responses, [ID_FIELD, *fields])
    with_counts = parsed.withColumn("record_count", F.array_size("records"))
    exploded = with_counts.select(
        *ATTEMPT_COLUMNS, F.posexplode_outer("records").alias("place", "record")
    )
    raw_id = F.col("record")[column_for(ID_FIELD)]
    row_id = F.when(
        raw_id.rlike(rf"\A{LONG_PATTERN}\z"), raw_id.try_cast("long")
    ).alias("row_id")
    return exploded.select(
        *ATTEMPT_COLUMNS, "place", row_id, *(f"record.{name}" for name in fields)
    )


def _compute_response_watermarks(records: DataFrame) -> DataFrame:
    """Return one row per response with the watermark (`mark`) that applying it would produce."""
    return records.groupBy(*ATTEMPT_COLUMNS).agg(
        F.greatest(F.max("row_id"), "after_id").alias("mark")
    )


def _has_next_page() -> Column:
    return (F.col("mark") > F.col("after_id")) & (
        F.col("record_count") >= F.col("page_limit")
    )


def _path(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the requests on each run's pagination path, with an `outcome` on the run's last one."""

    def build_node(run_number: Column | str, watermark: Column | str) -> Column:
        return F.array(run_number, watermark)

    run_window = Window.partitionBy(*RESOURCE_KEY).orderBy("run_number")
    runs = runs.withColumn("next_run", F.lead("run_number").over(run_window))
    runs = runs.select(*RUN_KEY, "next_run", F.zeroifnull("mark_after").alias("start"))
    outcome = F.when(_has_next_page(), None).otherwise(
        F.coalesce("failure", F.lit(COMPLETE))
    )
    pages = pages.withColumn("outcome", outcome)

    # A run may start at any earlier run's final watermark, or reach a page missing from the log.
    next_cursors = pages.select(*RUN_KEY, F.col("mark").alias("after_id"), "outcome")
    end_cursors = union_all(
        [
            runs.withColumnRenamed("start", "after_id"),
            next_cursors.where("outcome IS NOT NULL"),
            next_cursors.join(pages, REQUEST_KEY, "left_anti"),
        ]
    )
    end_cursors = end_cursors.groupBy(*RESOURCE_KEY, "after_id").agg(
        F.min("run_number").alias("since")
    )
    missing_pages = (
        end_cursors.join(runs, RESOURCE_KEY)
        .where("run_number >= since")
        .join(pages, REQUEST_KEY, "left_anti")
        .select(
            *REQUEST_KEY,
            F.col("after_id").alias("mark"),
            F.lit(INCOMPLETE).alias("outcome"),
        )
    )
    next_node = build_node(F.nvl2("outcome", "next_run", "run_number"), "mark")
    requests = materialise(
        lookup_join(union_all([pages, missing_pages]), runs, RUN_KEY).withColumns(
            {"source": build_node("run_number", "after_id"), "target": next_node}
        )
    )
    start_nodes = runs.groupBy(*RESOURCE_KEY).agg(
        F.min(build_node("run_number", "start")).alias("node")
    )
    reachable = find_reachable_nodes(
        start_nodes, requests, RESOURCE_KEY
    ).withColumnRenamed("node", "source")
    return requests.join(reachable, [*RESOURCE_KEY, "source"], "left_semi")


def _select_new_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first record per id above each page's `after_id`, plus all records without an id."""
    is_missing_id = F.col("row_id").isNull() & F.col("place").isNotNull()
    new_records = records.where(is_missing_id | (F.col("row_id") > F.col("after_id")))
    new_records = new_records.join(requests, "response_id", "left_semi")
    dedup_key = F.coalesce("row_id", -1 - F.col("place"))
    new_records = new_records.withColumn("identity", dedup_key)
    return first_per_key(new_records, ["response_id", "identity"], [F.col("place")])
