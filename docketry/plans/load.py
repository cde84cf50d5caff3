"""Load a download into a raw table by overwriting its funding-year partitions.

A load parses the download once into a scratch table, validates it, and writes only if validation
passes. Overwriting whole partitions makes the load idempotent and safe to retry after a failure.
"""

import logging
from collections import Counter
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from docketry.functions import years
from docketry.operators.key_sets import KeySet
from docketry.runtime import (
    map_in_parallel,
    materialise,
    create_local_dataframe,
    run_in_parallel,
)
from docketry.schema import (
    DEFAULT_YEAR_FLOOR,
    PAGE_POSITION_TYPES,
    Dataset,
    build_schema,
)
from docketry.sources.pages import (
    column_for,
    column_to_record_key,
    with_fields,
    with_records,
)
from docketry.sources.record_keys import RECORD_MAP_TYPE, deduplicate_map_keys
from docketry.storage.store import Store
from docketry.storage.table import Table

logger = logging.getLogger(__name__)

LOADED = "loaded"
REFUSED = "refused"

UNREAD_PAGE = "unread_page"
ERROR_MESSAGES = {
    UNREAD_PAGE: "{} page(s) without a usable response, as in resource {!r}",
    years.MALFORMED_YEAR: "{} record(s) with a malformed year, such as {!r}",
}

AUDIT_SCHEMA = build_schema(
    dataset=StringType(),
    status=StringType(),
    fetched=LongType(),
    missing_year=LongType(),
    below_floor=LongType(),
    rows_added=LongType(),
    rows_removed=LongType(),
    years_replaced=StringType(),
    rows_after=LongType(),
    loaded_at=TimestampType(),
)


@dataclass(frozen=True)
class InspectedDownload:
    """A dataset's parsed records and validation results.

    `records` comes from the first usable response for each page. `counts` holds the record count
    per year class, `years` the funding years a load would write, and `refusal` the reason the
    download was rejected, or None if it is valid.
    """

    records: DataFrame
    dataset: Dataset
    floor: int | None
    counts: Counter
    years: frozenset[int | None]
    refusal: str | None


@dataclass(frozen=True)
class LoadReport:
    """Status and row counts for one load, also written as a row of the audit table."""

    dataset: str
    status: str
    fetched: int
    missing_year: int
    below_floor: int
    rows_added: int
    rows_removed: int
    years_replaced: str
    rows_after: int
    loaded_at: datetime


def inspect_download(
    store: Store,
    responses: DataFrame,
    dataset: Dataset,
    year_floor: int | None = DEFAULT_YEAR_FLOOR,
    keep_new_keys: bool = False,
) -> InspectedDownload:
    """Parse and validate a dataset's download, counting its records by year class.

    The download is rejected if a page has no usable response or a year is malformed, since
    overwriting a partition with incomplete data could lose stored rows. Records use the raw
    table's columns. `keep_new_keys` adds a column for each new key found in a loadable record.
    """
    dataset_responses = responses.where(F.col("dataset") == dataset.name)
    keys = [column_to_record_key(column) for column in store.raw_columns(dataset)]
    exploded = _explode_responses(
        with_records(dataset_responses, RECORD_MAP_TYPE)
        if keep_new_keys
        else with_fields(dataset_responses, keys)
    )
    if keep_new_keys:
        exploded = exploded.withColumn("record", deduplicate_map_keys(F.col("record")))
    exploded = materialise(exploded).withColumn(
        "funding_year", F.col("record")["funding_year"]
    )

    response_counts = _count_records_per_response(exploded)
    year_summaries, duplicate_ids = run_in_parallel(
        store.spark,
        _summarise_by_year(response_counts.where("is_first"), year_floor).collect,
        lambda: _find_duplicate_response_ids(response_counts),
    )
    counts, errors = Counter(), []
    for summary in year_summaries:
        counts[summary.kind] += summary.rows
        if summary.kind in ERROR_MESSAGES:
            errors.append(
                ERROR_MESSAGES[summary.kind].format(summary.rows, summary.example)
            )
    del counts[UNREAD_PAGE]
    loadable_years = frozenset(
        summary.year
        for summary in year_summaries
        if summary.kind == years.AT_OR_ABOVE_FLOOR
    )
    rejection_reason = "; ".join(sorted(errors)) or None

    # Duplicate responses are rare, so filter them out by ID to avoid a shuffle.
    records = duplicate_ids.others(exploded.where("place IS NOT NULL"))
    field_exprs = ["record.*"]
    if keep_new_keys:
        keys += sorted(_collect_loadable_keys(records, year_floor) - set(keys))
        field_exprs = [
            f"record[{_to_sql_literal(key)}] AS `{column_for(key)}`" for key in keys
        ]
    records = records.selectExpr(*PAGE_POSITION_TYPES, *field_exprs)
    return InspectedDownload(
        records, dataset, year_floor, counts, loadable_years, rejection_reason
    )


def load_downloads(store: Store, *downloads: InspectedDownload) -> list[LoadReport]:
    """Overwrite each download's year partitions, creating its raw table or adding columns as needed.

    A rejected download leaves its raw table unchanged. Each load writes its audit row on
    completion, even if another load fails.
    """
    audit_lock = Lock()

    def load_and_audit(download: InspectedDownload) -> LoadReport:
        report = _load_download(store, download)
        with audit_lock:
            get_audit_table(store).append(
                create_local_dataframe(store.spark, [asdict(report)], AUDIT_SCHEMA)
            )
        return report

    return map_in_parallel(store.spark, load_and_audit, downloads)


def get_audit_table(store: Store) -> Table:
    """Return the store's audit table, which has one row per load."""
    return store.table("load_audit", AUDIT_SCHEMA)


def count_populated_columns(store: Store, dataset: Dataset) -> DataFrame:
    """Count total rows and non-null values per funding year and record key of a raw table."""
    table = store.raw(dataset)
    columns = store.raw_columns(dataset)
    map_entries = ", ".join(
        f"{_to_sql_literal(column_to_record_key(name))}, `{name}`" for name in columns
    )
    values_by_key = F.expr(f"map({map_entries})")
    unpivoted = table.read().select(
        F.col(table.partition).alias("funding_year"),
        F.explode(values_by_key).alias("column_name", "value"),
    )
    return unpivoted.groupBy("funding_year", "column_name").agg(
        F.count("*").alias("row_count"), F.count("value").alias("filled")
    )


def _to_sql_literal(text: str) -> str:
    """Hex-encode arbitrary text as a SQL string expression.

    Building thousands of columns in SQL is much faster than making individual Column API calls.
    """
    return f"string(X'{text.encode().hex()}')"


def _explode_responses(parsed: DataFrame) -> DataFrame:
    """Explode responses to one row per `record`. Those without records get one null-`place` row."""
    flagged = parsed.withColumn("is_usable", F.col("records").isNotNull())
    record_columns = F.posexplode_outer("records").alias("place", "record")
    return flagged.select(
        "response_id", "resource_id", "page_offset", "is_usable", record_columns
    )


def _count_records_per_response(exploded: DataFrame) -> DataFrame:
    """Count records per response and raw year value, flagging each page's preferred response."""
    sort_key = F.struct(~F.col("is_usable"), "response_id")
    page_window = Window.partitionBy("resource_id", "page_offset")
    is_first = sort_key == F.min(sort_key).over(page_window)
    return (
        exploded.groupBy(
            "resource_id", "page_offset", "response_id", "is_usable", "funding_year"
        )
        .agg(F.count("place").alias("records"))
        .withColumn("is_first", is_first)
    )


def _find_duplicate_response_ids(response_counts: DataFrame) -> KeySet:
    """Return the IDs of all usable responses after the first for each page."""
    duplicates = response_counts.where("is_usable AND NOT is_first").select(
        "response_id"
    )
    ids = materialise(duplicates.dropna().distinct())
    return KeySet(ids, "response_id", ids.count(), is_distinct=True)


def _summarise_by_year(response_counts: DataFrame, year_floor: int | None) -> DataFrame:
    """Count `rows` per `kind` and `year`, with an `example`. An unread page counts as one row."""
    is_unread = ~F.col("is_usable")
    kind = F.when(is_unread, UNREAD_PAGE).otherwise(years.year_class(year_floor))
    example = F.when(is_unread, F.col("resource_id")).otherwise(F.col("funding_year"))
    return (
        response_counts.where(is_unread | (F.col("records") > 0))
        .groupBy(kind.alias("kind"), years.funding_year().alias("year"))
        .agg(
            F.sum(F.greatest("records", F.lit(1))).alias("rows"),
            F.min(example).alias("example"),
        )
    )


def _load_download(store: Store, download: InspectedDownload) -> LoadReport:
    dataset = download.dataset
    existing_counts = _count_rows_per_year(store.raw(download.dataset))
    if download.refusal:
        replaced_years, rows_added = frozenset(), 0
        logger.warning("Refused to load %s: %s", dataset.raw_table, download.refusal)
    else:
        records = download.records
        store.widen(dataset, set(records.columns) - set(PAGE_POSITION_TYPES))
        store.raw(dataset).replace_partitions(
            records.where(years.meets_year_floor(download.floor))
        )
        replaced_years, rows_added = (
            download.years,
            download.counts[years.AT_OR_ABOVE_FLOOR],
        )
        logger.info("Loaded %d rows into %s", rows_added, dataset.raw_table)

    rows_removed = sum(existing_counts[year] for year in replaced_years)
    return LoadReport(
        dataset=dataset.name,
        status=REFUSED if download.refusal else LOADED,
        fetched=download.counts.total(),
        missing_year=download.counts[years.MISSING_YEAR],
        below_floor=download.counts[years.BELOW_FLOOR],
        rows_added=rows_added,
        rows_removed=rows_removed,
        years_replaced=",".join(map(str, sorted(replaced_years - {None}))),
        rows_after=existing_counts.total() - rows_removed + rows_added,
        loaded_at=datetime.now(UTC),
    )


def _count_rows_per_year(table: Table) -> Counter:
    if not table.exists():
        return Counter()
    return Counter(dict(table.read().groupBy(table.partition).count().collect()))


def _collect_loadable_keys(records: DataFrame, year_floor: int | None) -> set[str]:
    loadable_records = records.where(years.meets_year_floor(year_floor))
    return {
        key
        for (key,) in loadable_records.select(F.explode(F.map_keys("record")))
        .distinct()
        .collect()
    }
