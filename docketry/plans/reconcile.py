"""Reconcile stored funding years with a new download."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.years import funding_year
from docketry.models.staging import with_integer_year
from docketry.models.versions import amended_filings, versions_seen
from docketry.operators.multisets import multiset_diff
from docketry.plans.load import inspect_download
from docketry.runtime import materialise
from docketry.schema import DEFAULT_YEAR_FLOOR, FILING_KEY, HEADERS, Dataset
from docketry.sources.pages import read_records
from docketry.storage.store import Store

logger = logging.getLogger(__name__)


class PartialDownloadError(ValueError):
    """Raised when a download is incomplete and could overwrite a partition with partial data."""


def backfill_headers(
    store: Store,
    responses: DataFrame,
    years: Collection[int] = range(DEFAULT_YEAR_FLOOR),
    allow_partial: bool = False,
) -> DataFrame:
    """Overwrite the header partitions for any of `years` present in the download.

    Regular loads skip years below the floor, so they miss late amendments to those years. Returns
    the newly amended filings with their `rows_before` and `rows_after`. If the download fails
    validation, raises `PartialDownloadError` before writing, unless `allow_partial` is set.
    """
    download = inspect_download(store, responses, HEADERS)
    if download.refusal and not allow_partial:
        raise PartialDownloadError(download.refusal)
    if download.refusal:
        logger.warning("Backfilling from a partial download: %s", download.refusal)
    table = store.raw(HEADERS)
    partition_filter = _is_in_years(F.col(table.partition), years)
    previous_versions = materialise(
        versions_seen(table.read().where(partition_filter)).withColumnRenamed(
            "rows", "rows_before"
        )
    )
    table.replace_partitions(
        download.records.where(_is_in_years(funding_year(), years))
    )
    return (
        amended_filings(table.read().where(partition_filter))
        .join(previous_versions, FILING_KEY, "left")
        .where(~F.col("amended").eqNullSafe(True))
        .select(
            *FILING_KEY,
            F.zeroifnull("rows_before").alias("rows_before"),
            F.col("rows").alias("rows_after"),
        )
    )


def preview_reload_changes(
    stored_records: DataFrame, responses: DataFrame, dataset: Dataset
) -> DataFrame:
    """Dry-run a reload of the downloaded years and return the filings that would change."""
    incoming = with_integer_year(read_records(responses, dataset)).select(
        *dataset.columns
    )
    incoming = materialise(incoming.where(F.col("funding_year").isNotNull()))
    years = incoming.agg(F.collect_set("funding_year")).scalar()
    existing = with_integer_year(stored_records).select(*dataset.columns)
    existing = existing.where(F.array_contains(years, F.col("funding_year")))
    return (
        multiset_diff(
            existing,
            incoming,
            FILING_KEY,
            size=stored_records.count() + incoming.count(),
        )
        .where((F.col("removed") > 0) | (F.col("added") > 0))
        .toDF(*FILING_KEY, "rows_kept", "rows_removed", "rows_added")
    )


def _is_in_years(year: Column, years: Collection[int]) -> Column:
    if isinstance(years, range) and years.step == 1:
        return (year >= years.start) & (year < years.stop)
    return year.isin(list(years))
