"""Staging: deduplicate headers by application, and parse the funding year of headers and lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.years import funding_year, has_malformed_year
from docketry.operators.ranking import first_per_key
from docketry.schema import CURRENT, HEADERS, LINES, ORIGINAL, PAGE_POSITION_TYPES
from docketry.sources.extract import Extract


class MalformedYearError(ValueError):
    """Raised in strict mode when a funding year is present but not numeric."""


def version_rank() -> Column:
    """Rank the form version: 1 for current, 2 for original, 3 for anything else, including null."""
    version = F.col("form_version")
    return F.when(version == CURRENT, 1).when(version == ORIGINAL, 2).otherwise(3)


def recency_order(records: DataFrame) -> list[Column]:
    """Return newest-first sort keys: records downloaded without ids, then the rest by id."""
    sort_orders = {
        "row_id": F.desc_nulls_first,
        **dict.fromkeys(PAGE_POSITION_TYPES, F.desc_nulls_last),
    }
    return [
        direction(name)
        for name, direction in sort_orders.items()
        if name in records.columns
    ]


def header_preference_order(headers: DataFrame) -> list[Column]:
    """Return the sort keys for deduplicating headers: version rank, then most recent first."""
    return [version_rank(), *recency_order(headers)]


def select_preferred_headers(raw_headers: DataFrame) -> DataFrame:
    """Return each application's preferred header, unmodified. Null keys form a single group."""
    return first_per_key(
        raw_headers, ["application_number"], header_preference_order(raw_headers)
    )


def with_integer_year(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `funding_year`. A non-numeric year becomes null, or raises if `strict`.

    The strict check runs eagerly, so that the job fails before any table is overwritten.
    """
    if strict:
        malformed_row = (
            records.where(has_malformed_year()).select("funding_year").first()
        )
        if malformed_row:
            raise MalformedYearError(
                f"The funding year {malformed_row[0]!r} is not a number."
            )
    return records.withColumn("funding_year", funding_year())


def stage_headers(raw_headers: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate to one header per application, so that an amended filing is counted once."""
    return with_integer_year(select_preferred_headers(raw_headers), strict)


def stage_lines(raw_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Keep every line of every version, since amendment analysis needs them all."""
    return with_integer_year(raw_lines, strict)


def get_staged_headers(extract: Extract) -> DataFrame:
    """Return the staged headers for an extract's stored records, without writing them."""
    return stage_headers(extract.records(HEADERS))


def get_staged_lines(extract: Extract) -> DataFrame:
    """Return the staged lines for an extract's stored records, without writing them."""
    return stage_lines(extract.records(LINES))


def get_staged_tables(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Return the staged headers and staged lines for an extract."""
    return get_staged_headers(extract), get_staged_lines(extract)
