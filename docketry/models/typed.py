"""Staged headers with string columns cast to their proper types."""

from pyspark.sql import DataFrame

from docketry.functions.dates import feed_timestamp, utc_date
from docketry.functions.text import decimal_number, is_empty, whole_number, yes_or_no
from docketry.models.staging import select_preferred_headers

COLUMN_PARSERS = {
    "funding_year": whole_number,
    "created_datetime": feed_timestamp,
    "certified_datetime": feed_timestamp,
    "last_modified_datetime": feed_timestamp,
    "allowable_contract_date": lambda name: utc_date(feed_timestamp(name)),
    "latitude": decimal_number,
    "longitude": decimal_number,
    "number_of_eligible_entities": whole_number,
    "state_or_local_restrictions": yes_or_no,
}


def typed_headers(raw_headers: DataFrame) -> DataFrame:
    """Cast the columns of each application's preferred header.

    A value that fails to cast becomes null and increments the row's `failed_casts`.
    """
    typed_cols = {name: parse(name) for name, parse in COLUMN_PARSERS.items()}
    failed_casts = sum(
        (~is_empty(name) & value.isNull()).cast("int")
        for name, value in typed_cols.items()
    )
    return select_preferred_headers(raw_headers).select(
        "application_number",
        *(value.alias(name) for name, value in typed_cols.items()),
        failed_casts.alias("failed_casts"),
    )
