"""Columns and schemas for the two source datasets and the tables derived from them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Filing header columns, as named in the feed.
HEADER_COLUMNS = (
    "application_number",
    "form_nickname",
    "funding_year",
    "f470_status",
    "allowable_contract_date",
    "created_datetime",
    "created_by",
    "certified_datetime",
    "certified_by",
    "last_modified_datetime",
    "last_modified_by",
    "ben",
    "billed_entity_name",
    "organization_status",
    "organization_type",
    "applicant_type",
    "website_url",
    "latitude",
    "longitude",
    "ben_fcc_registration_number",
    "billed_entity_address1",
    "billed_entity_address2",
    "billed_entity_city",
    "billed_entity_state",
    "billed_entity_zip",
    "billed_entity_email",
    "billed_entity_phone",
    "number_of_eligible_entities",
    "contact_name",
    "contact_address1",
    "contact_city",
    "contact_state",
    "contact_zip",
    "contact_phone",
    "contact_email",
    "technical_contact_name",
    "technical_contact_title",
    "technical_contact_phone",
    "technical_contact_email",
    "authorized_person_name",
    "authorized_person_address",
    "authorized_person_city",
    "authorized_person_state",
    "authorized_person_zip",
    "authorized_person_phone",
    "authorized_person_email",
    "authorized_person_title",
    "authorized_person_employer",
    "category_one_description",
    "rfp_identifier",
    "state_or_local_restrictions",
    "all_public_schools_districts",
    "all_non_public_schools",
    "all_libraries",
    "form_version",
)

# Service line columns, as named in the feed.
LINE_COLUMNS = (
    "application_number",
    "funding_year",
    "service_category",
    "service_type",
    "function",
    "entities",
    "quantity",
    "unit",
    "installation_initial_configuration",
    "manufacturer",
    "rfp_identifier",
    "form_version",
)

# Mart columns: header columns first, followed by service line columns.
MART_HEADER_COLUMNS = (
    "application_number",
    "funding_year",
    "form_nickname",
    "f470_status",
    "billed_entity_name",
    "billed_entity_state",
    "applicant_type",
    "organization_type",
    "latitude",
    "longitude",
    "number_of_eligible_entities",
    "form_version",
)
MART_LINE_COLUMNS = (
    "service_category",
    "service_type",
    "function",
    "entities",
    "quantity",
    "unit",
    "manufacturer",
)
MART_COLUMNS = MART_HEADER_COLUMNS + MART_LINE_COLUMNS

# Header columns shown alongside the application number in listings.
HEADER_SUMMARY_COLUMNS = (
    "funding_year",
    "form_version",
    "f470_status",
    "billed_entity_name",
    "billed_entity_state",
    "last_modified_datetime",
)

# Join key between service lines and headers.
FILING_KEY = ["application_number", "funding_year"]

# Values of form_version: the initial submission and the latest amendment.
ORIGINAL = "Original"
CURRENT = "Current"

# By default, loads skip funding years earlier than this.
DEFAULT_YEAR_FLOOR = 2024


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def string_types(columns: Iterable[str]) -> dict[str, DataType]:
    """Map raw, unparsed columns to `StringType` for use with `build_schema`."""
    return dict.fromkeys(columns, StringType())


def staged_types(columns: Iterable[str]) -> dict[str, DataType]:
    """Return the staged column types: integer for `funding_year` and string for the rest."""
    return string_types(columns) | {"funding_year": IntegerType()}


# Columns that identify a record's position in a paginated download.
PAGE_POSITION_TYPES = {
    "resource_id": StringType(),
    "page_offset": LongType(),
    "place": IntegerType(),
}

# Raw tables store funding_year unparsed, so they are partitioned by its parsed value.
RAW_PARTITION = "year"

# Raw table metadata columns: the record ID and the delivery that last updated the record, or
# its position in a download.
RAW_METADATA_TYPES = {
    "row_id": LongType(),
    "updated_at": TimestampType(),
    "delivery_id": LongType(),
    **PAGE_POSITION_TYPES,
    RAW_PARTITION: IntegerType(),
}

# One offset-paginated feed request and its response.
RESPONSE_SCHEMA = build_schema(
    response_id=LongType(),
    dataset=StringType(),
    resource_id=StringType(),
    page_offset=LongType(),
    page_limit=IntegerType(),
    requested_at=TimestampType(),
    elapsed_ms=IntegerType(),
    http_status=IntegerType(),
    body=StringType(),
)

# One keyset-paginated feed request (records after a given ID) and its response.
ID_RESPONSE_SCHEMA = build_schema(
    response_id=LongType(),
    run_number=IntegerType(),
    dataset=StringType(),
    resource_id=StringType(),
    after_id=LongType(),
    page_limit=IntegerType(),
    requested_at=TimestampType(),
    elapsed_ms=IntegerType(),
    http_status=IntegerType(),
    body=StringType(),
)


@dataclass(frozen=True)
class Dataset:
    """A dataset published by the feed, with its raw table and change log names."""

    name: str
    raw_table: str
    change_log: str
    columns: tuple[str, ...]

    @property
    def record_schema(self) -> StructType:
        """Schema of a record, including its source-assigned `row_id`."""
        return build_schema(row_id=LongType(), **string_types(self.columns))

    @property
    def delivery_schema(self) -> StructType:
        """Schema of a delivery: an insert or update event with the full record after the change."""
        return build_schema(
            delivery_id=LongType(),
            batch_id=LongType(),
            fetched_at=TimestampType(),
            row_id=LongType(),
            updated_at=TimestampType(),
            **string_types(self.columns),
        )


HEADERS = Dataset("basic", "raw_basic", "basic_changes", HEADER_COLUMNS)
LINES = Dataset("services", "raw_services", "service_changes", LINE_COLUMNS)
DATASETS = (HEADERS, LINES)
