"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.runtime import create_local_dataframe
from docketry.schema import HEADERS, ID_RESPONSE_SCHEMA, LINES, RESPONSE_SCHEMA

SCHEMAS = {
    "raw_basic": HEADERS.record_schema,
    "raw_services": LINES.record_schema,
    "basic_changes": HEADERS.delivery_schema,
    "service_changes": LINES.delivery_schema,
    "feed_pages": RESPONSE_SCHEMA,
    "id_pages": ID_RESPONSE_SCHEMA,
}
START = datetime(2026, 7, 5, tzinfo=UTC)

_response_ids = count(1)


def at(hours):
    return START + timedelta(hours=hours)


def make_filing(application, year, version="Original", **fields):
    """Build a header or line record."""
    year = str(year) if isinstance(year, int) else year
    return dict(
        application_number=application,
        funding_year=year,
        form_version=version,
        **fields,
    )


def with_row_ids(records):
    return [record | {"row_id": row_id} for row_id, record in enumerate(records, 1)]


def make_delivery(delivery_id, row_id, record, hour=0, batch=1):
    metadata = {
        "delivery_id": delivery_id,
        "batch_id": batch,
        "fetched_at": at(168 * batch),
    }
    return record | metadata | {"row_id": row_id, "updated_at": at(hour)}


def response(body, dataset="basic", offset=0, limit=100, status=200, resource="r"):
    """Build a response with an auto-incrementing id. List and dict bodies are encoded as JSON."""
    return {
        "response_id": next(_response_ids),
        "dataset": dataset,
        "resource_id": resource,
        "page_offset": offset,
        "page_limit": limit,
        "requested_at": START,
        "elapsed_ms": 10,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
    }


def make_df(spark, table_name, rows):
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def local(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def write_extract(data_dir, **tables):
    """Write every extract table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables match in column names, types and rows, with float tolerance."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _columns(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def _to_tuples(table):
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
