"""Schema inference from the keys present in downloaded records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from docketry.operators.joins import with_group_total
from docketry.runtime import materialise
from docketry.schema import DATASETS
from docketry.sources.pages import (
    JSON_WHITESPACE,
    select_first_usable_responses,
    with_records,
)

RECORD_MAP_TYPE = MapType(StringType(), StringType())


def explode_record_maps(pages: DataFrame) -> DataFrame:
    """Explode pages parsed as `RECORD_MAP_TYPE` into one row per `record`, with its `dataset`."""
    records = pages.select("dataset", F.explode("records").alias("record"))
    return records.withColumn("record", deduplicate_map_keys(F.col("record")))


def profile_record_keys(responses: DataFrame) -> DataFrame:
    """Count values by type for each dataset and key, and flag whether the key is a declared column."""
    marked = responses.withColumn("body", _mark_string_values("body"))
    pages = select_first_usable_responses(
        marked, lambda df: with_records(df, RECORD_MAP_TYPE)
    )
    entries = explode_record_maps(pages).select(
        "dataset", F.posexplode_outer("record").alias("index", "field", "value")
    )
    first_char = F.substring("value", 1, 1)
    field_stats = materialise(
        entries.groupBy("dataset", "field").agg(
            F.count_if(first_char == " ").alias("string_values"),
            F.count_if(first_char.isin("{", "[")).alias("nested_values"),
            F.count_if(~first_char.isin(" ", "{", "[")).alias("other_values"),
            F.count_if(F.zeroifnull("index") == 0).alias("records_begun"),
        )
    )
    non_null_count = (
        F.col("string_values") + F.col("nested_values") + F.col("other_values")
    )
    return (
        with_group_total(field_stats, "records_begun", ["dataset"])
        .where(F.col("field").isNotNull())
        .withColumns(
            {"missing": F.col("total") - non_null_count, "declared": _is_declared()}
        )
        .drop("records_begun", "total")
    )


def _mark_string_values(body_column: str) -> Column:
    """Prefix every string value with a space so that "1" and 1 remain distinct after parsing.

    A quote after a colon either opens a value or closes a string, where an extra space is harmless.
    """
    return F.regexp_replace(body_column, f':[{JSON_WHITESPACE}]*"', "$0 ")


def _is_declared() -> Column:
    dataset_checks = (
        F.when(F.col("dataset") == dataset.name, F.col("field").isin(*dataset.columns))
        for dataset in DATASETS
    )
    return F.coalesce(*dataset_checks, F.lit(False))


def deduplicate_map_keys(record: Column) -> Column:
    """Keep the last value for each key, as a JSON reader would. Parsed maps retain duplicate keys."""
    keys = F.map_keys(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry.key
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(record)
