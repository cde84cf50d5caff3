"""Validation of change records: reject a whole batch, or quarantine only the invalid records."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docketry.functions import years
from docketry.functions.ratios import sum_where
from docketry.functions.text import is_blank, is_empty
from docketry.runtime import materialise
from docketry.schema import DATASETS, DEFAULT_YEAR_FLOOR, Dataset, build_schema
from docketry.storage.store import Store
from docketry.storage.table import Table

logger = logging.getLogger(__name__)

MISSING_APPLICATION = "missing_application"


def validate_batch_years(
    changes: DataFrame, year_floor: int | None = DEFAULT_YEAR_FLOOR
) -> DataFrame:
    """Count each batch's records by year class and flag whether the batch is `accepted`.

    A single malformed year rejects the batch, and `offending_year` holds one such value.
    `passed_on` counts the records sent downstream. A floor of None or 0 disables the filter.
    """
    year_counts = changes.groupBy("batch_id", "funding_year").count()
    year_class = F.col("year_class")
    malformed_year = F.when(year_class == years.MALFORMED_YEAR, F.col("funding_year"))
    batch_stats = (
        year_counts.withColumn("year_class", years.year_class(year_floor))
        .groupBy("batch_id")
        .agg(
            *(
                sum_where(year_class == c, F.col("count")).alias(c)
                for c in years.YEAR_CLASSES
            ),
            F.min(malformed_year).alias("offending_year"),
        )
    )
    is_accepted = F.col(years.MALFORMED_YEAR) == 0
    passed_count = F.when(is_accepted, F.col(years.AT_OR_ABOVE_FLOOR)).otherwise(0)
    return batch_stats.withColumns({"accepted": is_accepted, "passed_on": passed_count})


def apply_year_floor(
    store: Store,
    dataset: Dataset,
    changes: DataFrame,
    year_floor: int | None = DEFAULT_YEAR_FLOOR,
) -> DataFrame:
    """Write records from accepted batches that meet the year floor to the passed table.

    Returns the validation results for all batches. Each batch's partition is overwritten, even if
    none of its records pass this time.
    """
    results = materialise(validate_batch_years(changes, year_floor))
    rejected_batches = results.where(~F.col("accepted")).select(
        "batch_id", "offending_year"
    )
    for batch_id, year in rejected_batches.collect():
        logger.warning(
            "Refused batch %d of %s for the year %r", batch_id, dataset.name, year
        )
    filtered = changes.where(years.meets_year_floor(year_floor))
    passed = filtered.join(results.where("accepted"), "batch_id", "left_semi")
    passed_table(store, dataset).restate_partitions(results, passed)
    return results


def rejection_reason() -> Column:
    """Return the first validation error in a record's filing key, or null if the key is valid."""
    return (
        F.when(is_blank("application_number"), MISSING_APPLICATION)
        .when(is_empty("funding_year"), years.MISSING_YEAR)
        .when(years.funding_year().isNull(), years.MALFORMED_YEAR)
    )


def quarantine(store: Store, dataset: Dataset, changes: DataFrame) -> None:
    """Route each record to the accepted table or, with a reason, to the dead-letter table.

    `changes` must contain complete batches, because each batch's partition is overwritten.
    """
    accepted = filter_valid_records(store, dataset, changes)
    accepted_table(store, dataset).restate_partitions(changes, accepted)


def filter_valid_records(
    store: Store, dataset: Dataset, changes: DataFrame
) -> DataFrame:
    """Write records with invalid keys to the dead-letter table and return the valid records."""
    checked = changes.withColumns(
        {"dataset": F.lit(dataset.name), "reason": rejection_reason()}
    )
    dead_letter_table(store).restate_partitions(
        checked, checked.where(F.col("reason").isNotNull())
    )
    return changes.where(rejection_reason().isNull())


def passed_table(store: Store, dataset: Dataset) -> Table:
    """Return the table of the dataset's change records that passed the year floor filter."""
    return store.table(
        f"passed_{dataset.change_log}", dataset.delivery_schema, "batch_id"
    )


def accepted_table(store: Store, dataset: Dataset) -> Table:
    """Return the table of the dataset's change records that passed key validation."""
    return store.table(
        f"accepted_{dataset.change_log}", dataset.delivery_schema, "batch_id"
    )


def dead_letter_table(store: Store) -> Table:
    """Return the table of rejected records from both datasets, with all columns and a `reason`."""
    fields = {
        f.name: f.dataType for dataset in DATASETS for f in dataset.delivery_schema
    }
    schema = build_schema(
        dataset=StringType(), reason=StringType(), **fields, fetch=StringType()
    )
    return store.table(
        "dead_letters", schema, "fetch", F.concat_ws("-", "dataset", "batch_id")
    )
