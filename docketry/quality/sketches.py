"""Approximate profiles of the line table using single-pass, bounded-memory, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from docketry.functions.text import decimal_number
from docketry.schema import build_schema
from docketry.storage.store import Store
from docketry.storage.table import Table

# 2^14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14

# Maximum rank error of an approximate quantile, as a fraction of its group's row count.
RANK_ERROR = 0.001

HEAVY_HITTER_COLUMNS = ("application_number", "manufacturer", "rfp_identifier")


def application_sketches(lines: DataFrame) -> DataFrame:
    """Count lines and build an HLL sketch of application numbers per year and service type."""
    group_keys = ["funding_year", "service_type"]

    # Hash first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("application_number"), REGISTER_BITS)
    return (
        lines.dropna(subset=["application_number", *group_keys])
        .groupBy(*group_keys)
        .agg(F.count("*").alias("line_items"), sketch.alias("sketch"))
    )


def get_sketch_table(store: Store) -> Table:
    """Return the table that stores the output of `application_sketches`."""
    schema = build_schema(
        funding_year=IntegerType(),
        service_type=StringType(),
        line_items=LongType(),
        sketch=BinaryType(),
    )
    return store.table("application_sketches", schema)


def estimate_distinct_applications(sketches: DataFrame) -> DataFrame:
    """Estimate distinct applications per year and service type.

    Rows with one null key are subtotals, and the row with both keys null is the grand total.
    """
    return sketches.cube("funding_year", "service_type").agg(
        F.sum("line_items").alias("line_items"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_applications"),
    )


def estimate_quantity_quantiles(lines: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 quantity per service type and unit."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "quantity", list(quantiles.values()), math.ceil(1 / RANK_ERROR)
    )
    return (
        lines.withColumn("quantity", decimal_number("quantity"))
        .groupBy("service_type", "unit")
        .agg(
            F.count("quantity").alias("line_items"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .where(F.col("line_items") > 0)
    )


def find_heavy_hitters(
    lines: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_support: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find every non-null value that occurs in at least a `min_support` fraction of all rows.

    No value below `min_support - tolerance` is returned. A frequent-items sketch with m counters
    has an error of at most 3.5/m of the row count. The sketch is sized for half the tolerance,
    and the cutoff is the midpoint of the tolerance interval.
    """
    max_error = tolerance / 2
    num_counters = math.ceil(3.5 / max_error)
    k = math.ceil(1 / (min_support - tolerance))
    top_k_exprs = [
        F.call_function("approx_top_k", F.col(name), F.lit(k), F.lit(num_counters))
        for name in columns
    ]
    top_k_by_column = F.map_from_arrays(F.lit(list(columns)), F.array(*top_k_exprs))
    return (
        lines.agg(F.count("*").alias("rows"), top_k_by_column.alias("by_column"))
        .select("rows", F.explode("by_column").alias("column_name", "leaders"))
        .select(
            "rows", "column_name", F.inline("leaders").alias("value", "approx_rows")
        )
        .where(F.col("value").isNotNull())
        .where(F.col("approx_rows") >= F.col("rows") * (min_support - max_error))
        .drop("rows")
    )
