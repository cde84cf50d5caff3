"""DataFrame helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Bytes of text processed at a time, to keep NumPy's temporary arrays small.
CHUNK_BYTES = 1 << 17
ROW_OVERHEAD_BYTES = 256
KEY_FILTER_WORDS = 1 << 20

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, object]]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and text columns, replacing null text with an empty string."""
    return docs.select(
        F.col(id_col).cast("long").alias(id_col), text_or_empty().alias("text")
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `chunk_bytes` bytes of text each."""
    for batch in batches:
        row_bytes = np.full(len(batch), ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.unique(np.cumsum(row_bytes) // chunk_bytes, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def split_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Split in-memory texts into lists of about `CHUNK_BYTES` characters, without copying them."""
    chunk, chunk_size = [], 0
    for text in texts:
        chunk.append(text)
        chunk_size += len(text) + ROW_OVERHEAD_BYTES
        if chunk_size >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Call `mapInArrow` with the workers configured to run a function from this package."""
    _configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `transform` to each chunk of rows. It must return the output columns keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(transform(chunk), arrow_schema)

    return map_batches(df, transform_batches, schema)


def apply_text_udf(
    spark: SparkSession,
    transform: Callable[[list[str]], Mapping[str, object]],
    schema: str,
) -> Column:
    """Return a struct column computed from `text` by `transform`. Other columns stay in the JVM."""
    _configure_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                transform(chunk["text"].to_pylist()), arrow_schema
            )
            for chunk in split_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimiser cannot inline it into a filter and run it twice.
    return text_udf.asNondeterministic()(text_or_empty())


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose `key_col` is in `keys_df`, plus some false positives, without shuffling `df`.

    Use this to shrink the input of a downstream join. The broadcast bitmap is capped at
    `KEY_FILTER_WORDS` words, so the false positive rate rises as it fills.
    """
    word_col, mask_col = unique_column_names(df, "word", "mask")
    word_index = F.pmod(F.xxhash64(key_col), F.lit(KEY_FILTER_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash(`{key_col}`), 64))")
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(mask_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        bit_mask.bitwiseAND(F.col(mask_col)) != 0
    )
    return df.join(F.broadcast(bitmap), might_contain, "left_semi")


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    partition_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the running total of `weight` in each group, excluding the current row.

    Rows are ordered by `partition_col`, then `order_cols`, and each partition is sorted
    independently. One total per partition is broadcast, so the number of partitions must be bounded
    by configuration rather than by the data.
    """
    keys = [*group_cols, partition_col]
    (offset_col,) = unique_column_names(df, "carried")

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    totals = df.groupBy(*keys).agg(F.sum(weight).alias(offset_col))
    totals = totals.withColumn(
        offset_col, sum_preceding(F.col(offset_col), group_cols, [partition_col])
    )
    joined = df.join(F.broadcast(totals), keys)
    return joined.withColumn(
        output_col, F.col(offset_col) + sum_preceding(weight, keys, order_cols)
    ).drop(offset_col)


def _configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Also add the project root to the workers' `PYTHONPATH`, so that workers on a shared filesystem
    can import this package without installing it.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    project_root = str(Path(__file__).resolve().parents[2])
    if project_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
