"""Shared streaming utilities: landing table sources, query startup and idempotent appends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from docketry.storage.store import Store
from docketry.storage.table import Table

MICRO_BATCH_COLUMN = "micro_batch"
BATCH_BYTES = 1 << 30


def read_landing(landing: Table, max_batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a landing table as a file stream, using the table's declared schema.

    Each micro-batch reads the oldest files up to `max_batch_bytes`, and at least one file. Any
    backlog carries over to the next. Write with `Table.append_in_order` if the job needs ordering.
    """
    reader = landing.spark.readStream.schema(landing.schema)
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(landing.path)


def start_streaming_job(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that resumes from its checkpoint in the store.

    With a `trigger_interval` such as '1 minute', the query runs until stopped. With None, it
    processes all available data and terminates. An interrupted micro-batch is retried with the
    same ID, so `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


class BatchLog:
    """An append-only table partitioned by micro-batch ID, so that retries are idempotent."""

    def __init__(self, store: Store, name: str, schema: StructType):
        table_schema = StructType(
            [*schema, StructField(MICRO_BATCH_COLUMN, LongType())]
        )
        self._table = store.table(name, table_schema, MICRO_BATCH_COLUMN)

    def write(self, df: DataFrame, micro_batch_id: int) -> None:
        """Write a micro-batch's rows, overwriting any from a previous attempt."""
        self._table.replace_partitions(
            df.withColumn(MICRO_BATCH_COLUMN, F.lit(micro_batch_id))
        )

    def read(self) -> DataFrame:
        """Return the rows of all micro-batches."""
        return self._table.read().drop(MICRO_BATCH_COLUMN)

    def of(self, micro_batch_id: int) -> DataFrame:
        """Return the rows of the given micro-batch."""
        return (
            self._table.read()
            .where(F.col(MICRO_BATCH_COLUMN) == micro_batch_id)
            .drop(MICRO_BATCH_COLUMN)
        )

    def before(self, micro_batch_id: int) -> DataFrame:
        """Return the rows of earlier micro-batches, excluding any previous attempt at this one."""
        return (
            self._table.read()
            .where(F.col(MICRO_BATCH_COLUMN) < micro_batch_id)
            .drop(MICRO_BATCH_COLUMN)
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` while a micro-batch writes it to multiple tables, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
