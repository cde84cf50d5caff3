"""A Parquet table with an explicit schema, supporting appends, overwrites and upserts.

Every write uses Spark's commit protocol, which stages uncommitted output in hidden directories.
Readers therefore never see partial output from a lost executor or an interrupted job.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.operators.joins import join_on
from docketry.runtime import create_local_dataframe, union_all
from docketry.storage import files

# The marker file that Spark creates after a successful write.
SUCCESS_MARKER = "_SUCCESS"
# Each open file buffers one row group in memory, and readers cannot split one across tasks.
ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table that supports one writer at a time.

    `partition` names the partition column in `schema`. If the input rows do not include that
    column, `partition_value` is the expression that derives it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    partition_value: Column | None = None
    write_options: Mapping[str, object] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with an empty batch."""
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last `replace` completed."""
        return files.exists(self.spark, f"{self.path}/{SUCCESS_MARKER}")

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        if not self.exists():
            return self._no_rows()
        return self.spark.read.schema(self.schema).parquet(self.path).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files."""
        self._writer(self._aligned(df), "append").parquet(self.path)

    def append_in_order(self, df: DataFrame, order_col: str) -> None:
        """Append `df` so that a streaming reader picks up the files in `order_col` order."""
        staging_table = replace(self, path=f"{self.path}/_staging/{uuid4().hex}")
        staging_table.append(df.repartitionByRange(order_col))
        files.move_in_order(
            self.spark, sorted(staging_table.read().inputFiles()), self.path
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must not be derived from the table itself."""
        writer = self._writer(self._aligned(df), "overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static").parquet(self.path)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._no_rows())

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched."""
        self._overwrite_partitions(self._aligned(df))

    def restate_partitions(self, scope_df: DataFrame, new_df: DataFrame) -> None:
        """Overwrite the partitions in `scope_df` with `new_df`, truncating any that get no rows."""
        partitions_to_clear = []
        if self.exists():
            existing_partitions_df = self.read().select(self.partition)
            empty_partitions_df = self._partitions_of(scope_df).subtract(
                self._partitions_of(new_df)
            )
            partitions_to_clear = [
                value
                for (value,) in existing_partitions_df.intersect(
                    empty_partitions_df
                ).collect()
            ]
        self.replace_partitions(new_df)
        self.clear_partitions(partitions_to_clear)

    def replace_rows(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the rows that match `keys_df` (null-safe) and insert `new_df`.

        `keys_df` must determine the partition, and only affected partitions are read and rewritten.
        Both arguments are evaluated twice and must not be derived from the table itself.
        """
        keys_df, new_df = self._with_partition(keys_df), self._aligned(new_df)
        affected_partitions = dict(
            union_all([keys_df, new_df.withColumn("_is_new", F.lit(True))])
            .groupBy(self.partition)
            .agg(F.count("_is_new") > 0)
            .collect()
        )
        if not affected_partitions:
            return

        def get_retained_rows(values: Iterable[object]) -> DataFrame:
            existing_df = self.read().where(self.within(values))
            return join_on(
                existing_df, keys_df, how="left_anti", null_safe=keys_df.columns
            )

        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        partitions_to_clear = {
            value
            for value, has_inserts in affected_partitions.items()
            if not has_inserts
        }
        if partitions_to_clear:
            partitions_to_clear -= {
                value
                for (value,) in self._partitions_of(
                    get_retained_rows(partitions_to_clear)
                ).collect()
            }
        self._overwrite_partitions(
            get_retained_rows(affected_partitions).unionByName(new_df)
        )
        self.clear_partitions(partitions_to_clear)

    def within(self, values: Iterable[object]) -> Column:
        """Return a partition filter for `values`, which may include null."""
        partition_col = F.col(self.partition)
        values = list(values)
        return partition_col.isin(values) | (
            partition_col.isNull() & F.lit(None in values)
        )

    def clear_partitions(self, values: Iterable[object]) -> None:
        """Truncate the given partitions one at a time, in order."""
        empty_df = self._no_rows().drop(self.partition)

        # Spark can only address the null partition if the partition column is typed as a string.
        schema = empty_df.withColumn(self.partition, F.lit("")).schema
        for value in values:
            self.spark.sql(
                f"INSERT OVERWRITE {{files}} PARTITION ({self.partition} = :value) TABLE {{rows}}",
                args={"value": value},
                files=self.spark.read.schema(schema).parquet(self.path),
                rows=empty_df,
            )

    def _overwrite_partitions(self, aligned_df: DataFrame) -> None:
        writer = self._writer(aligned_df, "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Align `df` to the schema by name: missing columns become null and extras are dropped."""
        return self._with_partition(df).to(self.schema)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_value is None:
            return df
        return df.withColumn(self.partition, self.partition_value)

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return self._with_partition(df).select(self.partition).distinct()

    def _writer(self, aligned_df: DataFrame, mode: str) -> DataFrameWriter:
        writer = aligned_df.write.mode(mode).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer = writer.options(**self.write_options)
        return writer.partitionBy(self.partition) if self.partition else writer

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self.schema)
