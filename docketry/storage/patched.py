"""A merge-on-read table that stays readable during rebuilds and supports cheap upserts.

The table alternates between two directories. A rebuild writes to the inactive one and then creates
a numbered commit marker, so readers see the previous version until the new one is complete.

A week of updates touches every funding year, so rewriting the affected partitions would rewrite
the whole table. Instead, each run's changes are written as a numbered patch. Patches are merged
with the base table at read time and compacted into it periodically.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from docketry.operators.joins import lookup_join
from docketry.operators.key_sets import KeySet
from docketry.runtime import union_all
from docketry.schema import build_schema
from docketry.storage import files
from docketry.storage.table import Table

# Compact once there are this many patches, or once they hold more rows than the base table.
MAX_PATCHES = 50
# The partition directory value that Spark uses for null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False, kw_only=True)
class MergeOnReadTable(Table):
    """A `Table` that also supports upserts and deletes by `key`, using null-safe key matching.

    A patch supersedes all other rows with the same keys, so use `append` only for new keys.
    """

    key: str

    @property
    def location(self) -> str:
        """The directory of the current Parquet files. Call `fold` before external tools read it."""
        return self._base.path

    def exists(self) -> bool:
        return self._base.exists()

    def is_complete(self) -> bool:
        """Return whether at least one `replace` has completed."""
        return self._builds() > 0

    def read(self) -> DataFrame:
        """Return the base rows merged with all patches. Without patches this is a plain scan."""
        base_df = self._base.read()
        patch_table = self._patches
        if not patch_table.exists():
            return base_df
        patch_df = patch_table.read()
        last_patch, key_count = patch_df.agg(
            F.max("_patch"), F.approx_count_distinct(self.key)
        ).first()
        if last_patch is None:
            return base_df
        return (
            KeySet(patch_df, self.key, key_count)
            .others(base_df)
            .unionByName(self._patched_rows(last_patch))
        )

    def append(self, df: DataFrame) -> None:
        self._base.append(self._aligned(df))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`, which may be derived from the table itself."""
        version = self._builds() + 1
        self._folder(version).replace(self._aligned(df))
        files.create_empty_file(self.spark, f"{self.path}/_builds/{version}")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions in `df`, compacting first so old patches cannot mask new rows."""
        self.fold()
        self._base.replace_partitions(self._aligned(df))

    def replace_rows(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        self.fold()
        self._base.replace_rows(self._with_partition(keys_df), self._aligned(new_df))

    def clear_partitions(self, values: Iterable[object]) -> None:
        self.fold()
        self._base.clear_partitions(values)

    def patch(self, upserts_df: DataFrame, stale_df: DataFrame | None = None) -> None:
        """Replace all stored rows with keys in `upserts_df`, and delete those with keys in `stale_df`.

        If `stale_df` includes the partition column, it must list every row that the patch
        supersedes, which lets compaction skip all other partitions. The patch is written
        atomically. `upserts_df` may be derived from the table itself.
        """
        last_patch, pending_count = self._patch_totals()
        patch_df = self._aligned(upserts_df).withColumn("_is_row", F.lit(True))
        has_partition = stale_df is not None and self.partition in stale_df.columns
        if stale_df is not None:
            patch_df = union_all([patch_df, stale_df])
        metadata_cols = {
            "_is_located": F.lit(has_partition),
            "_patch": F.lit(last_patch + 1),
        }
        self._patches.replace_partitions(patch_df.withColumns(metadata_cols))
        if last_patch >= MAX_PATCHES or (
            pending_count and pending_count > self._base.read().count()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the patches into the base table, reading only the partitions being rewritten.

        If the patches may affect every partition, the table is rebuilt atomically instead.
        """
        last_patch, _ = self._patch_totals()
        if not last_patch:
            return
        base_table = self._base
        patch_df = self._patches.read()
        affected_partitions = dict(
            patch_df.groupBy(self.partition).agg(F.bool_and("_is_located")).collect()
        )
        partition_dirs = [
            name for name in files.list_dir(self.spark, base_table.path) if "=" in name
        ]
        unaffected_dirs = set(partition_dirs) - {
            f"{self.partition}={value}" for value in affected_partitions
        }
        if not all(affected_partitions.values()) or unaffected_dirs <= {
            f"{self.partition}={NULL_PARTITION}"
        }:
            self.replace(self.read())
            return
        superseded_keys_df = patch_df.select(self.key, self.partition).distinct()
        base_table.replace_rows(superseded_keys_df, self._patched_rows(last_patch))

        # Clear oldest first, so patches left by an interruption are consistent with the base table.
        self._patches.clear_partitions(range(1, last_patch + 1))

    def _builds(self) -> int:
        return max(
            map(int, files.list_dir(self.spark, f"{self.path}/_builds")), default=0
        )

    def _folder(self, version: int) -> Table:
        subdir = "odd" if version % 2 else "even"
        return Table(self.spark, f"{self.path}/{subdir}", self.schema, self.partition)

    @property
    def _base(self) -> Table:
        return self._folder(self._builds())

    @property
    def _patches(self) -> Table:
        """The patch table, in a hidden directory of the current build so the next starts with none."""
        metadata_schema = build_schema(
            _is_row=BooleanType(), _is_located=BooleanType(), _patch=LongType()
        )
        schema = StructType([*self.schema, *metadata_schema])
        return Table(self.spark, f"{self.location}/_pending/patches", schema, "_patch")

    def _patch_totals(self) -> tuple[int, int]:
        """Return the latest patch number and the total row count across all patches."""
        if not self._patches.exists():
            return 0, 0
        return (
            self._patches.read()
            .agg(F.zeroifnull(F.max("_patch")), F.count("*"))
            .first()
        )

    def _patched_rows(self, last_patch: int) -> DataFrame:
        """Return patch rows that no later patch supersedes. Rows of `last_patch` skip the join."""
        patch_df = self._patches.read()
        patch_number = F.col("_patch")
        upserts_df = patch_df.where("_is_row")
        if last_patch == 1:
            return upserts_df.to(self.schema)
        latest_df = (
            patch_df.groupBy(self.key)
            .agg(F.max(patch_number).alias("_patch"))
            .hint("shuffle_hash")
        )
        earlier_df = lookup_join(
            upserts_df.where(patch_number < last_patch),
            latest_df,
            ["_patch"],
            null_safe=[self.key],
        )
        return earlier_df.unionByName(upserts_df.where(patch_number == last_patch)).to(
            self.schema
        )
