import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.runtime import materialise, get_shared_dir
from docketry.schema import LINES
from docketry.storage.patched import MergeOnReadTable
from docketry.storage.table import Table
from tests.stops import Stopped, stop_after
from tests.tables import collect_multiset, local, collect_rows

SCHEMA = "key string, text string, part int"
KEY_PARTITION_SCHEMA = "key string, part int"


@pytest.fixture
def table(spark, store):
    return MergeOnReadTable(
        spark, f"{store.root}/table", StructType.fromDDL(SCHEMA), "part", key="key"
    )


def list_data_files(table):
    return set(Path(table.location).glob("*=*/*.parquet"))


def test_replace_partitions_overwrites_only_years_in_batch(spark, store):
    table = store.raw(LINES)
    batch_schema = "application_number string, funding_year string"

    def write_and_read(schema, *rows):
        table.replace_partitions(local(spark, schema, rows))
        return sorted(collect_rows(table.read(), "application_number", "funding_year"))

    a = ("a", "2024")
    b = ("b", " 2025")
    c = ("c", "2025")
    d = ("d", "2026")
    assert write_and_read(batch_schema) == [] and table.exists()
    assert (
        write_and_read(batch_schema, a, b)
        == write_and_read(batch_schema, a, b)
        == [a, b]
    )
    assert (
        write_and_read(batch_schema, c, c) == write_and_read(batch_schema) == [a, c, c]
    )
    assert write_and_read(
        "funding_year string, application_number string", d[::-1]
    ) == [a, c, c, d]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(spark, settings, table, mode):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    table.replace(local(spark, SCHEMA, [("a", "", 1)]))
    table.replace_partitions(local(spark, SCHEMA, [("b", "", 2)]))
    assert table.read().count() == 2
    table.clear_partitions([2])
    assert collect_rows(table.read()) == [("a", "", 1)]
    table.replace(local(spark, SCHEMA, [("c", "", 3)]))
    assert collect_rows(table.read()) == [("c", "", 3)]


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append", "patch"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(local(spark, SCHEMA, [("a", "old", 1)]))
    text = (
        F.when(F.col("id") == 99, F.raise_error("lost task"))
        .otherwise("new")
        .alias("text")
    )
    with pytest.raises(Exception, match="lost task"):
        getattr(table, write)(spark.range(100).select(text, F.lit(1).alias("part")))
    assert table.is_complete() and collect_rows(table.read()) == [("a", "old", 1)]
    for text in ("second", "third"):
        table.replace(table.read().withColumn("text", F.lit(text)))
        assert collect_rows(table.read()) == [("a", text, 1)]


@pytest.mark.parametrize(
    "stale", [None, [("a", 1)]], ids=["whole table", "one partition"]
)
def test_task_failure_during_compaction_loses_no_data(spark, table, monkeypatch, stale):
    table.replace(
        local(spark, SCHEMA, [("a", "old", 1), ("b", "old", 1), ("c", "old", 2)])
    )
    table.patch(
        local(spark, SCHEMA, [("a", "new", 1)]),
        stale and local(spark, KEY_PARTITION_SCHEMA, stale),
    )
    expected = collect_multiset(table.read())
    original_writer = Table._writer
    failing_col = F.when(F.col("key") == "b", F.raise_error("lost task")).otherwise(
        F.col("text")
    )
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="lost task"):
        patcher.setattr(
            Table,
            "_writer",
            lambda self, df, mode: original_writer(
                self, df.withColumn("text", failing_col), mode
            ),
        )
        table.fold()
    assert collect_multiset(table.read()) == expected
    table.fold()
    assert (
        collect_multiset(spark.read.schema(SCHEMA).parquet(table.location)) == expected
    )


def test_read_ignores_uncommitted_files(spark, table):
    table.replace(local(spark, SCHEMA, [("a", "old", 1)]))
    for staging_dir in ("_temporary/0/task_1/part=1", ".spark-staging-1/part=2"):
        local(spark, "key string", [("left over",)]).write.parquet(
            f"{table.location}/{staging_dir}"
        )
    assert collect_rows(table.read()) == [("a", "old", 1)]


def test_patch_rewrites_no_files_and_compaction_rewrites_only_affected_partitions(
    spark, table
):
    table.replace(local(spark, SCHEMA, [("a", "", None), ("b", "", 1), ("c", "", 2)]))
    files_before = list_data_files(table)
    table.patch(
        local(spark, SCHEMA, [("a", "moved", 1)]),
        local(spark, KEY_PARTITION_SCHEMA, [("a", None)]),
    )
    assert list_data_files(table) == files_before

    # Deliberately corrupt the unaffected partition to verify that compaction does not read it.
    (unaffected_file,) = (file for file in files_before if file.parent.name == "part=2")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    table.fold()
    unaffected_file.write_bytes(original_bytes)
    assert [file.parent.name for file in list_data_files(table) & files_before] == [
        "part=2"
    ]
    base_df = spark.read.schema(SCHEMA).parquet(table.location)
    assert sorted(collect_rows(base_df)) == [
        ("a", "moved", 1),
        ("b", "", 1),
        ("c", "", 2),
    ]


def test_patches_replace_rows_by_key(spark, table, monkeypatch):
    monkeypatch.setattr("docketry.storage.patched.MAX_PATCHES", 2)
    rng, keys = random.Random(8), [None, *"abcdefg"]
    expected = [(key, "first", partition) for key in keys for partition in (1, 2, None)]
    table.replace(local(spark, SCHEMA, expected))
    for step in range(7):
        stale_keys = rng.sample(keys, 3)
        upsert_keys = rng.choices(stale_keys, k=step % 4)
        rows = [(key, str(step), rng.choice([None, 1, 3])) for key in upsert_keys]
        table.patch(
            local(spark, SCHEMA, rows), local(spark, "key string", zip(stale_keys))
        )
        expected = [row for row in expected if row[0] not in stale_keys] + rows
        assert collect_multiset(table.read()) == Counter(expected)


@pytest.mark.parametrize("writes", range(4))
def test_interrupted_compaction_does_not_affect_reads(spark, store, table, writes):
    unchanged_rows = [("b", "first", 2), ("c", "first", 4)]
    table.replace(local(spark, SCHEMA, [("a", "first", 1), *unchanged_rows]))
    table.patch(
        local(spark, SCHEMA, [("a", "second", 2)]),
        local(spark, KEY_PARTITION_SCHEMA, [("a", 1)]),
    )
    table.patch(
        local(spark, SCHEMA, [("a", "third", 3)]),
        local(spark, KEY_PARTITION_SCHEMA, [("a", 2)]),
    )
    with stop_after(writes, store), pytest.raises(Stopped):
        table.fold()
    assert sorted(collect_rows(table.read())) == [("a", "third", 3), *unchanged_rows]


def test_partition_or_table_overwrite_supersedes_patches(spark, table):
    table.patch(local(spark, SCHEMA, [("a", "patched", 1), ("b", "patched", 2)]))
    table.replace_partitions(local(spark, SCHEMA, [("c", "loaded", 1)]))
    assert sorted(collect_rows(table.read())) == [
        ("b", "patched", 2),
        ("c", "loaded", 1),
    ]
    table.patch(local(spark, SCHEMA, [("d", "patched", 2)]))
    table.clear()
    assert table.read().isEmpty()


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_local_mode_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_dir(session) == get_shared_dir(session)
    assert [Path(path).parent for path in checkpoint_dirs[1:]] == [tmp_path]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
