"""Spark runtime helpers for shared scratch storage, parallelism and small local DataFrames."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
TRIM_OPERATION = "systemTrimNativeHeap"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/docketry-{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the table only if it is small. Otherwise
    it uses a shuffle join whose skewed partitions adaptive query execution (AQE) can split.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_native_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, releasing freed off-heap memory to the OS.

    Every job frees native compiler and network buffers. Without a trim, glibc retains their
    pages, on top of `spark.driver.memory`, for the lifetime of the session. This is a no-op on
    JVMs that do not support the `System.trim_native_heap` command.
    """
    java, javax = spark._jvm.java, spark._jvm.javax
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args = java.util.ArrayList(
        [mbean_name, TRIM_OPERATION, None, None]
    ).toArray()
    # Py4J cannot access the class of `mbean_server`, so call it via reflection on its interface.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, invoke_args)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, if larger."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by `key` across all cores if its splits use fewer than half of them.

    Splits are sized by compressed bytes, so even one small file can be expensive to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, key)
    )


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so stragglers don't block other jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda job: job(), jobs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as job metrics, via Arrow so it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
