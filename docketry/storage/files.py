"""File helpers for tables, using the Hadoop FileSystem API to support any storage Spark can read."""

import time
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder`, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move_in_order(spark: SparkSession, uris: Iterable[str], folder: str) -> None:
    """Move files into `folder` with increasing modification times so a stream reads them in order."""
    fs, target = _resolve_hadoop_path(spark, folder)
    for uri in uris:
        _, source = _resolve_hadoop_path(spark, unquote(uri))
        time.sleep(0.001)
        fs.setTimes(source, time.time_ns() // 1_000_000, -1)
        if not fs.rename(source, target.suffix(f"/{source.getName()}")):
            raise OSError(f"Could not move {uri} to {folder}.")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
