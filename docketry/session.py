"""Spark session settings for performance tuning. They do not affect results."""

from pyspark.sql import SparkSession

# Keep per-task memory and broadcast sizes bounded as the tables grow.
MEMORY_SETTINGS = {
    # Filings are about 25 times larger in memory than in Parquet. Based on file size alone, the
    # planner would consider a table with millions of rows small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "25",
    # For the same reason, sorting or aggregating a default-sized split takes gigabytes per task.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Each task keeps one writer open per funding year instead of sorting its rows by year first.
    # Above this limit, it falls back to sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
}

SETTINGS = {
    **MEMORY_SETTINGS,
    # Cap the fraction of the heap shared by open Parquet writers.
    "spark.hadoop.parquet.memory.pool.ratio": "0.25",
    # A single refresh generates more classes than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job uses a single session, so its generated code needs no isolated class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, which is slow for wide tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder() -> SparkSession.Builder:
    """Return a builder preconfigured with `SETTINGS`, which later `config` calls can override."""
    return SparkSession.builder.appName("docketry").config(map=SETTINGS)


def apply_memory_defaults(spark: SparkSession) -> None:
    """Apply `MEMORY_SETTINGS` to an existing session without overriding values already set."""
    for key, value in MEMORY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
