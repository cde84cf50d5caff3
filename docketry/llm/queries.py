"""Queries that run the text operators on a directory of `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.corpus import (
    LANGUAGE_FOLD,
    QUALITY_FOLD,
    pack_documents,
    read_benchmark,
    read_documents,
    read_labels,
)
from docketry.llm.decontamination import mark_contaminated
from docketry.llm.exact_duplicates import lower_ascii, mark_exact_duplicates
from docketry.llm.frames import text_or_empty
from docketry.llm.language import identify_language, train_language_model
from docketry.llm.near_duplicates import cluster_near_duplicates
from docketry.llm.quality import score_quality, train_quality_model
from docketry.llm.repeated_spans import remove_repeated_spans
from docketry.llm.sharding import assign_shards, build_uniform_layout, place

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of them from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", LANGUAGE_FOLD.held_out()
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    predictions = identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one third of the labels from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", QUALITY_FOLD.held_out()
    )
    model = train_quality_model(
        docs, read_labels(spark, data_dir).where(~QUALITY_FOLD.held_out())
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best alignment for each."""
    return mark_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding one."""
    text_bytes = text_or_empty().cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    resharded = place(records, build_uniform_layout(NUM_SHARDS + 1)).withColumnRenamed(
        "shard", "grown_shard"
    )
    assigned = assign_shards(resharded, build_uniform_layout(NUM_SHARDS))
    return assigned.select(
        *records.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    digest = F.sha2(lower_ascii(text_or_empty()), 256)
    docs = read_documents(spark, data_dir).withColumn("text_sha256", digest)
    marked = mark_exact_duplicates(docs, lower_ascii, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from every document."""
    return remove_repeated_spans(read_documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document pieces packed into 2,048-token sequences, with similar documents adjacent."""
    pieces = pack_documents(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, keeping the smallest id in each."""
    return cluster_near_duplicates(read_documents(spark, data_dir))
