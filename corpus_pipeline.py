"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last only filters documents and leaves the remaining rows unchanged.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.corpus import (
    LANGUAGE_FOLD,
    pack_documents,
    read_benchmark,
    read_documents,
)
from docketry.llm.decontamination import drop_contaminated
from docketry.llm.exact_duplicates import drop_exact_duplicates, lower_ascii
from docketry.llm.language import drop_unidentified, train_language_model
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.runtime import materialise, release_native_memory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_driver_cleanup(stage_fn: Stage) -> Stage:
    """Wrap a stage so that it first releases native driver memory left by earlier jobs."""

    @wraps(stage_fn)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_native_memory(spark)
        return stage_fn(spark, docs, sf_dir)

    return wrapper


@_with_driver_cleanup
def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus labels and drop documents it cannot identify."""
    return drop_unidentified(
        docs, train_language_model(docs.where(~LANGUAGE_FOLD.held_out()))
    )


@_with_driver_cleanup
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs, lower_ascii)


@_with_driver_cleanup
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


@_with_driver_cleanup
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


@_with_driver_cleanup
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids that pack into full-length sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materialising each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
