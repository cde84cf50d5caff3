"""Readers for a corpus directory, and settings shared by the corpus queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.packing import pack
from docketry.llm.tokens import tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


@dataclass(frozen=True)
class HoldoutFold:
    """A fold of rows excluded from training, selected by the CRC-32 of `doc_id` as a string."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Check whether a row is held out. Rows with a null `doc_id` always are."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return F.coalesce(checksum % self.folds == self.remainder, F.lit(True))


LANGUAGE_FOLD = HoldoutFold(5, 0)
QUALITY_FOLD = HoldoutFold(3, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, with `doc_id`, `text` and, where known, `lang`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary `quality` labels (0 or 1), which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`), which must not leak into training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences using the corpus tokenizer and sequence length."""
    return pack(
        docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
