"""A fastText-style text classifier: averaged hashed n-gram embeddings with a linear softmax.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The model is trained
by stochastic gradient descent on a bounded sample, and applied to every text on the executors.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.frames import split_texts
from docketry.llm.ragged import Ragged, cells
from docketry.operators.joins import lookup_join

# Maps texts to their n-gram hashes, with one `Ragged` per n-gram type.
FeatureExtractor = Callable[[Sequence[str]], Iterable[Ragged]]
# A text's distinct hash buckets, and each bucket's weight in the averaged embedding.
NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training schedule.

    Training uses at most `max_rows` texts totalling at most `max_bytes`, and stops after `steps`
    updates or `max_epochs` epochs, whichever comes first.
    """

    max_rows: int = 4_000
    max_bytes: int = 16 << 20
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 24_000
    max_epochs: int = 50
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class TrainingSample:
    """Shuffled full texts. `targets` index `labels`; `totals` are label counts before sampling."""

    texts: list[str]
    targets: np.ndarray
    labels: list
    totals: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """Classifier weights. `embeddings` has shape (dimensions, buckets)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def logits(self, hidden: np.ndarray) -> np.ndarray:
        return np.einsum("td,dl->tl", hidden, self.output) + self.bias

    def folded(self) -> "SubwordModel":
        """Return an equivalent model with no more dimensions than labels, for cheaper inference."""
        dimensions, num_labels = self.output.shape
        if num_labels >= dimensions:
            return self
        return SubwordModel(
            self.output.T @ self.embeddings, np.eye(num_labels), self.bias
        )


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed heap memory to the operating system on exit.

    Training frees thousands of small arrays, totalling several times the sample size. glibc
    would otherwise retain their pages for the lifetime of the process.
    """
    try:
        yield
    finally:
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(ctypes.c_size_t(0))


def draw_balanced_sample(
    examples: DataFrame, docs: DataFrame, config: TrainingConfig
) -> TrainingSample:
    """Draw a class-balanced sample of `examples` (`doc_id`, `label`) and fetch its texts.

    Each label gets an equal share of the sample, limited by its available rows. Sampling depends
    only on the ids, not on partitioning. Rows with null or empty text are skipped.
    """
    sizes = docs.select("doc_id", F.octet_length("text").alias("bytes")).where(
        "bytes > 0"
    )
    candidates = (
        examples.dropna()
        .join(sizes, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("bytes").alias("bytes"))
    )
    label_counts = examples.dropna().groupBy("label").agg(F.count("*").alias("total"))
    uniform_hash = F.pmod(F.xxhash64(F.lit(config.seed), "doc_id"), F.lit(1 << 52)) / (
        1 << 52
    )
    ranked = lookup_join(candidates, label_counts, ["label"]).orderBy(
        uniform_hash * F.col("total"), "doc_id"
    )
    sampled, remaining_bytes = {}, config.max_bytes
    for row in ranked.limit(config.max_rows).collect():
        if row.bytes <= remaining_bytes:
            sampled[row.doc_id] = row
            remaining_bytes -= row.bytes

    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(sampled, pa.int64())})
    )
    grouped_docs = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    texts_by_id = dict(grouped_docs.agg(F.max("text")).collect())
    rows = [
        sampled[doc_id]
        for doc_id in np.random.default_rng(config.seed).permutation(
            sorted(texts_by_id)
        )
    ]
    totals_by_label = dict(sorted({(row.label, row.total) for row in rows}))
    labels = list(totals_by_label)
    targets = np.array([labels.index(row.label) for row in rows], np.int64)
    texts = [texts_by_id[row.doc_id] for row in rows]
    return TrainingSample(texts, targets, labels, np.array([*totals_by_label.values()]))


def build_ngram_bags(
    texts: Sequence[str], extract_features: FeatureExtractor, bucket_bits: int
) -> list[NgramBag]:
    bags = []
    for chunk in split_texts(texts):
        for ngrams_by_type in zip(*extract_features(chunk)):
            sizes = np.array([*map(len, ngrams_by_type)])
            weights = np.repeat(
                1 / np.maximum(sizes * np.count_nonzero(sizes), 1), sizes
            )
            buckets = cells(np.concatenate(ngrams_by_type), bucket_bits).astype(
                np.int32
            )
            unique_buckets, inverse = np.unique(buckets, return_inverse=True)
            bags.append(
                (unique_buckets, np.bincount(inverse, weights).astype(np.float32))
            )
    return bags


def fit(
    bags: Sequence[NgramBag],
    targets: np.ndarray,
    num_labels: int,
    config: TrainingConfig,
) -> SubwordModel:
    """Minimise cross-entropy by per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, num_labels))
    output = output.astype(np.float32)
    bias = np.zeros(num_labels, np.float32)
    non_empty_indices = np.flatnonzero([len(buckets) for buckets, _ in bags])
    epochs = [rng.permutation(non_empty_indices) for _ in range(config.max_epochs)]
    example_order = np.concatenate(epochs)[: config.steps]
    learning_rates = np.linspace(
        config.learning_rate, 0, len(example_order), endpoint=False, dtype=np.float32
    )
    for index, learning_rate in zip(example_order, learning_rates):
        buckets, weights = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = softmax(hidden @ output + bias)
        error[targets[index]] -= 1
        error *= learning_rate
        # Normalise the update so that the averaged embedding's step is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(hidden, error)
        bias -= error
    return SubwordModel(np.ascontiguousarray(embeddings.T), output, bias)


def mean_pool(
    tables: Sequence[np.ndarray], ngrams_by_type: Iterable[Ragged]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean of every table over its n-gram buckets, and its n-gram count.

    The n-gram types in a text are weighted equally, so character n-grams do not dominate words.
    """
    bucket_bits = len(tables[0]).bit_length() - 1
    totals, type_counts, ngram_counts = 0, 0, 0
    for ngrams in ngrams_by_type:
        buckets = cells(ngrams.values, bucket_bits)
        sums = np.column_stack(
            [ngrams.holding(table.take(buckets)).sums() for table in tables]
        )
        totals += sums / np.maximum(ngrams.sizes, 1)[:, None]
        type_counts += ngrams.sizes > 0
        ngram_counts += ngrams.sizes
    return totals / np.maximum(type_counts, 1)[:, None], ngram_counts


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
