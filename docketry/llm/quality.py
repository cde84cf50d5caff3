"""Supervised quality scoring using mean-pooled word and character n-gram embeddings."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.frames import apply_text_udf
from docketry.llm.ragged import Ragged
from docketry.llm.subwords import (
    SubwordModel,
    TrainingConfig,
    mean_pool,
    build_ngram_bags,
    draw_balanced_sample,
    fit,
    returning_memory,
    softmax,
)
from docketry.llm.words import Words

CHARACTER_NGRAMS = (1, 2, 3, 4)
# Bigrams already seen in the same text map to this hash, so the model can learn from repetition.
REPEATED_BIGRAM_HASH = np.uint64(0)


@dataclass(frozen=True)
class QualityModel:
    """Binary quality model whose size is fixed by `TrainingConfig`.

    Without a classifier, every text is scored as `base_rate`.
    """

    base_rate: float
    classifier: SubwordModel | None = None

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        if self.classifier is None:
            return np.full(len(texts), self.base_rate)
        hidden, _ = mean_pool(self.classifier.embeddings, _extract_ngrams(texts))
        return softmax(self.classifier.logits(hidden))[:, 1]


@returning_memory()
def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on a sample of `labels` (`doc_id`, `quality`), with the size limited by `config`.

    Labels other than 0 and 1 and labels without a text are ignored. Conflicting labels for an id
    resolve to 0. Unless both classes are present, the model scores every text with the smoothed
    positive rate.
    """
    valid_labels = labels.where(F.col("quality").cast("double").isin(0, 1))
    examples = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sample = draw_balanced_sample(examples, docs, config)
    base_rate = (float(np.dot(sample.labels, sample.totals)) + 1) / (
        sample.totals.sum() + 2
    )
    if len(sample.labels) < 2:
        return QualityModel(base_rate)
    bags = build_ngram_bags(sample.texts, _extract_ngrams, config.bucket_bits)
    classifier = fit(bags, sample.targets, 2, config).folded()
    # Balanced sampling over-represents the minority class, so restore the original class priors.
    prior_correction = np.log(sample.totals / np.bincount(sample.targets))
    return QualityModel(
        base_rate, replace(classifier, bias=classifier.bias + prior_correction)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score` >= 0.5.

    Each row is scored independently on its full text, so duplicate rows get the same score. Null
    text is treated as empty. Existing `score` and `predicted` columns are overwritten, and all
    other columns pass through.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score = apply_text_udf(
        spark, lambda texts: {"of": broadcast_model.value.scores(texts)}, "of double"
    )
    scored = docs.withColumn("score", score["of"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _extract_ngrams(texts: Sequence[str]) -> Iterator[Ragged]:
    """Yield lowercased word unigrams and bigrams, then char n-grams with case and punctuation."""
    words = Words.of(texts)
    bigrams = words.hashes.ngrams(2)
    yield words.hashes
    yield bigrams.holding(
        np.where(bigrams.occurrences() > 0, REPEATED_BIGRAM_HASH, bigrams.values)
    )
    for length in CHARACTER_NGRAMS:
        yield words.characters.ngrams(length)
