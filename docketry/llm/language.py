"""Language identification using mean-pooled subword embeddings, with calibrated rejection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.frames import unique_column_names, split_texts, apply_text_udf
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
from docketry.llm.words import characters, folding_table, letter_table

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

# Hold out every fifth text of each language for calibration, and train on the rest.
CALIBRATION_STRIDE = 5
# Augment both sets with short excerpts, so that training and calibration also cover short texts.
EXCERPTS_PER_TEXT = 4
EXCERPT_WORDS = (1, 2, 3, 5, 8, 20)
# Reject texts whose n-gram coverage is below this fraction of the calibration set's 1st percentile.
NGRAM_COVERAGE_MARGIN = 0.5


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling that uses a higher temperature for short texts, whose logits are noisy."""

    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        inverse_temperature = (
            self.sharpness
            * ngram_counts
            / np.maximum(ngram_counts + self.half_length, 1)
        )
        return softmax(logits * inverse_temperature[:, None])

    @classmethod
    def fitted(
        cls, logits: np.ndarray, ngram_counts: np.ndarray, targets: np.ndarray
    ) -> "Calibration":
        """Grid search for the calibration with the lowest cross-entropy.

        Label smoothing prevents overconfidence on a small calibration set.
        """
        smoothing = 1 / (len(targets) + 2)
        smoothed_targets = (
            np.eye(logits.shape[1])[targets] * (1 - smoothing)
            + smoothing / logits.shape[1]
        )

        def loss(calibration: Calibration) -> float:
            return -(
                smoothed_targets
                * np.log(calibration.probabilities(logits, ngram_counts) + 1e-300)
            ).sum()

        grid = product(np.geomspace(0.25, 16, 19), [0, *np.geomspace(4, 1024, 9)])
        return min([cls(), *(cls(*params) for params in grid)], key=loss)


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated language classifier whose size is fixed by `TrainingConfig`.

    `known` is 1 for each hash bucket seen during training.
    """

    languages: Sequence[str] = ()
    classifier: SubwordModel | None = None
    known: np.ndarray | None = None
    calibration: Calibration = Calibration()
    min_familiarity: float = 0.0

    def judge(self, texts: Sequence[str], min_score: float) -> dict[str, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        if self.languages:
            logits, coverage, ngram_counts = _compute_logits_and_coverage(
                self.classifier, self.known, texts
            )
            probs = self.calibration.probabilities(logits, ngram_counts)
            has_letters = ngram_counts > 0
            predictions[has_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)[has_letters]
            ]
            scores = probs.max(axis=1) * has_letters
            accepted = (
                has_letters & (scores >= min_score) & (coverage >= self.min_familiarity)
            )
        return {"lang_pred": predictions, "score": scores, "rejected": ~accepted}


@returning_memory()
def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a sample of `docs`, with its size capped by `config`.

    Rows with a null id, language or text are ignored, and duplicate ids count once. If there are no
    usable rows, the model has no languages and rejects every text.
    """
    sample = draw_balanced_sample(
        docs.select("doc_id", F.col("lang").alias("label")), docs, config
    )
    if not sample.labels:
        return LanguageModel()
    rng = np.random.default_rng(config.seed)
    is_holdout = np.zeros(len(sample.texts), bool)
    for target in range(len(sample.labels)):
        rows = np.flatnonzero(sample.targets == target)
        is_holdout[rows[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True

    def build_examples(rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        texts = [
            text
            for row in rows
            for text in _augment_with_excerpts(sample.texts[row], rng)
        ]
        return texts, np.repeat(sample.targets[rows], EXCERPTS_PER_TEXT + 1)

    texts, targets = build_examples(np.flatnonzero(~is_holdout))
    bags = build_ngram_bags(texts, _extract_char_ngrams, config.bucket_bits)
    classifier = fit(bags, targets, len(sample.labels), config).folded()
    seen_buckets = np.zeros(1 << config.bucket_bits, np.float32)
    for buckets, _ in bags:
        seen_buckets[buckets] = 1

    texts, targets = build_examples(
        np.flatnonzero(is_holdout if is_holdout.any() else ~is_holdout)
    )
    chunk_outputs = (
        _compute_logits_and_coverage(classifier, seen_buckets, chunk)
        for chunk in split_texts(texts)
    )
    logits, coverage, ngram_counts = map(np.concatenate, zip(*chunk_outputs))
    has_letters = ngram_counts > 0
    calibration = Calibration.fitted(
        logits[has_letters], ngram_counts[has_letters], targets[has_letters]
    )
    coverage_p01 = (
        np.quantile(coverage[has_letters], 0.01) if has_letters.any() else 1.0
    )
    return LanguageModel(
        sample.labels,
        classifier,
        seen_buckets,
        calibration,
        NGRAM_COVERAGE_MARGIN * coverage_p01,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score`, and `rejected`.

    A text is rejected if its score is below `min_score` or too few of its n-grams were seen in
    training, as with an unknown script. Null texts and texts with no letters are rejected as `und`
    with a score of 0. Each row is classified independently on its full text, so duplicate rows get
    the same prediction. Ties go to the language that sorts first. Existing columns with these three
    names are replaced.
    """
    (prediction_col,) = unique_column_names(docs, "verdict")
    predicted = docs.withColumn(
        prediction_col, _predict_language(docs.sparkSession, model, min_score)
    )
    fields = {
        name: F.col(prediction_col)[name] for name in ("lang_pred", "score", "rejected")
    }
    return predicted.withColumns(fields).drop(prediction_col)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `identify_language` does not reject, unchanged and without a shuffle."""
    return docs.where(
        ~_predict_language(docs.sparkSession, model, min_score)["rejected"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_score: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.judge(texts, min_score),
        PREDICTION_SCHEMA,
    )


def _compute_logits_and_coverage(
    classifier: SubwordModel, seen_buckets: np.ndarray, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, coverage (fraction of n-grams seen in training) and n-gram count."""
    pooled, ngram_counts = mean_pool(
        [*classifier.embeddings, seen_buckets], _extract_char_ngrams(texts)
    )
    return classifier.logits(pooled[:, :-1]), pooled[:, -1], ngram_counts


def _extract_char_ngrams(texts: Sequence[str]) -> Iterator[Ragged]:
    """Extract lowercase character n-grams, collapsing each run of non-letters into one separator."""
    char_codes = characters(texts)
    is_letter = letter_table().take(char_codes.values)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[char_codes.bounds[:-1]] = char_codes.holding(is_letter).sums() > 0
    normalised = char_codes.holding(
        folding_table().take(char_codes.values) * is_letter
    ).where(keep_mask)
    return (normalised.ngrams(length) for length in NGRAM_LENGTHS)


def _augment_with_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    words = text.split()
    lengths = rng.choice(EXCERPT_WORDS, EXCERPTS_PER_TEXT)
    starts = rng.integers(np.maximum(len(words) - lengths, 0) + 1)
    return [
        text,
        *(
            " ".join(words[start : start + length])
            for start, length in zip(starts, lengths)
        ),
    ]
