"""Tests that training uses little memory beyond the sample's n-gram bags and then releases it."""

import re
import tracemalloc
from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from docketry.llm.language import train_language_model
from docketry.llm.quality import train_quality_model
from docketry.llm.subwords import TrainingConfig
from tests.llm.texts import SYLLABLES, generate_text
from tests.tables import local

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SHORT_TRAINING = TrainingConfig(bucket_bits=16, steps=200)


def make_labelled_texts(spark, texts_per_language, num_words):
    languages = enumerate([*SYLLABLES] * texts_per_language)
    return local(
        spark,
        LABELLED_SCHEMA,
        [
            (doc_id, generate_text(num_words, doc_id, lang), lang)
            for doc_id, lang in languages
        ],
    )


def train_on_odd_ids(docs, config):
    return train_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"), config
    )


def resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


@pytest.mark.parametrize("train", [train_language_model, train_on_odd_ids])
def test_training_releases_memory(spark, train):
    # Generate texts from random letters so that few n-grams repeat.
    rng = Random(0)
    texts = ("".join(rng.choices(f"{ascii_lowercase} ", k=4_000)) for _ in range(1_500))
    docs = local(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)],
    )
    train(docs.where("doc_id < 10"), SHORT_TRAINING)
    rss_before = resident_bytes()
    model = train(docs, SHORT_TRAINING)
    assert resident_bytes() - rss_before < 25 << 20
    assert model.classifier is not None


def test_calibration_peak_memory_is_bounded(spark):
    docs = make_labelled_texts(spark, 50, 5_000)
    train_language_model(docs.where("doc_id < 3"), SHORT_TRAINING)
    tracemalloc.start()
    try:
        train_language_model(docs, SHORT_TRAINING)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 35 << 20


def test_model_is_independent_of_chunk_size(spark, monkeypatch):
    docs = make_labelled_texts(spark, 20, 40)
    baseline = train_language_model(docs, SHORT_TRAINING)
    monkeypatch.setattr("docketry.llm.frames.CHUNK_BYTES", 1_000)
    chunked = train_language_model(docs, SHORT_TRAINING)
    assert np.array_equal(chunked.classifier.embeddings, baseline.classifier.embeddings)
    assert (chunked.calibration, chunked.min_familiarity) == (
        baseline.calibration,
        baseline.min_familiarity,
    )
