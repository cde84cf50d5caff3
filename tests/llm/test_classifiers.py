"""Test the language and quality classifiers on held-out data."""

import zlib
from statistics import mean

import pytest
from pyspark.sql import functions as F

from docketry.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from docketry.llm.quality import score_quality, train_quality_model
from docketry.llm.queries import language_id, quality_scores
from docketry.llm.subwords import TrainingConfig, draw_balanced_sample
from tests.llm.texts import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import collect_multiset, local, collect_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def remainder(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (doc_id, generate_text(40, doc_id, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, "no id", "aa"),
        (90, None, "dd"),
        (91, "no language", None),
        (92, "123", "aa"),
    ]
    return train_language_model(local(spark, LABELLED_SCHEMA, rows + rows[:3]))


def test_language_id_is_accurate_on_held_out_documents(spark, sample):
    predictions = collect_by_doc_id(language_id(spark, sample))
    rows = read_table_rows(sample)
    assert all(
        pred["held_out"] == (remainder(doc_id, 5) == 0)
        for doc_id, pred in predictions.items()
    )
    held_out = [
        (predictions[row["doc_id"]], row)
        for row in rows
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert mean(pred["lang_pred"] == row["lang"] for pred, row in held_out) >= 0.99
    assert mean(pred["rejected"] for pred, _ in held_out) <= 0.01


def test_single_word_scores_are_calibrated(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    held_out = [row for row in read_table_rows(sample) if row["doc_id"] % 2]
    words, languages = zip(
        *((w, row["lang"]) for row in held_out for w in row["text"].split()[:8])
    )
    predictions = model.judge(words, min_score=0.9)
    is_correct = predictions["lang_pred"] == languages
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[~predictions["rejected"]].mean()
        > 0.95
        > is_correct[predictions["rejected"]].mean()
    )


def test_edge_case_texts_are_classified_or_rejected(spark, language_model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 -- ²"),
        (3, "Совсем другой язык здесь"),
        (4, "完全不同的语言"),
    ]
    rows += [
        (5, generate_text(100_000, 1, "bb")),
        (None, generate_text(9, 2, "cc")),
        (None, generate_text(9, 2, "cc")),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    identified_df = identify_language(docs, language_model)
    actual = collect_rows(identified_df, "doc_id", "lang_pred", "score", "rejected")
    predictions = {doc_id: pred for doc_id, *pred in actual}
    assert len(actual) == len(rows) == len(set(actual)) + 1
    assert [predictions[doc_id] for doc_id in (0, 1, 2)] == [["und", 0.0, True]] * 3
    assert all(
        predictions[doc_id][0] in SYLLABLES and predictions[doc_id][2]
        for doc_id in (3, 4)
    )
    assert [predictions[doc_id][::2] for doc_id in (5, None)] == [
        ["bb", False],
        ["cc", False],
    ]
    filtered_df = drop_unidentified(docs, language_model)
    assert collect_multiset(filtered_df, "doc_id", "score") == {
        (5, "theirs"): 1,
        (None, "theirs"): 2,
    }


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([], ("und", True)),
        ([(1, "kalo mita", "aa")], ("aa", False)),
        ([(1, "7", "aa")], ("aa", True)),
    ],
    ids=["no rows", "one language", "no letters"],
)
def test_language_model_handles_minimal_training_data(spark, rows, verdict):
    model = train_language_model(local(spark, LABELLED_SCHEMA, rows))
    identified_df = identify_language(documents(spark, ["kalo"]), model)
    assert collect_rows(identified_df, "lang_pred", "rejected") == [verdict]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [
        (doc_id, "x" * 100, "rare" if doc_id < 10 else "common")
        for doc_id in range(2_000)
    ]
    docs = local(spark, LABELLED_SCHEMA, [*rows, (-1, "x" * 9_000, "rare")])

    def draw_sample(df, **limits):
        labels_df = df.select("doc_id", F.col("lang").alias("label"))
        return draw_balanced_sample(labels_df, df, TrainingConfig(**limits))

    sample = draw_sample(docs, max_rows=60)
    assert len(sample.texts) == 60 and sample.targets.sum() == 11
    assert (
        draw_sample(docs.repartition(7), max_rows=60).targets.tolist()
        == sample.targets.tolist()
    )
    assert sum(map(len, draw_sample(docs, max_bytes=5_000).texts)) == 5_000


def test_quality_model_is_accurate_on_held_out_documents(spark, large):
    predictions = collect_by_doc_id(quality_scores(spark, large))
    assert all(
        pred["held_out"] == (remainder(doc_id, 3) == 1)
        for doc_id, pred in predictions.items()
    )
    assert all(
        pred["predicted"] == (pred["score"] >= 0.5) for pred in predictions.values()
    )
    held_out = [
        row
        for row in read_table_rows(large, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]] for row in held_out if row["quality"] == label
        ]
        assert mean(row["predicted"] == label for row in class_predictions) >= 0.97


def test_quality_model_scores_edge_case_rows(spark):
    # The low-quality texts are deliberately corrupted for this test.
    texts = [
        generate_text(40, doc_id).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (77, 1),
        (3, 9),
    ]
    model = train_quality_model(
        documents(spark, texts), local(spark, LABELS_SCHEMA, labels)
    )
    rows = [
        (0, None),
        (1, ""),
        (2, generate_text(100_000, 50)),
        *[(None, "Ka### lo###")] * 2,
    ]
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)), model)
    actual = collect_rows(scored_df, "doc_id", "score")
    scores = dict(actual)
    assert len(actual) == len(set(actual)) + 1 == 5
    assert 0 <= scores[0] == scores[1] <= 1 and scores[None] < 0.5 < scores[2]
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_quality_model_falls_back_to_base_rate_without_both_classes(
    spark, labels, score
):
    docs = documents(spark, ["a", "b"])
    model = train_quality_model(docs, local(spark, LABELS_SCHEMA, labels))
    assert collect_multiset(score_quality(docs, model), "score", "predicted") == {
        (score, score >= 0.5): 2
    }
