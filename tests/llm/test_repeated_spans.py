"""Tests for repeated span removal against hand-computed cases and a brute-force reference."""

import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate, chain
from random import Random

import pytest

from docketry.llm.queries import substring_dedup
from docketry.llm.repeated_spans import SpanConfig, remove_repeated_spans
from docketry.llm.words import Words
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    plain_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import collect_multiset

SHORT_SPAN_SHAPE = SpanConfig(sentences=3, min_words=4, long_words=9)


def brute_force_retained_words(texts, config):
    """Return the words left in each text after repeated spans are removed."""

    def is_span(window):
        word_count = sum(map(len, window))
        meets_minimums = (
            len(window) >= config.sentences and word_count >= config.min_words
        )
        return meets_minimums or word_count >= config.long_words

    seen, retained = set(), []
    for text in texts:
        sentences = [
            tokens
            for part in re.split(r"[.!?] |\n", text)
            if (tokens := plain_words(part))
        ]
        spans, removed = set(), set()
        for i in range(len(sentences)):
            forward = ((i, end) for end in range(i + 1, len(sentences) + 1))
            backward = ((start, i + 1) for start in range(i, -1, -1))
            for ranges in (forward, backward):
                spans.add(
                    next(
                        (
                            bounds
                            for bounds in ranges
                            if is_span(sentences[slice(*bounds)])
                        ),
                        None,
                    )
                )
        words, offsets = [*chain(*sentences)], [0, *accumulate(map(len, sentences))]
        spans = {(offsets[start], offsets[end]) for start, end in spans - {None}}
        windows_with_span = {
            i for start, end in spans for i in range(end - config.sure_words + 1, start)
        }
        hashes = Words.of([text]).hashes.values.tolist()
        for i in set(range(len(words) - config.sure_words + 1)) - windows_with_span:
            candidates = range(i, i + config.sure_words - config.long_words + 1)
            anchor = min(candidates, key=hashes.__getitem__)
            spans.add((anchor, anchor + config.long_words))
        for start, end in sorted(spans):
            span_words = tuple(words[start:end])
            removed |= set(range(start, end)) if span_words in seen else set()
            seen.add(span_words)
        retained.append([word for i, word in enumerate(words) if i not in removed])
    return retained


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    texts = [
        "Own start. A b. C d. E f. Own end.",
        "😀 First! a, B. C d? E f.\nLast line.",
        "A b. C d. Other.",
        "Ha. Ha. Ha.\nOne two. Three. Four. Gap. One two. Three. Four.",
        "Ha. Ha. Ha.",
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), SHORT_SPAN_SHAPE)
    )
    assert [actual[doc_id]["text"] for doc_id in (0, 2, 4)] == texts[::2]
    assert actual[1]["text"] == "😀 First! \nLast line."
    assert (actual[1]["removed"], actual[1]["removed_chars"]) == (
        [{"start": 9, "end": 25}],
        15,
    )
    assert actual[3]["text"] == "Ha. Ha. Ha.\nOne two. Three. Four. Gap. "


@pytest.mark.parametrize(
    "shape", [SHORT_SPAN_SHAPE, replace(SHORT_SPAN_SHAPE, sure_words=12)]
)
def test_random_sentences_match_brute_force(spark, shape):
    rng = Random(1)
    sentences = [
        generate_text(rng.choice([1, 1, 2, 3, 5, 10]), seed, "aa", 99)
        for seed in range(9)
    ]
    texts = [" ".join(rng.choices(sentences, k=rng.randrange(25))) for _ in range(80)]
    actual = collect_by_doc_id(remove_repeated_spans(documents(spark, texts), shape))
    assert [
        plain_words(actual[doc_id]["text"]) for doc_id in range(80)
    ] == brute_force_retained_words(texts, shape)


def test_removes_long_repeats_regardless_of_sentence_boundaries(spark):
    def make_fragment(num_words, seed, sentence_words=999):
        return generate_text(num_words, seed, sentence_words=sentence_words).rstrip(".")

    passages = [make_fragment(50, length, length) for length in range(1, 60)] + [
        make_fragment(500, 0)
    ]
    parts = [
        (
            make_fragment(40, 1000 + doc_id),
            passages[doc_id // 2],
            make_fragment(40, 2000 + doc_id),
        )
        for doc_id in range(2 * len(passages))
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, [*map(" ".join, parts)]))
    )
    for doc_id, (prefix, passage, suffix) in enumerate(parts):
        text = actual[doc_id]["text"]
        assert text.startswith(prefix) and text.endswith(suffix)
        assert (passage in text) == (doc_id % 2 == 0)
        assert doc_id % 2 == 0 or len(text.split()) <= 120


def test_substring_dedup_matches_brute_force(spark, sample):
    rows = sorted(read_table_rows(sample), key=lambda row: row["doc_id"])
    actual = collect_by_doc_id(substring_dedup(spark, sample))
    expected = brute_force_retained_words([row["text"] for row in rows], SpanConfig())
    assert [plain_words(actual[row["doc_id"]]["text"]) for row in rows] == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    single_sentence = generate_text(60, 2, sentence_words=60)
    rows = [
        (0, None),
        (1, ""),
        (2, "..."),
        (3, long_text),
        (3, long_text),
        (4, f"Mine.\n{long_text}"),
    ]
    rows += [
        (None, single_sentence),
        (5, single_sentence),
        (6, single_sentence),
        (6, "Same id. Other text."),
    ]
    result_df = remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    expected = [*rows[:5], (4, "Mine.\n"), *rows[6:8], (6, ""), rows[9]]
    assert collect_multiset(result_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
