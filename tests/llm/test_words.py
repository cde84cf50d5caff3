"""Tests that tokenising and hashing texts in chunks matches processing each text individually."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.counts import COUNT_BITS, count_hash_buckets
from docketry.llm.ragged import cells
from docketry.llm.words import Words
from tests.llm.texts import documents, plain_words, generate_text

TEXTS = st.lists(st.text("abAÉé1 .,\n😀", max_size=30), max_size=6)


def hashes_match_equality(hashes, values):
    """Return whether hashes are equal if and only if their values are equal."""
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


def split_passages(text, find_breaks):
    words = Words.of([text])
    tokens = plain_words(text)
    bounds = words.split_at(find_breaks(words)).bounds
    return [" ".join(tokens[start:end]) for start, end in zip(bounds, bounds[1:])]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngrams_respect_text_boundaries_and_hash_by_content(texts, length):
    ngrams = Words.of(texts).hashes.ngrams(length)
    expected = [
        list(zip(*(plain_words(text)[i:] for i in range(length)))) for text in texts
    ]
    assert ngrams.sizes.tolist() == [*map(len, expected)]
    assert hashes_match_equality(ngrams.values.tolist(), sum(expected, []))


@given(TEXTS)
@settings(deadline=None)
def test_occurrences_are_counted_per_text(texts):
    expected = [
        tokens[:i].count(word)
        for tokens in map(plain_words, texts)
        for i, word in enumerate(tokens)
    ]
    assert Words.of(texts).hashes.occurrences().tolist() == expected


def test_combining_marks_stay_in_word_and_ideographs_are_separate_tokens():
    assert Words.of(["हिन्दी भाषा", "ab漢字cd", "\0"]).hashes.sizes.tolist() == [
        2,
        4,
        0,
    ]


def test_sentences_end_at_punctuation_before_a_space_and_at_line_breaks():
    text = 'One 2.5 x. "Two!" Three\nfour... ### five'
    assert split_passages(text, Words.sentence_breaks) == [
        "one 2 5 x",
        "two",
        "three",
        "four",
        "five",
    ]


def test_paragraphs_end_only_at_blank_lines():
    assert split_passages("# a\n#\n# b\r\n \r\nc\nd", Words.paragraph_breaks) == [
        "a b",
        "c d",
    ]


def test_bucket_counts_aggregate_across_partitions(spark):
    texts = [generate_text(50, seed) for seed in range(20)]

    def get_word_buckets(chunk):
        return cells(Words.of(chunk).hashes.values, COUNT_BITS)

    counts = count_hash_buckets(
        documents(spark, [*texts, None], partitions=5), get_word_buckets
    )
    assert {bucket: counts[bucket] for bucket in np.flatnonzero(counts)} == Counter(
        get_word_buckets(texts)
    )
