"""Test the vectorised alignment algorithms against textbook dynamic programming."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.alignment import (
    AlignmentScoring,
    edit_distance_within,
    smith_waterman,
)

SYMBOLS = st.lists(st.integers(0, 3), max_size=24)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for index, symbol in enumerate(first, 1):
        prev_row, row = row, [index]
        for column, other in enumerate(second):
            row.append(
                min(
                    prev_row[column] + (symbol != other),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def local_alignment_score(first, second, scoring=AlignmentScoring()):
    best_score, row = 0, [0] * (len(second) + 1)
    for symbol in first:
        prev_row, row = row, [0]
        for column, other in enumerate(second):
            substitution_score = scoring.match if symbol == other else -scoring.mismatch
            row.append(
                max(
                    0,
                    prev_row[column] + substitution_score,
                    max(prev_row[column + 1], row[-1]) - scoring.gap,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@given(SYMBOLS, SYMBOLS)
@settings(deadline=None, max_examples=400)
def test_banded_edit_distance_matches_levenshtein(first, second):
    distance = levenshtein(first, second)
    pair = np.array(first, np.uint64), np.array(second, np.uint64)
    assert edit_distance_within(*pair, distance)
    assert not edit_distance_within(*pair, distance - 1)


def test_band_widens_for_path_far_from_diagonal():
    symbols = np.arange(1, 1101)
    assert edit_distance_within(symbols[:1000], symbols[100:], 200)
    assert not edit_distance_within(symbols[:1000], symbols[100:], 199)


@given(
    SYMBOLS, SYMBOLS, st.sampled_from([AlignmentScoring(), AlignmentScoring(3, 4, 2)])
)
@settings(deadline=None, max_examples=400)
def test_smith_waterman_span_contains_best_alignment(item, passage, scoring):
    score, start, end = smith_waterman(np.array(item), np.array(passage), scoring)
    assert score == local_alignment_score(item, passage, scoring)
    assert score == local_alignment_score(item, passage[start:end], scoring)
