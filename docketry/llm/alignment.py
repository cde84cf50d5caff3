"""Global and local alignment of two hash sequences, vectorised over each row of the DP matrix."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

INITIAL_BAND_SLACK = 16
CELLS_PER_STEP = 1 << 18


def edit_distance_within(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`.

    Only a band around the diagonal is computed. It starts narrow and widens until it contains an
    alignment within the limit, or is wide enough to rule one out. See Ukkonen, "Algorithms for
    approximate string matching" (1985).
    """
    shorter, longer = sorted((first, second), key=len)
    max_slack = (max_edits - (len(longer) - len(shorter))) // 2
    if max_slack < 0:
        return False
    slack = min(INITIAL_BAND_SLACK, max_slack)
    while banded_edit_distance(shorter, longer, slack) > max_edits:
        if slack == max_slack:
            return False
        slack = min(4 * slack, max_slack)
    return True


def banded_edit_distance(shorter: np.ndarray, longer: np.ndarray, slack: int) -> int:
    """Return the edit distance within a band extending `slack` beyond the start and end diagonals.

    Scoring 2 for a match and 1 for a substitution makes gaps free, so each row is a cumulative
    maximum.
    """
    if not len(shorter):
        return len(longer)
    band_width = len(longer) - len(shorter) + 2 * slack + 1
    symbols = sliding_window_view(np.pad(longer, slack), band_width)
    in_bounds = sliding_window_view(
        np.pad(np.ones(len(longer), np.int32), slack), band_width
    )
    scores = np.zeros(band_width + 1, np.int32)
    diagonal, above = scores[:-1], scores[1:]
    rows_per_step = max(CELLS_PER_STEP // band_width, 1)
    for start in range(0, len(shorter), rows_per_step):
        rows = slice(start, start + rows_per_step)
        for row_scores in in_bounds[rows] << (symbols[rows] == shorter[rows, None]):
            row_scores += diagonal
            np.maximum.accumulate(
                np.maximum(row_scores, above, out=row_scores), out=diagonal
            )
    return len(shorter) + len(longer) - int(scores[band_width - 1 - slack])


@dataclass(frozen=True)
class AlignmentScoring:
    """Match reward, mismatch penalty and gap penalty for local alignment."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1


def smith_waterman(
    query: np.ndarray, passage: np.ndarray, scoring: AlignmentScoring
) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in `passage`.

    Each cell is packed as `score * score_scale + start_column`, so no traceback is needed.
    """
    columns = np.arange(len(passage) + 1)
    score_scale = len(columns)
    gap_penalties = columns * (scoring.gap * score_scale)
    row, best = columns, columns.copy()
    for symbol in query:
        match_scores = np.where(
            passage == symbol,
            scoring.match * score_scale,
            -scoring.mismatch * score_scale,
        )
        candidates = np.maximum(row - scoring.gap * score_scale, columns)
        np.maximum(candidates[1:], row[:-1] + match_scores, out=candidates[1:])
        row = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // score_scale))
    score, start = divmod(int(best[end]), score_scale)
    return score, start, end
