"""Vectorised segmentation of a chunk of texts into hashed words and sentences.

A word is a run of letters, digits and combining marks, compared in lower case. In scripts that
are written without spaces, each character is a word.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from docketry.llm.ragged import Ragged, range_hashes

# Code point ranges of Thai and Lao, kana, and the Han ideographs.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
CASED_PLANES_END = 0x20000

SENTENCE_TERMINATORS = ".!?…"
UNCONDITIONAL_TERMINATORS = "\n\r。！？"
CLOSING_PUNCTUATION = "\"')]”’»"
SPACES = " \t\xa0"


@cache
def letter_table() -> np.ndarray:
    """Return a lookup table of whether each code point is a letter."""
    return np.char.isalpha(_all_unicode_chars())


@cache
def folding_table() -> np.ndarray:
    """Return a lookup table mapping word characters to lower case and other code points to 0."""
    all_chars = _all_unicode_chars()
    folded = np.where(
        np.char.isalnum(all_chars), all_chars.view(np.uint32), np.uint32(0)
    )
    for code_point in range(CASED_PLANES_END):
        category = unicodedata.category(chr(code_point))
        if category in ("Lu", "Lt", "Mn", "Mc"):
            folded[code_point] = ord(chr(code_point).lower()[0])
    return folded


def characters(texts: Sequence[str]) -> Ragged:
    """Return the code points of each text, padded with a newline at each end."""
    joined = "".join(f"\n{text}\n" for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return Ragged.of_sizes(
        code_points, np.array([len(text) + 2 for text in texts], np.int64)
    )


@dataclass(frozen=True)
class Words:
    """The word `hashes` of each text, with each word's start and end position in `characters`."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    characters: Ragged

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        code_points = characters(texts)
        folded = folding_table().take(code_points.values)
        is_word_char = folded != 0
        is_joinable = is_word_char
        if folded.max(initial=0) >= UNSPACED_SCRIPTS[0][0]:
            for low, high in UNSPACED_SCRIPTS:
                is_joinable = is_joinable & ((folded < low) | (folded >= high))
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        hashes = Ragged(
            range_hashes(folded, starts, ends),
            np.searchsorted(starts, code_points.bounds),
        )
        return cls(hashes, starts, ends, code_points)

    def in_text(self, positions: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Convert positions in `characters` to offsets within the texts at `row_indices`."""
        return positions - self.characters.bounds[row_indices] - 1

    def split_at(self, breaks: np.ndarray) -> Ragged:
        """Regroup the word hashes, starting a new row at each text and each position in `breaks`."""
        bounds = np.union1d(np.searchsorted(self.starts, breaks), self.hashes.bounds)
        return Ragged(self.hashes.values, bounds)

    def sentence_breaks(self) -> np.ndarray:
        """Return the positions after a line break, or after a sentence terminator and a space."""
        code_points = self.characters.values
        is_sentence_end = _isin(code_points, SENTENCE_TERMINATORS)
        is_sentence_end[1:] |= is_sentence_end[:-1] & _isin(
            code_points[1:], CLOSING_PUNCTUATION
        )
        is_break = _isin(code_points, UNCONDITIONAL_TERMINATORS)
        is_break[1:] |= is_sentence_end[:-1] & _isin(code_points[1:], SPACES)
        return np.flatnonzero(is_break) + 1

    def paragraph_breaks(self) -> np.ndarray:
        """Return the positions after a blank line."""
        non_space_positions = np.flatnonzero(
            ~_isin(self.characters.values, SPACES + "\r")
        )
        is_newline = self.characters.values[non_space_positions] == ord("\n")
        return non_space_positions[1:][is_newline[:-1] & is_newline[1:]] + 1


def _all_unicode_chars() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def _isin(code_points: np.ndarray, chars: str) -> np.ndarray:
    mask = np.zeros(len(code_points), bool)
    for char in chars:
        mask |= code_points == ord(char)
    return mask
