"""Order MinHash sketches, whose collision probability rises as edit distance falls.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from docketry.llm.ragged import Ragged, mix, range_hashes
from docketry.llm.words import Words

POSITION_MASK = np.uint64(0xFFFFFFFF)
SELECTED_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `sketches` hashes per text, each over `samples` min-hash shingles in text order.

    Texts with alignment similarity s collide on a given sketch with probability at least about
    (s / (2 - s)) ** samples. With the defaults, 99.9% of pairs at similarity 0.8 share at least
    one sketch, and at 0.9 the false negative rate is below one in 100 million.
    """

    shingle_words: int = 5
    samples: int = 4
    sketches: int = 32

    def shingles(self, texts: Sequence[str]) -> Ragged:
        """Return the hashed word shingles of each text.

        A text shorter than `shingle_words` gets a single shingle: the hash of its words, or of
        its characters if it has no words.
        """
        words = Words.of(texts)
        ngrams = words.hashes.ngrams(self.shingle_words)
        short_rows = np.flatnonzero(ngrams.sizes == 0)
        if not len(short_rows):
            return ngrams
        symbols = [
            (words.hashes if len(words.hashes[r]) else words.characters)[r]
            for r in short_rows
        ]
        short_texts = Ragged.of_sizes(
            np.concatenate(symbols), np.array([*map(len, symbols)])
        )
        fallback_hashes = range_hashes(
            short_texts.values, short_texts.bounds[:-1], short_texts.bounds[1:]
        )
        values = np.insert(ngrams.values, ngrams.bounds[short_rows], fallback_hashes)
        return Ragged.of_sizes(values, np.maximum(ngrams.sizes, 1))

    def sketch(self, shingles: Ragged) -> Ragged:
        """Return `sketches` hashes for each text."""
        num_shingles = len(shingles.values)
        shingle_keys = hash_with_occurrence(shingles).values & ~POSITION_MASK
        positions = np.arange(num_shingles, dtype=np.uint64)
        seeds = mix(np.arange(self.sketches))
        sampled_positions = np.empty(
            (self.samples, len(shingles), self.sketches), np.int64
        )
        # The extra last slot is padding, selected when a text has fewer than `samples` shingles.
        ranks = np.full(num_shingles + 1, SELECTED_SENTINEL)
        for sketch_idx, seed in enumerate(seeds):
            np.bitwise_or(
                shingle_keys * (seed | 1), positions, out=ranks[:num_shingles]
            )
            for sample_idx in range(self.samples):
                min_positions = (
                    np.minimum.reduceat(ranks, shingles.bounds[:-1]) & POSITION_MASK
                )
                sampled_positions[sample_idx, :, sketch_idx] = min_positions = (
                    np.minimum(min_positions, num_shingles)
                )
                ranks[min_positions] = SELECTED_SENTINEL
        hashes = seeds
        for sampled_shingles in np.append(shingles.values, np.uint64(0))[
            np.sort(sampled_positions, axis=0)
        ]:
            hashes = mix(hashes ^ sampled_shingles)
        return Ragged(hashes.ravel(), np.arange(len(shingles) + 1) * self.sketches)


def hash_with_occurrence(shingles: Ragged) -> Ragged:
    """Hash each shingle with its occurrence index so that repeats within a text are distinct."""
    return shingles.holding(mix(shingles.values ^ mix(shingles.occurrences())))
