"""Corpus-wide deduplication of repeated sentence spans."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.frames import map_chunks, text_or_empty, select_texts
from docketry.llm.ragged import Ragged, range_hashes
from docketry.llm.words import Words
from docketry.runtime import materialise


@dataclass(frozen=True)
class SpanConfig:
    """A span is a minimal sequence of at least `sentences` sentences and `min_words` words.

    The word minimum preserves common phrases that recur by chance. A sequence that reaches
    `long_words` words is a span even with fewer sentences. Every sentence starts one span and
    ends one span.

    With very long sentences, a window of `sure_words` words may contain no span. Such a window
    gets a span of `long_words` words at a content-defined position, so all its copies match.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    sure_words: int = 50

    def __post_init__(self) -> None:
        if self.sure_words < self.long_words:
            raise ValueError(
                "A run of sure_words must have room for a span of long_words."
            )


@dataclass(frozen=True)
class _Sentences:
    """A chunk's `words`, its sentence `breaks`, and the word count `before` each sentence."""

    words: Words
    breaks: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Sentences":
        words = Words.of(texts)
        breaks = words.sentence_breaks()
        return cls(words, breaks, words.split_at(breaks).bounds)

    def offsets(self) -> Ragged:
        """Return each word's offset in its text, including a sentence's leading punctuation."""
        positions = self.words.starts.copy()
        first_words = self.before[:-1]
        positions[first_words] = self.breaks[
            np.searchsorted(self.breaks, positions[first_words], "right") - 1
        ]
        return self.words.hashes.holding(
            self.words.in_text(positions, self.words.hashes.owners)
        )

    def spans(self, config: SpanConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each span, in text order."""
        starts, ends = self._sentence_runs(config)
        anchors = self._anchors(starts, ends, config)
        radix = len(self.words.starts) + 1
        packed_anchor_spans = anchors * radix + anchors + config.long_words
        return divmod(np.union1d(starts * radix + ends, packed_anchor_spans), radix)

    def _sentence_runs(self, config: SpanConfig) -> tuple[np.ndarray, np.ndarray]:
        num_sentences = len(self.before) - 1
        word_offsets = self.before
        indices = np.arange(num_sentences)

        def find_shortest_ends(offsets: np.ndarray) -> np.ndarray:
            min_ends, long_ends = (
                np.searchsorted(offsets, offsets[:-1] + num_words)
                for num_words in (config.min_words, config.long_words)
            )
            return np.minimum(
                np.maximum(indices + config.sentences, min_ends), long_ends
            )

        starts = np.concatenate(
            [
                indices,
                num_sentences
                - find_shortest_ends(word_offsets[-1] - word_offsets[::-1]),
            ]
        )
        ends = np.concatenate(
            [find_shortest_ends(word_offsets), num_sentences - indices]
        )
        text_bounds = np.searchsorted(word_offsets, self.words.hashes.bounds)
        in_bounds = (starts >= 0) & (
            ends <= text_bounds[np.searchsorted(text_bounds, starts, "right")]
        )
        return word_offsets[starts[in_bounds]], word_offsets[ends[in_bounds]]

    def _anchors(
        self, starts: np.ndarray, ends: np.ndarray, config: SpanConfig
    ) -> np.ndarray:
        """For each window with no sentence span, return the min-hash word that can start a span.

        A span on the window boundary is ignored, as a copy may have no sentence break there. See
        Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
        """
        word_hashes = self.words.hashes
        positions = np.arange(len(word_hashes.values))
        window_starts = np.clip(ends - config.sure_words + 1, 0, starts)
        in_bounds = positions + config.sure_words <= np.repeat(
            word_hashes.bounds[1:], word_hashes.sizes
        )
        anchors = uncovered = positions[
            in_bounds & ~_coverage_mask(window_starts, starts, len(positions))
        ]
        for offset in range(1, config.sure_words - config.long_words + 1):
            is_lower = (
                word_hashes.values[uncovered + offset] < word_hashes.values[anchors]
            )
            anchors = np.where(is_lower, uncovered + offset, anchors)
        return anchors


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_chars` and `removed` for each input row.

    A sentence is removed if any span covering it has already occurred, either in a document with
    a smaller id or earlier in the same one. If the span covers only part of a sentence, only that
    part is removed. No verbatim repeat of `config.sure_words` words is left intact, with or
    without punctuation.

    Spans are compared by a 64-bit hash of their words, ignoring case and punctuation. `removed`
    lists the `start` and exclusive `end` of each removed range in code points. A range that ends
    a line keeps its line break, so that lines are never merged.

    Null text stays null. Duplicate rows count as one document and get identical results. A row
    with a null id is unchanged and does not affect other rows. Other columns are ignored.
    """
    # Key on a text hash too, so that removals are not applied to a different text with the same id.
    version = F.hash(text_or_empty()).alias("version")
    spans = materialise(
        _extract_spans(select_texts(docs).dropna().select("*", version), config)
    )
    by_span = spans.where(~F.col("again")).groupBy("span")
    shared_spans = by_span.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("holders")
    )
    shared_spans = materialise(shared_spans.where("holders > 1").drop("holders"))
    cross_doc_duplicates = (
        spans.join(shared_spans, "span").where("doc_id > first_id").drop("first_id")
    )
    removals = (
        cross_doc_duplicates.unionByName(spans.where("again"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.array("start", "end")).alias("cuts"))
    )
    versioned_docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), version
    )
    ranges_type = "array<struct<start:int,end:int>>"
    schema = f"doc_id long, text string, removed_chars long, removed {ranges_type}"
    return map_chunks(
        versioned_docs.join(materialise(removals), ["doc_id", "version"], "left"),
        _remove_chunk_spans,
        schema,
    )


def _extract_spans(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return each span's hash and word range. `again` flags a repeat within the same text."""

    def hash_spans(chunk: pa.RecordBatch) -> dict:
        sentences = _Sentences.of(chunk["text"].to_pylist())
        word_hashes, (starts, ends) = sentences.words.hashes, sentences.spans(config)
        row_indices = np.searchsorted(word_hashes.bounds, starts, "right") - 1
        span_hashes = range_hashes(word_hashes.values, starts, ends)
        hashes_by_text = Ragged(
            span_hashes, np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        )
        return {
            "span": span_hashes.view(np.int64),
            "doc_id": chunk["doc_id"].take(row_indices),
            "version": chunk["version"].take(row_indices),
            "start": starts - word_hashes.bounds[row_indices],
            "end": ends - word_hashes.bounds[row_indices],
            "again": hashes_by_text.occurrences() > 0,
        }

    schema = "span long, doc_id long, version int, start int, end int, again boolean"
    return map_chunks(docs, hash_spans, schema)


def _remove_chunk_spans(chunk: pa.RecordBatch) -> dict:
    texts = chunk["text"].to_pylist()
    affected_rows = np.flatnonzero(chunk["cuts"].is_valid())
    sentences = _Sentences.of([texts[row] for row in affected_rows])
    removed = [[] for _ in texts]
    removed_chars = np.zeros(len(texts), np.int64)
    for row, offsets in zip(affected_rows, sentences.offsets()):
        starts, ends = chunk["cuts"][row].values.flatten().to_numpy().reshape(-1, 2).T
        boundaries = np.append(offsets, len(texts[row]))
        transitions = np.flatnonzero(
            np.diff(_coverage_mask(starts, ends, len(boundaries)), prepend=False)
        )
        removed[row] = [*map(tuple, boundaries[transitions].reshape(-1, 2).tolist())]
        remainder = _remove_ranges(texts[row], removed[row])
        texts[row], removed_chars[row] = remainder, len(texts[row]) - len(remainder)
    return {
        "doc_id": chunk["doc_id"],
        "text": texts,
        "removed_chars": removed_chars,
        "removed": removed,
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_ranges(text: str, ranges: Sequence[tuple[int, int]]) -> str:
    parts, position = [], 0
    for start, end in ranges:
        parts.append(text[position:start])
        if start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n":
            parts.append("\n")
        position = end
    return "".join([*parts, text[position:]])
