"""Detect benchmark items in training documents, including edited and partial copies.

Uses seed-and-extend matching, with the items' rare word n-grams as seeds. A single scan extracts
the passages around candidate seeds, a join on the seeds pairs passages with items, and
Smith-Waterman alignment scores each pair. Full documents are never shuffled, and the benchmark can
be of any size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.alignment import AlignmentScoring, smith_waterman
from docketry.llm.counts import COUNT_BITS, count_hash_buckets
from docketry.llm.frames import map_chunks, select_texts
from docketry.llm.ragged import Ragged, cells
from docketry.llm.words import Words
from docketry.operators.joins import join_on, lookup_join
from docketry.runtime import materialise

# Smoothing term added to the total word count, so that no word looks frequent in a small corpus.
PRIOR_WORDS = 1_000_000
# The seed filter has 2 ** 12 bits per seed, capped at 16 MB. False positives only affect run time.
FILTER_BITS_PER_SEED = 12
MAX_FILTER_BITS = 27
WORD_BYTES = 4


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and match scoring.

    An n-gram is a seed if its probability under the corpus's unigram frequencies is at most
    `max_chance`. Its observed count is not used, because contamination itself inflates that count.
    The rarest n-gram in every window of `long_words` words is always a seed.

    A match must score at least as high as an exact run of `min_share` of the item's words. That run
    length is clamped between `short_words` and `long_words`, and never exceeds the item's length.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_share: float = 0.5
    short_words: int = 8
    long_words: int = 13
    scoring: AlignmentScoring = AlignmentScoring()

    def required_score(self, item_words: Column) -> Column:
        required_words = F.greatest(
            F.ceil(self.min_share * item_words), F.lit(self.short_words)
        )
        return self.scoring.match * F.least(
            required_words, F.lit(self.long_words), item_words
        )

    def reach(self, item_words: Column | int) -> Column | int:
        """Return the maximum number of document words that a positive-scoring alignment can span."""
        return item_words * (1 + math.ceil(self.scoring.match / self.scoring.gap))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document passage and benchmark item.

    `benchmark` must have `item_id` and `text`. The output has `doc_id`, `item_id`, the alignment
    `score`, `similarity` (the score as a fraction of the item's maximum), `start_word` and
    `end_word` (exclusive). Case and punctuation are ignored. Null texts, and documents or items
    shorter than a seed, never match. Null ids are treated like any other id.
    """
    texts = select_texts(docs)
    word_counts = count_hash_buckets(
        texts, lambda chunk: cells(Words.of(chunk).hashes.values, COUNT_BITS)
    )
    items = materialise(
        _build_item_seeds(
            select_texts(benchmark, "item_id").distinct(), word_counts, config
        )
    )
    seeds = items.select("item", F.explode(F.array_distinct("seeds")).alias("seed"))
    passages = materialise(_find_candidate_passages(texts, items, config))

    seed_hits = passages.select("passage", F.inline(F.arrays_zip("seed", "offset")))
    pairs = (
        lookup_join(seed_hits, seeds, ["seed"])
        .groupBy("passage", "item")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )
    pairs = lookup_join(pairs, items.drop("seeds"), ["item"])
    pairs = lookup_join(pairs, passages.drop("seed", "offset"), ["passage"])
    max_span = config.reach(F.col("item_words"))
    start = F.greatest(F.col("first") - max_span, F.lit(0))
    length = F.col("last") + max_span - start
    candidates = pairs.select(
        "doc_id",
        "item_id",
        "item_hashes",
        (F.col("start_word") + start).alias("start_word"),
        F.substring("hashes", start * WORD_BYTES + 1, length * WORD_BYTES).alias(
            "hashes"
        ),
    )
    aligned = _aligned(candidates, config.scoring)
    matches = aligned.where(
        F.col("score") >= config.required_score(F.col("item_words"))
    )
    similarity = F.col("score") / (config.scoring.match * F.col("item_words"))
    return matches.select(
        "doc_id",
        "item_id",
        "score",
        similarity.alias("similarity"),
        "start_word",
        "end_word",
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the best benchmark match for each input row.

    The best match is the `find_benchmark_matches` row with the highest similarity. Ties are broken
    by smallest item id, then earliest position. Clean documents have a score and similarity of 0.
    Rows with the same id, including null, get the same result. Other input columns are ignored.
    """
    sort_key = F.struct(-F.col("similarity"), "item_id", "start_word", "end_word")
    match_fields = F.struct("item_id", "score", "similarity", "start_word", "end_word")
    matches = find_benchmark_matches(docs, benchmark, config)
    best_matches = matches.groupBy("doc_id").agg(
        F.min_by(match_fields, sort_key).alias("best")
    )
    marked = join_on(
        select_texts(docs).select("doc_id"),
        best_matches,
        how="left",
        null_safe=["doc_id"],
    )
    contaminated = F.col("best").isNotNull().alias("contaminated")
    return marked.select("doc_id", contaminated, "best.*").fillna(
        0, ["score", "similarity"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that `mark_contaminated` does not flag, unchanged."""
    matched_ids = materialise(
        find_benchmark_matches(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def _build_item_seeds(
    items: DataFrame, word_counts: np.ndarray, config: MatchConfig
) -> DataFrame:
    """Compute each item's word hashes and seeds.

    The surrogate key `item` is only stable once the result is materialised.
    """
    log_freqs = np.log((word_counts + 1) / (word_counts.sum() + PRIOR_WORDS))
    broadcast_log_freqs = items.sparkSession.sparkContext.broadcast(log_freqs)

    def build_seed_mask(word_hashes: np.ndarray) -> np.ndarray:
        if len(word_hashes) < config.seed_words:
            return np.zeros(0, bool)
        word_log_probs = broadcast_log_freqs.value[cells(word_hashes, COUNT_BITS)]
        ngram_log_probs = sliding_window_view(word_log_probs, config.seed_words).sum(
            axis=1
        )
        is_seed = ngram_log_probs <= np.log(config.max_chance)
        window_size = np.clip(
            config.long_words - config.seed_words + 1, 1, len(ngram_log_probs)
        )
        rarest_offsets = sliding_window_view(ngram_log_probs, window_size).argmin(
            axis=1
        )
        is_seed[rarest_offsets + np.arange(len(rarest_offsets))] = True
        return is_seed

    def extract_seeds(chunk: pa.RecordBatch) -> dict:
        word_hashes = Words.of(chunk["text"].to_pylist()).hashes
        seeds = word_hashes.ngrams(config.seed_words).where(
            np.concatenate([*map(build_seed_mask, word_hashes)])
        )
        return {
            "item_id": chunk["item_id"],
            "item_words": word_hashes.sizes,
            "item_hashes": _pack_word_hashes(word_hashes),
            "seeds": seeds.signed().to_lists(),
        }

    schema = "item_id long, item_words int, item_hashes binary, seeds array<long>"
    return map_chunks(items, extract_seeds, schema).withColumn(
        "item", F.monotonically_increasing_id()
    )


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Extract the passages around seed filter hits, each with its candidate seeds and their offsets."""
    num_seeds, max_item_words = (
        items.agg(F.sum(F.size("seeds")), F.max("item_words")).fillna(0).first()
    )
    bits = min(num_seeds.bit_length() + FILTER_BITS_PER_SEED, MAX_FILTER_BITS)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_seed_filter(items, bits)
    )
    max_span = config.reach(max_item_words)

    def extract_passages(chunk: pa.RecordBatch) -> dict:
        word_hashes = Words.of(chunk["text"].to_pylist()).hashes
        ngrams = word_hashes.ngrams(config.seed_words)
        bit_indices = cells(ngrams.values, bits)
        hits = np.flatnonzero(
            broadcast_filter.value.take(bit_indices >> 6) >> (bit_indices & 63) & 1
        )
        hit_rows = np.searchsorted(ngrams.bounds, hits, "right") - 1
        offsets = hits - ngrams.bounds[hit_rows]
        is_new_passage = (np.diff(hit_rows, prepend=-1) > 0) | (
            np.diff(offsets, prepend=0) > 2 * max_span
        )
        bounds = np.append(np.flatnonzero(is_new_passage), len(hits))
        doc_rows = hit_rows[is_new_passage]
        starts = np.maximum(offsets[is_new_passage] - max_span, 0)
        ends = np.minimum(
            offsets[bounds[1:] - 1] + max_span, word_hashes.sizes[doc_rows]
        )
        passages = Ragged.gather(
            word_hashes.values, word_hashes.bounds[doc_rows] + starts, ends - starts
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_rows),
            "start_word": starts,
            "hashes": _pack_word_hashes(passages),
            "seed": Ragged(ngrams.values[hits], bounds).signed().to_lists(),
            "offset": Ragged(
                offsets - np.repeat(starts, np.diff(bounds)), bounds
            ).to_lists(),
        }

    schema = "doc_id long, start_word long, hashes binary, seed array<long>, offset array<int>"
    return map_chunks(texts, extract_passages, schema).withColumn(
        "passage", F.monotonically_increasing_id()
    )


def _build_seed_filter(items: DataFrame, bits: int) -> np.ndarray:
    """Build a bitmap of `2 ** bits` bits, packed into 64-bit words, with each seed's bit set."""
    bit_indices = items.select(F.explode("seeds")).select(
        F.shiftrightunsigned("col", 64 - bits)
    )
    masks = bit_indices.toDF("bit").selectExpr(
        "bit DIV 64 AS word", "shiftleft(1L, bit % 64) AS mask"
    )
    nonzero_words = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["mask"].to_numpy()
    return bitmap


def _aligned(pairs: DataFrame, scoring: AlignmentScoring) -> DataFrame:
    def align_chunk(chunk: pa.RecordBatch) -> dict:
        items, passages = (
            [np.frombuffer(hashes, np.uint32) for hashes in chunk[column].to_pylist()]
            for column in ("item_hashes", "hashes")
        )
        alignments = [smith_waterman(*pair, scoring) for pair in zip(items, passages)]
        scores, starts, ends = np.array(alignments).T
        return {
            "doc_id": chunk["doc_id"],
            "item_id": chunk["item_id"],
            "item_words": [*map(len, items)],
            "score": scores,
            "start_word": chunk["start_word"].to_numpy() + starts,
            "end_word": chunk["start_word"].to_numpy() + ends,
        }

    schema = "doc_id long, item_id long, item_words int, score int, start_word long, end_word long"
    return map_chunks(pairs, align_chunk, schema)


def _pack_word_hashes(word_hashes: Ragged) -> pa.Array:
    return word_hashes.holding(word_hashes.values.astype(np.uint32)).to_binary()
