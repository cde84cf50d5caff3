"""Detect licences by TF-IDF cosine similarity to templates and propagate them to subdirectories."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.counts import COUNT_BITS, count_hash_buckets
from docketry.llm.frames import map_chunks, text_or_empty
from docketry.llm.licence_notices import build_standard_notices
from docketry.llm.ragged import Ragged, cells
from docketry.llm.words import Words
from docketry.operators.joins import lookup_join
from docketry.runtime import materialise

# Matches file names such as LICENSE, LICENCE.md, LICENSE-MIT and COPYING.LESSER.
LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w.-]+)?(\.(txt|md|rst|lesser))?$"
)
# The templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARS = 16 << 20
TERM_LENGTHS = (1, 2)
TERM_BITS = 36
PASSAGES_PER_STEP = 256


@dataclass(frozen=True)
class _Templates:
    """Inverted index from sorted `terms` to template indices and L2-normalised TF-IDF weights."""

    licences: np.ndarray
    idf: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    used_cells: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[tuple[str, str]], idf: np.ndarray) -> "_Templates":
        licences, texts = zip(*sorted(templates))
        vectors, weights = _tfidf_vectors(Words.of(texts).hashes, idf)
        order = np.argsort(vectors.values, kind="stable")
        used_buckets = np.zeros(len(idf), bool)
        used_buckets[_term_bucket(vectors.values)] = True
        postings = vectors.values[order], vectors.owners[order], weights[order]
        return cls(np.array(licences, object), idf, *postings, used_buckets)

    def match(
        self, passages: Ragged, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's best template index and cosine, zeroed if below `min_cosine`."""
        vectors, weights = _tfidf_vectors(passages, self.idf)
        # Prune on an upper bound for the cosine: the vector's norm over buckets the templates use.
        squared_weights = vectors.holding(
            weights**2 * self.used_cells[_term_bucket(vectors.values)]
        )
        candidates = np.flatnonzero(squared_weights.sums() >= min_cosine**2 - 1e-9)
        best_templates = np.zeros(len(passages), np.int64)
        cosines = np.zeros(len(passages))
        for batch_start in range(0, len(candidates), PASSAGES_PER_STEP):
            rows = candidates[batch_start : batch_start + PASSAGES_PER_STEP]
            ranges = vectors.bounds[rows], vectors.sizes[rows]
            terms, term_weights = (
                Ragged.gather(values, *ranges) for values in (vectors.values, weights)
            )
            dot_products = self._products(terms, term_weights)
            best_templates[rows], cosines[rows] = dot_products.argmax(
                axis=1
            ), dot_products.max(axis=1)
        return best_templates, cosines * (cosines >= min_cosine)

    def _products(self, terms: Ragged, weights: Ragged) -> np.ndarray:
        starts = np.searchsorted(self.terms, terms.values)
        sizes = np.searchsorted(self.terms, terms.values, "right") - starts
        template_indices = Ragged.gather(self.holders, starts, sizes).values
        template_weights = Ragged.gather(self.weights, starts, sizes).values
        dot_products = np.zeros((len(terms), len(self.licences)))
        flat_indices = (
            np.repeat(terms.owners, sizes) * len(self.licences) + template_indices
        )
        np.add.at(
            dot_products.ravel(),
            flat_indices,
            np.repeat(weights.values, sizes) * template_weights,
        )
        return dot_products.round(9)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `path`, `licence`, `cosine`, `origin` and `declared_in` for each file.

    `files` must have `doc_id`, `path` and `text`, and `templates` holds (licence, text) pairs.
    Each sentence, paragraph and full file is compared with the templates using TF-IDF over word
    unigrams and bigrams, with IDF computed across all files. The match with the highest
    similarity-weighted word count is selected. Ties between templates go to the first licence in
    sort order.

    `origin` is `licence_file` or `header` when the file itself matches. Otherwise it is
    `inherited`, from the best-matching licence file in the nearest enclosing directory that has
    one (ties go to the smallest path), or `none`. `declared_in` is the path of the matched file.
    Null or empty text never matches, and a null path neither inherits nor propagates a licence.
    Duplicate rows get identical results, ids may be null, and other columns are ignored.
    """
    templates = build_standard_notices() if templates is None else templates
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all."
        )
    files = files.select(
        F.col("doc_id").cast("long"),
        F.col("path").cast("string"),
        text_or_empty().alias("text"),
    )
    doc_freqs = count_hash_buckets(files, _document_term_buckets)
    num_files = files.count()
    idf = 1 + np.log((1 + num_files) / (1 + np.minimum(doc_freqs, num_files)))
    return _inherit_licences(
        materialise(
            _detect_file_licences(files, _Templates.of(templates, idf), min_cosine)
        )
    )


def _detect_file_licences(
    files: DataFrame, templates: _Templates, min_cosine: float
) -> DataFrame:
    broadcast_templates = files.sparkSession.sparkContext.broadcast(templates)

    def detect_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"].to_pylist())
        licences = np.full(len(batch), None)
        cosines = np.zeros(len(batch))
        best_scores = np.zeros(len(batch))
        for breaks in (
            words.sentence_breaks(),
            words.paragraph_breaks(),
            np.zeros(0, np.int64),
        ):
            passages = words.split_at(breaks)
            best_templates, similarities = broadcast_templates.value.match(
                passages, min_cosine
            )
            rows = (
                np.searchsorted(words.hashes.bounds, passages.bounds[:-1], "right") - 1
            )
            # The exponent ranks a notice on its own above a longer passage that contains it.
            scores = passages.sizes * similarities**4
            for passage_idx in np.flatnonzero(similarities):
                if scores[passage_idx] > best_scores[row := rows[passage_idx]]:
                    licences[row] = broadcast_templates.value.licences[
                        best_templates[passage_idx]
                    ]
                    cosines[row], best_scores[row] = (
                        similarities[passage_idx],
                        scores[passage_idx],
                    )
        match_columns = {
            "licence": licences,
            "cosine": pa.array(cosines, mask=cosines == 0),
        }
        return {"doc_id": batch["doc_id"], "path": batch["path"], **match_columns}

    return map_chunks(
        files, detect_batch, "doc_id long, path string, licence string, cosine double"
    )


def _inherit_licences(files: DataFrame) -> DataFrame:
    """Resolve inherited licences, joining to ancestors once per directory rather than per file."""
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    files = files.withColumns(
        {
            "directory": F.slice(
                path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))
            ),
            "declares": F.try_element_at(path_parts, F.lit(-1)).rlike(
                LICENCE_FILE_PATTERN
            ),
            "own": F.when(
                F.col("licence").isNotNull(), F.struct("licence", "cosine", "path")
            ),
        }
    )
    declared_licences = (
        files.where("declares AND own IS NOT NULL")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by("own", F.struct(-F.col("cosine"), "path", "licence")).alias(
                "above"
            )
        )
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    directory_ancestors = (
        files.select("directory").dropna().distinct().withColumn("ancestor", ancestors)
    )
    inherited_licences = (
        lookup_join(directory_ancestors, declared_licences, ["ancestor"])
        .groupBy("directory")
        .agg(F.max_by("above", F.size("ancestor")).alias("above"))
    )
    match = F.coalesce("own", "above")
    return lookup_join(files, inherited_licences, ["directory"], "left").select(
        "doc_id",
        "path",
        match["licence"].alias("licence"),
        match["cosine"].alias("cosine"),
        _licence_origin().alias("origin"),
        match["path"].alias("declared_in"),
    )


def _licence_origin() -> Column:
    return (
        F.when(F.col("own").isNotNull() & F.col("declares"), "licence_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("above").isNotNull(), "inherited")
        .otherwise("none")
    )


def _term_counts(passages: Ragged, bits: int) -> tuple[Ragged, np.ndarray]:
    """Return each passage's distinct unigrams and bigrams as `bits`-bit hashes, with counts."""
    ngrams = (passages.ngrams(length) for length in TERM_LENGTHS)
    keys = np.concatenate(
        [terms.owners << bits | cells(terms.values, bits) for terms in ngrams]
    )
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(passages) + 1) << bits)
    return Ragged(keys & ((1 << bits) - 1), bounds), counts


def _document_term_buckets(texts: Sequence[str]) -> np.ndarray:
    return _term_counts(Words.of(texts).hashes, COUNT_BITS)[0].values


def _term_bucket(terms: np.ndarray) -> np.ndarray:
    return terms >> (TERM_BITS - COUNT_BITS)


def _tfidf_vectors(passages: Ragged, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    terms, counts = _term_counts(passages, TERM_BITS)
    weights = (1 + np.log(counts)) * idf[_term_bucket(terms.values)]
    return terms, weights / np.repeat(
        np.sqrt(terms.holding(weights**2).sums()), terms.sizes
    )
