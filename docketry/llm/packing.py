"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are randomly projected to a few dimensions. Documents are then
sorted by their Hilbert curve index in that space, concatenated, and split into fixed-length
sequences.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import floor_div
from docketry.llm.frames import map_chunks, select_texts, with_running_total
from docketry.llm.hilbert import hilbert_keys
from docketry.llm.ragged import Ragged, cells, mix
from docketry.llm.tokens import encoder_for
from docketry.runtime import materialise, get_shuffle_partitions

# Each distinct word is looked up once per chunk, so larger chunks save lookups.
TOKENIZER_CHUNK_BYTES = 1 << 20
RANGES_PER_TASK = 8
# The sort key's low bits hold a hash of the id, so a skewed curve key can be split across ranges.
TIEBREAK_BITS = 21
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "curve_key",
)


@dataclass(frozen=True)
class CurveConfig:
    """Projects token counts in `2 ** vector_bits` buckets to `dimensions` axes of `bits` bits."""

    dimensions: int = 4
    bits: int = 8
    vector_bits: int = 9

    def __post_init__(self) -> None:
        if self.dimensions * self.bits + TIEBREAK_BITS > 53:
            raise ValueError(f"A curve key has at most {53 - TIEBREAK_BITS} bits.")

    def keys(self, tokens: Ragged) -> np.ndarray:
        """Return the Hilbert curve key of each document.

        Vectors are rounded to integers so that sums are exact and a key never depends on the
        other rows in the batch.
        """
        num_buckets = 1 << self.vector_bits
        buckets = cells(
            mix(np.arange(tokens.values.max(initial=0) + 1)), self.vector_bits
        )
        flat_indices = tokens.owners * num_buckets + buckets.take(tokens.values)
        counts = np.bincount(flat_indices, minlength=len(tokens) * num_buckets).reshape(
            -1, num_buckets
        )
        vectors = np.rint(16 * np.sqrt(counts))
        random_values = mix(np.arange(num_buckets * self.dimensions)).reshape(
            num_buckets, -1
        )
        signs = np.where(random_values > np.median(random_values, axis=0), 1.0, -1.0)
        norms = np.sqrt(np.maximum((vectors**2).sum(axis=1, keepdims=True), 1))
        # The projections are approximately normal, so tanh spreads them across the grid.
        coordinates = (np.tanh(vectors @ signs / norms) + 1) * (1 << (self.bits - 1))
        return hilbert_keys(np.minimum(coordinates, (1 << self.bits) - 1), self.bits)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    curve: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Pack documents into sequences of `max_tokens`, returning one row per document piece.

    Every sequence but the last is full. A document consists of its token ids followed by `end_id`,
    `doc_tokens` in total. A piece covers `length` tokens from `start` and is placed at `offset` in
    sequence `sequence_id`. `ids` stores its tokens as little-endian unsigned 32-bit integers.
    Documents are ordered by `curve_key`, with ties broken by a hash of the id, so the result does
    not depend on partitioning. Null or empty text yields only `end_id`. Duplicate rows and rows
    with a null id are all packed, and other columns are ignored.

    `tokenizer_file` is read on the driver. Each text is tokenised once and its token ids are
    shuffled once.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenise_batch(batch: pa.RecordBatch) -> dict:
        encoder = encoder_for(broadcast_definition.value)
        tokens = encoder.encode(batch["text"])
        compact_ids = tokens.values.astype(
            np.min_scalar_type(max(encoder.largest_id, end_id))
        )
        terminated_ids = np.insert(compact_ids, tokens.bounds[1:], end_id)
        return {
            "doc_id": batch["doc_id"],
            "curve_key": curve.keys(tokens),
            "doc_tokens": tokens.sizes + 1,
            "ids": Ragged.of_sizes(terminated_ids, tokens.sizes + 1).to_binary(),
        }

    def cast_ids_to_uint32(batch: pa.RecordBatch) -> dict:
        raw_bytes = b"".join(batch["ids"].to_pylist())
        lengths = batch["length"].to_numpy()
        compact_ids = np.frombuffer(raw_bytes, f"u{len(raw_bytes) // lengths.sum()}")
        piece_tokens = Ragged.of_sizes(compact_ids.astype("<u4"), lengths)
        return {name: batch[name] for name in PIECE_COLUMNS} | {
            "ids": piece_tokens.to_binary()
        }

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    tokenised = materialise(
        map_chunks(select_texts(docs), tokenise_batch, schema, TOKENIZER_CHUNK_BYTES)
    )
    pieces = _split_into_pieces(_with_token_offsets(tokenised), max_tokens)
    return map_chunks(pieces, cast_ids_to_uint32, pieces.schema.simpleString())


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group `pack` output into sequences with unpadded `length`, `offsets` and padded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    length = F.sum("length").alias("length")
    grouped = pieces.groupBy("sequence_id").agg(length, sorted_pieces.alias("all"))
    concatenated = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(concatenated, 4 * max_tokens, F.lit(pad_id.to_bytes(4, "little")))
    offsets = F.col("all.offset").alias("offsets")
    return grouped.select("sequence_id", "length", offsets, padded.alias("ids"))


def _with_token_offsets(tokenised: DataFrame) -> DataFrame:
    """Add `before`, each document's global token offset, sorting each key range separately."""
    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - TIEBREAK_BITS)
    keyed = tokenised.withColumn(
        "place", F.shiftleft("curve_key", TIEBREAK_BITS) + tiebreaker
    )
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(tokenised.sparkSession)
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = {
        0.0,
        *keyed.approxQuantile("place", probabilities, relativeError=0.25 / num_ranges),
    }
    splits = [-math.inf, *sorted(boundaries), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        keyed
    )
    sort_cols = "place", "doc_id", "ids"
    return with_running_total(
        bucketed, "before", F.col("doc_tokens"), "range", sort_cols
    )


def _split_into_pieces(documents: DataFrame, max_tokens: int) -> DataFrame:
    bytes_per_id = F.expr("octet_length(ids) DIV doc_tokens")
    first_offset = F.col("before")
    last_offset = F.col("before") + F.col("doc_tokens") - 1
    sequence_ids = F.sequence(
        floor_div(first_offset, max_tokens), floor_div(last_offset, max_tokens)
    )
    sequence_start = F.col("sequence_id") * max_tokens - F.col("before")
    start = F.greatest(sequence_start, F.lit(0))
    length = F.least(sequence_start + max_tokens, "doc_tokens") - start
    ids = F.substring(
        "ids",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return (
        documents.withColumn("sequence_id", F.explode(sequence_ids))
        .withColumns(
            {"start": start, "length": length, "offset": start - sequence_start}
        )
        .select(*PIECE_COLUMNS, ids.alias("ids"))
    )
