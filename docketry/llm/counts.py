"""Count hashed terms across a corpus in a fixed-size table."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.llm.frames import split_batches, map_batches, text_or_empty

COUNT_BITS = 18
NUM_STRIPES = 256
STRIPE_SCHEMA = "stripe long, counts binary"


def count_hash_buckets(
    docs: DataFrame, bucket_fn: Callable[[list[str]], np.ndarray]
) -> np.ndarray:
    """Count how often `bucket_fn` returns each of the `2 ** COUNT_BITS` buckets, over all texts.

    Each task emits one table of partial counts, split into stripes that are summed after a shuffle.
    The result size does not depend on the corpus, so it can be broadcast.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(1 << COUNT_BITS, np.int64)
        for chunk in split_batches(batches):
            np.add.at(bucket_counts, bucket_fn(chunk["text"].to_pylist()), 1)
        yield _split_into_stripes(bucket_counts)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _split_into_stripes(_sum_stripes(batches))

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")), count_partition, STRIPE_SCHEMA
    )
    merged_counts = map_batches(
        partial_counts.repartition("stripe"), merge_stripes, STRIPE_SCHEMA
    )
    return _sum_stripes(merged_counts.toArrow().to_batches())


def _split_into_stripes(bucket_counts: np.ndarray) -> pa.RecordBatch:
    stripes = bucket_counts.reshape(NUM_STRIPES, -1)
    nonzero_stripes = np.flatnonzero(stripes.any(axis=1))
    counts = pa.array(
        [stripes[stripe].tobytes() for stripe in nonzero_stripes], pa.binary()
    )
    return pa.record_batch({"stripe": nonzero_stripes, "counts": counts})


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(1 << COUNT_BITS, np.int64).reshape(NUM_STRIPES, -1)
    for batch in batches:
        for stripe, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[stripe] += np.frombuffer(counts, np.int64)
    return totals.ravel()
