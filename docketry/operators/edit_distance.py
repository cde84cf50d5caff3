"""Exact edit-distance self-join that avoids all-pairs comparison within large blocks.

If a text is split into `max_edits + 1` segments, at least one must appear unchanged, at nearly the
same offset, in any text within `max_edits` of it. See Li, Deng, Wang and Feng, "Pass-Join" (2011).
Names share many substrings, so one split is not always selective. Texts that match on a segment
can only differ in the remainder, so oversized buckets are split again on that remainder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.runtime import materialise, union_all

# A bucket is compared pairwise once either of its two sides has at most this many texts.
DIRECT_LIMIT = 24


def find_similar_texts(
    texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Find pairs of different `text` values in the same block that are within `max_edits`.

    `texts` must be deduplicated. Returns one row per pair, with the blocking keys, `text_a`,
    `text_b` and `edits`.
    """
    bucketed_df = _bucket_by_length(texts, blocking_keys, max_edits)
    match_dfs = []
    while True:
        oversized = materialise(_find_oversized_buckets(bucketed_df, max_edits))
        match_dfs.append(
            _verify_candidate_pairs(
                bucketed_df.join(oversized, "bucket", "left_anti"),
                blocking_keys,
                max_edits,
            )
        )
        if oversized.isEmpty():
            return union_all(match_dfs).distinct()
        bucketed_df = materialise(
            _bucket_by_segment(
                bucketed_df.join(oversized, "bucket", "left_semi"), max_edits
            )
        )


def _bucket_by_length(
    texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Bucket each text as both the shorter and the longer side, for each length difference `gap`.

    `rest` is the text still to be compared, and `size` is its length on the shorter side.
    """
    size = F.length("text") - F.when(F.col("is_longer"), F.col("gap")).otherwise(0)
    return (
        texts.withColumn("gap", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("is_longer", F.explode(F.lit([False, True])))
        .withColumns({"rest": F.col("text"), "size": size})
        .withColumn("bucket", F.xxhash64(*blocking_keys, "size", "gap"))
    )


def _find_oversized_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Return buckets that exceed `DIRECT_LIMIT` on both sides and have enough text left to split."""
    min_side_count = F.least(F.count_if("is_longer"), F.count_if(~F.col("is_longer")))
    bucket_sizes = (
        df.where(F.col("size") > max_edits)
        .groupBy("bucket")
        .agg(min_side_count.alias("texts"))
    )
    return bucket_sizes.where(F.col("texts") > DIRECT_LIMIT).select("bucket")


def _bucket_by_segment(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into one bucket per segment and, on the longer side, per possible offset."""
    index, size, gap, rest = map(F.col, ("index", "size", "gap", "rest"))
    start, end = (
        F.floor(size * i / (max_edits + 1)).cast("int") for i in (index, index + 1)
    )

    # If this is the unchanged segment, `index` edits may precede it and the rest may follow it.
    remaining_edits = max_edits - index
    shifts = F.sequence(
        F.greatest(-index, gap - remaining_edits), F.least(index, gap + remaining_edits)
    )
    shift = F.col("shift")
    segment = F.substr(rest, start + shift + 1, end - start)
    remainder = F.concat(F.left(rest, start + shift), F.substr(rest, end + shift + 1))
    return (
        df.withColumn("index", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn(
            "shift", F.explode(F.when(F.col("is_longer"), shifts).otherwise(F.lit([0])))
        )
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", index, segment),
                "rest": remainder,
                "size": size - (end - start),
            }
        )
        .drop("index", "shift")
    )


def _verify_candidate_pairs(
    df: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    join_keys = ["bucket", *blocking_keys]
    shorter_df = df.where(~F.col("is_longer")).select(
        *join_keys, "gap", F.col("text").alias("text_a")
    )
    longer_df = df.where("is_longer").select(*join_keys, F.col("text").alias("text_b"))
    return (
        shorter_df.join(longer_df, join_keys)
        .where((F.col("gap") > 0) | (F.col("text_a") < F.col("text_b")))
        .withColumn("edits", F.levenshtein("text_a", "text_b", max_edits))
        .where(F.col("edits") >= 0)
        .select(*blocking_keys, "text_a", "text_b", "edits")
    )
