"""Exact deduplication using a 128-bit content hash and byte comparison, entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.frames import unique_column_names, text_or_empty
from docketry.operators.key_sets import KeySet
from docketry.runtime import materialise

Transform = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def as_written(text: Column) -> Column:
    return text


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A-Z, with a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def content_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Transform = as_written,
    keep: KeepPolicy = "smallest",
    digest: Transform = content_hash,
) -> DataFrame:
    """Add `keep_id` (the id retained for each duplicate group), `group_size` and a `kept` flag.

    Texts are duplicates if they are byte-identical after `normalise`, with null treated as empty.
    Every row is returned and counted, including repeated rows, and `kept` is true wherever `doc_id`
    equals `keep_id`. A null id is retained only if its group has no other id. Existing columns with
    these three names are replaced.

    Each text is shuffled once, after map-side aggregation. Rows are then joined to their group on
    the hash alone, or on both hash and content where a hash collision was detected.
    """
    hash_col, content_col = unique_column_names(docs, "hash", "content")
    rows = docs.drop("keep_id", "group_size", "kept")
    rows = rows.withColumn(content_col, normalise(text_or_empty()).cast("binary"))
    rows = rows.withColumn(hash_col, digest(F.col(content_col)))

    def aggregate_groups(df: DataFrame) -> DataFrame:
        return _aggregate_duplicate_groups(df, [hash_col, content_col], keep)

    groups = materialise(aggregate_groups(rows).drop(content_col))
    collisions = groups.groupBy(hash_col).count().where("count > 1").select(hash_col)
    if collisions.isEmpty():
        marked = rows.join(groups, hash_col)
    else:
        collisions = materialise(collisions)
        colliding_rows = materialise(rows.join(collisions, hash_col, "left_semi"))
        joined_on_content = colliding_rows.join(
            materialise(aggregate_groups(colliding_rows)), [hash_col, content_col]
        )
        joined_on_hash = rows.join(
            materialise(groups.join(collisions, hash_col, "left_anti")), hash_col
        )
        marked = joined_on_hash.unionByName(joined_on_content)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return marked.drop(hash_col, content_col).withColumn("kept", is_kept)


def drop_exact_duplicates(
    docs: DataFrame, normalise: Transform = as_written, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return one unchanged row per `mark_exact_duplicates` group, even if that row is repeated.

    If several rows in a group share the retained id, the one whose text sorts first is kept. When
    ids are unique, a fast path takes the ids to keep directly from the aggregated groups, so each
    text is normalised only once.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        content = normalise(text_or_empty()).cast("binary").alias("content")
        rows = docs.select("doc_id", content).withColumn(
            "hash", content_hash(F.col("content"))
        )
        kept_keys = _aggregate_duplicate_groups(rows, ["hash", "content"], keep).select(
            F.col("keep_id").alias("doc_id")
        )
        duplicate_ids = materialise(docs.select("doc_id").exceptAll(kept_keys))
        return KeySet.of(duplicate_ids, "doc_id").others(docs)
    row_key_col, row_number_col = unique_column_names(docs, "row", "turn")
    text_hash = F.xxhash64(normalise(text_or_empty())).alias("version")
    keyed = docs.withColumn(row_key_col, F.struct("doc_id", text_hash))
    marked = mark_exact_duplicates(
        keyed.select("doc_id", "text", row_key_col), normalise, keep
    )
    row_number = F.row_number().over(
        Window.partitionBy(row_key_col).orderBy(F.asc_nulls_last("text"))
    )
    first_per_key = keyed.withColumn(row_number_col, row_number).where(
        F.col(row_number_col) == 1
    )
    kept_keys = marked.where("kept").select(row_key_col).distinct()
    return first_per_key.join(kept_keys, row_key_col, "left_semi").drop(
        row_key_col, row_number_col
    )


def _aggregate_duplicate_groups(
    df: DataFrame, group_cols: list[str], keep: KeepPolicy
) -> DataFrame:
    aggregates = KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), F.count("*").alias(
        "group_size"
    )
    return df.groupBy(*group_cols).agg(*aggregates)
