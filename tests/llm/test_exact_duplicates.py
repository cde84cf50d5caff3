"""Test exact deduplication against hand-computed groups and the reference SQL."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from docketry.llm.exact_duplicates import (
    content_hash,
    drop_exact_duplicates,
    lower_ascii,
    mark_exact_duplicates,
)
from docketry.llm.queries import exact_dedup
from docketry.llm.statements import EXACT_DEDUP_SQL
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.tables import assert_same_table, collect_multiset

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(EXACT_DEDUP_SQL).to_arrow_table()
    assert_same_table(exact_dedup(spark, sample).toArrow(), expected)


@pytest.mark.parametrize("digest", [content_hash, F.length], ids=["real", "colliding"])
def test_groups_only_byte_identical_texts(spark, digest):
    marked_df = mark_exact_duplicates(
        documents(spark, ["ab", "cd", "ab", "Ab", "xyz"]), digest=digest
    )
    expected = [
        (0, 0, 2, True),
        (2, 0, 2, False),
        *((doc_id, doc_id, 1, True) for doc_id in (1, 3, 4)),
    ]
    assert collect_multiset(marked_df, *DEDUP_COLUMNS) == Counter(expected)


@pytest.mark.parametrize(
    ("keep", "staying"), [("smallest", (0, "Ab")), ("largest", (2, "AB"))]
)
def test_keeps_one_row_when_id_has_multiple_case_variants(spark, keep, staying):
    rows = [
        (0, "Ab"),
        (1, "cd"),
        (2, "ab"),
        (2, "AB"),
        (None, "aB"),
        (3, None),
        (3, ""),
    ]
    deduplicated_df = drop_exact_duplicates(documents(spark, rows), lower_ascii, keep)
    assert collect_multiset(deduplicated_df) == Counter([staying, (1, "cd"), (3, "")])


def test_lowercases_only_ascii_and_can_keep_largest_id(spark):
    docs = documents(spark, ["Été", "ÉTé", "été", "I", "i", "İ"])
    marked_df = mark_exact_duplicates(docs, lower_ascii, keep="largest")
    assert dict(list(collect_multiset(marked_df, "doc_id", "keep_id"))) == {
        0: 1,
        1: 1,
        2: 2,
        3: 4,
        4: 4,
        5: 5,
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, long_text),
        (4, long_text + "!"),
        (5, "a"),
        (5, "a"),
    ]
    rows += [(None, "a"), (None, "alone"), (6, "b"), (6, "c")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [(0, 0, 2, True), (1, 0, 2, False), (2, 2, 2, True), (3, 2, 2, False)]
    expected += [(4, 4, 1, True)]
    expected += [(5, 5, 3, True)] * 2 + [(None, 5, 3, False), (None, None, 1, True)]
    assert collect_multiset(mark_exact_duplicates(docs), *DEDUP_COLUMNS) == Counter(
        expected + [(6, 6, 1, True)] * 2
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = 0, 2, 4, 5, None, 6, 6
    assert collect_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "theirs") for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
