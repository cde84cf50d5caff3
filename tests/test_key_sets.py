"""Tests that KeySet filtering is exact regardless of how the keys are distributed to tasks."""

from collections import Counter

import pytest

from docketry.operators.key_sets import KeySet
from tests.tables import collect_multiset, local


@pytest.mark.parametrize(("broadcast", "words"), [(1_000, 1), (0, 1_000), (0, 1)])
@pytest.mark.parametrize("extra", [None, 500])
def test_key_set_splits_matching_and_unmatched_rows_exactly(
    spark, monkeypatch, broadcast, words, extra
):
    monkeypatch.setattr("docketry.operators.key_sets.BROADCAST_KEYS", broadcast)
    monkeypatch.setattr("docketry.operators.key_sets.MAX_FILTER_WORDS", words)
    rows = [("row", key) for key in (*range(200), 3, 4, None, None)]
    filter_keys = [*range(0, 200, 3), 3, extra]
    df = local(spark, "text string, key long", rows)
    key_set = KeySet.of(local(spark, "key long", zip(filter_keys)), "key")
    assert collect_multiset(key_set.matching(df)) == Counter(
        row for row in rows if row[1] in filter_keys
    )
    assert collect_multiset(key_set.others(df)) == Counter(
        row for row in rows if row[1] not in filter_keys
    )
