import random
from itertools import combinations

import pytest

from docketry.operators.edit_distance import find_similar_texts
from tests.brute_force import edit_distance
from tests.tables import local, collect_rows

LETTERS = "abcdéè \U0001f4e1"


def add_typos(rng, text):
    """Apply up to three random character insertions, deletions or substitutions."""
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("direct_limit, max_edits", [(1000, 2), (0, 2), (2, 3)])
def test_similar_texts_match_brute_force(spark, monkeypatch, direct_limit, max_edits):
    monkeypatch.setattr("docketry.operators.edit_distance.DIRECT_LIMIT", direct_limit)
    rng = random.Random(7)
    base_texts = ["", "ab", "éa school", "dcb school", "school abc"]
    rows = {
        (rng.choice("xxy"), add_typos(rng, rng.choice(base_texts))) for _ in range(250)
    }
    distances = [
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(sorted(rows), 2)
        if block == other_block
    ]

    df = local(spark, "zip string, text string", rows)
    actual = collect_rows(find_similar_texts(df, ["zip"], max_edits))
    assert sorted((block, *sorted([a, b]), edits) for block, a, b, edits in actual) == [
        pair for pair in distances if pair[3] <= max_edits
    ]
