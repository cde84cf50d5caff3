"""Test seeded alignment against brute-force alignment of every document and benchmark item."""

import math
from collections import Counter

from docketry.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    mark_contaminated,
)
from docketry.llm.queries import benchmark_contamination
from tests.llm.test_alignment import local_alignment_score
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    plain_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import collect_multiset, local


def benchmark(spark, items):
    rows = [
        item if isinstance(item, tuple) else (item_id, item)
        for item_id, item in enumerate(items)
    ]
    return local(spark, "item_id long, text string", rows)


def brute_force_contamination(texts, items):
    match_scores = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(plain_words, items)):
            score = local_alignment_score(item, plain_words(text))
            if score >= 2 * min(max(math.ceil(len(item) / 2), 8), 13, len(item)):
                match_scores[doc_id, item_id] = score
    return match_scores


def test_benchmark_matches_equal_brute_force_alignment(spark):
    items = [generate_text(count, count) for count in (6, 15, 24, 40, 60)]
    texts = [
        f"{generate_text(30, 100 + seed)} {apply_random_edits(items[seed % 5], seed // 5, seed)} "
        f"{generate_text(30, 200 + seed)}"
        for seed in range(45)
    ]
    texts += [" ".join(items[4].split()[20 : 20 + count]) for count in (5, 12, 13)]
    texts += [
        generate_text(80, 300),
        f"{items[1].upper()} {generate_text(600, 301)} {items[2]}",
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    )
    expected = brute_force_contamination(texts, items)
    assert collect_multiset(matches_df, "doc_id", "item_id", "score") == {
        (*p, s): 1 for p, s in expected.items()
    }
    assert 25 < len(expected) < 45


def test_finds_frequent_items_and_items_of_common_words(spark, monkeypatch):
    monkeypatch.setattr("docketry.llm.decontamination.PRIOR_WORDS", 1)
    items = ["to be or not to be or not to", generate_text(20, 1)]
    texts = [
        f"{'not be to or or ' * 20} {items[doc_id % 2] if doc_id % 3 else ''}"
        for doc_id in range(60)
    ]
    exact_matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    ).where("similarity = 1")
    assert collect_multiset(exact_matches_df, "doc_id", "item_id") == {
        (doc_id, doc_id % 2): 1 for doc_id in range(60) if doc_id % 3
    }


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, sample):
    items = [
        " ".join(plain_words(row["text"]))
        for row in read_table_rows(sample, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(plain_words(row["text"]))
        for row in read_table_rows(sample)
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = collect_by_doc_id(benchmark_contamination(spark, sample))
    flagged_ids = {doc_id for doc_id, row in results.items() if row["contaminated"]}
    assert results.keys() == texts.keys()
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 0.003 * len(texts)
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(20, 1)
    items = [
        (7, item),
        (3, item),
        (3, item),
        (4, None),
        (5, ""),
        (6, "Yes"),
        (None, generate_text(20, 2)),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, "Yes"),
        (3, f"{generate_text(100_000, 3, 'bb')} {item} tz"),
    ]
    rows += [(4, generate_text(20, 2)), (4, generate_text(20, 2)), (None, item)]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, items)
    expected = [(doc_id, False, None, 0, 0.0, None, None) for doc_id in (0, 1, 2)]
    expected += [
        (3, True, 3, 40, 1.0, 100_000, 100_020),
        (None, True, 3, 40, 1.0, 0, 20),
    ]
    expected += [(4, True, None, 40, 1.0, 0, 20)] * 2
    assert collect_multiset(mark_contaminated(docs, benchmark_df)) == Counter(expected)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id") == {(0,): 1, (1,): 1, (2,): 1}


def test_handles_empty_tables(spark):
    assert mark_contaminated(
        documents(spark, []), benchmark(spark, [generate_text(20, 1)])
    ).isEmpty()
    marked_df = mark_contaminated(
        documents(spark, [generate_text(20, 1)]), benchmark(spark, [])
    )
    assert collect_multiset(marked_df, "doc_id", "contaminated") == {(0, False): 1}
