"""Test that each pipeline stage drops exactly the rows injected for it."""

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from docketry.llm.corpus import read_documents
from docketry.runtime import materialise
from tests.llm.texts import (
    SYLLABLES,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_multiset

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_corpus(data_dir, documents, benchmark):
    tables = ("documents", documents, DOCUMENTS_SCHEMA), (
        "benchmark",
        benchmark,
        BENCHMARK_SCHEMA,
    )
    for name, rows, schema in tables:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(120, doc_id, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 12)
    ]
    clean_rows += [
        (40, generate_text(30_000, 40), None),
        (None, generate_text(50, 41), "aa"),
    ]
    benchmark_item = generate_text(30, 99)
    expected_drops = {
        "language_id": [
            (50, None, "aa"),
            (51, "", None),
            (52, "Совсем другой язык", None),
        ],
        "exact_dedup": [(60, clean_rows[0][1].upper(), "aa"), clean_rows[1]],
        "near_dedup": [(70, apply_random_edits(clean_rows[3][1], 2, 1), "aa")],
        "decontamination": [
            (
                80,
                f"{generate_text(90, 80)} {apply_random_edits(benchmark_item, 3, 1)}",
                "aa",
            )
        ],
    }
    data_dir = write_corpus(
        tmp_path, sum(expected_drops.values(), clean_rows), [(0, benchmark_item)]
    )
    docs = with_conflicting_columns(read_documents(spark, data_dir))
    for name, stage in STAGES[:-1]:
        filtered_df = materialise(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert not collect_multiset(filtered_df) - collect_multiset(docs)
        dropped_rows = collect_multiset(
            docs, *DOCUMENTS_SCHEMA.names
        ) - collect_multiset(filtered_df, *DOCUMENTS_SCHEMA.names)
        assert dropped_rows == dict.fromkeys(expected_drops[name], 1)
        docs = filtered_df
    chunks_df = STAGES[-1][1](spark, docs, data_dir)
    assert set(collect_multiset(chunks_df, "doc_id")) == {
        (doc_id,) for doc_id, _, _ in clean_rows
    }


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [])).isEmpty()
