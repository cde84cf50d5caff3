"""Test that packing preserves token IDs exactly and fills sequences in Hilbert curve order."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketry.llm.corpus import TOKENIZER_FILE
from docketry.llm.hilbert import hilbert_keys
from docketry.llm.packing import assemble_sequences, pack
from docketry.llm.queries import sequence_packing
from docketry.llm.tokens import Encoder, tokenizer_path
from tests.llm.texts import (
    SYLLABLES,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import collect_multiset, collect_rows

EDGE_CASE_FRAGMENTS = [
    "it",
    "'s",
    "İ",
    "ΟΔΟΣ",
    "é",
    "\u0301",
    "12",
    "~",
    ".",
    ",",
    "😀",
    "x" * 70,
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x0c",
    "\x1c",
    "\x85",
    "\xa0",
    "\0",
]
EDGE_CASE_FRAGMENTS += ["A", "'", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_full_and_gapless(chunks_df, max_tokens):
    spans = sorted(collect_rows(chunks_df, "sequence_id", "offset", "length"))
    starts = [sequence_id * max_tokens + offset for sequence_id, offset, _ in spans]
    assert starts == [0, *accumulate(length for _, _, length in spans[:-1])]
    assert all(0 < length <= max_tokens - offset for _, offset, length in spans)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    actual = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    assert [row.tolist() for row in actual] == [
        encode_text(reference_tokenizer, text) for text in texts
    ]


def test_word_variants_share_one_cache_entry_and_skip_full_tokenization(
    tokenizer, monkeypatch
):
    encoder = Encoder(tokenizer.to_str())
    tokenized_texts = []
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda t: tokenized_texts.append(t) or encode_text(tokenizer, t),
    )
    text = "straße Straße straße, STRAßE!! Straße."
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(tokenizer, text)
    assert [word for word in encoder._known if "ß" in word] == ["straße"]
    assert "ß" not in "".join(tokenized_texts)


def test_letters_and_trailing_punctuation_match_reference_tokenizer(both_encoders):
    encoder, reference_tokenizer = both_encoders
    texts = [
        f"{c} a{c} {c}{c}. A{c}b?\") {c}'s a.{c} {c}.\u0301"
        for c in map(chr, range(0x600))
    ]
    actual = encoder.encode(pa.array(texts))
    assert [row.tolist() for row in actual] == [
        encode_text(reference_tokenizer, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("docketry.llm.tokens.REMEMBERED_WORDS", 30)
    encoder = Encoder(tokenizer.to_str())
    assert encoder.drops_spaces
    for text in (generate_text(40, seed % 3) for seed in range(12)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    grid = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_packs_every_token_exactly_once(spark, sample, tokenizer):
    chunks_df = sequence_packing(spark, sample)
    assert_full_and_gapless(chunks_df, 2048)
    chunks_by_doc_id = defaultdict(list)
    columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    for doc_id, *chunk in sorted(collect_rows(chunks_df, *columns)):
        chunks_by_doc_id[doc_id].append(chunk)
    for row in read_table_rows(sample):
        token_ids = np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        position = 0
        for start, length, checksum, doc_tokens in chunks_by_doc_id[row["doc_id"]]:
            assert (start, doc_tokens) == (position, len(token_ids))
            assert checksum == zlib.crc32(
                token_ids[start : (position := start + length)]
            )
        assert position == len(token_ids)


def test_similar_documents_are_colocated_regardless_of_partitioning(spark):
    languages = [*SYLLABLES] * 40
    texts = [
        generate_text(300, seed, language) for seed, language in enumerate(languages)
    ]
    packed_dfs = [
        pack(documents(spark, texts, n), tokenizer_path(TOKENIZER_FILE), 1, 512)
        for n in (1, 5)
    ]
    assert collect_multiset(packed_dfs[0]) == collect_multiset(packed_dfs[1])
    ordered_chunks = sorted(
        collect_rows(packed_dfs[0], "sequence_id", "offset", "doc_id", "curve_key")
    )
    assert all(a[3] <= b[3] for a, b in pairwise(ordered_chunks))
    random_baseline = len(texts) * (1 - 1 / len(SYLLABLES))
    language_switches = sum(
        languages[a[2]] != languages[b[2]] for a, b in pairwise(ordered_chunks)
    )
    assert language_switches < random_baseline / 3


def test_edge_case_rows_round_trip_through_padded_sequences(spark, tokenizer):
    rows = [
        (0, None),
        (1, ""),
        (2, generate_text(30_000, 1)),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [(doc_id, "a tie") for doc_id in range(10, 60)]
    docs = with_conflicting_columns(documents(spark, rows))
    eos_id = 70_000
    chunks_df = pack(docs, tokenizer_path(TOKENIZER_FILE), eos_id, max_tokens=100)
    assert_full_and_gapless(chunks_df, 100)
    sequences = sorted(
        collect_rows(
            assemble_sequences(chunks_df, 100, 7), "sequence_id", "length", "ids"
        )
    )
    token_ids = np.frombuffer(b"".join(content for _, _, content in sequences), "<u4")
    total_tokens = sum(length for _, length, _ in sequences)
    assert len(token_ids) == 100 * len(sequences) and set(token_ids[total_tokens:]) <= {
        7
    }
    actual = np.split(
        token_ids[:total_tokens], np.flatnonzero(token_ids == eos_id)[:-1] + 1
    )
    expected = Counter((*encode_text(tokenizer, text), eos_id) for _, text in rows)
    assert Counter(map(tuple, actual)) == expected


def test_empty_input_returns_no_chunks(spark):
    assert pack(documents(spark, []), tokenizer_path(TOKENIZER_FILE), 1).isEmpty()
