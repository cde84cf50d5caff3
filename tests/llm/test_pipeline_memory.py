"""Tests that freed JVM off-heap memory does not accumulate across pipeline stages."""

import re
from pathlib import Path

import pytest

from corpus_pipeline import STAGES, exact_dedup
from docketry.llm.corpus import read_documents
from tests.llm.test_pipeline import write_corpus
from tests.llm.texts import generate_text
from tests.tables import collect_multiset

BLOCK_BYTES = 120 << 10
BLOCKS = 600
HELD_STRIDE = 20


@pytest.fixture
def folder(tmp_path):
    documents = [(doc_id, generate_text(40, doc_id), "aa") for doc_id in range(6)]
    return write_corpus(tmp_path, documents, [(0, generate_text(30, 99))])


@pytest.fixture
def freed_blocks(spark):
    """Yield addresses of freed blocks, interleaved with live ones so that libc retains them."""
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    blocks = sorted(platform.allocateMemory(BLOCK_BYTES) for _ in range(BLOCKS))
    for block in blocks:
        platform.setMemory(block, 1, BLOCK_BYTES)
    live = blocks[::-HELD_STRIDE]
    freed = [block for block in blocks if block not in live]
    for block in freed:
        platform.freeMemory(block)
    yield freed
    for block in live:
        platform.freeMemory(block)


def resident_bytes(spark):
    pid = spark.sparkContext._gateway.proc.pid
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1])
        << 10
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_releases_freed_memory_on_start(spark, folder, request, name):
    class StageStarted(Exception):
        pass

    class StubDataFrame:
        """Aborts the stage on first access to its input, before it allocates any memory."""

        def __getattr__(self, attribute):
            raise StageStarted

    stage = dict(STAGES)[name]
    with pytest.raises(StageStarted):
        stage(spark, StubDataFrame(), folder)
    freed_bytes = BLOCK_BYTES * len(request.getfixturevalue("freed_blocks"))
    rss_before = resident_bytes(spark)
    with pytest.raises(StageStarted):
        stage(spark, StubDataFrame(), folder)
    assert rss_before - resident_bytes(spark) > freed_bytes / 2


def test_stage_runs_when_jvm_does_not_support_memory_trim(spark, folder, monkeypatch):
    monkeypatch.setattr("docketry.runtime.TRIM_OPERATION", "unknownOperation")
    docs = read_documents(spark, folder)
    assert collect_multiset(exact_dedup(spark, docs, folder)) == collect_multiset(docs)
