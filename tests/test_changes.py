"""Tests that incremental job results are unaffected by batching, replays or crashes."""

import pytest
from pyspark.sql import functions as F

from docketry.changes import screening
from docketry.changes.high_water import append_new_records
from docketry.changes.maintenance import apply_changes
from docketry.changes.snapshots import add_snapshots, read_snapshot, snapshot_totals
from docketry.changes.upsert import upsert
from docketry.models.build import build_models
from docketry.schema import DATASETS, HEADERS, LINES
from docketry.sources.extract import Extract
from docketry.statements import load_statement
from docketry.storage.store import Store, create_store_from_extract
from tests.stops import Stopped, stop_after
from tests.tables import (
    assert_same_table,
    collect_multiset,
    make_delivery,
    make_filing,
    make_df,
    with_row_ids,
    collect_rows,
    run_sql,
)


def make_line_deliveries(spark, *batches):
    """Build a DataFrame of line deliveries from one list of (row_id, year) pairs per batch."""
    entries = [
        (batch_id, *pair) for batch_id, pairs in enumerate(batches, 1) for pair in pairs
    ]
    rows = [
        make_delivery(
            delivery_id, row_id, make_filing(f"d{delivery_id}", year), batch=batch_id
        )
        for delivery_id, (batch_id, row_id, year) in enumerate(entries, 1)
    ]
    return make_df(spark, "service_changes", rows)


def test_malformed_year_rejects_only_its_batch(spark, store):
    changes_df = make_line_deliveries(
        spark, [(1, 2025), (2, 2023), (3, "")], [(4, 2025), (5, "20x4")]
    )
    batch_results_df = screening.apply_year_floor(store, LINES, changes_df)
    assert sorted(
        collect_rows(batch_results_df, "batch_id", "accepted", "offending_year")
    ) == [
        (1, True, None),
        (2, False, "20x4"),
    ]
    assert collect_rows(screening.passed_table(store, LINES).read(), "row_id") == [(1,)]

    screening.apply_year_floor(store, LINES, changes_df, year_floor=None)
    assert screening.passed_table(store, LINES).read().count() == 5

    screening.apply_year_floor(store, LINES, changes_df)
    screening.quarantine(store, LINES, changes_df)
    assert collect_rows(screening.passed_table(store, LINES).read(), "row_id") == [(1,)]


def test_corrected_batch_clears_its_dead_letter_records(spark, store):
    for year in ("20x4", 2024):
        screening.quarantine(
            store, LINES, make_line_deliveries(spark, [(1, year)], [(2, "")])
        )
    assert collect_rows(screening.dead_letter_table(store).read(), "row_id") == [(2,)]


def test_quarantine_stores_each_delivery_unchanged_exactly_once(spark, store, awkward):
    extract = Extract(spark, awkward)
    for dataset in DATASETS * 2:
        screening.quarantine(store, dataset, extract.deliveries(dataset))
    for dataset in DATASETS:
        accepted_df = screening.accepted_table(store, dataset).read()
        rejected_df = (
            screening.dead_letter_table(store)
            .read()
            .where(F.col("dataset") == dataset.name)
        )
        stored_rows = collect_multiset(accepted_df) + collect_multiset(
            rejected_df, *accepted_df.columns
        )
        assert stored_rows == collect_multiset(extract.deliveries(dataset))


@pytest.mark.parametrize("writes", range(3))
def test_append_is_idempotent_after_crash_or_replay(spark, store, writes):
    table = store.raw(LINES)
    table.replace(
        make_df(spark, "raw_services", [make_filing("stored", 2025, row_id=10)])
    )
    original_files = set(table.read().inputFiles())
    changes_df = make_line_deliveries(
        spark, [(10, 2025), (20, 2025), (20, 2026)], [(15, 2025), (21, None)]
    )

    with stop_after(writes, store), pytest.raises(Stopped):
        append_new_records(store, LINES, changes_df)
    append_new_records(store, LINES, changes_df)
    replay_result_df = append_new_records(store, LINES, changes_df)

    assert sorted(collect_rows(replay_result_df)) == [
        (1, 3, 0, 21, 3),
        (2, 2, 0, 21, 3),
    ]
    records = collect_rows(table.read(), "row_id", "application_number")
    assert sorted(records) == [(10, "stored"), (20, "d2"), (21, "d5")]
    assert original_files < set(table.read().inputFiles())


def test_upsert_and_append_reject_target_without_row_ids(spark, store):
    store.raw(LINES).replace(
        make_df(spark, "raw_services", [make_filing("downloaded", 2025)])
    )
    changes_df = make_line_deliveries(spark, [(1, 2025)])
    with pytest.raises(ValueError, match="without a row_id"):
        upsert(store.raw(LINES), changes_df)
    with pytest.raises(ValueError, match="without a row_id"):
        append_new_records(store, LINES, changes_df)


def test_upsert_is_order_independent_and_idempotent(spark, awkward):
    extract = Extract(spark, awkward)
    table = create_store_from_extract(extract, LINES, once_per_id=True).raw(LINES)
    changes_df = extract.deliveries(LINES)
    for batch_filter in (
        "batch_id = 7",
        "batch_id < 5",
        "batch_id >= 5",
        "batch_id = 1",
    ):
        upsert(table, changes_df.where(batch_filter))
    merged_df = table.read().select("row_id", "updated_at", *LINES.columns)
    assert_same_table(
        merged_df.toArrow(), run_sql(awkward, load_statement("merged_lines"))
    )


@pytest.mark.parametrize("writes", [3, 4, 5, 7, 8, 10])
def test_incremental_models_match_full_rebuild_after_crash(spark, store, writes):
    headers = [make_filing("A", 2025), make_filing("A", 2026, "Current")]
    headers += [make_filing("B", 2024), make_filing("C", 2024)]
    lines = [
        make_filing("A", 2025, unit="old"),
        make_filing("A", 2026),
        make_filing("C", 2024, unit="moves"),
    ]
    store.raw(HEADERS).replace(make_df(spark, "raw_basic", with_row_ids(headers)))
    store.raw(LINES).replace(make_df(spark, "raw_services", with_row_ids(lines)))
    build_models(store)

    # Reassign A's current header and C's only line to D, and set B's application number to null.
    header_changes = [
        make_delivery(1, 2, make_filing("D", 2026, "Current")),
        make_delivery(2, 3, make_filing(None, 2024)),
    ]
    line_changes = [make_delivery(1, 3, make_filing("D", 2026, unit="moves"))]
    changes = {
        HEADERS: make_df(spark, "basic_changes", header_changes),
        LINES: make_df(spark, "service_changes", line_changes),
    }
    with stop_after(writes, store), pytest.raises(Stopped):
        apply_changes(store, changes)
    apply_changes(store, changes)

    assert set(
        collect_rows(store.mart.read(), "application_number", "funding_year", "unit")
    ) == {
        ("A", 2025, "old"),
        ("C", 2024, None),
        ("D", 2026, "moves"),
        (None, 2024, None),
    }
    models = (store.staged_headers, store.staged_lines, store.mart)
    incremental_rows = [collect_multiset(table.read()) for table in models]
    build_models(store)
    assert incremental_rows == [collect_multiset(table.read()) for table in models]


def test_new_batch_adds_snapshot_without_modifying_existing_ones(
    spark, store, tmp_path, awkward
):
    extract = Extract(spark, awkward)
    reference_store = Store(spark, str(tmp_path / "at-once"))
    base_df = extract.records(HEADERS)
    changes_df = extract.deliveries(HEADERS)
    add_snapshots(reference_store, base_df, changes_df)

    add_snapshots(store, base_df, changes_df.where("batch_id = 1"))
    with stop_after(2, store), pytest.raises(Stopped):
        add_snapshots(store, base_df, changes_df)
    for batch_filter in ("batch_id = 3", "batch_id <= 5", "batch_id = 7"):
        add_snapshots(store, base_df, changes_df.where(batch_filter))
    assert collect_multiset(snapshot_totals(store)) == collect_multiset(
        snapshot_totals(reference_store)
    )
    for batch_id in (1, 7):
        assert collect_multiset(read_snapshot(store, batch_id)) == collect_multiset(
            read_snapshot(reference_store, batch_id)
        )
    with pytest.raises(KeyError):
        read_snapshot(store, 2)
    with pytest.raises(ValueError, match="would alter"):
        add_snapshots(store, base_df, changes_df.withColumn("batch_id", F.lit(2)))
