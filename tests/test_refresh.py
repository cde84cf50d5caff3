"""Tests for loads, the quality gate, standard reports and the CLI, with hand-computed expected results."""

from pathlib import Path

import pytest

from docketry.cli import main
from docketry.models.build import build_models, build_staging
from docketry.models.staging import MalformedYearError
from docketry.plans.load import (
    get_audit_table,
    count_populated_columns,
    inspect_download,
    load_downloads,
)
from docketry.plans.queries import load_audit_log
from docketry.plans.reconcile import PartialDownloadError, backfill_headers
from docketry.plans.refresh import refresh
from docketry.quality.gate import run_gate
from docketry.reports.standing import all_reports
from docketry.schema import HEADERS, LINES
from docketry.storage.patched import MergeOnReadTable
from docketry.storage.store import MissingTableError, Store
from tests.stops import Stopped, stop_after
from tests.tables import (
    collect_multiset,
    make_filing,
    make_df,
    with_row_ids,
    get_query_plan,
    response,
    collect_rows,
    write_extract,
)
from tests.test_pages import NUMBER_CASES


def header(application, year, version, name=None, state=None):
    return make_filing(
        application, year, version, billed_entity_name=name, billed_entity_state=state
    )


def make_line(application, year, version, category=None, service_type=None):
    return make_filing(
        application, year, version, service_category=category, service_type=service_type
    )


SAMPLE_HEADERS = [
    header("A1", 2024, "Original", "Alder District", "CA"),
    header("A2", 2024, "Current", "Birch Library", "NJ"),
    header("A2", 2024, "Original", "Birch Library", "NY"),
    header("A3", 2025, "Original", "Alder District", "CA"),
    header("A3", 2025, "Current", "Alder District", "CA"),
    header("A4", 2025, "Current", "Cedar School"),
    header("A5", 2025, "Draft", "Dogwood Academy", "TX"),
    header("A6", 2025, None, None, "TX"),
    header("A7", 2023, "Original", "Elm School", "OH"),
    header("A8", "", "Original", "Fir School", "OH"),
]
SAMPLE_LINES = [
    make_line("A1", 2024, "Original", "Category 1", "Internet"),
    make_line("A2", 2024, "Original", "Category 2", "Wiring"),
    make_line("A2", 2024, "Current", "Category 2", "Wiring"),
    make_line("A3", 2025, "Original", "Category 2", "Wiring"),
    make_line("A3", 2025, "Current", "Category 2", "Wiring"),
    make_line("A3", 2025, "Current", "Category 1", "Internet"),
    make_line("A4", 2025, "Current", "Category 2"),
    make_line("A6", 2025, None, "Other", "Upkeep"),
    make_line("A7", 2023, "Original", "Category 1", "Internet"),
]
SAMPLE_RESPONSES = [response(SAMPLE_HEADERS), response(SAMPLE_LINES, "services")]


def responses(spark, *extra_responses):
    return make_df(spark, "feed_pages", [*SAMPLE_RESPONSES, *extra_responses])


def seed_store(store, headers=(), lines=()):
    store.raw(HEADERS).replace(make_df(store.spark, "raw_basic", with_row_ids(headers)))
    store.raw(LINES).replace(make_df(store.spark, "raw_services", with_row_ids(lines)))


def snapshot_store(store):
    return [collect_multiset(table.read()) for table in store.layers()]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    return refresh(
        Store(spark, str(tmp_path_factory.mktemp("refreshed"))), responses(spark)
    )


def test_initial_refresh_builds_tables_runs_checks_and_generates_reports(refreshed):
    assert refreshed.succeeded
    assert [row_counts.total() for row_counts in snapshot_store(refreshed.store)] == [
        8,
        8,
        6,
        8,
        9,
    ]
    assert collect_rows(refreshed.gate.versions.drop("check_name")) == [
        ("Current", 3, 37.5),
        ("Original", 3, 37.5),
        ("Draft", 1, 12.5),
        (None, 1, 12.5),
    ]
    assert {
        name: collect_rows(report_df) for name, report_df in refreshed.reports.items()
    } == {
        "volume_by_year": [(2025, 4, 1.25), (2024, 2, 1.5)],
        "top_service_types": [
            ("Wiring", 2, 50.0),
            ("Internet", 1, 25.0),
            ("Upkeep", 1, 25.0),
        ],
        "category_split": [(2025, 1, 3, 25.0, 75.0), (2024, 1, 2, 33.33, 66.67)],
        "top_states": [("CA", 2), ("TX", 2), ("NJ", 1)],
        "missing_state_audit": [(1, 16.67)],
        "amendment_rate": [(2025, 4, 1, 25.0), (2024, 2, 1, 50.0)],
        "top_billed_entities": [
            ("Alder District", "CA", 3),
            ("Cedar School", None, 0),
            ("Dogwood Academy", "TX", 0),
        ],
    }


@pytest.mark.parametrize("name", ["top_service_types", "top_billed_entities"])
def test_latest_year_reports_use_partition_pruning(refreshed, name):
    scans = [
        node
        for node in get_query_plan(refreshed.reports[name]).split("\n\n")
        if "/mart/" in node
    ]
    assert scans and all(
        "Subquery" in scan.split("PartitionFilters")[1] for scan in scans
    )


def test_layers_are_queryable_as_sql_views(spark, refreshed):
    refreshed.store.create_views()
    without_lines_sql = """
        SELECT application_number FROM mart
        EXCEPT SELECT application_number FROM raw_services
    """
    assert collect_rows(spark.sql(without_lines_sql)) == [("A5",)]


def test_check_and_report_commands_leave_store_unchanged(refreshed):
    paths_before = set(Path(refreshed.store.root).rglob("*"))
    assert (
        main(["check", refreshed.store.root])
        == main(["report", refreshed.store.root])
        == 0
    )
    assert set(Path(refreshed.store.root).rglob("*")) == paths_before


def test_missing_store_raises_missing_table_error(store):
    for job in (run_gate, all_reports, build_models):
        with pytest.raises(MissingTableError, match=store.root):
            job(store)
    assert main(["report", store.root]) == 1


def test_cli_refresh_respects_year_floor(store, tmp_path, capsys):
    landing_path = (
        write_extract(tmp_path, feed_pages=SAMPLE_RESPONSES) + "/feed_pages.parquet"
    )
    assert main(["refresh", store.root, landing_path, "--year-floor", "2023"]) == 0
    assert "OH" in capsys.readouterr().out
    assert main(["refresh", store.root, landing_path, "--year-floor", "0"]) == 1
    assert "top_states" not in capsys.readouterr().out


def test_refresh_is_idempotent_and_recovers_from_interruption(spark, tmp_path):
    def make_seeded_store(name):
        store = Store(spark, str(tmp_path / name))
        existing_rows = [make_filing("kept", 2020), make_filing("withdrawn", " 2025")]
        seed_store(store, existing_rows, existing_rows)
        build_models(store)
        return store

    baseline_store = make_seeded_store("uninterrupted")
    refresh(baseline_store, responses(spark))
    expected = snapshot_store(baseline_store)
    for num_writes in range(1, 6):
        store = make_seeded_store(f"stopped-{num_writes}")
        with stop_after(num_writes, store), pytest.raises(Stopped):
            refresh(store, responses(spark))
        assert refresh(store, responses(spark)).succeeded
        assert snapshot_store(store) == expected

    refresh(baseline_store, responses(spark))
    assert snapshot_store(baseline_store) == expected


@pytest.mark.parametrize(
    "dataset, records, violations",
    [
        (
            "services",
            [make_filing("A9", 2025), make_filing("A1", 2025), make_filing(None, 2025)],
            [0, 3, 0],
        ),
        ("basic", [make_filing(None, 2025), make_filing(None, 2025)], [0, 0, 1]),
        ("basic", [make_filing("A1", 2025, "Current")], [0, 1, 0]),
    ],
)
def test_failed_quality_check_skips_reports(spark, store, dataset, records, violations):
    result = refresh(store, responses(spark, response(records, dataset, offset=100)))
    assert [
        count for (count,) in collect_rows(result.gate.checks, "violations")
    ] == violations
    assert not result.succeeded and not result.reports
    assert store.mart.is_complete()


def test_quality_gate_detects_duplicate_keys_in_staging(store):
    seed_store(store, [make_filing("A1", 2025)])
    build_staging(store)
    store.staged_headers.append(store.staged_headers.read())
    gate_result = run_gate(store)
    assert not gate_result.passed
    assert collect_rows(gate_result.checks, "violations", "status") == [
        (1, "FAIL"),
        (0, "PASS"),
        (0, "PASS"),
    ]


@pytest.mark.parametrize(
    "fault, hint, audit",
    [
        (
            response([make_filing("A9", "20x4")], offset=100),
            "20x4",
            [("basic", "refused", 0, "", 1)],
        ),
        (
            response("{}", "services", status=500, resource="second"),
            "second",
            [("basic", "loaded", 8, "2024,2025", 8), ("services", "refused", 0, "", 1)],
        ),
    ],
)
def test_rejected_load_aborts_refresh(spark, store, caplog, fault, hint, audit):
    seed_store(store, [make_filing("old", 2025)], [make_filing("old", 2025)])
    build_models(store)
    _, *lines_and_models = snapshot_store(store)
    result = refresh(store, responses(spark, fault))
    assert not result.succeeded and result.cells().isEmpty()
    assert hint in caplog.text
    assert snapshot_store(store)[1:] == lines_and_models
    assert store.records(HEADERS).count() == audit[0][-1]
    columns = ["dataset", "status", "rows_added", "years_replaced", "rows_after"]
    assert sorted(collect_rows(get_audit_table(store).read(), *columns)) == audit


def test_deduplication_keeps_last_downloaded_header_on_tie(spark, store):
    def make_header(nickname):
        return make_filing("A1", 2025, form_nickname=nickname)

    seed_store(store, [make_filing("A1", 2020, form_nickname="stored")])
    pages = [
        response([make_header("first"), make_header("last")], offset=100, resource="b"),
        response(
            [make_header("x"), make_header("x"), make_header("earlier page")],
            offset=20,
            resource="b",
        ),
        response([make_header("earlier resource")], offset=900, resource="a"),
    ]
    refresh(store, make_df(spark, "feed_pages", pages))
    assert collect_rows(store.staged_headers.read(), "form_nickname") == [("last",)]


def test_schema_evolution_adds_columns_that_persist_across_loads(spark, store):
    def load_year(year, keep_new_keys):
        page = response(
            [make_filing("A", year, speed=year), make_filing("old", 2001, ignored=1)],
            "services",
        )
        pages_df = make_df(spark, "feed_pages", [page])
        load_downloads(
            store, inspect_download(store, pages_df, LINES, keep_new_keys=keep_new_keys)
        )

    seed_store(store, lines=[make_filing("A", 2020)])
    load_year(2024, keep_new_keys=True)
    load_year(2025, keep_new_keys=False)
    assert store.raw_columns(LINES) == (*LINES.columns, "speed")
    assert dict(collect_rows(store.records(LINES), "year", "speed")) == {
        2020: None,
        2024: "2024",
        2025: "2025",
    }
    assert sorted(collect_rows(get_audit_table(store).read(), "years_replaced")) == [
        ("2024",),
        ("2025",),
    ]


def test_load_supports_thousands_of_new_columns(spark, store):
    extra_fields = {f"Key {i}": i for i in range(5_001)}
    pages_df = make_df(
        spark,
        "feed_pages",
        [response(make_filing("A", 2025) | extra_fields, "services")],
    )
    load_downloads(store, inspect_download(store, pages_df, LINES, keep_new_keys=True))
    populated_counts = dict(
        collect_rows(count_populated_columns(store, LINES), "column_name", "filled")
    )
    assert (
        all(populated_counts[key] == 1 for key in extra_fields)
        and populated_counts["unit"] == 0
    )


@pytest.mark.parametrize("keep_new_keys", [False, True])
def test_load_preserves_source_number_format(spark, store, keep_new_keys):
    body = (
        "["
        + ",".join(
            f'{{"funding_year":2025,"quantity":{literal}}}' for literal in NUMBER_CASES
        )
        + "]"
    )
    pages_df = make_df(spark, "feed_pages", [response(body, "services")])
    load_downloads(
        store, inspect_download(store, pages_df, LINES, keep_new_keys=keep_new_keys)
    )
    assert collect_multiset(store.records(LINES), "quantity") == {
        (value,): 1 for value in NUMBER_CASES.values()
    }


def test_completed_load_is_audited_when_other_dataset_fails(spark, store, monkeypatch):
    original_replace = MergeOnReadTable.replace_partitions

    def fail_for_lines(table, df):
        if table.name == LINES.raw_table:
            raise Stopped
        original_replace(table, df)

    monkeypatch.setattr(MergeOnReadTable, "replace_partitions", fail_for_lines)
    with pytest.raises(Stopped):
        refresh(store, responses(spark))
    assert collect_rows(get_audit_table(store).read(), "dataset", "rows_added") == [
        ("basic", 8)
    ]


def test_backfill_rejects_partial_download_unless_allowed(spark, store, caplog):
    seed_store(store, [make_filing(application, 2022) for application in "abcd"])
    failed_response = response("", offset=1, status=500)
    pages_df = make_df(
        spark, "feed_pages", [response([make_filing("a", 2022)]), failed_response]
    )
    with pytest.raises(PartialDownloadError, match="without a usable response"):
        backfill_headers(store, pages_df)
    assert store.records(HEADERS).count() == 4
    backfill_headers(store, pages_df, allow_partial=True)
    assert store.records(HEADERS).count() == 1 and "partial download" in caplog.text


def test_backfill_overwrites_only_selected_years(spark, store):
    def make_versions(application, year):
        return [
            make_filing(application, year),
            make_filing(application, year, "Current"),
        ]

    seed_store(
        store,
        [
            make_filing("late", 2022),
            *make_versions("known", 2022),
            make_filing("other", 2023),
        ],
    )
    fetched = [
        *make_versions("late", 2022),
        *make_versions("known", 2022),
        *make_versions("new", 2022),
        *make_versions("other", 2023),
    ]
    page = response(fetched)
    amended_df = backfill_headers(
        store, make_df(spark, "feed_pages", [page]), years=[2021, 2022]
    )
    assert sorted(collect_rows(amended_df)) == [
        ("late", 2022, 1, 2),
        ("new", 2022, 0, 2),
    ]
    assert collect_multiset(store.records(HEADERS), "year") == {(2022,): 6, (2023,): 1}


def test_rebuild_fully_overwrites_model_tables(store):
    store.live_headers.clear()
    for year in (2020, 2025):
        seed_store(store, [make_filing("A", year)], [make_filing("A", year)])
        build_models(store)
    for table in (
        store.staged_headers,
        store.live_headers,
        store.staged_lines,
        store.mart,
    ):
        assert collect_rows(table.read(), "funding_year") == [(2025,)]


@pytest.mark.parametrize("table", ["headers", "lines"])
def test_strict_staging_raises_on_malformed_year_before_writing(store, table):
    seed_store(
        store,
        **{
            table: [
                make_filing("A", "FY2025"),
                make_filing("B", ""),
                make_filing("C", None),
            ]
        },
    )
    with pytest.raises(MalformedYearError, match="FY2025"):
        build_models(store, strict=True)
    assert not store.staged_headers.exists() and not store.staged_lines.exists()
