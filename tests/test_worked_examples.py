"""Tests for analytical queries on small sets of filings, with hand-computed expected results."""

from collections import Counter
from datetime import date

import pytest

from tests.catalogue import QUERIES
from tests.tables import (
    at,
    collect_multiset,
    make_delivery,
    make_filing,
    with_row_ids,
    collect_rows,
    write_extract,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Missing raw row IDs default to the 1-based position."""

    def run_query(name, headers=(), lines=(), **log_tables):
        raw_tables = {"raw_basic": headers, "raw_services": lines}
        for table, rows in raw_tables.items():
            raw_tables[table] = [
                default | row for default, row in zip(with_row_ids(rows), rows)
            ]
        return QUERIES[name](spark, write_extract(tmp_path, **raw_tables, **log_tables))

    return run_query


VERSIONED_HEADERS = [
    make_filing("A", 2025),
    make_filing("A", 2025, "Current"),
    make_filing("B", 2025, "Current"),
]
VERSIONED_HEADERS += [make_filing("C", " 2024", None), make_filing(None, 2024)]
VERSIONED_LINES = [
    make_filing("A", 2025, unit="superseded"),
    make_filing("B", 2025, unit="superseded"),
]
VERSIONED_LINES += [make_filing("A", 2025, "Current", unit="twice")] * 2
VERSIONED_LINES += [
    make_filing("C", 2024, None, unit="no version"),
    make_filing(None, 2024, unit="no key"),
]


def test_mart_joins_lines_on_matching_version(run):
    mart_df = run("mart_matching_version", VERSIONED_HEADERS, VERSIONED_LINES)
    assert collect_multiset(
        mart_df, "application_number", "funding_year", "form_version", "unit"
    ) == {
        ("A", 2025, "Current", "twice"): 2,
        ("B", 2025, "Current", None): 1,
        ("C", 2024, None, "no version"): 1,
        (None, 2024, "Original", None): 1,
    }


def test_volume_counts_only_lines_with_matching_version(run):
    volume_df = run("volume_matching_version", VERSIONED_HEADERS, VERSIONED_LINES)
    assert collect_rows(volume_df) == [(2025, 2, 1.0), (2024, 1, 0.5)]


def test_latest_year_slice_handles_whitespace_and_leading_zeros(run):
    lines = [
        make_filing("A", year, unit=year)
        for year in ("2025", " 02025 ", "20250", "2024")
    ]
    result_df = run(
        "latest_year_slice", [make_filing("A", 2025), make_filing("B", 2024)], lines
    )
    assert sorted(collect_rows(result_df, "unit")) == [(" 02025 ",), ("2025",)]


def test_top_organisations_merges_entities_with_same_registration_number(run):
    headers = [
        make_filing(ben, 2025, ben=ben, ben_fcc_registration_number="77")
        for ben in "12"
    ]
    headers += [make_filing("3", 2025, ben="3"), make_filing("old", 2024, ben="3")]
    lines = [make_filing(application, 2025) for application in "1122333"] + [
        make_filing("old", 2024)
    ] * 9
    assert collect_rows(run("top_organisations", headers, lines)) == [
        ("1", 2, 2, 4),
        ("3", 1, 1, 3),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    headers = [make_filing("A", 2025, billed_entity_state="XA"), make_filing("B", 2025)]
    lines = [
        make_filing("A", 2025, service_category=category)
        for category in ("one", "one", "two")
    ]
    cube = collect_rows(run("mart_cube", headers, lines))
    assert len(cube) == 8 * 3 + 4 * 2 + 4 * 1
    assert {row for row in cube if row[0] in (11, 14, 15)} == {
        (15, None, None, None, None, 3, 2),
        (14, None, None, None, "one", 2, 1),
        (14, None, None, None, "two", 1, 1),
        (14, None, None, None, None, 0, 1),
        (11, None, "XA", None, None, 3, 1),
        (11, None, None, None, None, 0, 1),
    }


def test_column_profile_statistics(run):
    values = [None, "", "  ", "-1.5", "-1.5", "7", "7", "1,200", "😀😀😀😀😀😀"]
    profile = collect_rows(
        run(
            "column_profile", lines=[make_filing("A", 2025, quantity=v) for v in values]
        )
    )
    assert len(profile) == 67
    assert ("raw_services", "quantity", 9, 1, 2, 4, 6, 0, 6, "-1.5", 2) in profile
    assert ("raw_services", "unit", 9, 9, 0, 0, 0, None, None, None, 0) in profile


def test_version_conflicts(run):
    headers = [make_filing("tie", 2025, "Current", ben=ben) for ben in "112"] + [
        make_filing("tie", 2025)
    ]
    headers += [
        make_filing("years", 2024, "Draft"),
        make_filing("years", 2025),
        make_filing("years", "x", None),
    ]
    headers += [make_filing("copy", 2025, row_id=99)] * 2 + [
        make_filing(None, 2025)
    ] * 2
    conflicts = sorted(collect_rows(run("version_conflicts", headers)))
    assert conflicts == [("tie", 4, 1, 3, 2, 1), ("years", 3, 2, 1, 1, 2)]


def test_orphan_line_diagnosis_classifies_each_cause(run):
    lines = [make_filing("A", year) for year in (2025, 2024, 2024, 2023, "x")]
    lines += [make_filing("Z", 2025), make_filing(None, 2025)]
    result_df = run(
        "orphan_line_diagnosis",
        [make_filing("A", 2024), make_filing("A", 2025, "Current")],
        lines,
    )
    assert set(collect_rows(result_df)) == {
        ("A", 2024, "header_lost_in_staging", 2),
        ("A", 2023, "year_mismatch", 1),
        ("A", None, "null_key", 1),
        ("Z", 2025, "no_header", 1),
        (None, 2025, "null_key", 1),
    }


def test_function_bundles_require_five_percent_min_support(run):
    baskets = ["aab", "ab", "cd", *["a"] * 6, *["z"] * 31]
    lines = [
        make_filing(str(i), 2025, function=item)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    lines += [make_filing("empty", 2025), make_filing(None, 2025, function="a")]
    bundles = collect_rows(run("function_bundles", lines=lines))
    assert bundles == [("a | b", 2, 2, 0.05, pytest.approx(5))]


def test_header_history_orders_by_change_time_and_skips_unchanged_records(run):
    changes = [("b", 30), ("a", 10), ("lost", 20), ("b", 20), ("a", 40)]
    change_log = [
        make_delivery(i, 1, make_filing(name, 2025), hour)
        for i, (name, hour) in enumerate(changes)
    ]
    history_df = run(
        "header_history", [make_filing("a", 2025)], basic_changes=change_log
    )
    columns = "revision", "valid_from", "valid_to", "is_latest", "application_number"
    assert sorted(collect_rows(history_df, *columns)) == [
        (1, None, at(20), False, "a"),
        (2, at(20), at(40), False, "b"),
        (3, at(40), None, True, "a"),
    ]


def test_years_needing_refresh_flags_changes_missed_by_append_only_load(run):
    raw_lines = [
        make_filing("A", 2023, row_id=1),
        make_filing("B", 2023, row_id=5),
        make_filing("C", 2024, row_id=9),
    ]
    change_log = [
        make_delivery(1, 5, make_filing("B", 2025)),
        make_delivery(2, 9, make_filing("C", 2024)),
        make_delivery(3, 20, make_filing("D", 2026)),
        make_delivery(4, 15, make_filing("late", 2026), batch=2),
    ]
    result_df = run(
        "years_needing_refresh",
        lines=[*raw_lines, raw_lines[0]],
        service_changes=change_log,
    )
    assert sorted(collect_rows(result_df)) == [
        (2023, 1, 0, 0, False),
        (2024, 1, 0, 0, False),
        (2025, 1, 0, 1, True),
        (2026, 2, 1, 0, True),
    ]


def test_forecast_zero_fills_empty_years_and_clamps_at_zero(run):
    headers = [
        make_filing(str(year), year, billed_entity_state="XA")
        for year in (2023, 2024, 2025)
    ]
    lines = [
        make_filing(str(year), year, service_type="up") for year in (2024, 2025, 2025)
    ]
    lines += [make_filing("2023", 2023, service_type="down")] * 4
    downtrend, uptrend = sorted(
        collect_rows(run("forecast_line_demand", headers, lines))
    )
    assert downtrend == pytest.approx(("XA", "down", 4, -2.0, 2026, 0.0))
    assert uptrend == pytest.approx(("XA", "up", 3, 1.0, 2026, 3.0))


def test_state_trend_fills_gaps_and_ranks_ties_equally(run):
    state_years = [("XA", 2023)] * 2 + [
        ("XA", 2024),
        ("XB", 2024),
        ("XB", 2026),
        (None, 2025),
    ]
    headers = [
        make_filing(str(i), year, billed_entity_state=state)
        for i, (state, year) in enumerate(state_years)
    ]
    assert sorted(collect_rows(run("state_yearly_trend", headers))) == [
        ("XA", 2023, 2, None, None, 1),
        ("XA", 2024, 1, 2, -50.0, 1),
        ("XA", 2026, 0, None, None, 2),
        ("XB", 2023, 0, None, None, 2),
        ("XB", 2024, 1, 0, None, 1),
        ("XB", 2026, 1, None, None, 1),
    ]


def test_retention_counts_returning_entities(run):
    entity_years = zip("aaaabbc", [2023, 2024, 2024, 2025, 2023, 2025, 2024])
    headers = [
        make_filing(str(i), year, ben=ben) for i, (ben, year) in enumerate(entity_years)
    ]
    assert sorted(collect_rows(run("entity_retention", headers))) == [
        (2023, 2023, 2, 2, 100.0, 0),
        (2023, 2024, 1, 2, 50.0, 0),
        (2023, 2025, 2, 2, 100.0, 1),
        (2024, 2024, 1, 1, 100.0, 0),
    ]


def test_season_curve_uses_rolling_window_of_seven_calendar_days(run):
    dates = [
        "2025-01-01",
        "2025-01-01T10:00",
        "2025-01-07",
        "2025-01-08",
        "2025-02-30",
        None,
    ]
    headers = [
        make_filing(str(i), 2025, certified_datetime=certified_at)
        for i, certified_at in enumerate(dates)
    ]
    assert collect_multiset(run("filing_season_curve", headers)) == Counter(
        [
            (2025, date(2025, 1, 1), 2, 2, 2, 50.0),
            (2025, date(2025, 1, 7), 1, 3, 3, 75.0),
            (2025, date(2025, 1, 8), 1, 2, 4, 100.0),
        ]
    )
