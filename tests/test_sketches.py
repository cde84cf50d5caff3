"""Tests that approximate query results are within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from docketry.quality import queries
from docketry.quality.sketches import HEAVY_HITTER_COLUMNS
from docketry.statements import expand_placeholders
from tests.tables import collect_rows, fetch_sql_rows


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    exact_sql = expand_placeholders("""
        SELECT service_type, unit, list_sort(list({{parsed_quantity}}))
        FROM raw_services WHERE {{parsed_quantity}} NOTNULL GROUP BY ALL
    """)
    values_by_group = {row[:2]: row[2] for row in fetch_sql_rows(folder, exact_sql)}
    estimates = collect_rows(queries.approx_quantity_quantiles(spark, folder))
    assert len(estimates) == len(values_by_group)
    for service_type, unit, count, min_value, max_value, *quantiles in estimates:
        values = values_by_group[service_type, unit]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= min(max_rank, math.ceil((probability + 0.005) * count))
            assert max_rank >= math.floor((probability - 0.005) * count)


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    heavy_hitters = collect_rows(queries.approx_dominant_values(spark, folder))
    for column in HEAVY_HITTER_COLUMNS:
        exact_counts = dict(
            fetch_sql_rows(
                folder, f"SELECT {column}, count(*) FROM raw_services GROUP BY ALL"
            )
        )
        total = sum(exact_counts.values())
        estimates = {
            value: count for name, value, count in heavy_hitters if name == column
        }
        required = {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        } - {None}
        allowed = {
            value for value, count in exact_counts.items() if count >= 0.004 * total
        } - {None}
        assert required <= estimates.keys() <= allowed
        assert all(
            abs(count - exact_counts[value]) <= 0.001 * total
            for value, count in estimates.items()
        )
