"""Every query with a reference SQL statement must return the same columns, types and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketry.statements import SQL_FILES
from tests.catalogue import QUERIES, assert_matches_statement

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
ORDERED_GROUP_QUERIES = [
    "fetch_health",
    "filing_date_checks",
    "header_history",
    "lines_with_header_as_of",
    "misplaced_coordinates",
    "nearby_entities",
    "quantity_outliers",
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (query_name, data_fixture): pool.submit(
                assert_matches_statement,
                spark,
                request.getfixturevalue(data_fixture),
                query_name,
            )
            for query_name, data_fixture in selected_cases
        }


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_SQL, "load_audit_log"})
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).isEmpty()
