"""Registry of the library's queries, with a helper to compare each against its reference SQL."""

import inspect
from importlib import import_module

from docketry.reports.standing import REPORT_SORT_ORDER
from docketry.statements import load_statement
from tests.tables import assert_same_table, run_sql

PACKAGES = (
    "sources plans models changes quality reports entities learning streaming".split()
)

QUERIES = {
    name: function
    for module in (import_module(f"docketry.{package}.queries") for package in PACKAGES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

ORDERED_QUERIES = {
    *REPORT_SORT_ORDER,
    "check_version_distribution",
    "quality_gate",
    "top_organisations",
    "volume_matching_version",
}


def assert_matches_statement(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert_same_table(
        result, run_sql(data_dir, load_statement(name)), ordered=name in ORDERED_QUERIES
    )
