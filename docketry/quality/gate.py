"""The quality gate, which decides whether a store's reports may be published."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.quality import checks
from docketry.runtime import (
    materialise,
    create_local_dataframe,
    run_in_parallel,
    union_all,
)
from docketry.schema import FILING_KEY, HEADERS
from docketry.storage.store import Store, read_completed_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateResult:
    """The overall pass/fail result, one row per blocking check, and informational version counts."""

    passed: bool
    checks: DataFrame
    versions: DataFrame


def unique_applications(headers: DataFrame, table_name: str = "stg_basic") -> DataFrame:
    """Check that application numbers are unique."""
    return checks.check_unique(
        f"{table_name}_pk_uniqueness", headers, ["application_number"]
    )


def check_lines_have_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Check that every line has a staged header with the same application number and year."""
    return checks.check_no_orphans(
        "referential_integrity", lines, headers, FILING_KEY, "orphaned_services_count"
    )


def check_headers_have_keys(headers: DataFrame) -> DataFrame:
    """Check that staged headers exist and that none has a null application number or year."""
    metric_names = {
        "application_number": "null_application_numbers",
        "funding_year": "null_funding_years",
    }
    return checks.check_not_null("critical_nulls", headers, metric_names)


def compute_version_distribution(raw_headers: DataFrame) -> DataFrame:
    """Return the distribution of raw headers by form version, to surface unexpected versions."""
    return checks.compute_distribution(
        "form_version_distribution", raw_headers, "form_version"
    )


def run_blocking_checks(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `position`, `check_name`, `violations` and `status` of each blocking check."""
    results = (
        unique_applications(headers),
        check_lines_have_headers(headers, lines),
        check_headers_have_keys(headers),
    )
    return union_all(
        _summarise_check(position, result) for position, result in enumerate(results, 1)
    )


def run_gate(store: Store) -> GateResult:
    """Run all four checks on an existing store, even if one fails. Does not modify the store."""
    headers = read_completed_table(store.staged_headers)
    lines = read_completed_table(store.staged_lines)
    raw_headers = store.records(HEADERS)
    blocking_checks = run_blocking_checks(headers, lines)
    jobs = blocking_checks.collect, lambda: materialise(
        compute_version_distribution(raw_headers)
    )
    rows, versions = run_in_parallel(store.spark, *jobs)
    results = create_local_dataframe(
        store.spark, (row.asDict() for row in rows), blocking_checks.schema
    )
    failures = [row for row in rows if row.status != checks.PASS]
    for failure in failures:
        logger.warning(
            "%s failed with %d violations", failure.check_name, failure.violations
        )
    return GateResult(
        passed=not failures,
        checks=results.withColumn("gate_passed", F.lit(not failures)).orderBy(
            "position"
        ),
        versions=versions.orderBy(F.desc("count"), F.asc_nulls_last("form_version")),
    )


def _summarise_check(position: int, result: DataFrame) -> DataFrame:
    metrics = [
        F.col(name) for name in result.columns if name not in ("check_name", "status")
    ]
    return result.select(
        F.lit(position).alias("position"),
        "check_name",
        sum(metrics).alias("violations"),
        "status",
    )
