"""The command line: download, refresh, update, check and report. A failure ends with status 1."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.changes.upsert import MissingIdError
from docketry.models.staging import MalformedYearError
from docketry.plans.incremental import (
    fetch_incremental,
    refresh_incrementally,
    get_unfinished_resources,
)
from docketry.plans.refresh import RefreshResult, refresh
from docketry.quality.gate import GateResult, run_gate
from docketry.reports.standing import all_reports
from docketry.runtime import materialise
from docketry.schema import DEFAULT_YEAR_FLOOR, HEADERS, LINES
from docketry.session import create_session_builder
from docketry.sources.client import FeedClient
from docketry.sources.download import (
    DownloadLimits,
    download,
    get_landing_table,
    build_resources_df,
)
from docketry.sources.monitoring import compute_resource_sizes
from docketry.sources.pages import RESOURCE_KEY, read_responses
from docketry.sources.protocol import PAGE_SIZE
from docketry.storage.store import MissingTableError, Store

logger = logging.getLogger("docketry")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    try:
        return 0 if args.run(spark, args) else 1
    except (MissingTableError, MalformedYearError, MissingIdError) as error:
        logger.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("store", help="the folder that holds the tables")
    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--url", required=True, help="the address under which resources lie"
    )
    feed_parser.add_argument("--headers", nargs="+", required=True, metavar="RESOURCE")
    feed_parser.add_argument("--lines", nargs="+", required=True, metavar="RESOURCE")
    feed_parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
    feed_parser.add_argument(
        "--connections", type=int, default=DownloadLimits.connections
    )

    command = commands.add_parser(
        "download", parents=[feed_parser], help="fetch all, or resume that"
    )
    command.add_argument("landing", help="the folder for this download's responses")
    command.set_defaults(run=_run_download)

    command = commands.add_parser(
        "refresh", parents=[store_parser], help="load, model, check, report"
    )
    command.add_argument("landing", help="the responses of a download")
    command.add_argument(
        "--year-floor", type=int, default=DEFAULT_YEAR_FLOOR, help="0 for none"
    )
    command.add_argument(
        "--keep-new-keys", action="store_true", help="store undeclared fields too"
    )
    command.add_argument(
        "--strict", action="store_true", help="stop at a malformed stored year"
    )
    command.set_defaults(run=_run_refresh)

    command = commands.add_parser(
        "update",
        parents=[store_parser, feed_parser],
        help="fetch new ids, merge changes, check, report",
    )
    command.add_argument(
        "--year-floor", type=int, default=DEFAULT_YEAR_FLOOR, help="0 for none"
    )
    command.add_argument(
        "--header-changes", metavar="PATH", help="deliveries of edited headers"
    )
    command.add_argument(
        "--line-changes", metavar="PATH", help="deliveries of edited lines"
    )
    command.set_defaults(run=_run_update)

    command = commands.add_parser(
        "check", parents=[store_parser], help="run the quality gate"
    )
    command.set_defaults(run=_run_check)

    command = commands.add_parser(
        "report", parents=[store_parser], help="print the standing reports"
    )
    command.set_defaults(run=_run_report)
    return parser


def _run_download(spark: SparkSession, args: argparse.Namespace) -> bool:
    landing = get_landing_table(spark, args.landing)
    limits = DownloadLimits(args.connections)
    download(_load_resources(spark, args), FeedClient(args.url), landing, pacing=limits)
    sizes = materialise(compute_resource_sizes(landing.read()))
    sums = (
        F.sum(name).alias(name) for name in ("pages", "unread_pages", "record_count")
    )
    _show_tables(
        {"totals": sizes.groupBy("dataset").agg(F.count("*").alias("resources"), *sums)}
    )
    return not _show_failures(sizes.where(F.col("unread_pages") > 0))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    store = Store(spark, args.store)
    responses = read_responses(spark, args.landing)
    result = refresh(store, responses, args.year_floor, args.keep_new_keys, args.strict)
    return _show_result(result)


def _run_update(spark: SparkSession, args: argparse.Namespace) -> bool:
    store = Store(spark, args.store)
    limits = DownloadLimits(args.connections)
    paths = {HEADERS: args.header_changes, LINES: args.line_changes}
    changes = {
        dataset: spark.read.schema(dataset.delivery_schema).parquet(path)
        for dataset, path in paths.items()
        if path
    }
    responses = fetch_incremental(
        store, _load_resources(spark, args), FeedClient(args.url), limits
    )
    result = refresh_incrementally(store, responses, changes, args.year_floor)
    _show_failures(get_unfinished_resources(store))
    return _show_result(result)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> bool:
    gate_result = run_gate(Store(spark, args.store))
    _show_gate(gate_result)
    return gate_result.passed


def _run_report(spark: SparkSession, args: argparse.Namespace) -> bool:
    _show_tables(all_reports(Store(spark, args.store)))
    return True


def _load_resources(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    resource_ids = {HEADERS.name: args.headers, LINES.name: args.lines}
    return build_resources_df(spark, resource_ids, args.page_size)


def _show_failures(resources: DataFrame) -> int:
    """Print every failed resource, with no row limit, and return the count."""
    count = 0
    for count, row in enumerate(resources.orderBy(*RESOURCE_KEY).toLocalIterator(), 1):
        print("failed:", *(f"{name}={value}" for name, value in row.asDict().items()))
    return count


def _show_result(result: RefreshResult) -> bool:
    if result.gate:
        _show_gate(result.gate)
    _show_tables(result.reports)
    return result.succeeded


def _show_gate(result: GateResult) -> None:
    _show_tables(
        {"quality_gate": result.checks.drop("position"), "versions": result.versions}
    )


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        df = df.sparkSession.createDataFrame(df.toArrow(), df.schema)
        df.show(df.count(), truncate=False)
