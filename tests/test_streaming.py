"""Streaming jobs must not lose or duplicate records when restarted after a mid-batch failure."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from docketry.streaming import queries
from docketry.streaming.alerts import OrphanAlerts
from docketry.streaming.batches import read_landing
from docketry.streaming.lines import ChangeDeduplicator
from docketry.streaming.pages import PageIngest
from tests.stops import Stopped, stop_after
from tests.tables import (
    SCHEMAS,
    collect_multiset,
    make_delivery,
    make_filing,
    make_df,
    response,
    collect_rows,
)
from tests.test_pages import NUMBER_CASES

ORDER_SENSITIVE_QUERIES = ("stream_page_ingest", "stream_amendment_alerts")
TWO_FILES_PER_WRITE = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_page_ingest_routes_invalid_input_to_dead_letter_table(spark, store):
    landing = store.table("landing", SCHEMAS["feed_pages"])
    job = PageIngest(store)
    page = [
        make_filing("A", 2025),
        make_filing("A", 2025),
        make_filing("B", "20x4"),
        make_filing("C", 2023),
    ]
    landing.append(
        make_df(spark, "feed_pages", [response("busy", "services", status=503)])
    )
    landing.append(make_df(spark, "feed_pages", [response(page, "services")]))
    with stop_after(1, store), pytest.raises(StreamingQueryException, match="Stopped"):
        job.start(read_landing(landing)).awaitTermination()
    landing.append(
        make_df(
            spark, "feed_pages", [response([make_filing("again", 2025)], "services")]
        )
    )
    job.start(read_landing(landing)).awaitTermination()

    assert collect_multiset(job.lines.read(), "application_number") == {("A",): 2}
    failed_row, invalid_year_row = sorted(
        collect_rows(job.dead_letters.read(), "reason", "place", "body")
    )
    assert failed_row == ("failed_response", None, "busy")
    assert (
        invalid_year_row[:2] == ("no_year", 2)
        and json.loads(invalid_year_row[2]) == page[2]
    )


def test_page_ingest_preserves_source_number_format(spark, store):
    body = (
        "["
        + ",".join(
            f'{{"funding_year":2025,"quantity":{literal}}}' for literal in NUMBER_CASES
        )
        + "]"
    )
    job = PageIngest(store)
    job.handle(make_df(spark, "feed_pages", [response(body, "services")]), 0)
    assert collect_multiset(job.lines.read(), "quantity") == {
        (value,): 1 for value in NUMBER_CASES.values()
    }


def test_late_arriving_header_closes_orphan_alerts_within_24_hour_window(spark, store):
    job = OrphanAlerts(store, make_df(spark, "raw_basic", []))
    change_logs = ("basic_changes", "service_changes")
    tables = {name: store.table(name, SCHEMAS[name]) for name in change_logs}

    def ingest_and_get_open_alerts(**changes_by_table):
        for name, table in tables.items():
            table.append(make_df(spark, name, changes_by_table.get(name, [])))
        job.start(*map(read_landing, tables.values())).awaitTermination()
        return sorted(
            delivery_id
            for (delivery_id,) in collect_rows(job.open_alerts.read(), "delivery_id")
        )

    hours = [75.999, 76, 124, 124.001]
    lines = [
        make_delivery(i, i, make_filing("A", 2027), hour)
        for i, hour in enumerate(hours)
    ]
    assert ingest_and_get_open_alerts(service_changes=lines) == [0, 1, 2, 3]
    assert ingest_and_get_open_alerts(
        basic_changes=[make_delivery(1, 1, make_filing("A", 2027), 100, batch=9)]
    ) == [0, 3]


def test_job_with_trigger_interval_keeps_running(spark, store):
    landing = store.table("landing", SCHEMAS["service_changes"])
    job = ChangeDeduplicator(store)
    landing.clear()
    query = job.start(read_landing(landing), every="100 milliseconds")
    try:
        for delivery_id, row_id in enumerate([1, 1, 2]):
            landing.append(
                make_df(
                    spark, "service_changes", [make_delivery(delivery_id, row_id, {})]
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(job.changes.read(), "row_id")) == [(1,), (2,)]
