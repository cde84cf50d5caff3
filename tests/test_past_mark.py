"""Tests for watermark-based downloads and incremental refreshes, using a fake in-memory feed."""

import json
import sys
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from docketry.cli import main
from docketry.plans.incremental import (
    append_incremental,
    fetch_incremental,
    get_run_table,
    get_quarantine_table,
)
from docketry.schema import HEADERS
from docketry.sources.client import FeedClient
from docketry.sources.download import build_resources_df
from tests.stops import Stopped, stop_after
from tests.tables import (
    collect_multiset,
    make_delivery,
    make_filing,
    make_df,
    response,
    collect_rows,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def record(row_id, year=2025, application=None):
    return make_filing(application or f"A{row_id}", year) | {":id": row_id}


def page(run_number, after_id, body, limit=3, **options):
    return response(body, limit=limit, **options) | {
        "run_number": run_number,
        "after_id": after_id,
    }


def make_fake_client(resources):
    """Return a client that serves the given records per resource and 404 for unknown resources."""

    def transport(url, headers, timeout):
        parts = urlsplit(url)
        name = parts.path.split("/")[-1].removesuffix(".json")
        query = dict(parse_qsl(parts.query))
        assert (query["$select"], query["$order"]) == (":id,*", ":id")
        watermark = int(query["$where"].removeprefix(":id > "))
        new_rows = [row for row in resources.get(name, []) if row[":id"] > watermark]
        return (200 if name in resources else 404), json.dumps(
            new_rows[: int(query["$limit"])]
        )

    return FeedClient("https://feed.example", transport=transport)


@pytest.mark.parametrize(
    "writes", [2, 4], ids=["before appending", "before saving the mark"]
)
def test_append_incremental_resumes_from_watermark_idempotently(spark, store, writes):
    pages = [
        page(0, 0, [record("9"), record(9, application="repeat"), record("10", 2020)]),
        page(0, 10, "busy", status=503),
        page(0, 10, [record("10"), record("x"), record("12", None)]),
        page(0, 12, "{}", status=403),
        page(0, 9, [record("11", application="stray")]),
        page(1, 5, []),
        page(3, 12, [record("100")]),
        page(0, 0, [record("9")] * 3, resource="other"),
        page(0, 9, [record("9")] * 3, resource="other"),
    ]
    responses_df = make_df(spark, "id_pages", pages)
    with stop_after(writes, store), pytest.raises(Stopped):
        append_incremental(store, responses_df)
    append_incremental(store, responses_df.where("run_number = 0"))
    append_incremental(store, responses_df)

    assert sorted(collect_rows(get_run_table(store).read())) == [
        (0, "basic", "other", "complete", 6, 1, 9, 1),
        (0, "basic", "r", "refused", 6, 1, 12, 1),
        (1, "basic", "r", "incomplete", 0, 0, 12, 1),
        (3, "basic", "r", "complete", 1, 1, 100, 2),
    ]
    stored = collect_multiset(store.records(HEADERS), "row_id", "application_number")
    assert stored == {(9, "A9"): 2, (100, "A100"): 1}
    quarantined = collect_rows(
        get_quarantine_table(store, HEADERS).read(), "reason", "application_number"
    )
    assert sorted(quarantined) == [("no_row_id", "Ax"), ("no_year", "A12")]


def test_interrupted_fetch_resumes_after_last_persisted_page(spark, store):
    resources_df = build_resources_df(spark, {"basic": ["h"]}, page_size=2)
    client = make_fake_client({"h": [record(row_id) for row_id in range(1, 12)]})
    with stop_after(1, store), pytest.raises(Stopped):
        fetch_incremental(store, resources_df, client)
    requests = collect_rows(
        fetch_incremental(store, resources_df, client), "run_number", "after_id"
    )
    assert sorted(requests) == [(0, 0), (0, 2), (0, 4), (0, 6), (1, 8), (1, 10)]


def test_update_command_refreshes_store_incrementally(
    spark, store, tmp_path, monkeypatch, capsys
):
    def run_update(resources, *extra_args):
        monkeypatch.setattr(
            "docketry.cli.FeedClient", lambda url: make_fake_client(resources)
        )
        feed_args = (
            "--url unused --headers h --lines l --page-size 2 --connections 2".split()
        )
        return main(["update", store.root, *feed_args, *extra_args])

    headers = [record(row_id) for row_id in range(1, 12)]
    assert run_update({"h": headers[:10], "l": [record(1, application="A2")]}) == 0
    assert "top_service_types" in capsys.readouterr().out

    changes_path = str(tmp_path / "changes")
    line_change = make_delivery(1, 1, make_filing("A11", 2025, unit="moved"))
    make_df(spark, "service_changes", [line_change]).write.parquet(changes_path)
    assert run_update({"h": headers}, "--line-changes", changes_path) == 1
    output = capsys.readouterr().out
    assert (
        "resource_id=l outcome=refused" in output and "top_service_types" not in output
    )

    runs_df = get_run_table(store).read().where("resource_id = 'h'")
    assert sorted(collect_rows(runs_df, "run_number", "fetched", "mark_after")) == [
        (0, 10, 10),
        (1, 1, 11),
    ]
    expected = {(f"A{row_id}", None): 1 for row_id in range(1, 11)} | {
        ("A11", "moved"): 1
    }
    assert collect_multiset(store.mart.read(), "application_number", "unit") == expected
