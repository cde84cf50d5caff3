"""Tests for the feed client and parallel download, using a fake feed and token with no server."""

import gzip
import io
import json
import sys
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from docketry.cli import main
from docketry.plans.load import inspect_download
from docketry.schema import HEADERS
from docketry.sources.client import TOKEN_ENV_VAR, FeedClient, FeedError, http_get
from docketry.sources.download import (
    DownloadLimits,
    fetch_source_counts,
    get_count_table,
    download,
    fetch_records,
    get_landing_table,
    build_resources_df,
)
from docketry.sources.monitoring import compute_resource_sizes
from docketry.sources.pages import read_records, read_responses
from tests.tables import collect_multiset, collect_rows
from tests.test_pages import UNUSABLE_BODIES, USABLE_BODIES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://feed.example/resources"


class ScriptedClient:
    """Wraps a client that receives canned responses in order, recording its requests and sleeps."""

    def __init__(self, *responses, **options):
        self.answers = list(responses)
        self.requests = []
        self.pauses = []
        self.client = FeedClient(
            URL, transport=self, sleep=self.pauses.append, **options
        )

    def __call__(self, url, headers, timeout):
        self.requests.append((url, headers, timeout))
        return self.answers.pop(0)


def make_fake_client(sizes, counted=None, denied_offset=None, fatal_offset=None):
    """Build a client for a fake feed with actual counts `sizes` and reported counts `counted`."""

    def transport(url, headers, timeout):
        parts = urlsplit(url)
        name = parts.path.split("/")[-1].removesuffix(".json")
        query = dict(parse_qsl(parts.query))
        if query.get("$select") == "count(*)":
            count = (counted or sizes)[name]
            return (
                (404, "{}")
                if count is None
                else (200, json.dumps([{"count": str(count)}]))
            )
        offset = int(query["$offset"])
        fields = query.get("$select", "ben,latitude").split(",")
        if offset == denied_offset:
            return 403, "{}"
        if offset == fatal_offset:
            raise RuntimeError("lost task")
        indices = range(sizes[name])[offset : offset + int(query["$limit"])]
        return 200, json.dumps([dict.fromkeys(fields, f"{name}{n}") for n in indices])

    return FeedClient(URL, transport=transport)


@pytest.fixture
def landing(spark, tmp_path):
    return get_landing_table(spark, str(tmp_path / "landing"))


def count_landed_records(landing):
    return collect_multiset(read_records(landing.read(), HEADERS), "ben")


def expected_record_counts(sizes):
    return {(f"{name}{n}",): 1 for name, size in sizes.items() for n in range(size)}


def test_page_request_orders_by_id_and_sets_timeout():
    stub = ScriptedClient((200, "[]"))
    stub.client.page("ab-12", 6, 3, ["ben", "latitude"])
    [(url, headers, timeout)] = stub.requests
    assert url.startswith(f"{URL}/ab-12.json?") and headers == {} and timeout == 60
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "$limit": "3",
        "$offset": "6",
        "$order": ":id",
        "$select": "ben,latitude",
    }


@pytest.mark.parametrize(
    "statuses, pauses, succeeds",
    [
        ([429, None, 200], [1, 2], True),
        ([404], [], False),
        ([503, 403], [1], False),
        ([500, 502, 503, 504, 429], [1, 2, 4, 8], False),
    ],
)
def test_retries_transient_failures_with_exponential_backoff(
    statuses, pauses, succeeds
):
    stub = ScriptedClient(*((status, "{}") for status in statuses))
    attempts = stub.client.page("r", 0, 3)
    assert [attempt.http_status for attempt in attempts] == statuses
    assert stub.pauses == pauses
    assert attempts[-1].records == ([{}] if succeeds else None)


def test_retries_only_response_bodies_that_cannot_be_loaded():
    for body in [*USABLE_BODIES, *UNUSABLE_BODIES]:
        attempts = ScriptedClient((200, body), (200, "[]")).client.page("r", 0, 3)
        assert len(attempts) == (1 if body in USABLE_BODIES else 2), body


def test_token_is_read_from_argument_or_environment(monkeypatch):
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up-1")
    for options, token in (({}, "made-up-1"), ({"token": "made-up-2"}, "made-up-2")):
        stub = ScriptedClient((500, ""), (200, '{"count": 7}'), **options)
        assert stub.client.count("r") == 7
        assert [headers for _, headers, _ in stub.requests] == [
            {"X-App-Token": token}
        ] * 2
        assert token not in repr(stub.client)


def test_count_error_includes_status_and_body():
    with pytest.raises(FeedError, match="404.*no such resource"):
        ScriptedClient((404, "no such resource")).client.count("r")


@pytest.mark.parametrize(
    "error, answer",
    [
        (HTTPError(URL, 429, "slow down", {}, io.BytesIO(b"later")), (429, "later")),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, answer):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr("docketry.sources.client.urlopen", failing_urlopen)
    assert http_get(URL, {}, 1) == answer


@pytest.mark.parametrize("cut, answer", [(None, (200, '["é"]')), (-5, (None, None))])
def test_gzip_body_is_accepted_unless_truncated(monkeypatch, cut, answer):
    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Token": "made-up"}
        content = io.BytesIO(gzip.compress('["é"]'.encode())[:cut])
        return addinfourl(content, {"Content-Encoding": "gzip"}, URL, 200)

    monkeypatch.setattr("docketry.sources.client.urlopen", fake_urlopen)
    assert http_get(URL, {"Token": "made-up"}, 1) == answer


def test_parallel_download_lands_each_record_exactly_once(spark, landing):
    sizes = {"large": 100, "exact": 6, "empty": 0}
    resources_df = build_resources_df(spark, {"basic": sizes}, page_size=3)
    counts_df = fetch_source_counts(resources_df, make_fake_client(sizes))
    assert dict(collect_rows(counts_df, "resource_id", "record_count")) == sizes

    download(
        resources_df,
        make_fake_client(sizes),
        landing,
        pacing=DownloadLimits(connections=4),
    )
    assert count_landed_records(landing) == expected_record_counts(sizes)
    assert (
        len({file.split("part-")[1][:5] for file in landing.read().inputFiles()}) == 4
    )


def test_downloads_all_records_when_resource_grows_after_count(spark, landing):
    resources_df = build_resources_df(spark, {"basic": ["r"]}, page_size=3)
    client = make_fake_client({"r": 14}, counted={"r": 4})
    download(
        resources_df,
        client,
        landing,
        fields=["ben"],
        pacing=DownloadLimits(connections=2),
    )
    assert count_landed_records(landing) == expected_record_counts({"r": 14})
    assert collect_multiset(read_records(landing.read(), HEADERS), "latitude") == {
        (None,): 14
    }


def test_rerun_fetches_only_missing_pages(spark, landing):
    resources_df = build_resources_df(spark, {"basic": ["r"]}, page_size=3)
    download(
        resources_df,
        make_fake_client({"r": 10}, denied_offset=3),
        landing,
        pacing=DownloadLimits(connections=2),
    )
    assert collect_rows(
        compute_resource_sizes(landing.read()), "pages", "unread_pages"
    ) == [(4, 1)]

    download(
        resources_df,
        make_fake_client({"r": 20}),
        landing,
        pacing=DownloadLimits(connections=2),
    )
    assert count_landed_records(landing) == expected_record_counts({"r": 10})
    assert (
        len(collect_multiset(landing.read(), "response_id"))
        == landing.read().count()
        == 5
    )


def test_resume_handles_changed_page_size_and_failure_past_last_page(spark, landing):
    overcounting_client = make_fake_client({"r": 7}, counted={"r": 10}, denied_offset=9)
    download(
        build_resources_df(spark, {"basic": ["r"]}, page_size=3),
        overcounting_client,
        landing,
    )
    download(
        build_resources_df(spark, {"basic": ["r"]}, page_size=2),
        make_fake_client({"r": 7}),
        landing,
    )
    assert count_landed_records(landing) == expected_record_counts({"r": 7})
    assert collect_rows(compute_resource_sizes(landing.read()), "unread_pages") == [
        (0,)
    ]


def test_fetch_records_returns_all_records_or_raises(spark):
    resources_df = build_resources_df(
        spark, {"basic": ["r"], "services": ["not asked for"]}, page_size=3
    )
    records_df = fetch_records(
        resources_df, make_fake_client({"r": 13}), HEADERS, ["ben"]
    )
    assert collect_multiset(records_df, "ben") == expected_record_counts({"r": 13})
    with pytest.raises(FeedError, match="all of r"):
        fetch_records(
            resources_df, make_fake_client({"r": 13}, denied_offset=6), HEADERS
        )


def test_downloads_all_records_regardless_of_reported_count(spark, landing, caplog):
    sizes = {"denied": 40, "garbled": 4, "inflated": 4, "right": 4}
    reported_counts = {
        "denied": None,
        "garbled": "many",
        "inflated": 10**17,
        "right": 4,
    }
    download(
        build_resources_df(spark, {"basic": sizes}, page_size=3),
        make_fake_client(sizes, reported_counts),
        landing,
    )
    assert count_landed_records(landing) == expected_record_counts(sizes)
    failed_df = get_count_table(landing).read().dropna(subset="count_error")
    assert sorted(collect_rows(failed_df, "resource_id")) == [("denied",), ("garbled",)]
    assert "Cannot count denied: status 404" in caplog.text


def test_interrupted_download_keeps_completed_batches_and_blocks_load_until_resumed(
    spark, store, landing
):
    def get_rejection_reason():
        return inspect_download(
            store, read_responses(spark, landing.path), HEADERS
        ).refusal

    resources_df = build_resources_df(spark, {"basic": ["r"]}, page_size=1)
    with pytest.raises(Exception, match="lost task"):
        download(resources_df, make_fake_client({"r": 100}, fatal_offset=99), landing)
    assert (
        landing.read().count() == 96
        and "without a usable response" in get_rejection_reason()
    )

    download(resources_df, make_fake_client({"r": 100}, fatal_offset=95), landing)
    assert count_landed_records(landing) == expected_record_counts({"r": 100})
    assert landing.read().count() == 101 and get_rejection_reason() is None


def test_retries_are_logged(caplog):
    ScriptedClient((429, ""), (200, "[]")).client.page("r", 0, 3)
    assert "Retrying in 1 s after status 429" in caplog.text


def test_connection_is_reused_and_reset_after_failure(monkeypatch):
    connection = Mock()
    response = Mock(status=200, headers={}, read=lambda: b"[]")
    connection.getresponse.side_effect = [response, TimeoutError(), response]
    connect = Mock(return_value=connection)
    monkeypatch.setattr("docketry.sources.client.HTTPSConnection", connect)
    monkeypatch.setattr("docketry.sources.client.getproxies", dict)
    client = FeedClient(URL, sleep=lambda seconds: None)
    attempts = client.page("r", 0, 3) + client.page("r", 3, 3)
    assert [attempt.http_status for attempt in attempts] == [200, None, 200]
    connect.assert_called_once_with("feed.example", timeout=60)
    connection.close.assert_called_once()


def test_cli_prints_every_failed_resource(spark, landing, monkeypatch, capsys):
    sizes = {f"failing-{i}": 4 for i in range(210)} | {"small": 1}
    argv = [
        "download",
        landing.path,
        "--url",
        URL,
        "--page-size",
        "3",
        "--lines",
        "small",
    ]
    argv += ["--headers", *sizes]
    for denied_offset, exit_code, num_failures in ((3, 1, 210), (None, 0, 0)):
        monkeypatch.setattr(
            "docketry.cli.FeedClient",
            lambda url: make_fake_client(sizes, None, denied_offset),
        )
        assert main(argv) == exit_code
        assert capsys.readouterr().out.count("failed: dataset=basic") == num_failures
