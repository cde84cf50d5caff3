"""Tests for response parsing and pagination. The malformed bodies are synthetic."""

import json
import random

import pytest

from docketry.schema import HEADERS
from docketry.sources.pages import (
    column_for,
    column_to_record_key,
    read_records,
    with_record_count,
)
from docketry.sources.record_keys import profile_record_keys
from docketry.sources.scan import scan_resources
from tests.catalogue import assert_matches_statement
from tests.tables import (
    collect_multiset,
    make_filing,
    make_df,
    response,
    collect_rows,
    write_extract,
)

USABLE_BODIES = {
    "[]": 0,
    "{}": 1,
    ' \n{"a": "x"} ': 1,
    '[{"a": [1]}, {}]': 2,
    '[{"a": "],{"}]': 1,
}
UNUSABLE_BODIES = [
    None,
    "",
    "null",
    '"text"',
    "<html></html>",
    '[{"a": 1}',
    '[{"a": 1}] x',
    '[{"a": 1}]]',
    '[{"a": 1}]]}',
    '[{"a": 1}]],"x":[',
    '[{"a": 1}]],"pages":[[]',
    "[{1.5: 2.5}]",
    '[{"a": 01.5}]',
    '[{"a": 1.5.5}]',
    '[{"a": 1., "b": 1.5}]',
    '[{"a": 1}], [{"a": 1}]',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}{"a": 2}',
    '[{"a": 1},]',
    '[{"a": 1}, null]',
    '[{"a": 1}, 2]',
    '[""]',
    '[[{"a": 1}]]',
    "[{'a': 1}]",
    '[{"a": NaN}]',
    '[{"a": 01}]',
    '[{"a": "line\nbreak"}]',
]
# Maps each raw JSON value to its expected stored string.
NUMBER_CASES = {
    **{
        n: n
        for n in (
            "12345678.5",
            "0.0005",
            "1e400",
            "0.12345678901234567890123",
            "-0",
            "1.50",
        )
    },
    '{"x": [1E+2, 7, "2.50"], "3.0": -0.0}': '{"x":[1E+2,7,"2.50"],"3.0":-0.0}',
    '"1.50, 2.50]"': "1.50, 2.50]",
}


def responses(spark, *rows):
    return make_df(spark, "feed_pages", rows)


def test_usable_body_must_be_valid_json_object_or_array_of_objects(spark):
    bodies = [*USABLE_BODIES, *UNUSABLE_BODIES]
    counts_df = with_record_count(responses(spark, *map(response, bodies))).orderBy(
        "response_id"
    )
    counts = [count for (count,) in collect_rows(counts_df, "record_count")]
    assert dict(zip(bodies, counts)) == USABLE_BODIES | dict.fromkeys(UNUSABLE_BODIES)

    pages_df = responses(
        spark, *(response(body, offset=n) for n, body in enumerate(bodies))
    )
    records = collect_multiset(read_records(pages_df, HEADERS, ["a"]), "page_offset")
    assert records == {
        (n,): count for n, count in enumerate(USABLE_BODIES.values()) if count
    }


def test_numeric_literals_are_preserved_verbatim(spark):
    padding = json.dumps({"a": '\\"1.5, ' * 50_000})
    body = (
        "["
        + padding
        + "".join(f', {{"a" : {raw_value} }}' for raw_value in NUMBER_CASES)
        + "]"
    )
    records = collect_rows(
        read_records(responses(spark, response(body)), HEADERS, ["a"]), "place", "a"
    )
    assert [value for _, value in sorted(records)] == [
        json.loads(padding)["a"],
        *NUMBER_CASES.values(),
    ]


def test_read_records_uses_first_usable_response_per_page(spark):
    attempts_df = responses(
        spark,
        response({"ben": "error"}, status=500),
        response('[{"ben": "cut'),
        response([{"ben": "1"}, {"ben": "1"}]),
        response([{"ben": "shifted"}]),
        response([{"ben": "other dataset"}], dataset="services"),
    )
    records_df = read_records(attempts_df, HEADERS, ["ben"])
    assert sorted(collect_rows(records_df)) == [("r", 0, 0, "1"), ("r", 0, 1, "1")]


def test_fields_match_case_sensitively_and_parse_as_strings(spark):
    body = r'{"N": 0, "n": 2024, "b": true, "o": {"z": [1, null], "a": "é"}, "s": "é\n", "x": null}'
    fields = ["n", "b", "o", "s", "x", "absent"]
    assert collect_rows(
        read_records(responses(spark, response(body)), HEADERS, fields), *fields
    ) == [("2024", "true", '{"z":[1,null],"a":"é"}', "é\n", None, None)]


def test_duplicate_json_key_uses_last_value(spark):
    body = '[{"ben":1,"Ben":[],"ben":"1"}, {"ben":"2","ben":null}, {}, {"o":{"k":1,"k":2}}]'
    assert set(collect_rows(profile_record_keys(responses(spark, response(body))))) == {
        ("basic", "ben", 1, 0, 0, 3, True),
        ("basic", "Ben", 0, 1, 0, 3, False),
        ("basic", "o", 0, 1, 0, 3, False),
    }


def test_json_like_strings_are_profiled_as_strings(spark):
    values = ["1", "true", "null", "[1]", '{"a": "b"}', "", '\\"', " "]
    pages_df = responses(spark, response([{'say "x" ': value} for value in values]))
    assert collect_rows(profile_record_keys(pages_df)) == [
        ("basic", 'say "x" ', len(values), 0, 0, 0, False)
    ]


def test_record_keys_map_to_unique_reversible_column_names():
    keys = [
        "unit",
        "Unit",
        "a.b",
        "a`b",
        "",
        "%",
        "%55nit",
        "row_id",
        "row_id%",
        "_patch",
        "größe",
    ]
    assert column_for("unit") == "unit"
    assert len({column_for(key).lower() for key in keys}) == len(keys)
    assert [column_to_record_key(column_for(key)) for key in keys] == keys


def test_scan_returns_records_only_from_complete_downloads(spark):
    def make_resource_responses(name, *statuses):
        first_page = response([make_filing(name, 2025)], limit=1, resource=name)
        return [
            first_page,
            *(response([], offset=1, status=s, resource=name) for s in statuses),
        ]

    scan = scan_resources(
        responses(
            spark,
            *make_resource_responses("good", 429, None, 200, 404),
            *make_resource_responses("denied", 503, 403, 200),
            *make_resource_responses("down", 500, 502, 503, 504, 429, 200),
            *make_resource_responses("cut", 500, 500),
            response([], offset=5, resource="headless"),
        )
    )
    assert set(collect_rows(scan.outcomes().drop("dataset"))) == {
        ("good", "complete", 1, 2, 1, 4, 3),
        ("denied", "refused", 1, 1, 1, 3, 1),
        ("down", "gave_up", 1, 1, 1, 6, 15),
        ("cut", "incomplete", 1, 1, 1, 3, 1),
        ("headless", "incomplete", 0, 0, 0, 0, 0),
    }
    assert collect_rows(scan.records(HEADERS), "application_number") == [("good",)]


@pytest.mark.parametrize("seed", [1, 2])
def test_scan_follows_pagination_chain_through_overlapping_pages(spark, tmp_path, seed):
    rng, pages = random.Random(seed), []
    for resource in map(str, range(12)):
        for offset in rng.choices(range(-1, 40), k=120):
            limit = rng.choice([0, *[1, 2, 3] * 9])
            body = [{}] * (limit - (rng.random() < 0.04))
            status = rng.choice([404, None, *[200] * 30])
            pages.append(response(body, "basic", offset, limit, status, resource))
    extract_dir = write_extract(tmp_path, feed_pages=pages)
    assert_matches_statement(spark, extract_dir, "paged_resource_scan")
