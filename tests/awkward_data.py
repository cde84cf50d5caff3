"""Generate small random tables that cover every permitted kind of dirty data.

All data is synthetic, including the malformed text and the invalid responses.
"""

import json
import random

from docketry.schema import HEADER_COLUMNS, LINE_COLUMNS
from tests.tables import at, make_delivery, response

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "x",
    "X",
    "x ",
    "ü",
    "\U0001f4e1",
    'a "b"\\\n',
    "0",
    "-1.50",
    "7\n",
]
EDGE_CASE_YEARS = [
    None,
    "",
    " ",
    " 2025",
    "2024 ",
    "02026",
    "20x4",
    "+2025",
    "2025\n",
    "2025.0",
    "٢٠٢٥",
]
VERSIONS = ["Original"] * 5 + ["Current"] * 3 + ["Draft", "current", "Original ", None]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-02-30",
    "2024-02-29",
    "0000-01-01",
    "2025-1-5",
    "11/17/2025",
    "2025-11-17 10:00:00",
    "2025-11-17T24:00:00.000",
    "2025-11-17T23:59:59.999",
    "2025-11-17T10:00:00.000Z",
    *(
        f"2025-{month}-{day:02}T10:00:00.000"
        for month in (10, 11)
        for day in range(1, 30, 2)
    ),
]
COLUMN_CHOICES = {
    "billed_entity_state": [
        None,
        "",
        "qa",
        "É",
        *(f"Q{letter}" for letter in "AAAAAABBBCDEFGHIJ"),
    ],
    "billed_entity_zip": [None, "1", "1", "1", "2"],
    "billed_entity_name": [
        None,
        "",
        "Alder School",
        " alder  SCHOOL",
        "Älder School",
        "Alder Shool",
        "Elder Schools",
        "Birch Library",
        "Birch Librar\U0001f4e1",
        "ab",
    ],
    "applicant_type": [None, "School", "Library"],
    "created_datetime": TIMESTAMP_STRINGS,
    "certified_datetime": TIMESTAMP_STRINGS,
    "last_modified_datetime": TIMESTAMP_STRINGS,
    "allowable_contract_date": TIMESTAMP_STRINGS,
    "number_of_eligible_entities": [None, "", "0", "3", " 12 ", "many", "1234567890"],
    "state_or_local_restrictions": [None, "", "Yes", "NO", "no ", "y"],
    "service_category": [
        None,
        "Category 1",
        "Category 2",
        "Category 2",
        "category 1",
        "Other",
    ],
    "service_type": [None, "", *(f"Type {letter}" for letter in "AAAAAABBBCDEFGHIJK")],
    "function": [None, "", "Switch", "Switch", "Router", "Cable", "Étagère", "Zone"],
    "unit": [None, "Each", "Each", "Feet"],
    "quantity": [None, "TBD", "1,200", "1e3", "5.", "-40", "2.5", "9000", *"11122334"],
    "manufacturer": [None, "", " ", "Acme", " ACME ", "Äcme", "äcme", "Bolt"],
    "entities": ["1"] * 8 + ["", None],
    "installation_initial_configuration": ["Yes"],
    "rfp_identifier": [None, None, "R-1"],
}
TOWN_COORDINATES = [(40.0, -100.0), (40.03, -100.0), (-0.01, 179.99), (89.99, 10.0)]
EDGE_CASE_COORDINATES = [
    (None, "1"),
    ("0", "0.0"),
    ("0", "5"),
    ("91", "0"),
    ("NaN", "1"),
    ("41,2", "-73"),
]


def tables(seed):
    """Return the generated rows of each table, keyed by table name."""
    rng = random.Random(seed)
    headers = _generate_stored_rows(rng, _generate_header, 220)
    lines = _generate_stored_rows(rng, _generate_line, 600)
    return {
        "raw_basic": headers,
        "raw_services": lines,
        "basic_changes": _generate_deliveries(rng, _generate_header, headers, 160),
        "service_changes": _generate_deliveries(rng, _generate_line, lines, 300),
        "feed_pages": _generate_download(rng, "basic", _generate_header, headers)
        + _generate_download(rng, "services", _generate_line, lines),
        "id_pages": _generate_incremental_runs(rng, "basic", _generate_header)
        + _generate_incremental_runs(rng, "services", _generate_line),
    }


def _generate_record(rng, columns, applications):
    record = {
        name: rng.choice(COLUMN_CHOICES.get(name, EDGE_CASE_STRINGS))
        for name in columns
    }
    application_number = 3 if rng.random() < 0.3 else rng.randrange(applications)
    year = 2022 + (application_number if rng.random() < 0.9 else rng.randrange(6)) % 6
    return record | {
        "application_number": (
            f"A{application_number}"
            if rng.random() < 0.94
            else rng.choice(EDGE_CASE_STRINGS)
        ),
        "funding_year": (
            str(year) if rng.random() < 0.92 else rng.choice(EDGE_CASE_YEARS)
        ),
        "form_version": rng.choice(VERSIONS),
    }


def _generate_line(rng, applications=90):
    return _generate_record(rng, LINE_COLUMNS, applications)


def _generate_header(rng, applications=90):
    lat, lon = rng.choice(TOWN_COORDINATES)
    if rng.random() < 0.8:
        lat = lat + rng.gauss(0, 0.012)
        lon = (lon + rng.gauss(0, 0.015) + 180) % 360 - 180
    coordinates = (
        (f"{lat:.6f}", f"{lon:.6f}")
        if rng.random() < 0.85
        else rng.choice(EDGE_CASE_COORDINATES)
    )
    email = rng.choice("mM") + str(rng.randrange(90))
    return _generate_record(rng, HEADER_COLUMNS, applications) | {
        "ben": rng.choice([None, "", *map(str, range(70))]),
        "latitude": coordinates[0],
        "longitude": coordinates[1],
        "ben_fcc_registration_number": rng.choice(
            [None, " 000", str(rng.randrange(90))]
        ),
        "billed_entity_email": rng.choice(["", "", email]),
    }


def _generate_stored_rows(rng, record_factory, size):
    rows = [record_factory(rng) | {"row_id": 3 * index} for index in range(size)]
    rows += [row | {"row_id": row["row_id"] + 1} for row in rng.sample(rows, 20)]
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng, record_factory, stored_rows, size):
    max_row_id = max(row["row_id"] for row in stored_rows)
    change_log = []
    for index in range(size):
        existing_row = rng.choice(
            change_log if change_log and rng.random() < 0.5 else stored_rows
        )
        record = (
            existing_row
            if rng.random() < 0.3
            else record_factory(rng, applications=120)
        )
        is_new = rng.random() < 0.4
        row_id = (
            max_row_id + index + rng.randrange(-25, 25)
            if is_new
            else existing_row["row_id"]
        )
        hour = rng.randrange(0, 400, 12)
        row = make_delivery(
            index + 1, row_id, record, hour, batch=2 * (1 + 4 * index // size) - 1
        )
        if "updated_at" in existing_row and rng.random() < 0.5:
            row["updated_at"] = existing_row["updated_at"]
        change_log.append(row)
    return change_log


def _generate_download(rng, dataset, record_factory, stored_rows):
    responses = []
    for resource, limit, size in (("b", 7, 90), ("a", 5, 30), ("C", 1, 3), ("d", 4, 0)):
        rows = [
            rng.choice([record_factory(rng), rng.choice(stored_rows)])
            for _ in range(size)
        ]
        for offset in range(0, size + 1, limit):
            page = [_sent(rng, row) for row in rows[offset : offset + limit]]
            fatal_attempts = [(404, "{}")] if dataset == "basic" else [(500, "{}")] * 5
            attempts = (
                fatal_attempts if (resource, offset) == ("a", 20) else []
            ) + _generate_attempts(rng, page)
            for status, body in attempts:
                row = response(body, dataset, offset, limit, status, resource)
                row["requested_at"] = at(rng.random() * 3)
                row["elapsed_ms"] = rng.randrange(40)
                responses.append(row)
    return responses


def _generate_incremental_runs(rng, dataset, record_factory):
    """Generate runs after an ID watermark, with duplicate or malformed IDs and failed or missing pages."""
    responses = []
    for resource in ("a", "B"):
        watermark = 0
        for run_number in (2, 3, 5, 6, 9):
            for page_size in [5] * rng.randrange(6) + [rng.randrange(5)]:
                ids = [watermark + rng.randrange(-1, 9) for _ in range(page_size)]
                raw_ids = [
                    rng.choice([n, *[str(n)] * 9, None, "", f" {n}", "1e3"])
                    for n in ids
                ]
                page = [
                    _sent(rng, record_factory(rng)) | {":id": raw_id}
                    for raw_id in raw_ids
                ]
                failed_attempts = rng.choice(
                    [None] * 20 + [[], [(403, "{}")], [(500, "{}")] * 5]
                )
                for status, body in (
                    _generate_attempts(rng, page)
                    if failed_attempts is None
                    else failed_attempts
                ):
                    row = response(
                        body, dataset, limit=5, status=status, resource=resource
                    )
                    responses.append(
                        row | {"run_number": run_number, "after_id": watermark}
                    )
                if failed_attempts is not None:
                    break
                watermark = max(
                    [
                        watermark,
                        *(int(raw_id) for raw_id in raw_ids if str(raw_id).isdigit()),
                    ]
                )
    return responses


def _generate_attempts(rng, page):
    """Return (status, body) pairs: optional failures, a success, then an optional shifted page."""
    valid_body = json.dumps(
        page[0] if len(page) == 1 else page, indent=rng.choice([None, 1])
    )
    failures = [(None, None), (429, "{}"), (503, valid_body)]
    failures += [
        (200, body)
        for body in (None, valid_body[:-1], valid_body + "]", "[1]", "<html>")
    ]
    failed_attempts = rng.choices(failures, k=rng.choice([0] * 9 + [1, 2, 4]))
    return [*failed_attempts, (200, valid_body)] + [(200, json.dumps(page[1:]))] * (
        rng.random() < 0.2
    )


def _sent(rng, row):
    """Convert a row to a feed record: drop its ID and most nulls, shuffle keys and add schema drift."""
    record = {k: v for k, v in row.items() if v is not None or rng.random() < 0.2}
    record.pop("row_id", None)
    if row["funding_year"] in EDGE_CASE_YEARS:
        record["funding_year"] = rng.choice([None, "", " 2025", 2026])
    if rng.random() < 0.3:
        key = rng.choice(
            ["website_url", "quantity", "Quantity", "a key.x", "row_id", "year"]
        )
        record[key] = rng.choice(
            [True, 12, 1.5, None, "text", {"b": [1, "ü"], "a": None}, []]
        )
    return dict(rng.sample(list(record.items()), len(record)))
