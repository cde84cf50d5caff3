"""Tests for the models against simple baselines on held-out rows and on degenerate inputs."""

import random
from collections import Counter

import numpy as np
import pytest

from docketry.learning import queries
from docketry.statements import expand_placeholders
from tests.brute_force import area_under_curve
from tests.tables import (
    make_filing,
    with_row_ids,
    collect_rows,
    fetch_sql_rows,
    write_extract,
)


def test_amendment_model_is_as_accurate_as_group_rate_baseline(spark, large):
    baseline_sql = expand_placeholders("""
        WITH examples AS (
            SELECT DISTINCT ON (application_number, funding_year)
                *, rfp_identifier ISNULL AS no_rfp, header_rows NOTNULL AS amended,
                funding_year = max(funding_year) OVER () AS is_scored
            FROM {{all_headers}}
            LEFT JOIN {{amended_filings}} USING (application_number, funding_year)
            WHERE form_version = 'Original' AND application_number NOTNULL AND funding_year NOTNULL
            ORDER BY row_id DESC
        )
        SELECT application_number, amended,
            avg(amended::INTEGER) FILTER (NOT is_scored) OVER (PARTITION BY applicant_type, no_rfp)
        FROM examples QUALIFY is_scored ORDER BY 1
    """)
    application_numbers, labels, baseline_rates = zip(
        *fetch_sql_rows(large, baseline_sql)
    )
    scored_df = queries.predict_amendment(spark, large).orderBy("application_number")
    assert collect_rows(scored_df, "application_number", "amended") == list(
        zip(application_numbers, labels)
    )
    scores = [score for (score,) in collect_rows(scored_df, "probability")]
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve(baseline_rates, labels) - 0.01
    )
    assert np.mean(scores) == pytest.approx(np.mean(baseline_rates), abs=0.02)


def test_amendment_model_has_no_label_leakage_from_scored_year(spark, tmp_path):
    headers = [
        make_filing("A", 2024),
        make_filing("A", 2024, "Current"),
        make_filing("B", 2024),
    ]
    headers += [
        make_filing(name, 2025, applicant_type=name)
        for name in ("amended", "not amended")
    ]
    headers += [make_filing("amended", 2025, "Current")]
    headers += [make_filing(None, 2026), make_filing("no original", 2027, "Current")]
    scored_df = queries.predict_amendment(
        spark, write_extract(tmp_path, raw_basic=with_row_ids(headers))
    )
    assert dict(collect_rows(scored_df, "amended", "probability")) == pytest.approx(
        {True: 0.5, False: 0.5}
    )


@pytest.mark.parametrize("earlier, score", [([], 0.5), ([make_filing("A", 2024)], 0.0)])
def test_amendment_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, earlier, score
):
    extract_dir = write_extract(
        tmp_path, raw_basic=with_row_ids([*earlier, make_filing("B", 2025)])
    )
    assert collect_rows(queries.predict_amendment(spark, extract_dir)) == [
        ("B", 2025, False, score)
    ]


def test_service_type_prediction_backs_off_and_ignores_held_out_labels(spark, tmp_path):
    def make_line(year, function, unit, service_type):
        return make_filing(
            "A", year, function=function, unit=unit, service_type=service_type
        )

    held_out = [
        make_line(2025, "Switch", "Months", None),
        make_line(2026, "Cable", "Miles", "Leaked"),
        make_line(None, "Unseen", None, "Leaked"),
    ]
    training = [make_line(2025, "Switch", "Each", "Gear")] * 2
    training += [
        make_line(2025, "Switch", "Months", "Upkeep"),
        make_line(2025, "Cable", "Feet", "Wiring"),
    ]
    rows = with_row_ids([*held_out, *training])
    predictions_df = queries.predict_service_type(
        spark, write_extract(tmp_path, raw_services=[*rows, *rows[-1:] * 5, rows[0]])
    )
    assert sorted(collect_rows(predictions_df, "row_id", "predicted_type")) == [
        (1, "Upkeep"),
        (2, "Wiring"),
        (3, "Gear"),
    ]


def test_service_type_prediction_is_null_without_training_data(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path, raw_services=with_row_ids([make_filing("A", 2026, service_type="x")])
    )
    assert collect_rows(queries.predict_service_type(spark, extract_dir)) == [
        (1, "x", None)
    ]


def test_segmentation_handles_few_distinct_profiles(spark, tmp_path):
    function_by_entity = {"a": "Switch", "b": "Switch", "c": "Cable"}
    extract_dir = write_extract(
        tmp_path,
        raw_basic=with_row_ids(
            [make_filing(name, 2025, ben=name) for name in function_by_entity]
        ),
        raw_services=with_row_ids(
            [
                make_filing(name, 2025, function=f)
                for name, f in function_by_entity.items()
            ]
        ),
    )
    a, b, c = collect_rows(
        queries.segment_entities(spark, extract_dir).orderBy("ben"),
        "segment",
        "distance",
    )
    assert a == b != c and a[1] == c[1] == 0


def test_segmentation_separates_high_dimensional_clusters(spark, tmp_path):
    rng, entities = random.Random(4), range(500)
    entity_functions = [
        [300 * (n % 5) + f for f in rng.sample(range(300), 60)] for n in entities
    ]
    headers = [make_filing(str(n), 2025, ben=f"{n:03}") for n in entities]
    lines = [
        make_filing(str(n), 2025, function=str(f))
        for n in entities
        for f in entity_functions[n]
    ]
    extract_dir = write_extract(
        tmp_path, raw_basic=with_row_ids(headers), raw_services=with_row_ids(lines)
    )
    segments_df = queries.segment_entities(spark, extract_dir).orderBy("ben")
    segments = np.array(collect_rows(segments_df, "segment")).ravel()
    profiles = np.array(
        [
            np.bincount(function_ids, minlength=1_500) / 60
            for function_ids in entity_functions
        ]
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.99


def test_small_peer_group_is_scored_against_its_own_baseline(spark, tmp_path):
    groups = [("School", 300, 2), ("Consortium", 49, 40), ("District", 50, 40)]
    filings = [
        (f"{group} {n}", group, size)
        for group, count, size in groups
        for n in range(count)
    ]
    headers = [
        make_filing(name, 2025, applicant_type=group) for name, group, _ in filings
    ]
    lines = [make_filing(name, 2025) for name, _, size in filings for _ in range(size)]
    extract_dir = write_extract(
        tmp_path, raw_basic=with_row_ids(headers), raw_services=with_row_ids(lines)
    )
    z_scores = dict(
        collect_rows(queries.unusual_filings(spark, extract_dir), "peers", "size_z")
    )
    assert z_scores[49] == pytest.approx(z_scores[50], abs=0.05) and z_scores[49] < 1


def test_injected_anomalies_rank_first_with_correct_reason(spark, tmp_path, tiny_tasks):
    rng, headers, lines = random.Random(9), [], []

    def add_filing(
        name, size=None, service_type=None, quantity=None, created=None, certified=None
    ):
        certified = certified or f"2025-01-{rng.randint(10, 28)}"
        created = created or f"{certified[:8]}05"
        dates = {"created_datetime": created, "certified_datetime": certified}
        headers.append(make_filing(name, 2025, applicant_type="School", **dates))
        for _ in range(size or rng.randint(3, 8)):
            line_fields = {
                "service_type": service_type or rng.choice("ab"),
                "function": "Switch",
            }
            lines.append(
                make_filing(
                    name, 2025, quantity=quantity or rng.choice("456"), **line_fields
                )
            )

    for number in range(150):
        add_filing(f"usual {number}")
    add_filing("size", size=400)
    add_filing("mix", service_type="rare")
    add_filing("quantity", quantity="5000")
    add_filing("season", certified="2024-07-15")
    add_filing("delay", created="2019-01-01")
    extract_dir = write_extract(
        tmp_path, raw_basic=with_row_ids(headers), raw_services=with_row_ids(lines)
    )

    top_df = queries.unusual_filings(spark, extract_dir).where("review_rank <= 5")
    reasons = dict(collect_rows(top_df, "application_number", "main_reason"))
    assert reasons == {
        feature: feature for feature in ("size", "mix", "quantity", "season", "delay")
    }


def test_every_application_gets_anomaly_score_and_rank(spark, awkward):
    scored_df = queries.unusual_filings(spark, awkward)
    rows = collect_rows(scored_df, "application_number", "score", "review_rank")
    applications = fetch_sql_rows(
        awkward, "SELECT DISTINCT application_number FROM raw_basic"
    )
    assert Counter(row[:1] for row in rows) == Counter(applications)
    for _, score, rank in rows:
        assert score >= 0 and rank == 1 + sum(other > score for _, other, _ in rows)
