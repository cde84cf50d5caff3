import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docketry.functions import dates, geo, ratios, text, years
from tests.tables import local, collect_rows


def assert_converts(spark, expression, cases):
    input_df = local(spark, "funding_year string", [(value,) for value in cases])
    assert dict(collect_rows(input_df, "funding_year", expression)) == cases


def test_funding_year_accepts_one_to_nine_ascii_digits(spark):
    valid = {"2025": 2025, "  2025 ": 2025, "007": 7, "999999999": 999_999_999}
    invalid = [
        "",
        " ",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "20 25",
        "\t1",
        "1\n",
        "٢٠٢٥",
        "1234567890",
        None,
    ]
    assert_converts(spark, years.funding_year(), valid | dict.fromkeys(invalid))


def test_decimal_number_accepts_only_plain_decimals(spark):
    valid = {"5": 5.0, "-0.25": -0.25, "007.50": 7.5}
    invalid = [
        "",
        " 5",
        "+5",
        ".5",
        "5.",
        "1e3",
        "1,200",
        "NaN",
        "Infinity",
        "5d",
        "5\n",
        None,
    ]
    assert_converts(
        spark, text.decimal_number("funding_year"), valid | dict.fromkeys(invalid)
    )


def test_years_are_classified_against_year_floor(spark):
    cases = {
        None: years.MISSING_YEAR,
        "": years.MISSING_YEAR,
        " ": years.MALFORMED_YEAR,
        "2023": years.BELOW_FLOOR,
        " 2024": years.AT_OR_ABOVE_FLOOR,
    }
    assert_converts(spark, years.year_class(2024), cases)
    for no_floor in (None, 0):
        assert_converts(
            spark, years.meets_year_floor(no_floor), dict.fromkeys(cases, True)
        )


def test_feed_timestamp_parses_as_utc_and_rejects_invalid_values(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
        "2025-11-17T23:30:00.250": datetime(
            2025, 11, 17, 23, 30, 0, 250_000, tzinfo=UTC
        ),
    }
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-11-17T10:00:60.000",
        "2025-11-17T10:00:00",
        "2025",
    ]
    assert_converts(
        spark, dates.feed_timestamp("funding_year"), valid | dict.fromkeys(invalid)
    )


def test_utc_date_handles_pre_epoch_timestamps(spark):
    cases = {
        "1969-12-31T23:59:59.999": date(1969, 12, 31),
        "1970-01-01": date(1970, 1, 1),
    }
    assert_converts(spark, dates.utc_date(dates.feed_timestamp("funding_year")), cases)


def test_rounded_percent_is_exact_for_ties_and_large_counts(spark):
    pairs = [(n, 4000) for n in range(200)] + [(10**13 + 1, 3 * 10**13)]
    counts_df = local(spark, "n long, total long", [*pairs, (0, 0)])
    expected = [
        math.floor(10_000 * Fraction(*pair) + Fraction(1, 2)) / 100 for pair in pairs
    ]
    result = collect_rows(counts_df, ratios.rounded_percent(F.col("n"), F.col("total")))
    assert [value for (value,) in result] == [*expected, None]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("a", "null"),
    ]
    assert (
        len(
            set(
                collect_rows(
                    local(spark, "x string, y string", rows), text.fingerprint("xy")
                )
            )
        )
        == 6
    )


@pytest.mark.parametrize(
    "a, b, degrees",
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((10, 20), (-10, -160), 180),
    ],
)
def test_great_circle_distance_across_date_line_and_poles(spark, a, b, degrees):
    start, end = (geo.to_cartesian(*map(F.lit, point)) for point in (a, b))
    [(km,)] = collect_rows(spark.range(1), geo.great_circle_km(start, end))
    assert km == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)
