"""Tests for the secret scan against reference regular expressions. All credentials are fake."""

import hashlib
import math
import re
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from docketry.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    detect_encoding,
    normal_tail,
)
from tests.llm.texts import documents
from tests.tables import local, collect_rows

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = (
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
NON_SECRET_TEXT = (
    "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean "
    "usr/local/share/documents "
    "internationalization_and_localization AAAAAAAAAAAAAAAAAAAAAAAAAAAA abcdefghijklmnopqrstuvwxyz "
    "0123456789012345678901234567 state-of-the-art-results-2024 convertUtf8ToBase64String"
)


def find_reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def random_token(encoding, length, seed):
    return "".join(Random(seed).choices(ALPHABETS[encoding], k=length))


def test_randomness_scores_match_reference_formulas(spark):
    token = random_token("hex", 50, 7)
    alphabet_size = 16
    centered = [int(symbol, 16) - 7.5 for symbol in token]
    products = [a * b for a, b in zip(centered, centered[1:])]
    chi_squared = sum(
        (token.count(s) - 50 / alphabet_size) ** 2 / (50 / alphabet_size)
        for s in ALPHABETS["hex"]
    )
    df = local(spark, "token string", [(token,)])
    scores = df.select(
        run_randomness_tests(F.col("token"), detect_encoding(F.col("token")))
    ).first()[0]
    assert scores.uniformity == pytest.approx(
        math.sqrt(2 * chi_squared) - math.sqrt(29)
    )
    assert scores.runs == pytest.approx((sum(p < 0 for p in products) - 24.5) / 3.5)
    assert scores.serial_correlation == pytest.approx(sum(products) / 21.25 / 7)


def test_normal_tail_matches_reference_cdf(spark):
    scores_df = local(spark, "z double", [(z,) for z in (-3.0, 0.0, 1.0, 2.5, 6.0)])
    for z, tail in collect_rows(scores_df.select("z", normal_tail(F.col("z")))):
        assert tail == pytest.approx(NormalDist().cdf(-z), rel=0.01)
