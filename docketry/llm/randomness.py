"""Statistical randomness tests for tokens, implemented as column expressions.

Each test returns a z-score that is approximately standard normal if the token's symbols are drawn
uniformly and independently from its encoding's alphabet. See Knuth, "The Art of Computer
Programming", volume 2, section 3.3.
"""

import json
import math
import re
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.llm.arrays import let

# Order matters: a token's encoding is the first alphabet that contains all of its symbols.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_letters,
    "base32": ascii_uppercase + "234567",
    "upper_base36": digits + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Tokens are too short for reliable per-symbol counts, so uniformity is also tested on these pools.
SYMBOL_POOLS = (
    "[aeiou]",
    "[b-df-hj-np-tv-z]",
    "[AEIOU]",
    "[B-DF-HJ-NP-TV-Z]",
    "[^A-Za-z]",
)
FREQUENCY_TESTS = ("uniformity", "pooled_uniformity")
ORDER_TESTS = ("runs", "serial_correlation")
RANDOMNESS_TESTS = FREQUENCY_TESTS + ORDER_TESTS

# Constants for the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def detect_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null if no alphabet matches."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of z-scores for `RANDOMNESS_TESTS`. The token needs at least two symbols."""
    probs_by_encoding = {
        name: [len(re.findall(pool, alphabet)) / len(alphabet) for pool in SYMBOL_POOLS]
        for name, alphabet in ALPHABETS.items()
    }
    alphabet = _typed_literal(ALPHABETS, "map<string,string>")[encoding]
    pool_probs = _typed_literal(probs_by_encoding, "map<string,array<double>>")[
        encoding
    ]
    alphabet_size = F.octet_length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda s: F.position(s, alphabet) - (alphabet_size + 1) / 2
    )

    def multiply_adjacent(values: Column) -> Column:
        return F.transform(
            F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
        )

    def compute_scores(products: Column) -> Column:
        num_pairs = F.size(products)
        # Each negative product ends a run of symbols above or below the alphabet's midpoint.
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        z_scores = (
            _uniformity_score(token, alphabet_size),
            _pooled_uniformity_score(token, pool_probs),
            (2.0 * sign_changes - num_pairs) / F.sqrt(num_pairs),
            _array_sum(products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / F.sqrt(num_pairs),
        )
        return F.struct(
            *(z_score.alias(name) for name, z_score in zip(RANDOMNESS_TESTS, z_scores))
        )

    return let(let(centred, multiply_adjacent), compute_scores)


def combined_deviation(scores: Column) -> Column:
    """Combine the z-scores into one deviation from randomness, in standard deviations.

    The largest absolute frequency score and the largest absolute order score are independent, so
    they are combined with the Euclidean norm.
    """
    test_groups = FREQUENCY_TESTS, ORDER_TESTS
    return F.hypot(
        *(F.greatest(*(F.abs(scores[name]) for name in tests)) for tests in test_groups)
    )


def normal_tail(score: Column) -> Column:
    """Approximate the standard normal survival function, P(Z > `score`)."""

    def evaluate_polynomial(t: Column) -> Column:
        return reduce(
            lambda acc, c: (acc + c) * t, reversed(TAIL_COEFFICIENTS), F.lit(0.0)
        )

    def survival_function(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density * let(1 / (1 + TAIL_SCALE * F.abs(z)), evaluate_polynomial)
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(score, survival_function)


def _uniformity_score(token: Column, alphabet_size: Column) -> Column:
    length = F.octet_length(token)
    squared_counts = F.transform(
        F.array_distinct(F.split(token, "")),
        lambda symbol: F.pow(length - F.octet_length(F.replace(token, symbol)), 2),
    )
    return _chi_squared_to_z(
        _array_sum(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )


def _pooled_uniformity_score(token: Column, pool_probs: Column) -> Column:
    length = F.octet_length(token)
    counts = F.array(*(F.regexp_count(token, F.lit(pool)) for pool in SYMBOL_POOLS))
    ratios = F.zip_with(
        counts, pool_probs, lambda n, p: F.when(p > 0, F.pow(n, 2) / p).otherwise(0.0)
    )
    dof = F.size(F.array_remove(pool_probs, 0.0)) - 1
    return F.when(
        dof > 0, _chi_squared_to_z(_array_sum(ratios) / length - length, dof)
    ).otherwise(0.0)


def _chi_squared_to_z(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using Fisher's approximation.

    For a fixed bias, the score grows with the square root of the token length.
    """
    return F.sqrt(2 * F.greatest(chi_squared, F.lit(0.0))) - F.sqrt(2 * dof - 1)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
