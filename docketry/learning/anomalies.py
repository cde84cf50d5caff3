"""Rank filings by anomaly score relative to similar applicants.

Five features are computed for each filing and compared with its peer group: applicants of the same
type and size band. The comparison uses medians and quartiles, which are robust to the outliers
being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import parse_date_prefix
from docketry.functions.text import decimal_number
from docketry.learning.features import signed_log, size_band
from docketry.models.mart import count_lines
from docketry.operators.joins import join_on, lookup_join, with_group_total
from docketry.operators.running import OrderedGroups, sum_preceding
from docketry.runtime import materialise
from docketry.schema import FILING_KEY

PEER_GROUP_COLUMNS = ["applicant_type", "size_band"]
VERSION_KEY = [*FILING_KEY, "form_version"]

# Minimum scale for each feature, so that a small deviation in a low-variance peer group does not
# produce a huge z-score.
FEATURE_MIN_SCALES = {
    "size": 0.5,
    "mix": 0.5,
    "quantity": 0.5,
    "season": 7.0,
    "delay": 0.5,
}

# Only high values of these features are anomalous; low values indicate a typical filing.
ONE_SIDED_FEATURES = ("mix", "quantity")

# The standard normal distribution's interquartile range, and the 99th percentile of its absolute
# value.
NORMAL_IQR = 1.349
NORMAL_P99 = 2.576


def score_filing_anomalies(
    headers: DataFrame, lines: DataFrame, prior_weight: float = 10
) -> DataFrame:
    """Return one row per staged header, with a `<feature>_z` per feature and a combined `score`.

    - size: line count, including only lines of the header's form version
    - mix: rarity of the filing's service types within its peer group
    - quantity: largest deviation from the median quantity for the function and unit
    - season: how early or late in the filing season it was certified
    - delay: days from creation to certification

    A missing feature gets a z-score of 0. `main_reason` names the feature that contributes most,
    and `review_rank` is 1 for the highest score.

    Each group's quartiles are shrunk towards the global quartiles, which count as `prior_weight`
    observations. This stabilises small groups and barely affects large ones. `peers` is the group
    size.
    """
    filings = materialise(_with_features(headers, lines))
    return _with_rank(
        _with_anomaly_score(materialise(_with_z_scores(filings, prior_weight)))
    )


def _with_z_scores(filings: DataFrame, prior_weight: float) -> DataFrame:
    """Convert each feature to a robust z-score within the filing's peer group."""
    quartiles = F.struct(
        *(
            F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f)
            for f in FEATURE_MIN_SCALES
        )
    )
    non_null_counts = F.struct(
        *(F.count(feature).alias(feature) for feature in FEATURE_MIN_SCALES)
    )
    group_stats = filings.groupBy(*PEER_GROUP_COLUMNS).agg(
        F.count("*").alias("peers"),
        non_null_counts.alias("measured"),
        quartiles.alias("norms"),
    )
    return (
        join_on(filings, materialise(group_stats), null_safe=PEER_GROUP_COLUMNS)
        .withColumn("overall", filings.agg(quartiles).scalar())
        .select(
            *FILING_KEY,
            "billed_entity_name",
            "applicant_type",
            "peers",
            "line_items",
            *(
                _robust_z(feature, prior_weight).alias(f"{feature}_z")
                for feature in FEATURE_MIN_SCALES
            ),
        )
    )


def _with_anomaly_score(filings: DataFrame) -> DataFrame:
    """Combine the absolute z-scores, scaling each by its 99th percentile (at least `NORMAL_P99`).

    Without scaling, extreme outliers from mistyped quantities would dominate every other feature.
    """
    abs_z_scores = {feature: F.abs(f"{feature}_z") for feature in FEATURE_MIN_SCALES}
    scales = filings.agg(
        *(
            F.greatest(F.percentile_approx(z, 0.99), F.lit(NORMAL_P99))
            for z in abs_z_scores.values()
        )
    ).first()
    scaled_z_scores = {
        feature: z / scale for (feature, z), scale in zip(abs_z_scores.items(), scales)
    }
    top_contributor = F.greatest(
        *(
            F.struct(z.alias("part"), F.lit(name).alias("trait"))
            for name, z in scaled_z_scores.items()
        )
    )
    score = F.sqrt(sum(z * z for z in scaled_z_scores.values()))
    return filings.withColumns(
        {"main_reason": top_contributor["trait"], "score": score}
    )


def _with_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    created = parse_date_prefix("created_datetime")
    certified = parse_date_prefix("certified_datetime")
    year_offset = F.year(certified).cast("double") - F.col("funding_year")
    filings = materialise(
        headers.select(
            *VERSION_KEY,
            "billed_entity_name",
            "applicant_type",
            size_band().alias("size_band"),
            (year_offset * 365 + F.dayofyear(certified)).alias("season"),
            signed_log(F.datediff(certified, created)).alias("delay"),
        )
    )
    with_mix = filings.join(
        _compute_mix_surprisal(filings, lines), FILING_KEY, "left"
    ).fillna({"line_items": 0})
    features = join_on(
        with_mix,
        _compute_quantity_deviation(lines),
        FILING_KEY,
        "left",
        null_safe=["form_version"],
    )
    return features.withColumn("size", F.log1p("line_items"))


def _compute_mix_surprisal(filings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each filing's line count and the mean surprisal of its lines' service types.

    Type frequencies count filings rather than lines, so one very large filing cannot skew them.
    """
    line_counts = count_lines(lines, ["form_version", "service_type"])
    requests = join_on(line_counts, filings, FILING_KEY, null_safe=["form_version"])
    requests = materialise(
        requests.select(*FILING_KEY, *PEER_GROUP_COLUMNS, "service_type", "line_items")
    )
    type_counts = with_group_total(
        requests.groupBy(*PEER_GROUP_COLUMNS, "service_type").count(),
        "count",
        PEER_GROUP_COLUMNS,
    )
    surprisal = F.log(F.col("total") / F.col("count"))
    mean_surprisal = F.sum(surprisal * F.col("line_items")) / F.sum("line_items")
    return (
        lookup_join(
            requests, type_counts, null_safe=[*PEER_GROUP_COLUMNS, "service_type"]
        )
        .groupBy(*FILING_KEY)
        .agg(F.sum("line_items").alias("line_items"), mean_surprisal.alias("mix"))
    )


def _compute_quantity_deviation(lines: DataFrame) -> DataFrame:
    """Return each filing version's largest log-scale deviation of a quantity from its median."""
    item_key = ["function", "unit"]
    lines = lines.withColumn("amount", signed_log(decimal_number("quantity")))
    medians = lines.groupBy(*item_key).agg(
        F.percentile_approx("amount", 0.5, 1000).alias("usual")
    )
    with_medians = join_on(lines, materialise(medians), null_safe=item_key)
    deviation = F.abs(F.col("amount") - F.col("usual"))
    return with_medians.groupBy(*VERSION_KEY).agg(F.max(deviation).alias("quantity"))


def _robust_z(feature: str, prior_weight: float) -> Column:
    group_quartiles, global_quartiles, count = (
        F.col(name)[feature] for name in ("norms", "overall", "measured")
    )
    weight = F.try_divide(count, count + prior_weight)
    q1, median, q3 = (
        weight * group_quartiles[i] + (1 - weight) * global_quartiles[i]
        for i in range(3)
    )
    z = (F.col(feature) - median) / F.greatest(
        (q3 - q1) / NORMAL_IQR, F.lit(FEATURE_MIN_SCALES[feature])
    )
    return (
        F.greatest(z, F.lit(0.0)) if feature in ONE_SIDED_FEATURES else F.zeroifnull(z)
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add `review_rank` by counting higher scores, which avoids a single-partition sort."""
    score_counts = (
        scored.groupBy("score").count().withColumn("negated", -F.col("score"))
    )
    ranks = OrderedGroups.sized_for(score_counts, [], "negated").accumulate(
        score_counts, higher=sum_preceding(F.col("count"))
    )
    ranks = ranks.select("score", (F.zeroifnull("higher") + 1).alias("review_rank"))
    return lookup_join(scored, ranks, ["score"])
