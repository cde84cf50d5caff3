"""Entity resolution: match organisations across entity numbers and name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import folded
from docketry.models.mart import in_latest_year, with_line_counts
from docketry.operators.edit_distance import find_similar_texts
from docketry.operators.graph import connected_components
from docketry.operators.joins import lookup_join
from docketry.operators.ranking import parse_sort_order
from docketry.runtime import materialise

IDENTIFIER_COLUMNS = ["ben_fcc_registration_number", "billed_entity_email"]
POSTCODE_COLUMNS = ["billed_entity_state", "billed_entity_zip"]


def resolve_organisations(raw_headers: DataFrame) -> DataFrame:
    """Group entity numbers transitively linked by shared identifiers, keyed by the smallest one.

    Empty and all-zero identifiers are placeholders and are ignored. Each entity is linked only to
    the smallest entity number with the same identifier, so the edge count stays linear even for
    widely shared identifiers.
    """
    entities = raw_headers.where(F.col("ben").isNotNull()).select(
        "ben", *IDENTIFIER_COLUMNS
    )
    entities = materialise(entities.distinct())
    identifiers = (
        entities.unpivot("ben", IDENTIFIER_COLUMNS, "kind", "value")
        .select(F.col("ben").alias("source"), "kind", folded("value").alias("value"))
        .where(F.col("value").rlike("[^0]"))
    )
    min_bens = identifiers.groupBy("kind", "value").agg(F.min("source").alias("target"))
    components = connected_components(
        lookup_join(identifiers, min_bens, ["kind", "value"])
    )
    members = (
        entities.select("ben")
        .distinct()
        .join(components.withColumnRenamed("node", "ben"), "ben", "left")
        .withColumn("component", F.coalesce("component", "ben"))
    )
    groups = members.groupBy("component").agg(
        F.min("ben").alias("group_ben"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def top_organisations(
    headers: DataFrame, lines: DataFrame, groups: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` groups from `resolve_organisations` by line count in the latest year."""
    is_latest_year = in_latest_year(headers)
    entity_totals = (
        with_line_counts(headers.where(is_latest_year), lines.where(is_latest_year))
        .groupBy("ben")
        .agg(F.count("*").alias("headers"), F.sum("line_items").alias("line_items"))
    )
    return (
        entity_totals.join(groups, "ben")
        .groupBy("group_ben")
        .agg(
            F.count("*").alias("filing_entities"),
            F.sum("headers").alias("headers"),
            F.sum("line_items").alias("line_items"),
        )
        .orderBy(parse_sort_order("-line_items", "group_ben"))
        .limit(k)
    )


def find_name_variants(raw_headers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find name pairs in the same postcode within `max_edits` edits, ignoring case and spacing."""
    normalised_name = F.regexp_replace(folded("name"), " +", " ")
    names = raw_headers.select(
        *POSTCODE_COLUMNS, F.col("billed_entity_name").alias("name")
    ).dropna()
    names = materialise(names.distinct().withColumn("text", normalised_name))

    name_counts = names.groupBy(*POSTCODE_COLUMNS, "text").count()
    exact_matches = name_counts.where(F.col("count") > 1).select(
        *POSTCODE_COLUMNS, "text", "text", F.lit(0)
    )
    pairs = find_similar_texts(
        name_counts.drop("count"), POSTCODE_COLUMNS, max_edits
    ).union(exact_matches)
    for side in ("a", "b"):
        original_names = names.toDF(*POSTCODE_COLUMNS, side, f"text_{side}")
        pairs = pairs.join(original_names, [*POSTCODE_COLUMNS, f"text_{side}"])
    return pairs.where((F.col("edits") > 0) | (F.col("a") < F.col("b"))).select(
        *POSTCODE_COLUMNS,
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        "edits",
    )
