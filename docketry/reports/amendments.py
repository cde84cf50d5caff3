"""Reports on header and service line changes between original and amended filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.versions import amended_filings, get_latest_headers_for_version
from docketry.operators.joins import lookup_join
from docketry.operators.multisets import multiset_diff
from docketry.runtime import materialise
from docketry.schema import CURRENT, FILING_KEY, HEADER_COLUMNS, LINE_COLUMNS, ORIGINAL


def diff_header_fields(raw_headers: DataFrame) -> DataFrame:
    """Return one row per header field that differs between the original and current versions."""
    fields = [
        name for name in HEADER_COLUMNS if name not in (*FILING_KEY, "form_version")
    ]

    def get_field_values(version: str, alias: str) -> DataFrame:
        headers = get_latest_headers_for_version(raw_headers, version)
        return headers.select(*FILING_KEY, F.array(*fields).alias(alias))

    joined_df = get_field_values(ORIGINAL, "original").join(
        get_field_values(CURRENT, "current"), FILING_KEY
    )
    exploded_fields = F.inline(F.arrays_zip(F.lit(fields), "original", "current"))
    comparison_df = joined_df.select(
        *FILING_KEY,
        exploded_fields.alias("column_name", "original_value", "current_value"),
    )
    return comparison_df.where(
        ~F.col("original_value").eqNullSafe(F.col("current_value"))
    )


def line_changes(raw_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count kept, removed and added lines per amended filing. Edits count as removed and added."""
    amended_df = materialise(amended_filings(raw_headers))
    lines = lookup_join(
        lines.select(*LINE_COLUMNS), amended_df, FILING_KEY, "left_semi"
    )

    def get_lines_for_version(version: str) -> DataFrame:
        return lines.where(F.col("form_version") == version).drop("form_version")

    diff_df = multiset_diff(
        get_lines_for_version(ORIGINAL), get_lines_for_version(CURRENT), FILING_KEY
    )
    kept_count, removed_count, added_count = map(
        F.zeroifnull, ("kept", "removed", "added")
    )
    return amended_df.join(diff_df, FILING_KEY, "left").select(
        *FILING_KEY,
        (kept_count + removed_count).alias("original_lines"),
        (kept_count + added_count).alias("current_lines"),
        kept_count.alias("kept_lines"),
        removed_count.alias("removed_lines"),
        added_count.alias("added_lines"),
    )
