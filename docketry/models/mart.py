"""The mart, which joins staged headers to their lines, and cheaper alternatives to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.models.staging import stage_lines
from docketry.operators.joins import join_on, lookup_join
from docketry.runtime import union_all
from docketry.schema import (
    FILING_KEY,
    MART_COLUMNS,
    MART_HEADER_COLUMNS,
    MART_LINE_COLUMNS,
)


def build_mart(
    headers: DataFrame, lines: DataFrame, match_version: bool = False
) -> DataFrame:
    """Return one row per line with a staged header, plus one row per header with no lines.

    An amendment repeats its lines, so by default an amended filing's lines appear once per
    version. With `match_version`, only the lines of the header's version are included.

    Full line rows are read once, for an inner join that can split a skewed filing across tasks.
    An outer join could not be split, so headers without lines come from an anti join on the keys
    alone. Both are shuffle hash joins and avoid a sort: the first builds on the headers, the
    second on the line keys. `headers` is read twice, so it should be a stored table.
    """
    version_cols = ["form_version"] if match_version else []
    lines = lines.select(*FILING_KEY, *version_cols, *MART_LINE_COLUMNS)
    headers = headers.select(*MART_HEADER_COLUMNS)
    matched = lookup_join(
        lines, headers.hint("shuffle_hash"), FILING_KEY, null_safe=version_cols
    )
    line_keys = lines.select(*FILING_KEY, *version_cols).distinct().hint("shuffle_hash")
    unmatched_headers = join_on(
        headers, line_keys, FILING_KEY, "left_anti", null_safe=version_cols
    )
    return union_all([matched, unmatched_headers]).select(*MART_COLUMNS)


def build_latest_year_mart(headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Build the mart for the latest funding year in the staged headers, using raw lines."""
    latest_year = F.lit(headers.agg(F.max("funding_year")).first()[0]).cast("int")
    is_latest = F.col("funding_year") == latest_year
    # Year parsing cannot be pushed down to the scan, but a substring filter on its digits can.
    candidate_lines = raw_lines.where(
        F.col("funding_year").contains(latest_year.cast("string"))
    )
    return build_mart(
        headers.where(is_latest), stage_lines(candidate_lines).where(is_latest)
    )


def count_lines(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count lines as `line_items`, grouped by filing and the line columns in `group_cols`."""
    return lines.groupBy(*FILING_KEY, *group_cols).agg(F.count("*").alias("line_items"))


def with_line_counts(
    headers: DataFrame,
    lines: DataFrame,
    group_cols: Sequence[str] = (),
    match_version: bool = False,
) -> DataFrame:
    """Return a pre-aggregated mart: each header with its `line_items` count per `group_cols`.

    A header without lines gets one row with a count of 0. Aggregating before the join shuffles
    counts instead of lines and removes the skew from filings with very many lines. The shuffle
    hash join keeps only the counts in memory and streams the headers without sorting them.
    """
    version_cols = ["form_version"] if match_version else []
    counts = count_lines(lines, [*version_cols, *group_cols]).hint("shuffle_hash")
    joined = join_on(headers, counts, FILING_KEY, "left", null_safe=version_cols)
    return joined.fillna({"line_items": 0})


def matched_line_counts(
    headers: DataFrame, lines: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like `with_line_counts`, but exclude headers that have no lines."""
    return count_lines(lines, group_cols).join(headers, FILING_KEY)


def in_latest_year(headers: DataFrame) -> Column:
    """Return a predicate for the staged headers' latest year. It allows partition pruning."""
    return F.col("funding_year") == headers.agg(F.max("funding_year")).scalar()
