"""Filing versions. A filing is amended if it has both an original and a current header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.staging import header_preference_order, with_integer_year
from docketry.operators.ranking import first_per_key
from docketry.schema import CURRENT, FILING_KEY, ORIGINAL


def versions_seen(raw_headers: DataFrame) -> DataFrame:
    """Return `rows`, `has_original`, `has_current` and `amended` per application and year."""
    version = F.col("form_version")
    return (
        with_integer_year(raw_headers)
        .groupBy(*FILING_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(version.eqNullSafe(ORIGINAL)).alias("has_original"),
            F.bool_or(version.eqNullSafe(CURRENT)).alias("has_current"),
        )
        .withColumn("amended", F.col("has_original") & F.col("has_current"))
    )


def amended_filings(raw_headers: DataFrame) -> DataFrame:
    """Return the key and header count (`rows`) of each amended filing with a non-null key."""
    amended_df = versions_seen(raw_headers).where("amended").dropna(subset=FILING_KEY)
    return amended_df.select(*FILING_KEY, "rows")


def get_latest_headers_for_version(raw_headers: DataFrame, version: str) -> DataFrame:
    """Return the latest header of the given version for each filing with a non-null key."""
    headers = with_integer_year(raw_headers.where(F.col("form_version") == version))
    return first_per_key(
        headers.dropna(subset=FILING_KEY), FILING_KEY, header_preference_order(headers)
    )
