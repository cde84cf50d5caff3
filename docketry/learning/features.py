"""Feature expressions shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.text import whole_number


def size_band() -> Column:
    """Bucket the applicant's site count on a log scale: 1 to 3, 4 to 15, 16 to 63 and so on."""
    return F.floor(F.log2(whole_number("number_of_eligible_entities")) / 2)


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform that is defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))
