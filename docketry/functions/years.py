"""Parsing of the feed's funding year string, and the minimum-year filter applied by loads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.text import is_empty, whole_number

MISSING_YEAR = "missing_year"
MALFORMED_YEAR = "malformed_year"
BELOW_FLOOR = "below_floor"
AT_OR_ABOVE_FLOOR = "at_or_above"
YEAR_CLASSES = (MISSING_YEAR, MALFORMED_YEAR, BELOW_FLOOR, AT_OR_ABOVE_FLOOR)


def funding_year() -> Column:
    """Parse `funding_year` as an int, or return null if it is not a number."""
    return whole_number("funding_year")


def has_malformed_year() -> Column:
    """Check whether `funding_year` is non-empty but cannot be parsed as a number."""
    return ~is_empty("funding_year") & funding_year().isNull()


def year_class(min_year: int | None) -> Column:
    """Classify a record into one of `YEAR_CLASSES`. All records pass if `min_year` is None or 0."""
    if not min_year:
        return F.lit(AT_OR_ABOVE_FLOOR)
    return (
        F.when(funding_year() >= min_year, AT_OR_ABOVE_FLOOR)
        .when(funding_year() < min_year, BELOW_FLOOR)
        .when(is_empty("funding_year"), MISSING_YEAR)
        .otherwise(MALFORMED_YEAR)
    )


def meets_year_floor(min_year: int | None) -> Column:
    """Check whether the record passes a load's minimum-year filter."""
    return funding_year() >= min_year if min_year else F.lit(True)
