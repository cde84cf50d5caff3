"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# The feed uses two timestamp formats: 2025-11-17 and 2025-11-17T10:00:00.000.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def feed_timestamp(name: str) -> Column:
    """Parse a timestamp in either feed format, or return null. A bare date means midnight."""
    text = F.col(name)
    suffix = F.when(text.rlike(rf"\A{DATE_PATTERN}{TIME_PATTERN}\z"), "Z").when(
        text.rlike(rf"\A{DATE_PATTERN}\z"), "T00:00:00Z"
    )
    return F.concat(text, suffix).try_cast("timestamp")


def parse_date_prefix(name: str) -> Column:
    """Parse the leading date, ignoring any trailing text. Return null if there is no valid date."""
    return F.regexp_substr(F.col(name), F.lit(rf"\A{DATE_PATTERN}")).try_cast("date")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))
