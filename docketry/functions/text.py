"""Expressions for parsing, normalising and comparing the feed's free-text columns."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with \z because $ would also match before a trailing newline.
INTEGER_PATTERN = r"\A *[0-9]{1,9} *\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def whole_number(name: str) -> Column:
    """Parse one to nine ASCII digits as an int, ignoring surrounding spaces, or return null."""
    text = F.col(name)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def decimal_number(name: str) -> Column:
    """Parse digits with an optional minus sign and fraction as a double, or return null."""
    text = F.col(name)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def yes_or_no(name: str) -> Column:
    """Parse 'yes' or 'no' as a boolean, ignoring case. Return null for any other value."""
    lowercased = ascii_lower(F.col(name))
    return F.when(lowercased == "yes", True).when(lowercased == "no", False)


def is_empty(name: str) -> Column:
    """Check whether the column is null or an empty string."""
    return F.col(name).isNull() | (F.col(name) == "")


def is_blank(name: str) -> Column:
    """Check whether the column is null, empty or contains only spaces."""
    return F.col(name).isNull() | (F.trim(name) == "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster `lower` when the text is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def folded(name: str) -> Column:
    """Trim spaces and lowercase ASCII letters, for matching manually entered values."""
    return ascii_lower(F.trim(name))


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash string columns with SHA-256, so wide rows can be compared without shuffling them.

    The encoding distinguishes null from the empty string and preserves column boundaries.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
