"""Parse booleans and numbers from free-form text. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_extract, regexp_replace

# Strings that parse as true.
TRUE_VALUES = ("true", "t", "1", "yes", "y")

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and line breaks."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normal_name(text: Column | str) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it."""
    return lower(strip_whitespace(text))


def parse_boolean(text: str) -> Column:
    """Return whether the normalized text is in ``TRUE_VALUES``, preserving nulls."""
    return normal_name(text).isin(*TRUE_VALUES)


def format_boolean(flag: str) -> Column:
    """Format a boolean as 'TRUE' or 'FALSE', preserving nulls."""
    return expr(f"CASE WHEN {flag} THEN 'TRUE' WHEN NOT {flag} THEN 'FALSE' END")


def parse_percent(text: str) -> Column:
    """Parse a percentage such as ``95``, ``9.5e1`` or `` 95 % ``, returning null if malformed."""
    return regexp_extract(
        text, rf"(?U)\A\s*+({_NUMBER_PATTERN})\s*+%*+\s*+\z", 1
    ).try_cast("double")
