"""Exception types that callers can handle separately, and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class StayfoldError(Exception):
    """Base class for all errors the library raises explicitly."""


class MissingColumnError(StayfoldError):
    """An input is missing a required column."""


class MissingTableError(StayfoldError):
    """A table was read before anything was written to it."""


class OutOfOrderError(StayfoldError):
    """Running a step out of order would cause the stored tables to skip others permanently."""


class DataQualityError(StayfoldError):
    """Data failed a quality check that must pass before the result is used."""


class MetricError(StayfoldError):
    """A metric definition or request references a name that is not governed."""


class ModelError(StayfoldError):
    """A model is missing from the registry or cannot be trained on the given data."""


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` missing from ``df``, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() not in existing_cols]


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Fail fast with ``MissingColumnError`` if ``df`` is missing any of ``columns``."""
    missing_cols = find_missing_columns(df, columns)
    if missing_cols:
        raise MissingColumnError(
            f"Missing required column {', '.join(missing_cols)} for {purpose}"
        )
