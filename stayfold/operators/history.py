"""Slowly changing dimension (SCD) Type 2 history: every row version with its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from stayfold.functions.columns import derive
from stayfold.operators.running import next_value, running_sum, with_window_columns

# Sentinel ``valid_to`` that marks the current version.
OPEN_VALID_TO = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"


def with_scd2_columns(
    versions_df: DataFrame, key: str, spread_like: DataFrame | None = None
) -> DataFrame:
    """Add ``version_no``, ``valid_to`` and ``is_current`` to rows unique by key and ``valid_from``.

    See ``with_window_columns`` for ``spread_like``.
    """
    columns = {"valid_to": next_value("valid_from"), "version_no": running_sum("1")}
    return derive(
        with_window_columns(versions_df, [key], ["valid_from"], columns, spread_like),
        version_no="int(version_no)",
        is_current="valid_to IS NULL",
        valid_to=f"coalesce(valid_to, {OPEN_VALID_TO})",
    )


def as_current_versions(source_df: DataFrame) -> DataFrame:
    """Mark rows that have a ``valid_from`` as current by setting an open-ended ``valid_to``."""
    return derive(source_df, valid_to=OPEN_VALID_TO)


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history_df.filter(f"valid_to = {OPEN_VALID_TO}")


def compute_snapshot_changes(
    history_df: DataFrame, source_df: DataFrame, key: str, *, null_keys: bool = True
) -> DataFrame:
    """Return the new and expired versions to upsert into ``history_df`` for a source snapshot.

    ``source_df`` must have one row per key. A row creates a version if its key is new or its
    ``valid_from`` is strictly later than that of the current version, which expires at that time.
    If the source has no null keys, pass ``null_keys=False`` to avoid reshuffling a join side that
    is already partitioned by key.
    """
    aliases = {
        name: f"_stored_{name}" for name in history_df.columns if name != "valid_to"
    }
    current_df = (
        get_current_versions(history_df)
        .selectExpr(*aliases, "true AS _is_stored")
        .withColumnsRenamed(aliases)
    )
    new_version_sql = f"struct({', '.join(history_df.columns)})"
    stored_version_sql = f"struct({', '.join(f'{aliases.get(name, name)} AS {name}' for name in history_df.columns)})"
    join_condition = expr(f"{key} {'<=>' if null_keys else '='} {aliases[key]}")
    expired_version = col("stored").withField("valid_to", col("opened.valid_from"))
    return (
        as_current_versions(source_df.join(current_df, join_condition, "left"))
        .selectExpr(
            f"{new_version_sql} AS opened",
            f"if(_is_stored, {stored_version_sql}, NULL) AS stored",
        )
        .filter("stored IS NULL OR opened.valid_from > stored.valid_from")
        .select(explode(array("opened", expired_version)).alias("version"))
        .filter("version IS NOT NULL")
        .select("version.*")
    )
