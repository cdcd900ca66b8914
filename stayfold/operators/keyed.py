"""Deduplicate, join and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row for each key, sorted by ``order_by`` descending with nulls last.

    Spark plans this as a window group limit that keeps one row per key in every map task, so only
    a few rows are shuffled even for a hot key.
    """
    order_sql = ", ".join(f"{name} DESC NULLS LAST" for name in order_by)
    rank = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql})"
    )
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def join_by_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``rows``.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small at runtime, and otherwise
    splits skewed partitions. It can only split them when both join sides come directly from a
    shuffle. Null-safe keys ensure that: with plain equality, a ``table`` that was just grouped by
    the same keys would skip its shuffle, and one task would get all of a hot key's rows.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` that has at most one row per key."""
    return join_by_key(rows, table, keys, "left")


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``keys_df``."""
    return join_by_key(rows, keys_df.select(*keys).distinct(), keys, "left_semi")


def replace_by_key(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``stored`` with ``changes`` upserted by ``keys``."""
    unchanged_df = join_by_key(stored, changes.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(changes, allowMissingColumns=True)
