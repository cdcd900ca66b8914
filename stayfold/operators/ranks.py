"""Compute exact ranks and medians without collecting a group's values in one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayfold.functions.columns import alias_columns
from stayfold.operators.keyed import lookup
from stayfold.operators.running import running_sum, with_window_columns
from stayfold.sources.scratch import materialize


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return rank statistics for each group and distinct non-null value of ``column``.

    ``tied`` counts the rows with that value, ``at_or_below`` is the cumulative count up to and
    including it, and ``group_size`` counts the group's non-null values.
    """
    non_null_df = df.filter(f"{column} IS NOT NULL")
    counts_df = materialize(
        non_null_df.groupBy(*group_by, column).agg(*alias_columns(tied="count(*)")),
        "value-counts",
    )
    ranked_df = with_window_columns(
        counts_df, group_by, [column], {"at_or_below": running_sum("tied")}
    )
    return lookup(
        ranked_df,
        counts_df.groupBy(*group_by).agg(*alias_columns(group_size="sum(tied)")),
        group_by,
    )


def compute_group_medians(
    ranks_df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Compute each group's ``median`` as the mean of its middle values.

    ``ranks_df`` is the output of ``compute_value_ranks``.
    """
    middle_df = ranks_df.filter(
        "2 * at_or_below >= group_size AND 2 * (at_or_below - tied) <= group_size"
    )
    return middle_df.groupBy(*group_by).agg(
        *alias_columns(median=f"double(min({column}) + max({column})) / 2")
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute exact medians in one pass over ``df``, omitting columns that are all null or NaN."""
    if not columns:
        return {}
    numeric_df = df.selectExpr(
        *(f"nanvl(double({name}), NULL) AS {name}" for name in columns)
    )
    unpivoted_df = numeric_df.unpivot([], list(columns), "name", "value")
    medians_df = compute_group_medians(
        compute_value_ranks(unpivoted_df, ["name"], "value"), ["name"], "value"
    )
    return dict(medians_df.collect())


def with_row_no(df: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Add a 1-based ``row_no`` within each group of an aggregated report."""
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    return df.withColumn(
        "row_no", expr(f"row_number() OVER ({partition_clause} ORDER BY {order_by})")
    )
