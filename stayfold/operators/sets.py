"""Union DataFrames and aggregate over grouping sets."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stayfold.sources.inputs import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keeping_groups(rows: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Append a placeholder row for each of ``values``, with all other columns null.

    Grouping by ``column`` then yields a row for every value, even one absent from the data. Count
    another column instead of using ``count(*)`` to exclude the placeholders from the metrics.
    """
    dtype = rows.schema[column].dataType.simpleString()
    placeholders = [{column: value} for value in values]
    return union_all(
        [rows, create_literal_df(rows.sparkSession, placeholders, f"{column} {dtype}")]
    )


def aggregate_subsets(
    rows: DataFrame,
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
    always: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``always`` plus each non-empty subset of ``dimensions``, in one shuffle.

    ``sliced_by`` identifies the subset, distinguishing a null value from a rolled-up dimension.
    Each row is replicated per grouping set, so pre-aggregate the input to the finest grain.
    """
    grouping_sets = [
        [*always, *subset]
        for size in range(1, len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouped_names_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    sliced_by = expr(f"concat_ws(',', {grouped_names_sql}) AS sliced_by")
    return rows.groupingSets(grouping_sets, *always, *dimensions).agg(
        sliced_by, *aggregates
    )
