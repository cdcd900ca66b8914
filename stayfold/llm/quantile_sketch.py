"""DDSketch (Masson, Rim and Lee, 2019) as a DataFrame of value counts in logarithmic buckets.

Sketches merge by summing their counts, so merging across tasks, groups or days adds no error, and
quantile estimates are independent of row order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stayfold.functions.columns import derive, alias_columns

RELATIVE_ERROR = 0.01
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group, skipping nulls and clamping values to at least ``MIN_VALUE``."""
    bucket = expr(
        f"int(ceil(log({_BUCKET_GROWTH_FACTOR}D, greatest({value_col}, {MIN_VALUE}D)))) AS bucket"
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, bucket)
        .agg(*alias_columns(n="count(*)"))
    )


def merge(sketches: Sequence[DataFrame], group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, which may be coarser than their original grouping."""
    bucket_counts = (sketch.select(*group_cols, "bucket", "n") for sketch in sketches)
    return (
        reduce(DataFrame.union, bucket_counts)
        .groupBy(*group_cols, "bucket")
        .agg(*alias_columns(n="sum(n)"))
    )


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's count ``n`` and the named quantiles, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols)
    cdf = derive(
        sketches,
        reached=F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window),
        middle=f"2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D",
    )
    quantile_exprs = {
        name: f"min(if(reached >= {quantile}, middle, NULL))"
        for name, quantile in quantiles.items()
    }
    return cdf.groupBy(*group_cols).agg(*alias_columns(n="sum(n)", **quantile_exprs))
