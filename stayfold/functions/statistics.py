"""Hypothesis tests for proportions. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Beyond this z-score, the tail probability is lost to double-precision rounding.
_MAX_ABS_Z = 8
_SERIES_TERMS = 120


def two_proportion_z(
    base_successes: str, base_size: str, test_successes: str, test_size: str
) -> Column:
    """Return the pooled z statistic comparing the test group's rate with the base group's.

    The result is null if either group is empty, and 0 if all outcomes are identical.
    """
    pooled_rate = (
        f"(({base_successes} + {test_successes}) / ({base_size} + {test_size}))"
    )
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / {base_size} + 1 / {test_size}))"
    rate_diff = f"{test_successes} / {test_size} - {base_successes} / {base_size}"
    return expr(
        f"if({base_size} > 0 AND {test_size} > 0, coalesce(try_divide({rate_diff}, {std_error}), 0D), NULL)"
    )


def two_sided_p(z: str) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Uses the series from Marsaglia (2004, "Evaluating the Normal Distribution"), which is accurate
    to about 1e-15.
    """
    series = f"""aggregate(sequence({_SERIES_TERMS}, 1, -1), 1D,
                           (rest, n) -> 1 + rest * {z} * {z} / (2 * n + 1))"""
    central_probability = f"sqrt(2 / pi()) * exp(-{z} * {z} / 2) * abs({z}) * {series}"
    return expr(
        f"""CASE WHEN abs({z}) > {_MAX_ABS_Z} THEN 0D
                 WHEN {z} IS NOT NULL THEN greatest(1 - {central_probability}, 0D) END"""
    )
