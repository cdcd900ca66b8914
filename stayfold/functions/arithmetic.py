"""Exact arithmetic on money and counts. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(
    dividend: str, divisor: str, scale: int, default: float | None = None
) -> Column:
    """Divide two amounts or counts, returning a double rounded half away from zero.

    Spark keeps six decimal places when dividing high-precision decimals, so double rounding can
    round up a value just below a half. Integer arithmetic avoids this. Returns ``default`` if the
    divisor is zero or either operand is null.
    """
    numerator = f"abs(CAST(({dividend}) AS decimal(29,2))) * {2 * 10**scale}"
    denominator = f"nullif(abs(CAST(({divisor}) AS decimal(29,2))), 0)"
    quotient = f"({numerator} + {denominator} - ({numerator} + {denominator}) % ({denominator} * 2)) / ({denominator} * 2)"
    sign = f"if((({dividend}) < 0) = (({divisor}) < 0), 1, -1)"
    # Adding zero normalizes -0.0 to 0.0.
    ratio = f"{sign} * double({quotient}) / {10**scale} + 0D"
    return expr(ratio if default is None else f"coalesce({ratio}, {float(default)}D)")


def sum_or_zero(amount: str) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(38,2))")


def exact_mean(amount: str) -> Column:
    """Compute the mean from an exact sum, returning null if there are no non-null values."""
    return expr(f"try_divide(double(sum({amount})), count({amount}))")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return expr(f"if(abs({value}) < double('Infinity'), {value}, NULL)")
