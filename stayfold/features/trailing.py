"""Trailing-window features per listing, host and city, as of each booking's creation time.

Cancellations are windowed by cancellation time rather than booking creation time. This prevents
target leakage, but means that a cancellation rate can exceed 1.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stayfold.functions.columns import derive
from stayfold.operators.temporal import TrailingSum, with_trailing_totals

WINDOW_DAYS = 30

_with_trailing_booking_totals = partial(
    with_trailing_totals, time="booking_created_at", row_id="booking_id"
)


def get_listing_feature_names(days: int) -> tuple[str, str, str]:
    """Return the column names for trailing bookings, cancellations and cancellation rate."""
    prefix = f"trailing_{days}d"
    return (
        f"{prefix}_listing_bookings",
        f"{prefix}_listing_cancellations",
        f"{prefix}_cancellation_rate",
    )


TRAILING_FEATURES = get_listing_feature_names(WINDOW_DAYS)


def with_cancellation_rate(df: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Add the ratio of trailing cancellations to trailing bookings, or 0 with no bookings."""
    bookings_col, cancellations_col, rate_col = get_listing_feature_names(days)
    return derive(
        df,
        **{rate_col: f"coalesce(try_divide({cancellations_col}, {bookings_col}), 0D)"},
    )


def with_listing_history(
    bookings: DataFrame, periods: Sequence[int] = (WINDOW_DAYS,), wanted: str = "true"
) -> DataFrame:
    """Return bookings matching ``wanted`` with trailing listing features per period (in days)."""
    aggregations = []
    for days in periods:
        bookings_col, cancellations_col, _ = get_listing_feature_names(days)
        aggregations.append(TrailingSum(bookings_col, "booking_created_at", days))
        aggregations.append(TrailingSum(cancellations_col, "cancelled_at", days))
    history_df = _with_trailing_booking_totals(
        bookings, "listing_id", aggregations, wanted=wanted
    )
    for days in periods:
        history_df = with_cancellation_rate(history_df, days)
    return history_df


def compute_host_and_city_history(
    bookings: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute trailing host volume, host mean lead time and city demand for each booking."""
    lead_days_expr = "datediff(booking_date, date(booking_created_at))"
    host_aggs = [
        TrailingSum("host_bookings", "booking_created_at", days),
        TrailingSum("host_cancellations", "cancelled_at", days),
        TrailingSum("lead_days", "booking_created_at", days, lead_days_expr),
        TrailingSum(
            "leads", "booking_created_at", days, "int(booking_date IS NOT NULL)"
        ),
    ]
    city_aggs = [TrailingSum("city_bookings", "booking_created_at", days)]
    host_df = _with_trailing_booking_totals(bookings, "host_id", host_aggs).selectExpr(
        "booking_id",
        "host_bookings",
        "host_cancellations",
        "try_divide(lead_days, leads) AS host_mean_lead_days",
    )
    city_df = _with_trailing_booking_totals(bookings, "city", city_aggs).select(
        "booking_id", "city_bookings"
    )
    return host_df.join(city_df, "booking_id")
