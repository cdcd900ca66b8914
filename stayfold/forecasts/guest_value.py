"""Forecast each guest's spend in the year after their first booking, using only that booking.

Staged bookings have no guest identifier, so the caller must first join ``guest_id`` from its source
system onto the wide table.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from stayfold.errors import require_columns
from stayfold.features.engineering import with_engineered_features
from stayfold.forecasts.regression import fit_predict_poisson
from stayfold.functions.arithmetic import sum_or_zero
from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.keyed import lookup
from stayfold.sources.scratch import materialize

HORIZON_DAYS = 365
# Hold out one in N guests with a full year of history to measure forecast error.
HOLDOUT_MODULUS = 5

_TRIP_COLUMNS = (
    "booking_created_at",
    "booking_id",
    "booking_date",
    "total_amount",
    "price_per_night",
    "accommodates",
    "room_type",
)
_FEATURE_EXPRS = {
    "log_total": "log1p(greatest(total_amount, 0))",
    "log_price": "log1p(greatest(price_per_night, 0))",
    "log_party": "log1p(greatest(accommodates, 0))",
    "whole_home": "if(room_type = 'Entire home', 1, 0)",
}
_FEATURES = (
    "lead_time_log",
    "is_weekend_arrival",
    "arrival_month_sin",
    "arrival_month_cos",
)


def get_first_bookings(trips_df: DataFrame) -> DataFrame:
    """Return each guest's first booking with their confirmed spend over the following year.

    ``observed_spend`` is null until that year has elapsed. ``trips_df`` is read multiple times.
    """
    require_columns(
        trips_df, ["guest_id", "booking_status", *_TRIP_COLUMNS], "guest value"
    )
    valid_df = trips_df.dropna(subset=["guest_id", "booking_created_at"])
    first_trip_expr = f"min(struct({', '.join(_TRIP_COLUMNS)}))"
    first_bookings_df = derive(
        valid_df.groupBy("guest_id")
        .agg(*alias_columns(trip=first_trip_expr))
        .select("guest_id", "trip.*"),
        year_end=f"booking_created_at + INTERVAL {HORIZON_DAYS} DAYS",
    )
    horizons_df = first_bookings_df.selectExpr(
        "guest_id", "booking_id AS first_id", "year_end"
    )
    spend_df = (
        valid_df.filter("booking_status = 'confirmed' AND total_amount > 0")
        .transform(lookup, horizons_df, ["guest_id"])
        .filter("booking_id != first_id AND booking_created_at < year_end")
        .groupBy("guest_id")
        .agg(*alias_columns(spend=sum_or_zero("total_amount")))
    )
    max_created_at = valid_df.selectExpr("max(booking_created_at)").scalar()
    joined_df = derive(
        lookup(first_bookings_df, spend_df, ["guest_id"]), now=max_created_at
    )
    return derive(
        joined_df, observed_spend="if(year_end <= now, coalesce(spend, 0), NULL)"
    ).drop("spend", "now", "year_end")


def forecast_guest_value(trips_df: DataFrame) -> DataFrame:
    """Return one row per guest with ``forecast_spend`` and a ``role`` of train, holdout or open."""
    role_expr = f"""CASE WHEN observed_spend IS NULL THEN 'open'
                    WHEN pmod(xxhash64(guest_id), {HOLDOUT_MODULUS}) = 0 THEN 'holdout'
                    ELSE 'train' END"""
    first_bookings_df = materialize(get_first_bookings(trips_df), "guests")
    features_df = derive(
        with_engineered_features(first_bookings_df), **_FEATURE_EXPRS, role=role_expr
    )
    assembler = VectorAssembler(
        inputCols=[*_FEATURE_EXPRS, *_FEATURES], outputCol="features"
    )
    train_df = features_df.filter("role = 'train'")
    return fit_predict_poisson(
        features_df, train_df, assembler, "observed_spend"
    ).selectExpr(
        "guest_id",
        "booking_id AS first_booking_id",
        "booking_created_at AS first_booked_at",
        "role",
        "observed_spend",
        "estimate AS forecast_spend",
    )
