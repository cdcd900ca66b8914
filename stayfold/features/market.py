"""Features comparing a listing's price with its market as of the start of each month."""

from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import derive, alias_columns
from stayfold.functions.dates import period_start
from stayfold.operators.keyed import lookup
from stayfold.operators.ranks import compute_group_medians, compute_value_ranks
from stayfold.operators.skew import find_hot_keys, salted_lookup
from stayfold.sources.scratch import materialize
from stayfold.warehouse.catalog import Layers
from stayfold.warehouse.history import load_staged_history
from stayfold.warehouse.silver import LISTINGS


def build_monthly_market(history_df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the listing versions active at the start of each ``market_month`` in ``bookings``."""
    months = bookings.selectExpr("collect_set(market_month)").scalar()
    listings_df = derive(
        history_df.filter("city IS NOT NULL AND price_per_night > 0"), months=months
    )
    month_start_expr = "CAST(month AS timestamp_ntz)"
    active_months_expr = f"filter(months, month -> valid_from <= {month_start_expr} AND valid_to > {month_start_expr})"
    return listings_df.selectExpr(
        "listing_id",
        f"explode({active_months_expr}) AS market_month",
        "city",
        "accommodates",
        "price_per_night",
    )


def with_market_month(bookings: DataFrame) -> DataFrame:
    """Add ``market_month``, the first day of the month in which each silver booking was created."""
    return derive(bookings, market_month=period_start("created_at", "month"))


def compute_price_positions(market_df: DataFrame) -> DataFrame:
    """Compute each listing's price percentile and ratio to the median within its city and month.

    ``market_df`` should be the materialized output of ``build_monthly_market``.
    """
    group_cols = ["market_month", "city"]
    ranks_df = compute_value_ranks(market_df, group_cols, "price_per_night")
    price_stats_df = lookup(
        ranks_df,
        compute_group_medians(ranks_df, group_cols, "price_per_night"),
        group_cols,
    )
    return lookup(market_df, price_stats_df, [*group_cols, "price_per_night"]).select(
        "listing_id",
        *group_cols,
        "price_per_night",
        *alias_columns(
            city_median="median",
            price_to_median="double(price_per_night) / median",
            price_percentile="at_or_below / group_size",
        ),
    )


def market_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's listing price with its city's market as of the month it was created."""
    columns = ["booking_id", "listing_id", "created_at"]
    bookings = with_market_month(
        Layers(spark, data_dir).stored("silver_bookings", columns)
    )
    market_df = build_monthly_market(
        load_staged_history(spark, data_dir, LISTINGS), bookings
    )
    positions_df = compute_price_positions(materialize(market_df, "market"))
    join_key = "struct(listing_id, market_month)"
    joined_df = salted_lookup(
        derive(bookings, offer=join_key),
        derive(positions_df, offer=join_key).drop("listing_id", "market_month"),
        "offer",
        row_id="booking_id",
        hot=find_hot_keys(bookings, join_key),
    )
    return joined_df.drop("offer", "listing_id", "created_at")
