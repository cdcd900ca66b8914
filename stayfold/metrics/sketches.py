"""Approximate metrics from mergeable sketches, for dashboards where exact values are too costly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from stayfold.functions.columns import alias_columns
from stayfold.functions.dates import period_start
from stayfold.metrics.views import arrival_month
from stayfold.warehouse.catalog import load_wide_table

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors away.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

SUPPLY_GRAINS = ("month", "quarter", "year")
RATE_PERCENTILES = (25, 50, 75, 95)


def estimate_supply(wide_df: DataFrame) -> DataFrame:
    """Estimate distinct listings and hosts per city and period by merging monthly HLL sketches."""
    monthly_df = (
        wide_df.filter("booking_date IS NOT NULL")
        .groupBy("city", arrival_month())
        .agg(
            *alias_columns(
                bookings="count(*)",
                listings=f"hll_sketch_agg(listing_id, {HLL_LOG_REGISTERS})",
                hosts=f"hll_sketch_agg(host_id, {HLL_LOG_REGISTERS})",
            )
        )
    )
    period_starts = array(
        *(period_start("booking_month", grain) for grain in SUPPLY_GRAINS)
    )
    periods = explode(map_from_arrays(lit(list(SUPPLY_GRAINS)), period_starts))
    return (
        monthly_df.select("*", periods.alias("time_grain", "period_start"))
        .groupBy("city", "time_grain", "period_start")
        .agg(
            *alias_columns(
                total_bookings="sum(bookings)",
                active_listings="hll_sketch_estimate(hll_union_agg(listings))",
                active_hosts="hll_sketch_estimate(hll_union_agg(hosts))",
            )
        )
    )


def estimate_rates(wide_df: DataFrame) -> DataFrame:
    """Estimate booked nightly price percentiles per city and month. Each is an observed price."""
    fractions = [percentile / 100 for percentile in RATE_PERCENTILES]
    price_percentiles = percentile_approx("price_per_night", fractions, RANK_ACCURACY)
    percentile_exprs = [f"prices[{i}] AS p{p}" for i, p in enumerate(RATE_PERCENTILES)]
    return (
        wide_df.filter(
            "city IS NOT NULL AND booking_date IS NOT NULL AND price_per_night > 0"
        )
        .groupBy("city", arrival_month())
        .agg(*alias_columns(bookings="count(*)", prices=price_percentiles))
        .selectExpr("city", "booking_month", "bookings", *percentile_exprs)
    )


def approx_active_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active listings and hosts of each city by month, quarter and year."""
    return estimate_supply(load_wide_table(spark, data_dir))


def approx_market_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of booked nightly prices per city and month."""
    return estimate_rates(load_wide_table(spark, data_dir))
