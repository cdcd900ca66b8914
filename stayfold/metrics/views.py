"""Predefined views of the governed metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from stayfold.functions.columns import derive, alias_columns
from stayfold.functions.dates import TIME_GRAINS, period_start
from stayfold.metrics.registry import (
    GOVERNED_REGISTRY,
    SLICERS,
    TIME_DIMENSIONS,
    Measure,
)
from stayfold.operators.keyed import lookup
from stayfold.operators.sets import aggregate_subsets
from stayfold.sources.exports import export_csv
from stayfold.sources.scratch import materialize, resolve_output_dir
from stayfold.warehouse.catalog import load_wide_table
from stayfold.warehouse.gold import generate_spine_days

GRAIN_METRICS = (
    "total_revenue",
    "total_bookings",
    "cancellation_rate",
    "active_listings_count",
    "revenue_per_active_listing",
)
EXPLORER_METRICS = (
    "total_revenue",
    "total_bookings",
    "booking_confirmation_rate",
    "booking_conversion_rate",
    "cancellation_rate",
    "average_booking_value",
    "active_listings_count",
)
CUBE_METRICS = tuple(
    name for name in EXPLORER_METRICS if name != "booking_conversion_rate"
)

TOTAL_STATISTICS = (
    Measure("mean_total", "avg", "total_amount"),
    Measure("min_total", "min", "total_amount"),
    Measure("max_total", "max", "total_amount"),
)


def arrival_month() -> Column:
    """Return the first day of the arrival month, aliased as ``booking_month``."""
    return period_start("booking_date", "month").alias("booking_month")


def aggregate_by_city_and_month(wide_df: DataFrame) -> DataFrame:
    """Compute all governed metrics for each city and month of arrival."""
    return GOVERNED_REGISTRY.evaluate(
        wide_df, ["city", arrival_month()], list(GOVERNED_REGISTRY.metrics)
    )


def aggregate_all_grains(wide_df: DataFrame) -> DataFrame:
    """Compute metrics by price tier for each time dimension and grain in one scan of ``wide_df``.

    Bookings are pre-aggregated per listing and day. A listing is counted only on its first day in
    a period, so all measures become additive and no task holds the listings of every period.
    """
    days = array(*(period_start(dimension, "day") for dimension in TIME_DIMENSIONS))
    measures = GOVERNED_REGISTRY.measures_of(GRAIN_METRICS)
    partition_keys = ("listing_id", "price_per_night_tag", "_time")
    daily_df = (
        wide_df.select("*", posexplode(days).alias("_time", "_day"))
        .groupBy(*partition_keys, "_day")
        .agg(
            *(
                measure.column()
                for measure in measures
                if measure.name != "distinct_listings"
            )
        )
        .selectExpr(
            "*",
            f"lag(_day) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY _day) _before",
        )
    )
    period_starts = array(*(period_start("_day", grain) for grain in TIME_GRAINS))
    is_first_in_period = (
        "listing_id IS NOT NULL AND coalesce(_before < period_start, true)"
    )
    totals_df = (
        daily_df.select("*", posexplode(period_starts).alias("_grain", "period_start"))
        .transform(derive, distinct_listings=f"int({is_first_in_period})")
        .groupBy(
            "_time",
            "_grain",
            "period_start",
            *alias_columns(price_tier="price_per_night_tag"),
        )
        .agg(*(measure.summed() for measure in measures))
    )
    labels = alias_columns(
        time_dimension=lit(list(TIME_DIMENSIONS))[col("_time")],
        time_grain=lit(list(TIME_GRAINS))[col("_grain")],
    )
    return (
        GOVERNED_REGISTRY.finish(totals_df, GRAIN_METRICS)
        .select(*labels, "*")
        .drop("_time", "_grain")
    )


def aggregate_on_time_spine(wide_df: DataFrame) -> DataFrame:
    """Compute metrics per city and time spine day, zero-filling totals on days without arrivals."""
    metrics = ["total_bookings", "total_revenue", "cancellation_rate"]
    group_columns = [*alias_columns(date_day="booking_date"), "city"]
    daily_df = materialize(
        GOVERNED_REGISTRY.evaluate(
            wide_df.filter("city IS NOT NULL"), group_columns, metrics
        ),
        "daily",
    )
    spine_df = daily_df.select("city").distinct().select(generate_spine_days(), "city")
    return derive(
        lookup(spine_df, daily_df, ["date_day", "city"]),
        total_bookings="coalesce(total_bookings, 0)",
        total_revenue="coalesce(total_revenue, 0)",
    )


def build_slicer_cube(wide_df: DataFrame) -> DataFrame:
    """Compute metrics for every combination of slicers.

    All bookings of a listing share the same slicer values, so pre-aggregating per listing makes
    even the distinct listing count additive.
    """
    per_listing_df = GOVERNED_REGISTRY.measure(
        wide_df, [*SLICERS, "listing_id"], CUBE_METRICS
    )
    sum_exprs = [
        measure.summed() for measure in GOVERNED_REGISTRY.measures_of(CUBE_METRICS)
    ]
    cube_df = GOVERNED_REGISTRY.finish(
        aggregate_subsets(per_listing_df, SLICERS, sum_exprs), CUBE_METRICS
    )
    return cube_df.select("sliced_by", *SLICERS, *CUBE_METRICS)


def metrics_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ten governed metrics by city and month of arrival."""
    return aggregate_by_city_and_month(load_wide_table(spark, data_dir))


def metrics_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by price tier from day to year grain, by arrival and by booking time."""
    return aggregate_all_grains(load_wide_table(spark, data_dir))


def measures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures and booking total statistics by country and host response band."""
    measures = (*GOVERNED_REGISTRY.measures.values(), *TOTAL_STATISTICS)
    grouped = load_wide_table(spark, data_dir).groupBy("country", "response_rate_band")
    return grouped.agg(*(measure.column() for measure in measures))


def daily_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city's daily metrics to the time spine, so days without arrivals show as zeros."""
    return aggregate_on_time_spine(load_wide_table(spark, data_dir))


def metric_explorer_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the explorer's metrics by city and property type as CSV, and read the export back."""
    wide_df = load_wide_table(spark, data_dir)
    metrics_df = GOVERNED_REGISTRY.evaluate(
        wide_df, ["city", "property_type"], EXPLORER_METRICS
    )
    return export_csv(
        metrics_df, resolve_output_dir(spark, output_dir), "metric_explorer"
    )


def metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the explorer's metrics for every combination of one to five slicers."""
    return build_slicer_cube(load_wide_table(spark, data_dir))
