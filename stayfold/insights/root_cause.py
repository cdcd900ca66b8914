"""Root cause analysis for rates and revenue: cohorts, change attribution and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from stayfold.functions.arithmetic import exact_mean, sum_or_zero, rounded_ratio
from stayfold.functions.columns import derive, alias_columns
from stayfold.functions.statistics import two_proportion_z
from stayfold.functions.text import format_boolean
from stayfold.metrics.registry import SLICERS
from stayfold.metrics.views import arrival_month
from stayfold.operators.ranks import with_row_no
from stayfold.operators.sets import aggregate_subsets
from stayfold.warehouse.catalog import load_wide_table

SEGMENT_DIMENSIONS = ("city", "property_type", "price_per_night_tag")
RANKED_METRICS = ("confirmation_rate", "total_gross_revenue")

BASELINE_DAYS = 28
# The two-sided normal quantile for a significance level of 0.001.
ANOMALY_Z_THRESHOLD = 3.2905


def aggregate_cohorts(wide_df: DataFrame) -> DataFrame:
    """Compute counts, rates and revenue for each non-null value of each slicer in a single pass."""
    unpivoted_df = derive(wide_df, is_superhost=format_boolean("is_superhost")).unpivot(
        ["booking_status", "total_amount"], list(SLICERS), "dimension_name", "cohort"
    )
    totals_df = (
        unpivoted_df.filter("cohort IS NOT NULL")
        .groupBy("dimension_name", "cohort")
        .agg(
            *alias_columns(
                attempts="count(*)",
                confirmed="count_if(booking_status = 'confirmed')",
                cancelled="count_if(booking_status = 'cancelled')",
                total_gross_revenue="CAST(sum(total_amount) AS decimal(38,2))",
                mean_booking_value=exact_mean("total_amount"),
            )
        )
    )
    return derive(
        totals_df,
        confirmation_rate=rounded_ratio("100 * confirmed", "attempts", 2),
        cancellation_rate=rounded_ratio("100 * cancelled", "attempts", 2),
    )


def get_top_and_bottom_cohorts(cohorts: DataFrame) -> DataFrame:
    """Return the best and worst cohort from ``aggregate_cohorts`` per dimension and ranked metric."""
    metric_structs = []
    for metric in RANKED_METRICS:
        sort_key = f"struct({metric} IS NULL, -{metric}, cohort)"
        summary_columns = alias_columns(
            metric=f"'{metric}'",
            dimension_name="dimension_name",
            best_cohort=f"min_by(cohort, {sort_key})",
            best_value=f"double(min_by({metric}, {sort_key}))",
            worst_cohort=f"max_by(cohort, {sort_key})",
            worst_value=f"double(max_by({metric}, {sort_key}))",
            cohorts="count(*)",
        )
        metric_structs.append(struct(*summary_columns))
    per_dimension_df = cohorts.groupBy("dimension_name").agg(
        *alias_columns(verdicts=array(*metric_structs))
    )
    return per_dimension_df.select(inline("verdicts"))


def compute_change_contributions(wide_df: DataFrame) -> DataFrame:
    """Attribute month-over-month changes in confirmation rate and revenue to segments.

    Each segment's values are emitted for their own month and, negated, for the next. Summing them
    gives the change even for segments that are present in only one of the two months.
    """
    finest_grain_df = (
        wide_df.filter("booking_date IS NOT NULL")
        .groupBy(arrival_month(), *SEGMENT_DIMENSIONS)
        .agg(
            *alias_columns(
                bookings="count(*)",
                confirmed="count_if(booking_status = 'confirmed')",
                revenue="sum(total_amount)",
            )
        )
    )
    sum_columns = alias_columns(
        bookings="sum(bookings)", confirmed="sum(confirmed)", revenue="sum(revenue)"
    )
    segments_df = aggregate_subsets(
        finest_grain_df, SEGMENT_DIMENSIONS, sum_columns, always=["booking_month"]
    )
    month_window = "OVER (PARTITION BY booking_month, sliced_by)"
    stacked_df = derive(
        segments_df, share=f"100 * confirmed / sum(bookings) {month_window}"
    ).selectExpr(
        "sliced_by",
        *SEGMENT_DIMENSIONS,
        "share",
        "revenue",
        "stack(2, booking_month, 1, add_months(booking_month, 1), -1) AS (booking_month, side)",
    )
    changes_df = stacked_df.groupBy(
        "booking_month", "sliced_by", *SEGMENT_DIMENSIONS
    ).agg(
        *alias_columns(
            contribution_pts="sum(side * share)",
            revenue_change=sum_or_zero("side * revenue"),
            _now="bool_or(side = 1)",
            _before="bool_or(side = -1)",
        )
    )
    return (
        derive(
            changes_df,
            _both=f"bool_or(_now) {month_window} AND bool_or(_before) {month_window}",
        )
        .filter("_both")
        .drop("_now", "_before", "_both")
    )


def detect_cancellation_anomalies(
    wide_df: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    z_threshold: float = ANOMALY_Z_THRESHOLD,
) -> DataFrame:
    """Z-test each city's cancellation rate per arrival day against its trailing baseline."""
    daily_df = (
        wide_df.dropna(subset=["city", "booking_date"])
        .groupBy("city", "booking_date")
        .agg(
            *alias_columns(
                bookings="count(*)",
                cancellations="count_if(booking_status = 'cancelled')",
            )
        )
    )
    baseline_window = f"""OVER (PARTITION BY city ORDER BY unix_date(booking_date)
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    z_score = two_proportion_z(
        "baseline_cancellations", "baseline_bookings", "cancellations", "bookings"
    )
    return (
        derive(
            daily_df,
            baseline_bookings=f"coalesce(sum(bookings) {baseline_window}, 0)",
            baseline_cancellations=f"coalesce(sum(cancellations) {baseline_window}, 0)",
        )
        .transform(derive, z_score=z_score)
        .transform(derive, is_anomaly=f"coalesce(abs(z_score) > {z_threshold}, false)")
    )


def cohort_confirmation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cohorts of five dimensions by confirmation rate to identify underperformers."""
    return _rank_cohorts(
        aggregate_cohorts(load_wide_table(spark, data_dir)), "confirmation_rate"
    ).drop("total_gross_revenue", "mean_booking_value")


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cohorts of five dimensions by revenue to identify the top contributors."""
    return _rank_cohorts(
        aggregate_cohorts(load_wide_table(spark, data_dir)), "total_gross_revenue"
    ).selectExpr(
        "dimension_name",
        "cohort",
        "total_gross_revenue",
        "mean_booking_value",
        "attempts AS booking_volume",
        "row_no",
    )


def best_and_worst_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst cohort of each dimension, by confirmation rate and by revenue."""
    return get_top_and_bottom_cohorts(
        aggregate_cohorts(load_wide_table(spark, data_dir))
    )


def metric_shift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly confirmation rate and revenue changes by city, type and price tier."""
    return compute_change_contributions(load_wide_table(spark, data_dir))


def cancellation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the arrival days on which a city's cancellation rate deviates from its baseline."""
    return detect_cancellation_anomalies(load_wide_table(spark, data_dir))


def _rank_cohorts(cohorts: DataFrame, metric: str) -> DataFrame:
    return with_row_no(cohorts, ["dimension_name"], f"{metric} DESC NULLS LAST, cohort")
