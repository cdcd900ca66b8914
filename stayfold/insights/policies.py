"""Causal effect estimates for city-wide policies, where no A/B test is possible.

Bookings are pre-aggregated by city and day, and each policy is exploded to one row per day in its
analysis window. This allows an equi-join whose size does not grow with the number of bookings.
"""

from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import derive, alias_columns
from stayfold.kernels.blend import fit_donor_blend
from stayfold.operators.keyed import lookup
from stayfold.sources.inputs import read_input
from stayfold.warehouse.catalog import load_wide_table

COMPARISON_DAYS = 90

PERIOD_DAYS = 28
PRE_PERIODS = 10
POST_PERIODS = 3

_SYNTHETIC_CONTROL_SCHEMA = (
    "policy_id bigint, donor_city string, weight double, pre_rmse double,"
    " treated_post_rate double, effect double"
)


def compute_difference_in_differences(
    wide_df: DataFrame, policies_df: DataFrame, days: int = COMPARISON_DAYS
) -> DataFrame:
    """Compute each treated city's change in confirmation rate minus that of all untreated cities."""
    daily_arms_df = (
        _aggregate_by_city_day(wide_df, policies_df)
        .groupBy("day", *alias_columns(treated_city="if(has_policy, city, NULL)"))
        .agg(*alias_columns(bookings="sum(bookings)", confirmed="sum(confirmed)"))
    )
    policy_days_df = _explode_policy_days(policies_df, -days, days).selectExpr(
        "*", "explode(array(policy_city, NULL)) AS treated_city"
    )
    is_treated = "treated_city IS NOT NULL"
    is_control = "treated_city IS NULL"

    def confirmation_rate_sql(arm_condition: str, period_condition: str) -> str:
        filter_clause = f"FILTER (WHERE {arm_condition} AND {period_condition})"
        return f"100 * sum(confirmed) {filter_clause} / sum(bookings) {filter_clause}"

    rates_df = (
        lookup(policy_days_df, daily_arms_df, ["day", "treated_city"])
        .groupBy("policy_id")
        .agg(
            *alias_columns(
                treated_bookings=f"coalesce(sum(bookings) FILTER (WHERE {is_treated}), 0)",
                control_bookings=f"coalesce(sum(bookings) FILTER (WHERE {is_control}), 0)",
                treated_pre=confirmation_rate_sql(is_treated, "day_no < 0"),
                treated_post=confirmation_rate_sql(is_treated, "day_no >= 0"),
                control_pre=confirmation_rate_sql(is_control, "day_no < 0"),
                control_post=confirmation_rate_sql(is_control, "day_no >= 0"),
            )
        )
    )
    return derive(
        rates_df,
        effect_pts="(treated_post - treated_pre) - (control_post - control_pre)",
    )


def fit_synthetic_control(wide_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Compare each treated city with a weighted mean of untreated cities fitted on the pre-period.

    Only cities with bookings in every period are included. Each policy is fitted on one row of
    period rates per city.
    """
    policy_days_df = _explode_policy_days(
        policies_df, -PRE_PERIODS * PERIOD_DAYS, POST_PERIODS * PERIOD_DAYS
    )
    period_rates_df = (
        policy_days_df.join(_aggregate_by_city_day(wide_df, policies_df), "day")
        .where("city = policy_city OR has_policy IS NULL")
        .groupBy(
            "policy_id",
            "city",
            *alias_columns(
                is_treated="city = policy_city", period=f"floor(day_no / {PERIOD_DAYS})"
            ),
        )
        .agg(*alias_columns(rate="sum(confirmed) / sum(bookings)"))
    )
    series_df = (
        period_rates_df.groupBy("policy_id", "city", "is_treated")
        .agg(
            *alias_columns(rates="sort_array(collect_list(struct(period, rate))).rate")
        )
        .where(f"size(rates) = {PRE_PERIODS + POST_PERIODS}")
        .transform(
            derive,
            before=f"slice(rates, 1, {PRE_PERIODS})",
            after=f"slice(rates, {PRE_PERIODS + 1}, {POST_PERIODS})",
        )
    )
    return (
        series_df.drop("rates")
        .groupBy("policy_id")
        .applyInPandas(fit_donor_blend, _SYNTHETIC_CONTROL_SCHEMA)
    )


def policy_diff_in_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city policy's effect on the confirmation rate by difference in differences."""
    policies_df = read_input(spark, data_dir, "market_policies")
    return compute_difference_in_differences(
        load_wide_table(spark, data_dir), policies_df
    )


def policy_synthetic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city policy's effect against a synthetic control of untreated cities."""
    policies_df = read_input(spark, data_dir, "market_policies")
    return fit_synthetic_control(load_wide_table(spark, data_dir), policies_df)


def _aggregate_by_city_day(wide_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Count bookings by city and creation date. ``has_policy`` is true if treated, else null."""
    daily_df = (
        wide_df.dropna(subset=["city", "booking_created_at"])
        .groupBy("city", *alias_columns(day="date(booking_created_at)"))
        .agg(
            *alias_columns(
                bookings="count(*)", confirmed="count_if(booking_status = 'confirmed')"
            )
        )
    )
    return lookup(
        daily_df,
        policies_df.selectExpr("city", "true AS has_policy").distinct(),
        ["city"],
    )


def _explode_policy_days(
    policies_df: DataFrame, start_day: int, end_day: int
) -> DataFrame:
    """Return one row per policy and ``day_no`` in ``[start_day, end_day)``; 0 is its start date."""
    return (
        policies_df.dropna(subset=["city", "start_date"])
        .selectExpr("*", f"explode(sequence({start_day}, {end_day - 1})) AS day_no")
        .selectExpr(
            "policy_id",
            "city policy_city",
            "day_no",
            "date_add(start_date, day_no) day",
        )
    )
