"""Predict host churn and the associated revenue at risk.

The full history is bucketed into 90-day periods, counting back from an as-of date. A host is
active at the end of a period if they had a booking in the preceding year, and has churned if they
have none in the next period. The model is trained on earlier period-end snapshots, evaluated on the
latest snapshot with a known outcome, and then used to score the current snapshot.
"""

import statistics
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, to_date

from stayfold.errors import ModelError
from stayfold.features.engineering import DEFAULT_RESPONSE_RATE
from stayfold.forecasts.regression import fit_predict_logistic
from stayfold.functions.arithmetic import sum_or_zero
from stayfold.functions.columns import derive, alias_columns
from stayfold.models.evaluation import classifier_report
from stayfold.operators.keyed import lookup
from stayfold.sources.inputs import read_input
from stayfold.sources.scratch import materialize
from stayfold.warehouse.catalog import Layers

PERIOD_DAYS = 90
PERIODS_PER_YEAR = 4
# Snapshots are indexed by the number of periods before the as-of date.
PRESENT, TEST_SNAPSHOT = 0, 1
HIGH_VALUE_QUANTILE = 0.8
TRADING_DAY_MIN_VOLUME_RATIO = 0.25
MIN_DAILY_BOOKINGS = 3

_FEATURE_EXPRS = {
    "volume": "log1p(year_bookings)",
    "pace_change": "log1p(recent_bookings) - log1p(earlier_bookings)",
    "quiet_time": "log1p(days_since_booking)",
    "cancelled_share": "year_cancellations / year_bookings",
    "responsiveness": "response_rate / 100",
    "responsiveness_change": "response_change / 100",
}


def get_last_trading_day(wide_df: DataFrame) -> date:
    """Return the latest day with enough booking volume, so that outlier timestamps are ignored."""
    daily_counts = (
        wide_df.groupBy(to_date("booking_created_at")).count().dropna().collect()
    )
    if not daily_counts:
        raise ModelError("Host churn needs bookings with a time")
    min_count = max(
        TRADING_DAY_MIN_VOLUME_RATIO
        * statistics.median_low(n for _, n in daily_counts),
        MIN_DAILY_BOOKINGS,
    )
    return max(
        [day for day, n in daily_counts if n >= min_count]
        or [day for day, _ in daily_counts]
    )


def build_host_snapshots(
    wide_df: DataFrame, host_versions_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build point-in-time features and a ``churned`` label per active host and ``snapshot``.

    Events after ``as_of`` are excluded. It defaults to the result of ``get_last_trading_day``.
    """
    cutoff_date = as_of or get_last_trading_day(wide_df)

    def days_since(time_col: str) -> str:
        return f"datediff(DATE '{cutoff_date}', date({time_col}))"

    cancelled_after_cutoff = (
        f"booking_status = 'cancelled' AND {days_since('cancelled_at')} < 0"
    )
    revenue_expr = f"if(booking_status = 'confirmed' OR {cancelled_after_cutoff}, total_amount, NULL)"
    is_valid_cancellation = (
        "booking_status = 'cancelled' AND cancelled_at >= booking_created_at"
    )
    events_df = wide_df.dropna(subset="host_id").selectExpr(
        "host_id",
        f"""stack(2, {days_since("booking_created_at")}, 1, 0, {revenue_expr},
                     if({is_valid_cancellation}, {days_since("cancelled_at")}, NULL), 0, 1, NULL)
            AS (age, made, cancelled, amount)""",
    )
    period_totals_df = (
        events_df.filter("age >= 0")
        .groupBy("host_id", *alias_columns(period=f"age DIV {PERIOD_DAYS}"))
        .agg(
            *alias_columns(
                bookings="sum(made)",
                cancellations="sum(cancelled)",
                revenue="sum(amount)",
                youngest="min(if(made = 1, age, NULL))",
            )
        )
    )
    # Each period is in the one-year lookback of four snapshots and provides the label for a fifth.
    snapshot_range = (
        f"sequence(greatest(period - {PERIODS_PER_YEAR - 1}, {PRESENT}), period + 1)"
    )
    in_lookback = "period >= snapshot"
    activity_df = (
        period_totals_df.selectExpr("*", f"explode({snapshot_range}) AS snapshot")
        .groupBy("host_id", "snapshot")
        .agg(
            *alias_columns(
                year_bookings=f"sum(if({in_lookback}, bookings, 0))",
                year_cancellations=f"sum(if({in_lookback}, cancellations, 0))",
                year_revenue=sum_or_zero(f"if({in_lookback}, revenue, NULL)"),
                recent_bookings="sum(if(period = snapshot, bookings, 0))",
                earlier_bookings="sum(if(period = snapshot + 1, bookings, 0))",
                days_since_booking=f"min(if({in_lookback}, youngest - snapshot * {PERIOD_DAYS}, NULL))",
                churned="int(sum(if(period = snapshot - 1, bookings, 0)) = 0)",
            )
        )
    )
    response_rates_df = (
        host_versions_df.filter(
            f"response_rate BETWEEN 0 AND 100 AND {days_since('created_at')} >= 0"
        )
        .groupBy(
            "host_id",
            *alias_columns(period=f"{days_since('created_at')} DIV {PERIOD_DAYS}"),
        )
        .agg(
            *alias_columns(rate="max_by(response_rate, struct(created_at, record_no))")
        )
        .groupBy("host_id")
        .agg(*alias_columns(rates="collect_list((period, rate))"))
    )
    rate_at_lag = (
        "array_min(filter(rates, known -> known.period >= snapshot + {})).rate".format
    )
    return (
        lookup(activity_df.filter("year_bookings > 0"), response_rates_df, ["host_id"])
        .transform(
            derive,
            response_rate=rate_at_lag(0),
            response_change=f"{rate_at_lag(0)} - {rate_at_lag(1)}",
        )
        .fillna({"response_rate": DEFAULT_RESPONSE_RATE, "response_change": 0})
        .drop("rates")
    )


def predict_churn(snapshots_df: DataFrame) -> DataFrame:
    """Score currently active hosts from materialized host snapshots and add the holdout ROC-AUC."""
    features_df = derive(snapshots_df, **_FEATURE_EXPRS)
    train_df = features_df.filter(f"snapshot > {TEST_SNAPSHOT}")
    if train_df.isEmpty():
        raise ModelError(
            f"Host churn needs more than {2 * PERIOD_DAYS} days of bookings"
        )
    assembler = VectorAssembler(inputCols=list(_FEATURE_EXPRS), outputCol="features")
    predictions_df = fit_predict_logistic(features_df, train_df, assembler, "churned")
    scored_df = predictions_df.withColumnRenamed("estimate", "churn_probability")

    test_df = scored_df.filter(f"snapshot = {TEST_SNAPSHOT}")
    metrics_df = classifier_report(
        test_df, ["snapshot"], score="churn_probability", truth="churned"
    )
    current_df = scored_df.filter(f"snapshot = {PRESENT}")
    revenue_threshold = current_df.select(
        percentile_approx("year_revenue", HIGH_VALUE_QUANTILE)
    ).scalar()
    return current_df.select(
        "host_id",
        "year_revenue",
        "recent_bookings",
        "earlier_bookings",
        "days_since_booking",
        "response_rate",
        "response_change",
        "churn_probability",
        *alias_columns(
            is_high_value=col("year_revenue") >= revenue_threshold,
            revenue_at_risk="churn_probability * double(year_revenue)",
            holdout_roc_auc=metrics_df.select("roc_auc").scalar(),
        ),
    )


def host_churn_propensity(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Predict which active hosts will have no bookings in the next 90 days; flag high-value hosts."""
    columns = [
        "host_id",
        "booking_created_at",
        "booking_status",
        "cancelled_at",
        "total_amount",
    ]
    wide_df = Layers(spark, data_dir).stored("gold_obt", columns)
    snapshots_df = build_host_snapshots(
        wide_df, read_input(spark, data_dir, "raw_hosts"), as_of
    )
    return predict_churn(materialize(snapshots_df, "hosts"))
