"""Check that each forecasting model recovers a known signal from synthetic data."""

import math
from datetime import date

import pytest

from stayfold.errors import MissingColumnError
from stayfold.forecasts.churn import (
    predict_churn,
    host_churn_propensity,
    build_host_snapshots,
)
from stayfold.forecasts.elasticity import (
    aggregate_demand,
    fit_demand_curves,
    price_elasticity_model,
)
from stayfold.forecasts.guest_value import get_first_bookings, forecast_guest_value
from stayfold.functions.columns import derive
from stayfold.sources.scratch import materialize
from tests.support import assert_same_rows, values


def pseudo_random_expr(*columns: str) -> str:
    """Return a SQL expression that hashes ``columns`` to a deterministic value in [0, 1)."""
    return f"(pmod(xxhash64({', '.join(columns)}), 10000) / 10000)"


def test_demand_curves_recover_true_elasticity_despite_confounding(spark):
    """Each listing cycles through the same six multiples of its base price, offset by its ID."""
    market_df = spark.sql(
        """SELECT id AS listing_id, add_months(DATE '2024-01-01', month) AS market_month,
                  exp(((id + month) % 6 - 2.5) / 8) AS multiple, id % 7 - 3 AS appeal,
                  CAST((400 + 100 * appeal) * multiple AS decimal(12,2)) AS price_per_night
           FROM range(8400) LATERAL VIEW explode(sequence(0, 5)) AS month"""
    )
    bookings_df = (
        market_df.selectExpr("*", "explode(array(1, 5, 20, 60)) AS lead")
        .selectExpr(
            "*", f"{pseudo_random_expr('listing_id', 'market_month', 'lead')} AS luck"
        )
        .where("luck < 1 / (1 + pow(multiple / 1.2, 5)) + appeal / 50")
        .selectExpr(
            "*", "market_month created_at", "date_add(market_month, lead) booking_date"
        )
    )
    curve_points = fit_demand_curves(
        materialize(aggregate_demand(market_df, bookings_df), "cells")
    ).collect()
    assert len(curve_points) == 2 * 4 * 13
    for point in curve_points:
        true_probability = 1 / (1 + (point.price_pct / 120) ** 5)
        assert point.booking_probability == pytest.approx(true_probability, abs=0.02)
        assert point.elasticity == pytest.approx(-5 * (1 - true_probability), abs=0.3)
        assert 75 <= point.min_guardrail_pct < 91 < point.max_guardrail_pct <= 110
        assert point.price_helps and point.holdout_log_loss < 0.9 * point.blind_log_loss


def test_uses_default_guardrails_when_holdout_has_no_price_effect(spark):
    demand_df = spark.sql(
        """SELECT id >= 10 AS held_out, 'Q1' AS season, 'regular' AS lead_band,
                  (id % 10 DIV 2 - 2) / 10 AS log_price, double(id % 2) AS booked,
                  if(held_out OR booked = 1, 100, int(40 * exp(5 * log_price))) AS offers
           FROM range(20)"""
    )
    guardrails_df = fit_demand_curves(demand_df).select(
        "has_peak", "min_guardrail_pct", "max_guardrail_pct"
    )
    assert guardrails_df.distinct().collect() == [(False, 85, 125)]


def test_demand_curves_have_valid_probabilities_on_sample_data(spark, small_data):
    probabilities = (
        price_elasticity_model(spark, small_data).toPandas().booking_probability
    )
    assert (
        len(probabilities) == 4 * 4 * 13
        and 0.001 < min(probabilities)
        and max(probabilities) < 0.999
    )


def test_predicts_churn_from_declining_response_rate(spark):
    """Half of the hosts churn, one cohort every 90 days. Their response rate drops a month earlier."""
    days_since_churn = "if(id % 2 = 0, int(id % 5) * 90, NULL)"
    hosts_df = spark.range(600).selectExpr(
        "id AS host_id", f"{days_since_churn} AS gone"
    )
    days_ago = "TIMESTAMP_NTZ '2024-12-31' - make_dt_interval({})".format
    schedule_df = hosts_df.selectExpr("*", "explode(sequence(0, 700, 20)) AS age")
    obt_df = schedule_df.where("age >= ifnull(gone, 0)").selectExpr(
        "host_id",
        f"{days_ago('age')} AS booking_created_at",
        "'confirmed' AS booking_status",
        "CAST(NULL AS timestamp_ntz) AS cancelled_at",
        "host_id AS total_amount",
    )
    host_versions_df = hosts_df.selectExpr(
        "host_id",
        f"stack(2, 1, {days_ago('900')}, 95D, 2, {days_ago('gone + 30')}, 40D)"
        " AS (record_no, created_at, response_rate)",
    )
    scores_pdf = predict_churn(
        materialize(build_host_snapshots(obt_df, host_versions_df), "hosts")
    ).toPandas()
    active_pdf = scores_pdf[scores_pdf.recent_bookings > 0]
    will_churn = active_pdf.host_id % 10 == 0
    assert active_pdf[will_churn].churn_probability.min() > 0.8
    assert active_pdf[~will_churn].churn_probability.max() < 0.2
    assert scores_pdf.holdout_roc_auc.min() > 0.99
    assert scores_pdf.is_high_value.mean() == pytest.approx(0.2, abs=0.01)


def test_churn_model_beats_random_baseline_on_out_of_time_holdout(spark, medium_data):
    scores_pdf = host_churn_propensity(spark, medium_data).toPandas()
    assert (
        scores_pdf.host_id.is_unique
        and scores_pdf.churn_probability.between(0, 1).all()
    )
    assert scores_pdf.holdout_roc_auc[0] > 0.7


def test_snapshots_cover_full_history_without_leaking_future_data(spark):
    obt_df = spark.sql(
        """SELECT id % 4 AS host_id, 'confirmed' AS booking_status, 10 AS total_amount,
                  TIMESTAMP_NTZ '2024-12-31' - make_dt_interval(id DIV 4 * 50) booking_created_at,
                  CAST(NULL AS timestamp_ntz) AS cancelled_at FROM range(120)"""
    )
    host_versions_df = spark.sql(
        """SELECT 1 AS host_id, 1 AS record_no, 5D AS response_rate,
                  TIMESTAMP_NTZ '2025-01-01' AS created_at"""
    )
    snapshots_df = build_host_snapshots(obt_df, host_versions_df)
    assert snapshots_df.selectExpr("max(snapshot)", "min(response_rate)").first() == (
        16,
        80,
    )

    outlier_df = derive(
        obt_df.limit(1), booking_created_at="TIMESTAMP_NTZ '2026-06-01'"
    )
    assert_same_rows(
        build_host_snapshots(obt_df.union(outlier_df), host_versions_df), snapshots_df
    )
    late_cancellations_df = derive(
        obt_df, booking_status="'cancelled'", cancelled_at="TIMESTAMP_NTZ '2024-12-31'"
    )
    cancelled_df = build_host_snapshots(late_cancellations_df, host_versions_df).where(
        "year_cancellations > 0"
    )
    assert values(cancelled_df, "snapshot") == [(0,)] * 4
    as_of_df = build_host_snapshots(
        late_cancellations_df, host_versions_df, as_of=date(2024, 10, 2)
    ).where("snapshot = 0")
    expected_df = snapshots_df.where("snapshot = 1")
    assert_same_rows(
        as_of_df.drop("snapshot", "churned"), expected_df.drop("snapshot", "churned")
    )


def make_trips_df(df):
    return df.selectExpr(
        "guest_id",
        "concat(guest_id, '-', day) AS booking_id",
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(day) AS booking_created_at",
        "date_add(DATE '2023-01-01', int(day + pmod(guest_id, 30))) AS booking_date",
        "booking_status",
        "CAST(amount AS decimal(24,2)) AS total_amount",
        "CAST(NULL AS decimal(12,2)) AS price_per_night",
        "2 AS accommodates",
        "'Entire home' AS room_type",
    )


def test_observed_spend_sums_confirmed_repeat_bookings_in_complete_first_year(spark):
    df = spark.sql(
        """VALUES (1, 0, 'confirmed', 1), (1, 10, 'confirmed', 20), (1, 20, 'cancelled', 300),
                  (1, 365, 'confirmed', 4000), (2, 5, 'confirmed', 1), (3, 400, 'confirmed', 1),
                  (NULL, 1, 'confirmed', 1) AS t(guest_id, day, booking_status, amount)"""
    )
    spend_by_guest = values(
        get_first_bookings(make_trips_df(df)), "guest_id", "observed_spend"
    )
    assert spend_by_guest == [(1, 20), (2, 0), (3, None)]
    with pytest.raises(MissingColumnError, match="guest_id"):
        get_first_bookings(make_trips_df(df).drop("guest_id"))


def test_guest_value_forecast_generalises_to_unseen_guests(spark):
    """Half of the guests book once more, spending three times their first booking's total."""
    df = spark.sql(
        f"""SELECT id AS guest_id, int(id % 600) + 50 * visit AS day, 'confirmed' AS booking_status,
                   100 * (1 + id % 7) * (1 + 2 * visit) AS amount
            FROM range(20000) LATERAL VIEW explode(array(0, 1)) AS visit
            WHERE visit = 0 OR {pseudo_random_expr("id", "1")} < 0.5"""
    )
    guests = forecast_guest_value(make_trips_df(df)).collect()
    assert len(guests) == 20000 and {guest.role for guest in guests} == {
        "train",
        "holdout",
        "open",
    }
    for guest in guests:
        assert math.isclose(
            guest.forecast_spend, 150 * (1 + guest.guest_id % 7), rel_tol=0.2
        )
