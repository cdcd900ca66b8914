"""Test reports against hand-calculated results on small synthetic datasets."""

from datetime import date
from decimal import Decimal

import pytest

from stayfold.jobs import JOBS
from stayfold.kernels.trees import Ensemble, ModelInput
from stayfold.models.registry import (
    CLASSIFIER,
    Model,
    to_registry_rows,
    get_registry_table,
)
from stayfold.models.scoring import summarise_city_opportunities, get_triggered_actions
from tests.marketplace import at, make_booking, make_listing, write_inputs
from tests.support import values
from tests.test_models import make_stump

LISTINGS = [
    make_listing(1, "2020-01-01"),
    make_listing(2, "2020-01-01", property_type="Condo"),
    make_listing(3, "2020-01-01", city="Corvessa"),
]


def make_same_day_bookings(
    day: str, listing_id: int, num_confirmed: int, num_cancelled: int
) -> list[dict]:
    """Build bookings worth 250 each, with creation and any cancellation on the arrival date."""
    base_fields = {"listing_id": listing_id, "booking_date": date.fromisoformat(day)}
    cancellation_fields = {"booking_status": "cancelled", "cancelled_at": at(day)}
    overrides = [base_fields] * num_confirmed + [
        base_fields | cancellation_fields
    ] * num_cancelled
    return [
        make_booking(f"{day}/{listing_id}/{n}", day, **fields)
        for n, fields in enumerate(overrides)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, *bookings: list[dict], **tables: list[dict]):
        defaults = {
            "raw_bookings": sum(bookings, []),
            "raw_listings": LISTINGS,
            "raw_hosts": [],
        }
        return JOBS[job](spark, write_inputs(tmp_path, **defaults | tables))

    return run_job


def test_year_over_year(run):
    bookings_2024 = make_same_day_bookings(
        "2024-06-07", 1, 2, 0
    ), make_same_day_bookings("2024-06-09", 2, 1, 0)
    prior, current = sorted(
        run(
            "kpi_year_over_year",
            make_same_day_bookings("2023-06-05", 1, 1, 1),
            *bookings_2024,
        ).take(3)
    )
    assert prior.revenue_change_pct is None and prior.confirmation_change_pts is None
    assert (current.revenue_change_pct, current.bookings_change_pct) == (50, 50)
    assert (current.listings_change_pct, current.confirmation_change_pts) == (100, 50)
    assert current.booking_value_change == 0


def test_shift_attribution(run):
    """Confirmation rate falls from 3/4 to 1/5: Averlune from 50 to 20 points, Corvessa 25 to 0."""
    may_bookings = make_same_day_bookings(
        "2024-05-01", 1, 2, 0
    ), make_same_day_bookings("2024-05-02", 3, 1, 1)
    shifts = run(
        "metric_shift_attribution",
        *may_bookings,
        make_same_day_bookings("2024-06-01", 1, 1, 4),
    )
    actual = values(
        shifts.filter("sliced_by = 'city'"),
        "city",
        "contribution_pts",
        "revenue_change",
    )
    assert actual == [("Averlune", -30, 750), ("Corvessa", -25, -500)]
    totals = shifts.groupBy("sliced_by").sum("contribution_pts").collect()
    assert [total for _, total in totals] == [-55] * 7


def test_cancellation_anomalies(run):
    """Rates of 8/8 and 0/8 give a pooled proportion of 0.5 and a standard error of 0.25."""
    daily_bookings = (
        make_same_day_bookings("2024-05-01", 1, 8, 0),
        make_same_day_bookings("2024-05-29", 1, 0, 8),
        make_same_day_bookings("2024-05-30", 1, 0, 1),
    )
    report = run("cancellation_anomalies", *daily_bookings).orderBy("booking_date")
    actual = report.select("baseline_bookings", "z_score", "is_anomaly").collect()
    assert actual == [(0, None, False), (8, 4, True), (8, 0, False)]


def test_difference_in_differences(run):
    treated = make_same_day_bookings("2024-01-02", 1, 1, 1), make_same_day_bookings(
        "2024-04-01", 1, 4, 0
    )
    control = make_same_day_bookings("2024-03-31", 3, 1, 3), make_same_day_bookings(
        "2024-06-29", 3, 2, 3
    )
    outside_window = make_same_day_bookings(
        "2024-01-01", 1, 0, 5
    ), make_same_day_bookings("2024-06-30", 3, 5, 0)
    policy = {"policy_id": 1, "city": "Averlune", "start_date": date(2024, 4, 1)}
    effect = run(
        "policy_diff_in_diff",
        *treated,
        *control,
        *outside_window,
        market_policies=[policy],
    )
    columns = (
        "treated_pre",
        "treated_post",
        "control_pre",
        "control_post",
        "effect_pts",
    )
    assert values(effect, *columns) == [(50, 100, 25, 40, 35)]


def test_sample_size(run):
    """Standard sample size tables require 1,565 attempts per arm to detect 55% versus 50%."""
    attempts = [
        dict(attempt_id=n, experiment="fees", variant_name=arm, converted=n % 4 < 2)
        for n, arm in enumerate(["control", "treatment"] * 1600)
    ]
    sizes = run("ab_sample_size", experiment_attempts=attempts).filter(
        "target_uplift_pct >= 5"
    )
    assert values(sizes, "required_per_arm", "has_enough") == [
        (1565, True),
        (6274, False),
    ]


def test_market_price_position(run):
    prices = enumerate([100, 100, 150, 400], 1)
    listings = [
        make_listing(n, "2020-01-01", price_per_night=Decimal(price))
        for n, price in prices
    ]
    listings.append(
        make_listing(1, "2024-05-01 00:00:01", price_per_night=Decimal(250))
    )
    bookings = make_same_day_bookings("2024-05-20", 1, 1, 0), make_same_day_bookings(
        "2024-06-20", 1, 1, 0
    )
    report = run("market_price_position", *bookings, raw_listings=listings)
    actual = values(
        report, "price_per_night", "city_median", "price_to_median", "price_percentile"
    )
    assert actual == [(100, 125, 0.8, 0.5), (250, 200, 1.25, 0.75)]


def test_threshold_sweep(spark, run, tmp_path):
    """The model predicts 50% for Corvessa and 12% for Averlune; the last five rows are held out."""
    trees = (make_stump("there", 0.5, -2, 0),)
    model = Model(
        CLASSIFIER,
        Ensemble(0.0, (ModelInput("there", "city", "Corvessa", None),), trees),
    )
    get_registry_table(spark, str(tmp_path)).publish(to_registry_rows(spark, [model]))
    holdout = make_same_day_bookings("2024-06-01", 3, 1, 1), make_same_day_bookings(
        "2024-06-02", 1, 2, 1
    )
    sweep = run(
        "decision_threshold_sweep",
        make_same_day_bookings("2024-01-01", 1, 20, 0),
        *holdout,
    )
    columns = (
        "threshold_pct",
        "flagged",
        "precision_score",
        "recall",
        "false_alarm_rate",
    )
    assert values(
        sweep.filter("threshold_pct IN (10, 50, 55)"), *columns, "salvaged_revenue"
    ) == [
        (10, 5, 0.4, 1, 1, 175),
        (50, 2, 0.5, 0.5, 0.3333, 87.5),
        (55, 0, 0, 0, 0, 0),
    ]


def test_action_triggers(spark):
    scored = spark.sql(
        """SELECT *, 1 AS listing_id FROM VALUES
               ('on both limits', 180.00, 200.00, 21, 0.9D), ('cheap', 179.99, 200.00, 22, 0.3499D),
               ('dear', 31.26, 3.00, 0, 0D), ('free', 0.00, 200.00, 22, 0.35D)
           AS t(booking_id, price_per_night, pred_fair_price, lead_time_days, pred_cancel_prob)"""
    )
    assert values(
        get_triggered_actions(scored), "booking_id", "action_name", "fair_price"
    ) == [
        ("cheap", "underpriced_report", 200),
        ("cheap", "yield_nudge", 200),
        ("dear", "overpriced_warning", 25),
        ("free", "rebooking_credit", 200),
    ]


def test_market_opportunities(spark):
    """In city A, one listing is underpriced by 20 and 40, another by 60: 45 a night on average."""
    scored = spark.sql(
        """SELECT *, 100.00 AS total_amount FROM VALUES
               ('A', 1, 80.00, 100.00, 1), ('A', 1, 80.00, 120.00, 1), ('A', 2, 40.00, 100.00, 0),
               ('A', 3, 72.00, 80.00, 0), ('B', 4, 0.00, 50.00, 0), (NULL, 5, 1.00, 50.00, 1)
           AS t(city, listing_id, price_per_night, pred_fair_price, pred_is_cancelled)"""
    )
    assert sorted(summarise_city_opportunities(scored).collect()) == [
        ("A", 3, 75, 100, 2, 675, 200),
        ("B", 1, 25, 50, 0, 0, 0),
    ]
