"""Tests for model trials, shadow scoring, drift, training-serving skew and delivery rescoring."""

import json
import math
from collections import Counter

import pytest
from stayfold.features.drift import compute_psi
from stayfold.features.store import FEATURE_TABLE_COLUMNS, FeatureStore
from stayfold.jobs import JOBS
from stayfold.kernels.trees import Ensemble, ModelInput
from stayfold.models.registry import (
    CLASSIFIER,
    REGRESSOR,
    Model,
    to_registry_rows,
    get_registry_table,
)
from stayfold.models.shadow import candidate_shadow_scoring, serving_consistency_audit
from stayfold.plans.rescoring import delivery_scoring_run, get_score_table
from stayfold.plans.trials import training_experiments
from tests.marketplace import at, make_booking, make_host, make_listing, write_inputs
from tests.support import assert_result_types, assert_same_rows, stopping_at, values
from tests.test_landing import write_landing_file
from tests.test_models import make_stump


def register_test_models(spark, data_dir: str) -> None:
    """Register a classifier and a regressor, each with a single decision stump.

    The classifier predicts a 12% cancellation risk, or 50% if the listing had another booking in
    the trailing 30 days. The regressor predicts a price of 100, or 150 in Corvessa.
    """
    risk_features = ("trailing_30d_listing_bookings", "lead_time_days", "bathrooms")
    inputs = (
        *(ModelInput(name, name, None, 0.0) for name in risk_features),
        ModelInput("city", "city", "Corvessa", None),
    )
    models = [
        Model(
            CLASSIFIER,
            Ensemble(0.0, inputs, (make_stump(risk_features[0], 0.5, -2, 0),)),
        ),
        Model(
            REGRESSOR, Ensemble(100.0, inputs[-1:], (make_stump("city", 0.5, 0, 50),))
        ),
    ]
    get_registry_table(spark, data_dir).publish(to_registry_rows(spark, models))


def test_shadow_scores_match_serving_predictions_for_same_version(
    spark, small_data, caplog
):
    shadow_scores = candidate_shadow_scoring(spark, small_data).cache()
    jobs = {
        CLASSIFIER: (
            "cancellation_risk_answers",
            "cancellation_probability",
            "risk_level",
        ),
        REGRESSOR: ("price_quotes", "double(fair_price)", "pricing_status"),
    }
    for name, (job, value_expr, decision_col) in jobs.items():
        for role in ("champion", "candidate"):
            predictions = JOBS[job](
                spark, small_data, versions={name: role}
            ).selectExpr(
                "request_id",
                f"{value_expr} AS {role}_value",
                f"{decision_col} AS {role}_decision",
            )
            model_scores = shadow_scores.filter(f"model_name = '{name}'")
            assert_same_rows(model_scores.select(predictions.columns), predictions)
    assert not shadow_scores.filter("decision_changed").isEmpty()

    pinned_scores = candidate_shadow_scoring(
        spark, small_data, versions={REGRESSOR: 99, CLASSIFIER: 2}
    )
    actual = pinned_scores.select(
        "model_name", "candidate_version", "decision_changed"
    ).distinct()
    assert sorted(actual.collect()) == [(CLASSIFIER, 2, False), (REGRESSOR, None, None)]
    assert "no version 99" in caplog.text


def test_psi_matches_brute_force(spark):
    df = spark.sql(
        """SELECT nullif(id DIV 100, 3) AS month, if(id < 170, 'train', 'test') AS split_name,
                  nullif(pmod(hash(id), 9) + id DIV 100, 2) / 7 AS size,
                  if(id % 11 = 0, NULL, string(id % (1 + id DIV 80))) AS label FROM range(400)"""
    )
    rows = df.collect()
    train = [row for row in rows if row.split_name == "train"]
    sizes = sorted(row.size for row in train if row.size is not None)
    bin_edges = [sizes[-(-decile * len(sizes) // 10) - 1] for decile in range(1, 10)]

    def count_by_bin(sample: list, feature: str) -> Counter:
        feature_values = (row[feature] for row in sample)
        return Counter(
            sum(edge < x for edge in bin_edges) if isinstance(x, float) else x
            for x in feature_values
        )

    report = compute_psi(df, ["size", "label"], "month").collect()
    assert len(report) == 8
    for result in report:
        month_counts = count_by_bin(
            [row for row in rows if row.month == result.month], result.feature
        )
        histograms = month_counts, count_by_bin(train, result.feature)
        proportions = (
            [max(hist[key] / hist.total(), 0.0001) for hist in histograms]
            for key in month_counts + histograms[1]
        )
        assert result.psi == pytest.approx(
            sum((a - b) * math.log(a / b) for a, b in proportions)
        )
        assert (result.bookings, result.null_values) == (100, month_counts[None])
    psi_without_baseline = compute_psi(
        df.filter("split_name = 'test'"), ["size"], "month"
    )
    assert values(psi_without_baseline, "psi") == [(None,)] * 3


def test_serving_audit_reports_mismatched_features(spark, tmp_path):
    # Synthetic baseline request whose fields match the stored booking and listing.
    request = (
        make_booking("A", None)
        | make_listing(1, None)
        | {"received_at": at("2024-05-01")}
    )
    request |= dict(
        booking_date="2024-06-01", booking_created_at="2024-05-01", total_amount=250
    )
    request |= dict(price_per_night_tag="MEDIUM", response_rate_band="GOOD")
    request |= dict(is_superhost="f", response_rate="90")
    overrides = [
        {},
        {"city": "averlune"},
        {"booking_id": "B"},
        {"booking_id": None},
        {"city": None},
    ]
    requests = [
        dict(request | override, request_id=n) for n, override in enumerate(overrides)
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[make_booking("A", "2024-05-01"), make_booking("B", "2024-05-02")],
        raw_listings=[make_listing(1, "2023-01-01")],
        raw_hosts=[],
        cancellation_requests=requests * 2,
    )
    register_test_models(spark, data_dir)
    assert sorted(serving_consistency_audit(spark, data_dir).collect()) == [
        (0, "A", 0.1192, 0.1192, False, []),
        (1, "A", 0.1192, 0.1192, False, ["city"]),
        (
            2,
            "B",
            0.1192,
            0.5,
            True,
            ["lead_time_days", "trailing_30d_listing_bookings"],
        ),
    ]


def test_delivery_rescores_indirectly_affected_bookings(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[
            make_booking(booking_id, "2024-12-20", listing_id=n)
            for n, booking_id in enumerate("ABC")
        ],
        raw_listings=[make_listing(n, "2023-01-01") for n in range(3)],
        raw_hosts=[make_host(1, "2023-01-01")],
    )
    register_test_models(spark, data_dir)
    make_booking_line = "{},{},2025-02-01,2,10.50,1,2,{},2025-01-05 10:00:00,".format
    lines = [
        make_booking_line("D", 0, "confirmed"),
        make_booking_line("C", 2, "cancelled"),
    ]
    write_landing_file(tmp_path, "bookings", "a.csv", ["HEADER", *lines])
    updated_listing = (
        "1,1,House,Entire home,Corvessa,Norvany,4,2,1.5,120,2025-01-05 10:00:00"
    )
    write_landing_file(tmp_path, "listings", "a.csv", ["HEADER", updated_listing])
    with stopping_at("booking_scores", step=2):
        delivery_scoring_run(spark, data_dir, data_dir)
    for _ in range(2):
        changes = delivery_scoring_run(spark, data_dir, data_dir)
        assert sorted(changes.collect()) == [
            ("A", "unchanged", 0.1192, 0, 100, 0.1192, 100),
            ("B", "changed", 0.1192, 0, 150, 0.1192, 100),
            ("C", "removed", None, None, None, 0.1192, 100),
            ("D", "new", 0.5, 1, 100, None, None),
        ]
    assert_result_types("delivery_scoring_run", changes.dtypes)
    stored = get_score_table(spark, data_dir).read()
    assert_same_rows(
        stored, JOBS["batch_scoring"](spark, data_dir).select(stored.columns)
    )


def test_feature_lookup_returns_only_requested_bookings_using_full_history(
    spark, small_data
):
    store = FeatureStore.load(spark, small_data)
    predicate = "pmod(hash(booking_id), 9) = 0"
    ids = store.usable.filter(predicate).select("booking_id")
    requested_ids = ids.union(ids).union(spark.sql("VALUES (NULL), ('unknown')"))
    actual = store.rows_named_in(requested_ids, FEATURE_TABLE_COLUMNS).select(
        *FEATURE_TABLE_COLUMNS
    )
    assert_same_rows(
        actual, store.rows().filter(predicate).select(*FEATURE_TABLE_COLUMNS)
    )
