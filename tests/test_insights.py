import numpy as np
import pytest

from stayfold.insights.overview import pivot_by_city, build_kpi_cards, revenue_grid
from stayfold.insights.policies import policy_synthetic_control, fit_synthetic_control
from stayfold.kernels.blend import fit_simplex_weights
from stayfold.warehouse.catalog import load_wide_table
from tests.support import ExpectedResults


def test_kpi_cards_are_zero_when_filters_match_no_rows(spark, small_data):
    cards = build_kpi_cards(
        load_wide_table(spark, small_data), cities=[], tiers=["LOW"]
    ).collect()
    assert [card[1:] for card in cards] == [(0, 0, 0, 0, 0)] * 3


def test_pivot_by_city_disambiguates_names_differing_only_in_case(spark):
    bookings = spark.sql(
        """VALUES ('Ada', DATE '2024-01-05', 10.00), ('ADA', DATE '2024-02-05', 20.00),
                  ('', DATE '2024-02-06', NULL), ('St. `B`', DATE '2024-02-07', 5.00)
           AS t(city, booking_date, total_amount)"""
    )
    pivoted = pivot_by_city(revenue_grid(bookings))
    assert pivoted.columns == ["booking_month", "(blank)", "ADA", "Ada (2)", "St. `B`"]
    assert sorted(pivoted.collect()) == [
        ("2024-01", 0, 0, 10, 0),
        ("2024-02", 0, 20, 0, 5),
    ]


@pytest.mark.parametrize("donors", [1, 2, 9, 60, 3000])
def test_simplex_weights_minimize_squared_error(donors):
    """The weights are optimal if shifting weight toward any donor cannot reduce the error."""
    rng = np.random.default_rng(donors)
    for _ in range(40):
        series = rng.integers(0, 6, (donors, 10)) / 5
        target = series[0] if rng.random() < 0.1 else rng.uniform(0.3, 0.9, 10)
        weights = fit_simplex_weights(series, target)
        residual = weights @ series - target
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert residual @ residual - ((series - target) @ residual).min() < 1e-10


def test_synthetic_control_recovers_known_weights_and_effect(spark):
    """The treated confirmation rate is a weighted mean of A and B, plus 0.05 post-treatment."""
    bookings = spark.sql(
        """SELECT city, TIMESTAMP_NTZ '2024-06-01' + make_dt_interval(28 * period)
                      AS booking_created_at,
                  if(n < CASE city WHEN 'A' THEN a WHEN 'B' THEN b
                                   WHEN 'C' THEN 95 - period * period / 2
                                   ELSE a / 4 + 3 * b / 4 + if(period >= 0, 5, 0) END,
                     'confirmed', 'cancelled') AS booking_status
           FROM (SELECT int(id) AS period, 60 + 4 * id AS a, 40 + 8 * pmod(id, 3) AS b
                 FROM range(-11, 4))
           LATERAL VIEW explode(array('A', 'B', 'C', 'Treated', 'Gappy')) AS city
           LATERAL VIEW explode(sequence(0, 99)) AS n
           WHERE city != 'Gappy' OR period != -4"""
    )
    policies = spark.sql(
        """VALUES (1L, 'Treated', DATE '2024-06-01'), (2L, 'Treated', NULL),
                  (3L, 'Nowhere', DATE '2024-06-01') AS t(policy_id, city, start_date)"""
    )
    rows = fit_synthetic_control(bookings, policies).collect()
    weights = {(row.policy_id, row.donor_city): row.weight for row in rows}
    assert weights == pytest.approx(
        {(1, "A"): 0.25, (1, "B"): 0.75, (1, "C"): 0}, abs=1e-9
    )
    assert (rows[0].pre_rmse, rows[0].effect) == pytest.approx((0, 0.05), abs=1e-9)


def test_synthetic_controls_are_optimal_and_consistent_on_sample_data(
    spark, medium_data
):
    cities = (
        ExpectedResults(medium_data)["policy_period_rates"]
        .to_pandas()
        .sort_values("city")
    )
    actual = (
        policy_synthetic_control(spark, medium_data)
        .toPandas()
        .sort_values("donor_city")
    )
    treated = cities[cities.is_treated]
    assert set(actual.policy_id) == set(treated.policy_id) != set()
    for policy_id, target in zip(treated.policy_id, treated.rates):
        donors = cities[(cities.policy_id == policy_id) & ~cities.is_treated]
        rows = actual[actual.policy_id == policy_id]
        assert list(rows.donor_city) == list(donors.city)
        gaps = np.vstack(donors.rates) - target
        pre_residual, post_residual = np.split(rows.weight.to_numpy() @ gaps, [10])
        assert pre_residual @ pre_residual - (gaps[:, :10] @ pre_residual).min() < 1e-12
        expected = [
            np.sqrt(np.mean(pre_residual**2)),
            target[10:].mean(),
            -post_residual.mean(),
        ]
        assert np.allclose(rows[["pre_rmse", "treated_post_rate", "effect"]], expected)
