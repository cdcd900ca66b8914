import re
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from stayfold.errors import MetricError
from stayfold.metrics.declared import declared_metric_report, load_definitions
from stayfold.metrics.registry import Measure, Metric, MetricRegistry
from stayfold.metrics.requests import answer_requests, query_metrics
from stayfold.metrics.sketches import RATE_PERCENTILES, estimate_rates, estimate_supply
from stayfold.metrics.views import aggregate_all_grains
from stayfold.sources.inputs import read_input
from stayfold.warehouse.catalog import Layers
from tests.marketplace import write_inputs
from tests.support import diff_tables, get_physical_plan


@pytest.fixture(scope="module")
def wide(spark, small_data):
    return Layers(spark, small_data).stored("gold_obt")


@pytest.fixture(scope="module")
def crowded(spark):
    """Skewed groups (a few rows to tens of thousands) with null cities, IDs and dates."""
    return spark.range(150_000).selectExpr(
        "CASE WHEN id % 5000 = 0 THEN 'Tiny' WHEN id % 10 > 0 THEN 'Large' END AS city",
        "if(id % 97 = 0, NULL, date_add(DATE '2023-11-20', int(id % 83))) AS booking_date",
        "if(city IS NULL, NULL, pmod(hash(id), 90000)) AS listing_id",
        "listing_id % 700 AS host_id",
        "CAST(if(id % 3 = 0, 120, pmod(hash(id, 1), 50000) / 100 - 5) AS decimal(12,2))"
        " AS price_per_night",
    )


def test_registry_rejects_undefined_measures_and_unknown_aggregations():
    with pytest.raises(MetricError, match="undefined measure nights"):
        MetricRegistry(
            [Measure("fees", "sum", "fee")], [Metric("rate", "", "fees", per="nights")]
        )
    with pytest.raises(MetricError, match="unknown aggregation"):
        Measure("fees", "median", "fee")


def test_query_metrics_returns_typed_columns_and_pushes_down_filters(wide, expected):
    result = query_metrics(
        wide,
        [" Total_Revenue", "cancellation_rate"],
        ["city"],
        time_dimension="booking_date",
        filters={"city": ["Averlune", "Corvessa"]},
        row_limit=30,
    )
    expected["metrics_by_city_month"]
    expected_table = expected.query(
        """SELECT city, booking_month AS period_start, total_revenue, cancellation_rate
           FROM metrics_by_city_month WHERE city IN ('Averlune', 'Corvessa')
           ORDER BY 1, 2 NULLS LAST LIMIT 30"""
    )
    assert diff_tables(result.toArrow(), expected_table) == ""
    assert "PushedFilters: [In(city" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("name", "operand", "sql"),
    [
        ("is_superhost", True, "is_superhost"),
        ("is_superhost", ["FALSE", "true"], "NOT is_superhost"),
        ("accommodates", [4, 2.0, 2.5, 10**30], "accommodates IN (2, 4)"),
        ("accommodates", ["4", "02"], "accommodates = 4"),
        ("bathrooms", [1, Decimal("1.5")], "bathrooms IN (1, 1.5)"),
        ("cleaning_fee", [0, 0.001], "cleaning_fee = 0"),
        ("booking_date", date(2024, 6, 1), "booking_date = '2024-06-01'"),
        ("booking_date", ["2024-06-01", "2024-6-2"], "booking_date = '2024-06-01'"),
    ],
)
def test_filters_with_typed_and_string_operands_are_pushed_down(
    wide, expected, name, operand, sql
):
    expected["gold_obt"]
    result = query_metrics(wide, ["total_bookings"], filters={name: operand})
    expected_table = expected.query(
        f"SELECT count(*) AS total_bookings FROM gold_obt WHERE {sql}"
    )
    assert diff_tables(result.toArrow(), expected_table) == ""
    assert re.search(
        rf"PushedFilters: \[[^]]*(EqualTo|In)\({name},", get_physical_plan(result)
    )


def test_timestamp_filter_has_microsecond_precision(wide):
    timestamps = [
        row[0] for row in wide.select("booking_created_at").dropna().collect()
    ]
    result = query_metrics(
        wide, ["total_bookings"], filters={"booking_created_at": max(timestamps)}
    )
    assert result.first()[0] == timestamps.count(max(timestamps))


@pytest.mark.parametrize(
    "operand", [float("nan"), float("inf"), None, {"a": 1}, [[1]], True, b"1"]
)
def test_numeric_filter_rejects_invalid_operands(wide, operand):
    with pytest.raises(MetricError, match="filter on bedrooms"):
        query_metrics(wide, ["total_bookings"], filters={"bedrooms": operand})


def test_declared_metrics_match_their_definitions(spark, small_data, expected):
    expected["gold_obt"]
    expected_table = expected.query(
        """FROM (SELECT country, date_trunc('quarter', booking_date)::date AS booking_quarter,
                   (sum(total_amount) FILTER (booking_status = 'cancelled'))::double
                       AS cancelled_revenue,
                   count(DISTINCT host_id)::double AS active_hosts,
                   avg(price_per_night) AS mean_price,
                   max(total_amount)::double AS largest_total,
                   round(100 * sum(service_fee) / nullif(sum(total_amount), 0), 2) service_fee_rate,
                   round(sum(total_amount) / active_hosts, 2) AS revenue_per_host
                 FROM gold_obt WHERE is_superhost AND bathrooms IN (1, 1.5, 2) GROUP BY 1, 2)
           UNPIVOT INCLUDE NULLS
               (metric_value FOR metric IN (COLUMNS(* EXCLUDE (country, booking_quarter))))"""
    )
    actual = declared_metric_report(spark, small_data).toArrow()
    assert expected_table.num_rows and diff_tables(actual, expected_table) == ""


@pytest.mark.parametrize(
    "text",
    [
        None,
        "not TOML",
        "",
        'measures = {}\nmetrics.a = { description = "", measure = "b" }',
    ],
)
def test_load_definitions_rejects_missing_or_invalid_file(tmp_path, text):
    if text is not None:
        (tmp_path / "metrics.toml").write_text(text)
    with pytest.raises(MetricError):
        load_definitions(tmp_path / "metrics.toml")


def test_saved_request_filters_are_pushed_down_as_or_predicate(spark, tmp_path, wide):
    requests = [
        dict(
            request_id=n,
            metrics=["total_bookings"],
            filters=[dict(field=column, operands=["2"])],
        )
        for n, column in enumerate(["bedrooms", "host_id"])
    ]
    requests_df = read_input(
        spark, write_inputs(tmp_path, metric_requests=requests), "metric_requests"
    )
    plan = get_physical_plan(answer_requests(wide, requests_df))
    assert "Or(EqualTo(bedrooms,2),EqualTo(host_id,2))" in plan


def test_batched_requests_with_same_grouping_match_individual_queries(
    spark, tmp_path, wide
):
    metrics = ["total_revenue", "cancellation_rate", "active_listings_count"]
    overlapping_operands = [["1"], ["1", "2"], ["2", "3"], ["99"]]
    requests = [
        dict(
            request_id=n,
            metrics=[metrics[n % 3]],
            dimensions=["country"],
            filters=[dict(field="bedrooms", operands=overlapping_operands[n % 4])],
        )
        for n in range(53)
    ]
    requests_df = read_input(
        spark, write_inputs(tmp_path, metric_requests=requests), "metric_requests"
    )
    results = answer_requests(wide, requests_df).orderBy("row_no").collect()
    for n in [0, *range(41, 53)]:
        filters = {"bedrooms": overlapping_operands[n % 4]}
        individual = query_metrics(
            wide, [metrics[n % 3]], ["country"], filters=filters
        ).collect()
        batched = [
            (*row.group_values, row.metric_value)
            for row in results
            if row.request_id == n
        ]
        assert batched == [
            (country, value and float(value)) for country, value in individual
        ]


def test_sql_in_filter_operand_is_treated_as_literal(wide):
    # Simulate a SQL injection attempt.
    malicious_filters = {"country": "Norvany' OR '1'='1"}
    assert query_metrics(
        wide, ["total_bookings"], ["city"], filters=malicious_filters
    ).isEmpty()
    totals = query_metrics(
        wide, ["total_bookings", "average_booking_value"], filters=malicious_filters
    )
    assert totals.collect() == [(0, None)]


@pytest.mark.parametrize(
    ("reason", "request_fields"),
    [
        ("limit", {"row_limit": 0, "dimensions": ["nope"]}),
        ("dimension", {"dimensions": ["host_name"]}),
        ("time_dimension", {"time_dimension": "host_since"}),
        ("time_grain", {"time_dimension": "booking_date", "time_grain": "hour"}),
        ("metric", {"metrics": []}),
        ("filter", {"filters": {"price_per_night": "NaN"}}),
        ("filter", {"filters": {"bedrooms": [str(n) for n in range(101)]}}),
    ],
)
def test_invalid_request_raises_first_validation_error(wide, reason, request_fields):
    with pytest.raises(MetricError, match=f"its {reason}:"):
        query_metrics(wide, **{"metrics": ["total_revenue"], **request_fields})


def test_saved_requests_share_one_scan_and_return_empty_if_all_invalid(
    spark, small_data, wide
):
    requests = read_input(spark, small_data, "metric_requests")
    results = answer_requests(wide, requests)
    assert get_physical_plan(results).count("FileScan") == 1
    empty_results = answer_requests(wide, requests.filter("row_limit = 0"))
    assert empty_results.isEmpty() and empty_results.dtypes == results.dtypes


def test_supply_estimates_are_within_five_percent(crowded):
    estimates = {tuple(row[:3]): row[3:] for row in estimate_supply(crowded).collect()}
    exact = crowded.sparkSession.sql(
        """SELECT city, grain, trunc(booking_date, grain), count(*), count(DISTINCT listing_id),
                  count(DISTINCT host_id)
           FROM {rows} LATERAL VIEW explode(array('month', 'quarter', 'year')) AS grain
           WHERE booking_date IS NOT NULL GROUP BY ALL""",
        rows=crowded,
    ).collect()
    assert len(exact) == len(estimates)
    for row in exact:
        bookings, *approx_counts = estimates[tuple(row[:3])]
        assert bookings == row[3]
        for approx_count, count in zip(approx_counts, row[4:]):
            assert abs(approx_count - count) <= (max(0.05 * count, 2) if count else 0)


def test_rate_estimates_are_observed_prices_within_one_percent_rank_error(crowded):
    exact = crowded.sparkSession.sql(
        """SELECT city, trunc(booking_date, 'month'), sort_array(collect_list(price_per_night))
           FROM {rows} WHERE city IS NOT NULL AND booking_date IS NOT NULL AND price_per_night > 0
           GROUP BY ALL""",
        rows=crowded,
    )
    prices_by_group = {(city, month): prices for city, month, prices in exact.collect()}
    estimates = estimate_rates(crowded).collect()
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row.city, row.booking_month]
        assert row.bookings == len(prices)
        for percentile in RATE_PERCENTILES:
            price = row[f"p{percentile}"]
            lower_rank = bisect_left(prices, price)
            upper_rank = bisect_right(prices, price)
            assert lower_rank < upper_rank
            assert 100 * lower_rank <= (percentile + 1) * len(prices)
            assert 100 * upper_rank >= (percentile - 1) * len(prices)


def test_aggregate_all_grains_avoids_grouping_by_listing_and_period(wide, expected):
    report = aggregate_all_grains(wide)
    groupings = re.findall(r"Aggregate\(keys?=\[(.*?)\]", get_physical_plan(report))
    assert groupings and not any(
        "listing_id" in keys and "period_start" in keys for keys in groupings
    )
    expected.check("metrics_all_grains", report)
