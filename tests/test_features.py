import pytest
from pyspark.ml import Pipeline, PipelineModel

from stayfold.errors import MissingColumnError
from stayfold.features.engineering import (
    ENGINEERED_FEATURES,
    FeatureEngineer,
    with_calendar,
    with_engineered_features,
    with_lead_time,
)
from stayfold.features.preprocessing import encode_categories, standardise
from stayfold.features.split import split_name
from stayfold.features.store import (
    FEATURE_TABLE_COLUMNS,
    FeatureStore,
    trailing_listing_features,
)
from stayfold.features.trailing import TRAILING_FEATURES
from stayfold.sources.tables import Table
from stayfold.warehouse.catalog import Layers
from tests.marketplace import at, make_booking, make_listing, write_inputs
from tests.support import assert_same_rows, values


def test_lead_time_flags_missing_and_out_of_order_dates(spark):
    cases = {
        ("2024-06-10", "2024-06-10 16:45:00"): (0, 0, 0),
        ("2024-06-15", " 2024-06-10 09:00:00 "): (5, 0, 0),
        ("2024-06-01", "2024-06-10 08:00:00"): (0, 1, 0),
        ("2030-01-01T00:00:00Z", "06/15/2024"): (730, 0, 0),
        (None, "2024-06-10"): (0, 0, 1),
        ("not a date", "2024-06-10"): (0, 0, 1),
    }
    dates_df = spark.createDataFrame(
        list(cases), "BOOKING_DATE string, Booking_Created_At string"
    )
    rows = with_lead_time(dates_df).collect()
    actual = {
        r[:2]: (r.lead_time_days, r.lead_time_invalid, r.lead_time_missing)
        for r in rows
    }
    assert actual == cases


def test_calendar_uses_friday_saturday_weekend_and_imputes_null_dates(spark):
    dates_df = spark.sql(
        "SELECT explode(array('2024-06-14', '2024-06-16', NULL)) AS booking_date"
    )
    columns = ("booking_date", "arrival_dow", "is_weekend_arrival", "arrival_month_sin")
    assert values(with_calendar(dates_df), *columns) == [
        (None, 2, 0, 0.0),
        ("2024-06-14", 4, 1, 0.5),
        ("2024-06-16", 6, 0, 0.5),
    ]


def test_equivalent_booking_and_request_produce_same_features(spark):
    shared_columns = (
        "500.00 total_amount, 40.00 cleaning_fee, 3 accommodates, 0 bedrooms"
    )
    typed_df = spark.sql(f"""SELECT DATE '2024-07-05' booking_date,
                   TIMESTAMP '2024-07-01 02:00:00Z' booking_created_at,
                   true is_superhost, 120D response_rate, {shared_columns}""")
    string_df = spark.sql(
        f"""SELECT '07/05/2024' booking_date, '2024-06-30T19:00:00-07:00' booking_created_at,
                   ' Yes' is_superhost, '120 %' response_rate, {shared_columns}"""
    )
    booking_features_df, request_features_df = (
        with_engineered_features(df).select(*ENGINEERED_FEATURES)
        for df in (typed_df, string_df)
    )
    assert_same_rows(booking_features_df, request_features_df)


def test_missing_columns_use_defaults_unless_strict(spark):
    features = with_engineered_features(spark.range(1)).first()
    assert None not in features
    assert (features.lead_time_missing, features.host_response_rate) == (1, 80)
    with pytest.raises(MissingColumnError, match="booking_date"):
        with_engineered_features(spark.range(1), strict=True)


def test_feature_engineer_supports_pipeline_save_and_load(spark, tmp_path):
    df = spark.sql("SELECT '2024-07-04' AS booking_date")
    Pipeline(stages=[FeatureEngineer()]).fit(df).save(str(tmp_path / "pipeline"))
    assert (
        PipelineModel.load(str(tmp_path / "pipeline"))
        .transform(df)
        .first()
        .arrival_month
        == 7
    )


def test_trailing_cancellation_counts_are_point_in_time_correct(spark, tmp_path):
    def make_cancelled_booking(
        booking_id: str, created_at: str, cancelled_at: str | None
    ) -> dict:
        return make_booking(
            booking_id,
            created_at,
            booking_status="cancelled",
            cancelled_at=at(cancelled_at),
        )

    bookings = [
        make_cancelled_booking("1 long ago", "2023-01-01", "2024-01-25"),
        make_cancelled_booking("2 still open", "2023-12-25", "2024-01-15"),
        make_booking("3 before both", "2024-01-10"),
        make_booking("4 after both", "2024-01-26"),
        make_booking("5 unknown listing", "2024-01-26", listing_id=9),
        make_cancelled_booking("6 no time", "2024-01-09", None),
    ]
    tables = {
        "raw_bookings": bookings,
        "raw_listings": [make_listing(1, "2020-01-01")],
        "raw_hosts": [],
    }
    data_dir = write_inputs(tmp_path, **tables)
    features_df = trailing_listing_features(spark, data_dir, data_dir)
    assert values(features_df, "booking_id", *TRAILING_FEATURES) == [
        ("1 long ago", 0, 0, 0),
        ("2 still open", 0, 0, 0),
        ("3 before both", 1, 0, 0),
        ("4 after both", 1, 2, 2),
        ("5 unknown listing", 0, 0, 0),
    ]
    quarantine_df = Table(
        spark, f"{data_dir}/features/trailing_listing_features_quarantine"
    ).read()
    assert values(quarantine_df, "booking_id", "problem") == [
        ("6 no time", "missing_cancel_time")
    ]


def test_feature_store_is_case_insensitive_and_allows_missing_date_column(
    spark, small_data, expected
):
    obt_df = Layers(spark, small_data).stored("gold_obt")
    uppercase_df = obt_df.toDF(*(name.upper() for name in obt_df.columns))
    expected.check(
        "booking_features",
        FeatureStore(uppercase_df).rows().select(*FEATURE_TABLE_COLUMNS),
    )

    no_created_at_df = obt_df.drop("booking_created_at")
    assert (
        FeatureStore(no_created_at_df).rows().filter("lead_time_missing = 0").isEmpty()
    )
    with pytest.raises(MissingColumnError, match="booking_created_at"):
        FeatureStore(no_created_at_df, strict=True)


@pytest.mark.parametrize(
    ("share", "train_rows"), [(0, 0), (0.29, 58), (0.75, 150), (0.99, 198), (1, 200)]
)
def test_train_test_split_has_exact_sizes_for_any_ratio(spark, share, train_rows):
    bookings_df = spark.range(200).selectExpr(
        "string(id) AS booking_id",
        "if(id % 20 = 0, NULL, date_add(DATE '2024-01-01', int(id % 3))) AS booking_date",
    )
    split_df = bookings_df.withColumn("split", split_name(bookings_df, share))
    sorted_rows = split_df.orderBy(
        split_df.booking_date.asc_nulls_last(), "booking_id"
    ).collect()
    assert [row.split for row in sorted_rows] == ["train"] * train_rows + ["test"] * (
        200 - train_rows
    )


def test_preprocessing_does_not_leak_test_data(spark):
    df = spark.sql(
        """VALUES (1, 1, 0.1D, NULL, 'a'), (2, 3, 0.1D, NULL, NULL), (3, NULL, 0.1D, NULL, 'a'),
                  (4, 2, 0.1D, NULL, 'a'), (5, 1000, 2.1D, 5, 'new'), (6, NULL, NULL, 5, NULL)
           AS t(id, varied, constant, unknown, kind)"""
    )
    train_df = df.filter("id <= 4")
    scaled_df = standardise(df, train_df, ["varied", "constant", "unknown"])
    result_df = encode_categories(scaled_df, train_df, ["kind"]).filter("id > 4")
    columns = (
        "id",
        "varied_scaled",
        "constant_scaled",
        "unknown_scaled",
        "active_categories",
    )
    assert values(result_df, *columns) == [
        (5, pytest.approx(998 / 0.5**0.5), pytest.approx(2), None, []),
        (6, 0, pytest.approx(0), None, ["kind=missing"]),
    ]
