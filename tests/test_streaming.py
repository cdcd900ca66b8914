"""Test streaming jobs with multiple micro-batches, out-of-order data and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stayfold.errors import OutOfOrderError
from stayfold.jobs import JOBS
from stayfold.sources.inputs import FILES_PER_BATCH_SETTING
from stayfold.sources.tables import PARTITION_BYTES_SETTING, REWRITE_BYTES_SETTING
from stayfold.streaming.aggregates import (
    stream_city_daily_metrics,
    stream_listing_features,
)
from stayfold.streaming.runner import TRIGGER_INTERVAL_SETTING
from tests.marketplace import (
    EdgeCaseMarketplace,
    make_booking,
    copy_inputs,
    make_listing,
    write_inputs,
)
from tests.support import ExpectedResults, stopping_at, values


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        ("stream_listings_upsert", "raw_listings", "silver_listings"),
        ("stream_host_history", "raw_hosts", "history"),
        ("stream_city_daily_metrics", "raw_bookings", "silver_bookings"),
        ("stream_listing_features", "raw_bookings", "features"),
    ],
)
def test_keyed_table_recovers_after_failure(
    spark, tmp_path, configure, job, source, last_table
):
    configure(FILES_PER_BATCH_SETTING, 1)
    configure(REWRITE_BYTES_SETTING, 0)
    configure(PARTITION_BYTES_SETTING, 3_000)
    tables = EdgeCaseMarketplace(4).tables(bookings=300)
    records = tables.pop(source)
    data_dir = write_inputs(tmp_path, **tables)
    for part in range(3):
        write_inputs(tmp_path, **{source: records[part::3] + records[:5]})

    with stopping_at(last_table, step=1):
        JOBS[job](spark, data_dir, data_dir)
    ExpectedResults(data_dir).check(job, JOBS[job](spark, data_dir, data_dir))


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("stream_bronze_append", "raw_bookings"),
        ("stream_gatekeeper", "raw_bookings"),
        ("stream_cancellation_scoring", "cancellation_requests"),
        ("stream_city_daily_metrics", "raw_bookings"),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, small_data, job, source):
    tables = EdgeCaseMarketplace(5).tables(bookings=200)
    records = tables.pop(source)
    data_dir = write_inputs(tmp_path, **tables, **{source: records[::2]})
    copy_inputs(small_data, tmp_path, ["model_versions"])
    JOBS[job](spark, data_dir, data_dir)

    # Delete the commit log so that Spark treats the batch as incomplete and replays it.
    commits = list(tmp_path.glob("streams/*/checkpoints/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    write_inputs(tmp_path, **{source: records[1::2] + records[:10]})
    ExpectedResults(data_dir).check(job, JOBS[job](spark, data_dir, data_dir))


def test_updated_booking_is_retracted_from_previous_aggregates(spark, tmp_path):
    listings = [
        make_listing(1, "2020-01-01"),
        make_listing(2, "2020-01-01", city="Corvessa"),
    ]
    data_dir = write_inputs(tmp_path, raw_listings=listings)
    updated_booking = make_booking("A", "2024-03-01", listing_id=2, cleaning_fee=None)
    for record in (make_booking("A", "2024-01-01"), updated_booking):
        write_inputs(tmp_path, raw_bookings=[record])
        metrics = stream_city_daily_metrics(spark, data_dir, data_dir)
        features = stream_listing_features(spark, data_dir, data_dir)
    assert values(metrics, "city", "total_bookings", "total_revenue") == [
        ("Corvessa", 1, None)
    ]
    assert values(features, "listing_id", "trailing_30d_listing_bookings") == [(2, 1)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, configure):
    configure(TRIGGER_INTERVAL_SETTING, "200 milliseconds")
    data_dir = write_inputs(tmp_path, raw_bookings=[make_booking("A", "2024-01-01")])
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(JOBS["stream_bronze_append"], spark, data_dir, data_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_inputs(tmp_path, raw_bookings=[make_booking("B", "2023-01-01")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "booking_id") == [("A",), ("B",)]


def test_stream_raises_when_tables_exist_without_checkpoints(spark, tmp_path):
    data_dir = write_inputs(tmp_path, raw_listings=[make_listing(1, "2020-01-01")])
    (tmp_path / "streams" / "listings" / "silver_listings").mkdir(parents=True)
    with pytest.raises(OutOfOrderError, match="no checkpoints"):
        JOBS["stream_listings_upsert"](spark, data_dir, data_dir)
