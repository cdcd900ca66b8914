import logging

import pytest

from stayfold.errors import DataQualityError, MissingColumnError, OutOfOrderError
from stayfold.insights.overview import executive_kpis
from stayfold.jobs import JOBS
from stayfold.plans.incremental import (
    DeliveryLoader,
    bronze_append,
    warehouse_incremental_run,
)
from stayfold.plans.refresh import warehouse_build
from stayfold.quality.audits import outcome_time_audit, split_by_outcome_time
from stayfold.quality.checks import verify_facts
from stayfold.sources.inputs import read_input
from stayfold.sources.tables import (
    PARTITION_BYTES_SETTING,
    REWRITE_BYTES_SETTING,
    Table,
)
from stayfold.warehouse.bronze import filter_by_load_watermarks
from stayfold.warehouse.catalog import SILVER_TABLES, Warehouse, load_wide_table
from stayfold.warehouse.extracts import MULTI_NIGHT_STAYS, filter_stays_by_length
from stayfold.warehouse.gold import build_one_big_table
from tests.marketplace import (
    EdgeCaseMarketplace,
    at,
    make_booking,
    copy_inputs,
    make_host,
    make_listing,
    write_inputs,
)
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    get_physical_plan,
    count_column_scans,
    stopping_at,
    values,
)


def test_interrupted_build_completes_on_rerun_and_serves_reports(
    spark, tmp_path, caplog
):
    data_dir = write_inputs(tmp_path, **EdgeCaseMarketplace(2).tables(bookings=200))
    expected = ExpectedResults(data_dir)
    with stopping_at("silver_listings"):
        warehouse_build(spark, data_dir, data_dir)
    with pytest.raises(OutOfOrderError, match="stopped half way"):
        warehouse_incremental_run(spark, data_dir, data_dir)
    with caplog.at_level(logging.WARNING):
        expected.check("warehouse_build", warehouse_build(spark, data_dir, data_dir))
    assert (
        "break the source rules" in caplog.text and "The warehouse fails" in caplog.text
    )
    expected.check("gold_obt", Warehouse(spark, data_dir)["gold_obt"].read())
    expected.check(
        "quality_scorecard", Table(spark, f"{data_dir}/audit/scorecard").read()
    )

    report = executive_kpis(spark, data_dir)
    expected.check("executive_kpis", report)
    assert all("/gold/gold_obt/" in file for file in report.inputFiles())
    assert "PushedFilters: [In(city" in get_physical_plan(report)


def test_incremental_runs_are_resumable_and_idempotent(spark, tmp_path, configure):
    configure(PARTITION_BYTES_SETTING, 5_000)
    data_dir = write_inputs(tmp_path, **EdgeCaseMarketplace(3).tables(bookings=200))
    for table, load_no in (("silver_bookings", 2), ("dim_listings", 2), ("run_log", 3)):
        with stopping_at(table, load_no):
            warehouse_incremental_run(spark, data_dir, data_dir)
    warehouse_incremental_run(spark, data_dir, data_dir)
    success_markers = set(tmp_path.rglob("_SUCCESS"))
    DeliveryLoader(spark, data_dir, data_dir).run_delivery(2)

    expected = ExpectedResults(data_dir)
    warehouse = Warehouse(spark, data_dir)
    expected.check(
        "warehouse_incremental_run",
        warehouse_incremental_run(spark, data_dir, data_dir),
    )
    assert set(tmp_path.rglob("_SUCCESS")) == success_markers
    expected.check("silver_bookings_upsert", warehouse["silver_bookings"].read())
    expected.check("gold_facts", warehouse["gold_facts"].read())
    rebuilt_obt = build_one_big_table(
        *(warehouse[name].read() for name in SILVER_TABLES)
    )
    assert_same_rows(warehouse["gold_obt"].read(), rebuilt_obt)
    assert list(tmp_path.glob("gold/gold_obt/*_folded_*"))
    for name in ("dim_bookings", "dim_listings", "dim_hosts"):
        expected.check(f"{name}_snapshot", warehouse[name].read())


def test_incremental_load_follows_full_build_and_rebuild_preserves_history(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[make_booking("A", "2024-01-01"), make_booking("B", "2024-01-02")],
        raw_listings=[make_listing(1, "2023-01-01")],
        raw_hosts=[make_host(1, "2023-01-01")],
    )
    warehouse_build(spark, data_dir, data_dir)
    write_inputs(
        tmp_path,
        raw_bookings=[
            make_booking("A", "2024-02-01", load_no=2, booking_status="cancelled")
        ],
        raw_listings=[make_listing(1, "2024-02-01", load_no=2, city="Corvessa")],
    )
    DeliveryLoader(spark, data_dir, data_dir).run_delivery(2)

    warehouse = Warehouse(spark, data_dir)
    assert values(
        warehouse["gold_obt"].read(), "booking_id", "booking_status", "city"
    ) == [
        ("A", "cancelled", "Corvessa"),
        ("B", "confirmed", "Corvessa"),
    ]
    history = [("Averlune", at("2024-02-01")), ("Corvessa", at("9999-12-31"))]
    assert values(warehouse["dim_listings"].read(), "city", "valid_to") == history
    warehouse_build(spark, data_dir, data_dir)
    assert values(warehouse["dim_listings"].read(), "city", "valid_to") == history


def test_gold_updates_incrementally_unless_another_job_wrote_to_silver(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[
            make_booking(f"B{n}", f"2024-0{n}-01", load_no=n) for n in (1, 2, 3)
        ]
        + [make_booking("late", "2023-01-01", load_no=2)],
        raw_listings=[make_listing(1, "2023-01-01")],
        raw_hosts=[],
    )
    for load_no in (1, 2):
        DeliveryLoader(spark, data_dir, data_dir).run_delivery(load_no)
    assert values(
        DeliveryLoader(spark, data_dir, data_dir).wide_changes(2), "booking_id"
    ) == [("B2",)]
    JOBS["silver_bookings"](spark, data_dir, data_dir)
    row_counts = warehouse_incremental_run(spark, data_dir, data_dir).filter(
        "table_name = 'gold_facts'"
    )
    assert values(row_counts, "load_no", "row_count") == [(1, 1), (2, 2), (3, 4)]


def test_out_of_order_delivery_raises_and_stale_warehouse_warns(
    spark, tmp_path, caplog
):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[
            make_booking(f"B{n}", f"2024-0{n}-01", load_no=n) for n in (1, 3)
        ],
        raw_listings=[make_listing(1, "2023-01-01")],
        raw_hosts=[],
    )
    with pytest.raises(OutOfOrderError, match="Delivery 1 must be loaded before 3"):
        DeliveryLoader(spark, data_dir, data_dir).run_delivery(3)
    DeliveryLoader(spark, data_dir, data_dir).run_delivery(1)
    assert (
        load_wide_table(spark, data_dir).count() == 1
        and "deliveries [3]" in caplog.text
    )
    warehouse_incremental_run(spark, data_dir, data_dir)
    caplog.clear()
    assert values(load_wide_table(spark, data_dir), "booking_id", "listing_id") == [
        ("B1", 1),
        ("B3", 1),
    ]
    assert "lacks staged records" not in caplog.text

    write_inputs(tmp_path, raw_bookings=[make_booking("B2", "2024-02-01", load_no=2)])
    with pytest.raises(OutOfOrderError, match="Delivery 2 has bookings"):
        warehouse_incremental_run(spark, data_dir, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "null_checks",
        "duplicate_key_checks",
        "relationship_checks",
        "layer_reconciliation",
    ],
)
def test_quality_check_materializes_silver_then_scans_staged_bookings_at_most_once(
    spark, small_data, job
):
    report = JOBS[job](spark, small_data)
    assert count_column_scans(report, "record_no") == 0
    assert get_physical_plan(report).count("raw_bookings.parquet") <= 1


def test_stored_features_are_reused_until_wide_table_changes(
    spark, small_data, tmp_path, expected
):
    data_dir = copy_inputs(small_data, tmp_path)
    warehouse_build(spark, data_dir, data_dir)
    JOBS["booking_features"](spark, data_dir, data_dir)
    for job in (
        "action_triggers",
        "underpriced_cohort_profile",
        "compare_cancellation_strategies",
    ):
        report = JOBS[job](spark, data_dir)
        expected.check(job, report)
        assert not any("/gold_obt/" in file for file in report.inputFiles())
    JOBS["gold_obt"](spark, data_dir, data_dir)
    assert all(
        "/gold_obt/" in file
        for file in JOBS["action_triggers"](spark, data_dir).inputFiles()
    )


def test_initial_load_is_per_entity_and_may_leave_watermark_unset(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[
            make_booking("first, no time", None),
            make_booking("later, no time", None, load_no=2),
            make_booking("too old", "1900-01-01", load_no=2),
            make_booking("new", "2024-01-01 00:00:00.000001", load_no=3),
            make_booking("at the watermark", "2024-01-01 00:00:00.000001", load_no=5),
        ],
        raw_listings=[make_listing(7, None, load_no=3)],
        raw_hosts=[],
    )
    expected_ids = [("first, no time",), ("new",)]
    assert values(bronze_append(spark, data_dir), "record_identifier") == [
        ("7",),
        *expected_ids,
    ]
    assert (
        values(
            filter_by_load_watermarks(read_input(spark, data_dir, "raw_bookings")),
            "booking_id",
        )
        == expected_ids
    )


@pytest.mark.parametrize(
    "job", ["warehouse_incremental_run", "silver_bookings_upsert", "gold_facts"]
)
def test_tables_are_empty_before_first_delivery(spark, tmp_path, job):
    data_dir = write_inputs(tmp_path, raw_bookings=[], raw_listings=[], raw_hosts=[])
    ExpectedResults(data_dir).check(job, JOBS[job](spark, data_dir))


def test_multi_night_filter_excludes_short_and_null_stays(spark):
    stays = spark.sql("VALUES (1), (2), (0), (NULL) AS t(nights_booked)")
    assert filter_stays_by_length(
        stays, ["nights_booked"], MULTI_NIGHT_STAYS
    ).collect() == [(2,)]


@pytest.mark.parametrize(
    "facts", ["('A', 1, 1), ('A', 1, 1)", "('A', 2, 1)", "('A', 1, 2)"]
)
def test_facts_with_duplicate_or_unmatched_ids_are_rejected(spark, facts):
    dimensions = {
        "dim_listings": spark.sql("SELECT 1 AS listing_id"),
        "dim_hosts": spark.sql("SELECT 1 AS host_id"),
    }
    with pytest.raises(DataQualityError):
        verify_facts(
            spark.sql(f"VALUES {facts} AS t(booking_id, listing_id, host_id)"),
            dimensions,
        )


def test_outcome_audit_raises_in_strict_mode_and_requires_cancelled_at(spark, tmp_path):
    undated_cancellations = [
        make_booking(name, "2024-01-01", booking_status="cancelled") for name in "AB"
    ]
    data_dir = write_inputs(tmp_path, raw_bookings=undated_cancellations)
    with pytest.raises(DataQualityError, match="2 cancelled bookings"):
        outcome_time_audit(spark, data_dir, strict=True)
    with pytest.raises(MissingColumnError, match="cancelled_at"):
        split_by_outcome_time(
            read_input(spark, data_dir, "raw_bookings").drop("cancelled_at")
        )


@pytest.mark.parametrize(
    "job", ["dim_listings_snapshot", "dim_hosts_snapshot", "gold_facts"]
)
def test_dimensions_build_without_wide_table_changes(
    spark, tmp_path, configure, monkeypatch, job
):
    configure(REWRITE_BYTES_SETTING, 0)
    monkeypatch.delattr(DeliveryLoader, "wide_changes")
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[
            make_booking("moves", "2024-01-01"),
            make_booking("stays", "2024-01-01", listing_id=2),
            make_booking("moves", "2024-02-01", load_no=2, listing_id=2),
            make_booking("new", "2024-03-01", load_no=3),
        ],
        raw_listings=[
            make_listing(key, f"2023-0{n}-01", load_no=n, host_id=key)
            for key in (1, 2)
            for n in (1, 2)
        ],
        raw_hosts=[
            make_host(key, f"2023-0{n}-01", load_no=n) for key in (1, 2) for n in (1, 2)
        ],
    )
    ExpectedResults(data_dir).check(job, JOBS[job](spark, data_dir))
