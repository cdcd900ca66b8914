"""Tests for ingesting CSV files from the landing zone. Hosts and malformed lines are synthetic."""

import gzip
from pathlib import Path

import pytest

from stayfold.errors import OutOfOrderError, StayfoldError
from stayfold.plans.incremental import DeliveryLoader
from stayfold.plans.landing import (
    Staging,
    landing_hosts_merge,
    landing_load,
    landing_rejections,
    landing_warehouse_run,
)
from stayfold.plans.refresh import warehouse_build
from stayfold.sources.landing import read_lines
from stayfold.streaming.ingest import stream_landing_bookings
from stayfold.warehouse.catalog import Layers
from tests.marketplace import make_booking, make_host, make_listing, write_inputs
from tests.support import assert_same_rows, diff_tables, stopping_at, values


def write_landing_file(
    data_dir: Path, entity: str, name: str, lines: list[str]
) -> None:
    path = data_dir / "landing" / entity / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_host_line(host_id: int, name: str = "Ana", day: int = 1) -> str:
    return f"{host_id},{name},true,2020-01-01,99.5,2025-01-{day:02d} 10:00:00"


def get_landing_files(expected) -> list[dict]:
    columns = "entity, file_name AS name, list(line_text ORDER BY line_no) AS lines"
    return expected.query(
        f"SELECT {columns} FROM landing_lines GROUP BY ALL ORDER BY 2"
    ).to_pylist()


def test_loading_csv_files_matches_landing_lines_table(
    spark, tmp_path, expected, configure
):
    configure("spark.sql.files.maxPartitionBytes", 900)
    for file in get_landing_files(expected):
        write_landing_file(tmp_path, **file)
    actual_lines = read_lines(spark, str(tmp_path)).drop("line_id").toArrow()
    expected_lines = expected.query("SELECT * EXCLUDE (line_id) FROM landing_lines")
    assert diff_tables(actual_lines, expected_lines) == ""
    expected.check("landing_load", landing_load(spark, str(tmp_path)))
    rejected = landing_rejections(spark, str(tmp_path)).drop("reason").toArrow()
    expected_rejected = expected.query(
        "SELECT * FROM delivered_fields WHERE outcome = 'rejected'"
    )
    assert diff_tables(rejected, expected_rejected.select(rejected.column_names)) == ""


def test_rejected_lines_are_quarantined_with_file_text_and_reason(spark, tmp_path):
    invalid_lines = [
        make_host_line(2, 'A "B"'),
        make_host_line(3) + ",extra",
        make_host_line(4, day=32),
    ]
    write_landing_file(
        tmp_path,
        "hosts",
        "a b+c%.csv",
        ["", make_host_line(1, '"A, ""B"" \\"'), *invalid_lines, "  "],
    )
    write_landing_file(tmp_path, "reviews", "r.csv", ["HEADER", "1,fine"])
    malformed_reason = "wrong quoting, field count or spelling of a value"
    rejections = landing_rejections(spark, str(tmp_path))
    assert values(rejections, "file_name", "line_no", "line_text", "reason") == [
        ("a b+c%.csv", 3, invalid_lines[0], malformed_reason),
        ("a b+c%.csv", 4, invalid_lines[1], malformed_reason),
        ("a b+c%.csv", 5, invalid_lines[2], "impossible date or number out of range"),
        ("r.csv", 2, "1,fine", "unknown entity"),
    ]
    landing_load(spark, str(tmp_path), str(tmp_path))
    staging = Staging(spark, str(tmp_path))
    assert values(staging.records["hosts"].read(), "host_name") == [('A, "B" \\',)]
    assert_same_rows(staging.quarantine.read(), rejections)


def test_files_load_exactly_once_when_new_files_arrive_before_restart(spark, tmp_path):
    data_dir = str(tmp_path)
    write_landing_file(
        tmp_path, "hosts", "first.csv", ["HEADER", make_host_line(1), "broken"]
    )
    with stopping_at("manifest", step=1):
        landing_load(spark, data_dir, data_dir)
    write_landing_file(
        tmp_path,
        "hosts",
        "second.csv",
        ["HEADER", make_host_line(2), make_host_line(2)],
    )
    for _ in range(2):
        report = landing_load(spark, data_dir, data_dir)
        assert values(report, "file_name", "loaded") == [
            ("first.csv", 1),
            ("second.csv", 2),
        ]
    staging = Staging(spark, data_dir)
    assert values(staging.records["hosts"].read(), "host_id") == [(1,), (2,), (2,)]
    assert staging.quarantine.read().count() == 1


def test_hosts_merge_is_idempotent(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_hosts=[make_host(1, "2024-01-01"), make_host(2, "2025-01-02 10:00")],
    )
    lines = [
        make_host_line(1, "Old", 3),
        make_host_line(1, "New Name", 3),
        make_host_line(2, "Stale", 2),
    ]
    write_landing_file(
        tmp_path, "hosts", "hosts.csv", ["HEADER", *lines, make_host_line(3, day=4)]
    )

    first_run = landing_hosts_merge(spark, data_dir, data_dir)
    assert values(first_run, "host_id", "host_name", "merge_action") == [
        (1, "New_Name", "updated"),
        (2, "Test_Host", "unchanged"),
        (3, "Ana", "inserted"),
    ]
    second_run = landing_hosts_merge(spark, data_dir, data_dir)
    assert_same_rows(second_run.drop("merge_action"), first_run.drop("merge_action"))
    assert second_run.filter("merge_action != 'unchanged'").isEmpty()


def test_each_landing_batch_loads_into_gold_as_separate_delivery(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[make_booking("A", "2024-01-01", load_no=4)],
        raw_listings=[make_listing(1, "2023-01-01")],
        raw_hosts=[make_host(1, "2023-01-01")],
    )
    write_landing_file(
        tmp_path,
        "hosts",
        "b.csv",
        ["HEADER", make_host_line(1, "Zoe"), make_host_line(1, "Ana")],
    )
    landing_warehouse_run(spark, data_dir, data_dir)
    new_booking = "B,1,2025-02-01,2,10.50,1,2,confirmed,2025-01-05 10:00:00,"
    write_landing_file(tmp_path, "bookings", "a.csv", ["HEADER", new_booking])
    write_landing_file(tmp_path, "hosts", "a.csv", ["HEADER", make_host_line(2, day=2)])
    row_counts = landing_warehouse_run(spark, data_dir, data_dir).filter(
        "table_name = 'gold_facts'"
    )

    layers = Layers(spark, data_dir)
    assert values(row_counts, "load_no", "row_count") == [(5, 1), (6, 2)]
    wide_rows = values(layers["gold_obt"], "booking_id", "total_amount", "host_name")
    assert wide_rows == [("A", 250, "Ana"), ("B", 24, "Ana")]
    assert values(layers["dim_hosts"], "host_name") == [("Ana",), ("Test_Host",)]
    assert layers["bronze_hosts"].select("record_no").distinct().count() == 4


def test_load_no_used_by_landing_is_rejected_and_rebuild_loads_both_sources(
    spark, tmp_path
):
    tables = {
        "raw_bookings": [make_booking("A", "2024-01-01")],
        "raw_listings": [],
        "raw_hosts": [],
    }
    data_dir = write_inputs(tmp_path, **tables)
    booking_line = "B,1,2025-02-01,2,10.50,1,2,confirmed,2025-01-05 10:00:00,"
    write_landing_file(tmp_path, "bookings", "a.csv", ["HEADER", booking_line])
    landing_warehouse_run(spark, data_dir, data_dir)
    write_inputs(tmp_path, raw_bookings=[make_booking("C", "2025-02-01", load_no=2)])
    with pytest.raises(OutOfOrderError, match="Delivery 2 has bookings"):
        DeliveryLoader(spark, data_dir, data_dir).run_delivery(2)
    warehouse_build(spark, data_dir, data_dir)
    write_inputs(tmp_path, raw_bookings=[make_booking("D", "2025-03-01", load_no=3)])
    landing_warehouse_run(spark, data_dir, data_dir)
    assert values(Layers(spark, data_dir)["gold_obt"], "booking_id") == [
        (booking_id,) for booking_id in "ABCD"
    ]


def test_every_landing_file_is_loaded_or_reported_as_rejected(spark, tmp_path):
    for host_id, name in enumerate(
        ["a.csv", "B.CSV", "_c.csv", "deeper/e.csv", "[f].txt"]
    ):
        write_landing_file(tmp_path, "hosts", name, ["HEADER", make_host_line(host_id)])
    compressed = gzip.compress(f"HEADER\n{make_host_line(9)}\n".encode())
    (tmp_path / "landing/hosts/d.csv.gz").write_bytes(compressed)
    assert values(
        landing_load(spark, str(tmp_path)), "file_name", "loaded", "rejected"
    ) == [
        ("B.CSV", 1, 0),
        ("[f].txt", 1, 0),
        ("a.csv", 1, 0),
        ("d.csv.gz", 1, 0),
        ("hosts/_c.csv", 0, 1),
        ("hosts/deeper/e.csv", 0, 1),
    ]
    with pytest.raises(StayfoldError, match="both"):
        landing_load(spark, write_inputs(tmp_path, landing_lines=[]))


def test_file_stream_resumes_without_duplicate_loads(spark, tmp_path, expected):
    data_dir = str(tmp_path)
    first_file, *remaining_files = get_landing_files(expected)
    write_landing_file(tmp_path, **first_file)
    with stopping_at("quarantine", step=0):
        stream_landing_bookings(spark, data_dir, data_dir)
    for file in remaining_files:
        write_landing_file(tmp_path, **file)
    expected.check(
        "stream_landing_bookings", stream_landing_bookings(spark, data_dir, data_dir)
    )
