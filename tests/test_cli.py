from dataclasses import replace

import pytest

from stayfold import cli
from stayfold.jobs import JOBS
from stayfold.models.registry import CHAMPION, REGRESSOR, Registry, get_registry_table
from stayfold.sources.tables import Table
from tests.marketplace import (
    make_booking,
    copy_inputs,
    make_host,
    make_listing,
    write_inputs,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch) -> None:
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == cli.PASSED
    assert capsys.readouterr().out.count("job     ") == len(JOBS)


def test_run_writes_report_to_output_dir(spark, small_data, tmp_path, expected):
    options = ["--data", small_data, "--output", str(tmp_path)]
    assert cli.main(["run", "status_breakdown", *options]) == cli.PASSED
    expected.check(
        "status_breakdown", Table(spark, f"{tmp_path}/reports/status_breakdown").read()
    )


def test_metrics_applies_filter_and_rejects_unknown_metric(small_data, capsys):
    options = [
        "--data",
        small_data,
        "--by",
        "price_tier",
        "--where",
        "price_tier",
        "LOW",
    ]
    assert cli.main(["metrics", "total_bookings", *options]) == cli.PASSED
    assert cli.main(["metrics", "margin", *options]) == cli.ERROR
    captured = capsys.readouterr()
    assert (
        "LOW" in captured.out
        and "HIGH" not in captured.out
        and "rejected for its metric" in captured.err
    )


def test_check_exit_code_reflects_data_quality_results(tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path,
        raw_bookings=[make_booking("only warned about", "2024-01-01", nights_booked=0)],
        raw_listings=[make_listing(1, "2023-01-01")],
        raw_hosts=[make_host(1, "2023-01-01")],
    )
    assert cli.main(["check", "--data", data_dir]) == cli.PASSED
    write_inputs(
        tmp_path, raw_listings=[make_listing(2, "2023-01-01", property_type="Yurt")]
    )
    assert cli.main(["check", "--data", data_dir]) == cli.FAILED
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "PASSED",
        "FAILED accepted_values.silver_listings.property_type",
    ]


def test_gate_fails_for_underperforming_champion(spark, small_data, tmp_path, capsys):
    data_dir = copy_inputs(small_data, tmp_path)
    registry = Registry.load(spark, data_dir)
    champion = registry.champion(REGRESSOR)
    biased_ensemble = champion.ensemble._replace(base_value=900.0)
    degraded_model = replace(
        champion, ensemble=biased_ensemble, version=9, alias=CHAMPION
    )
    get_registry_table(spark, data_dir).publish(
        registry.with_models([degraded_model]).rows
    )
    assert cli.main(["gate", "--data", data_dir]) == cli.FAILED
    assert f"FAILED {REGRESSOR} version 9: r2_score" in capsys.readouterr().out


def test_promote_rolls_back_to_earlier_version(spark, small_data, tmp_path):
    data_dir = copy_inputs(small_data, tmp_path, ["model_versions"])
    assert cli.main(["promote", REGRESSOR, "7", "--data", data_dir]) == cli.ERROR
    assert cli.main(["promote", REGRESSOR, "1", "--data", data_dir]) == cli.PASSED
    (versions,) = Registry.load(spark, data_dir).version_batches(REGRESSOR)
    assert [model.alias for model in versions] == ["champion", None, "candidate"]


def test_sql_can_query_all_layers(small_data, capsys, expected):
    query = "SELECT count(*) FROM gold_facts UNION ALL SELECT count(*) FROM time_spine"
    assert cli.main(["sql", query, "--data", small_data]) == cli.PASSED
    output = capsys.readouterr().out
    assert str(expected["gold_obt"].num_rows) in output and "3650" in output


def test_load_rejects_unknown_or_out_of_order_batch(tmp_path, capsys):
    records = [make_booking(f"B{n}", f"2024-0{n}-01", load_no=n) for n in (1, 2, 3)]
    data_dir = write_inputs(
        tmp_path, raw_bookings=records, raw_listings=[], raw_hosts=[]
    )
    exit_codes = [
        cli.main(["load", load_no, "--data", data_dir]) for load_no in ("1", "99", "3")
    ]
    assert exit_codes == [cli.PASSED, cli.ERROR, cli.ERROR]
    assert "Delivery 2 must be loaded before 3" in capsys.readouterr().err


def test_check_reports_missing_input_as_error_not_failure(tmp_path):
    assert cli.main(["check", "--data", str(tmp_path)]) == cli.ERROR


def test_run_accepts_model_version_only_for_scoring_jobs(small_data, capsys):
    options = ["--data", small_data, "--model", REGRESSOR]
    assert cli.main(["run", "price_quotes", *options, "candidate"]) == cli.PASSED
    assert cli.main(["run", "price_quotes", *options, "99"]) == cli.ERROR
    assert cli.main(["run", "status_breakdown", *options, "1"]) == cli.ERROR
    assert "no version 99" in capsys.readouterr().err


def test_metrics_supports_custom_definitions(small_data, tmp_path, capsys):
    path = tmp_path / "guests.toml"
    path.write_text(
        """measures.beds = { aggregation = "sum", expression = "accommodates" }
           metrics.beds_sold = { description = "Room for guests", measure = "beds" }"""
    )
    options = ["--data", small_data, "--definitions", str(path)]
    assert cli.main(["metrics", "beds_sold", *options]) == cli.PASSED
    assert "beds_sold" in capsys.readouterr().out
