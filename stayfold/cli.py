"""The command line: ``python -m stayfold --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stayfold.errors import StayfoldError
from stayfold.functions.dates import TIME_GRAINS
from stayfold.jobs import JOBS
from stayfold.metrics.declared import load_definitions
from stayfold.metrics.registry import DIMENSIONS, GOVERNED_REGISTRY, TIME_DIMENSIONS
from stayfold.metrics.requests import MAX_ROWS, query_metrics
from stayfold.models.configs import ModelConfig
from stayfold.models.gate import get_champion_failures, model_quality_gate
from stayfold.models.registry import Registry, get_registry_table
from stayfold.plans.incremental import DeliveryLoader
from stayfold.quality.scorecard import get_failed_checks, quality_scorecard
from stayfold.session import build_session
from stayfold.sources.exports import export_csv
from stayfold.sources.files import join
from stayfold.sources.tables import publish
from stayfold.warehouse.catalog import Layers, load_wide_table

PASSED, FAILED, ERROR = 0, 1, 2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The status is 1 if a check or gate fails, and 2 if the command cannot run."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayfold").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (StayfoldError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return ERROR


def _list(options: argparse.Namespace) -> int:
    """List the jobs and the governed metrics."""
    for name, job in JOBS.items():
        print(f"job     {name:34} {inspect.getdoc(job).splitlines()[0]}")
    for name, metric in GOVERNED_REGISTRY.metrics.items():
        print(f"metric  {name:34} {metric.description}")
    return PASSED


def _run(options: argparse.Namespace) -> int:
    """Run a job, and show the first rows of its result."""
    parameters = inspect.signature(JOBS[options.job]).parameters
    job = partial(JOBS[options.job], **_build_job_kwargs(options, parameters))
    if "output_dir" in parameters:
        result = job(build_session(), options.data, options.output)
    else:
        result = job(build_session(), options.data)
        if options.output:
            result = publish(result, join(options.output, "reports"), options.job)
    _show(result, options.rows)
    return PASSED


def _build_job_kwargs(options: argparse.Namespace, parameters: Collection[str]) -> dict:
    """The options of ``run`` as keyword arguments, all of which the job must take."""
    versions = {
        name: int(choice) if choice.isdigit() else choice
        for name, choice in options.model
    }
    given = {
        "versions": versions,
        "definitions": options.definitions,
        "as_of": options.as_of,
    }
    if "configs" in parameters:
        given["configs"] = [ModelConfig.from_file(path) for path in options.settings]
    elif "config" in parameters and len(options.settings) == 1:
        given["config"] = ModelConfig.from_file(options.settings[0])
    else:
        given["settings"] = options.settings
    if refused := [
        name for name, value in given.items() if value and name not in parameters
    ]:
        raise StayfoldError(f"{options.job} cannot take these {', '.join(refused)}")
    return {name: value for name, value in given.items() if value}


def _load(options: argparse.Namespace) -> int:
    """Take one delivery into the stored warehouse."""
    loader = DeliveryLoader(
        build_session(), options.data, options.output or options.data
    )
    loader.run_delivery(options.load_no)
    _show(
        loader.run_log.read()
        .filter(f"load_no = {options.load_no}")
        .orderBy("table_name")
    )
    return PASSED


def _check(options: argparse.Namespace) -> int:
    """Run all data checks, and fail if one of severity 'error' does."""
    return _get_exit_code(
        get_failed_checks(
            quality_scorecard(build_session(), options.data, options.output)
        )
    )


def _gate(options: argparse.Namespace) -> int:
    """Check the champion models, and fail if one breaks a release threshold."""
    return _get_exit_code(
        get_champion_failures(model_quality_gate(build_session(), options.data))
    )


def _models(options: argparse.Namespace) -> int:
    """List the registered model versions."""
    _show_versions(Registry.load(build_session(), options.data).rows)
    return PASSED


def _promote(options: argparse.Namespace) -> int:
    """Make a registered version the champion of its model."""
    spark = build_session()
    registry = Registry.load(spark, options.data).with_champion(
        options.model, options.version
    )
    _show_versions(get_registry_table(spark, options.data).publish(registry.rows))
    return PASSED


def _sql(options: argparse.Namespace) -> int:
    """Run Spark SQL over the staged records and the warehouse's tables."""
    spark = build_session()
    Layers(spark, options.data).create_views()
    _show(spark.sql(options.query))
    return PASSED


def _metrics(options: argparse.Namespace) -> int:
    """Answer one request to the metric layer."""
    filters: dict[str, list[str]] = {}
    for name, value in options.where:
        filters.setdefault(name, []).append(value)
    answer = query_metrics(
        load_wide_table(build_session(), options.data),
        options.metrics,
        options.by,
        time_dimension=options.time,
        time_grain=options.grain,
        filters=filters,
        row_limit=options.rows,
        registry=(
            load_definitions(options.definitions)
            if options.definitions
            else GOVERNED_REGISTRY
        ),
    )
    if options.output:
        answer = export_csv(answer, options.output, "metrics")
    _show(answer)
    return PASSED


def _show(result: DataFrame, rows: int = MAX_ROWS) -> None:
    result.show(rows, truncate=40)


def _show_versions(registry: DataFrame) -> None:
    sizes = ("size(inputs) AS inputs", "size(trees) AS trees")
    versions = registry.selectExpr("model_name", "model_version", "model_alias", *sizes)
    _show(versions.orderBy("model_name", "model_version"))


def _get_exit_code(failures: list[str]) -> int:
    print("\n".join(f"FAILED {failure}" for failure in failures) or "PASSED")
    return FAILED if failures else PASSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayfold", description="Marketplace analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command, *, data: bool = True, output: str | None = None
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        if data:
            options.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        if output:
            options.add_argument("--output", help=output)
        return options

    add(_list, data=False)
    run = add(_run, output="folder for the job's tables; without it nothing is kept")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    run.add_argument(
        "--model",
        nargs=2,
        action="append",
        default=[],
        metavar=("MODEL", "VERSION"),
        help="score with this version number or alias in place of the champion",
    )
    run.add_argument(
        "--settings", nargs="+", default=[], metavar="FILE", help="models to train"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, metavar="DAY", help="day to forecast from"
    )
    load = add(_load, output="folder of the warehouse; the data folder by default")
    load.add_argument("load_no", type=int)
    add(_check, output="folder for the scorecard")
    add(_gate)
    add(_models)
    promote = add(_promote)
    promote.add_argument("model")
    promote.add_argument("version", type=int)
    add(_sql).add_argument("query")
    metrics = add(_metrics, output="folder for a CSV export")
    metrics.add_argument("metrics", nargs="+", metavar="METRIC")
    metrics.add_argument(
        "--by", nargs="+", default=[], choices=DIMENSIONS, metavar="DIMENSION"
    )
    metrics.add_argument("--time", choices=TIME_DIMENSIONS)
    metrics.add_argument("--grain", choices=TIME_GRAINS)
    metrics.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
        help="keep rows with this value; repeat a dimension to allow several",
    )
    metrics.add_argument("--rows", type=int, help="most rows to return")
    for command in (run, metrics):
        command.add_argument(
            "--definitions", metavar="FILE", help="metrics of your own"
        )
    return parser
