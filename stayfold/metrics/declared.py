"""User-defined metrics loaded from a definition file, with no code changes required."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stayfold.errors import MetricError
from stayfold.metrics.filters import Filters
from stayfold.metrics.registry import Measure, Metric, MetricRegistry
from stayfold.metrics.requests import PERIOD, MetricRequest
from stayfold.sources.settings import read_settings
from stayfold.warehouse.catalog import load_wide_table

HOST_ECONOMICS = Path(__file__).parent / "definitions" / "host_economics.toml"
SMALL_SUPERHOST_HOMES: Filters = {"is_superhost": True, "bathrooms": (1, 1.5, 2)}


def load_definitions(path: str | Path) -> MetricRegistry:
    """Load a registry from a TOML file's ``[measures.<name>]`` and ``[metrics.<name>]`` tables."""
    config = read_settings(path, MetricError)
    try:
        measures = [
            Measure(name, **fields) for name, fields in config["measures"].items()
        ]
        metrics = [Metric(name, **fields) for name, fields in config["metrics"].items()]
    except (AttributeError, KeyError, TypeError) as error:
        raise MetricError(
            f"{path} does not define measures and metrics: {error}"
        ) from error
    return MetricRegistry(measures, metrics)


def declared_metric_report(
    spark: SparkSession,
    data_dir: str,
    *,
    definitions: str | Path = HOST_ECONOMICS,
    dimensions: Sequence[str] = ("country",),
    time_grain: str = "quarter",
    filters: Filters = SMALL_SUPERHOST_HOMES,
) -> DataFrame:
    """Compute all metrics in a definition file by arrival period, one row per group and metric."""
    registry = load_definitions(definitions)
    request = MetricRequest.checked(
        spark,
        registry,
        list(registry.metrics),
        dimensions,
        "booking_date",
        time_grain,
        filters,
    )
    metric_exprs = [f"double({name}) AS {name}" for name in request.metrics]
    return (
        request.evaluate(load_wide_table(spark, data_dir), registry)
        .selectExpr(*request.group_names, *metric_exprs)
        .unpivot(list(request.group_names), None, "metric", "metric_value")
        .withColumnRenamed(PERIOD, f"booking_{request.time_grain}")
    )
