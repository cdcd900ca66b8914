"""Train models from config files and log the runs without modifying the model registry."""

import uuid
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, map_from_arrays

from stayfold.errors import ModelError
from stayfold.functions.columns import derive
from stayfold.models.configs import ModelConfig
from stayfold.models.evaluation import PRICE_METRICS, classifier_report, price_report
from stayfold.models.predict import predict
from stayfold.models.registry import Model, Registry
from stayfold.models.training import BACKTEST_METRICS, split_rows, training_table
from stayfold.operators.sets import union_all
from stayfold.plans.release import train_and_record
from stayfold.session import run_in_parallel
from stayfold.sources.files import join
from stayfold.sources.scratch import materialize, resolve_output_dir
from stayfold.sources.tables import Table

_SETTINGS_DIR = Path(__file__).parents[1] / "models" / "settings"
BASIC_EXPERIMENTS = (
    _SETTINGS_DIR / "cancellation_basic.toml",
    _SETTINGS_DIR / "price_basic.toml",
)


def experiment_log(spark: SparkSession, root: str) -> Table:
    """Return the table that tracks each run's name, parameters, metrics and model location."""
    return Table(spark, join(root, "models", "experiment_log"))


def training_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Sequence[str | Path] = BASIC_EXPERIMENTS,
) -> DataFrame:
    """Train one model per config file and compare each with its champion on the holdout set.

    Each run is named after its config file and writes its model and test predictions to a new
    directory.
    """
    configs = {Path(path).stem: ModelConfig.from_file(path) for path in settings}
    if not 0 < len(configs) == len(settings):
        raise ModelError("Give at least one settings file, each with a name of its own")
    registry = Registry.load(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    champions = {
        config.name: registry.champion(config.name) for config in configs.values()
    }
    features = training_table(spark, data_dir, *configs.values(), *champions.values())
    runs = [
        partial(_run_experiment, features, name, config, champions[config.name], root)
        for name, config in configs.items()
    ]
    runs_df = materialize(union_all(run_in_parallel(spark, runs)), "runs")
    experiment_log(spark, root).append(runs_df)
    return runs_df.selectExpr(
        "*", "explode(metrics) AS (metric, metric_value)"
    ).selectExpr(
        "run_name",
        "metric",
        "train_rows",
        "test_rows",
        "metric_value",
        "champion_metrics[metric] AS champion_value",
    )


def _run_experiment(
    features: DataFrame, name: str, config: ModelConfig, champion: Model, root: str
) -> DataFrame:
    run_dir = join(root, "models", "experiments", name, uuid.uuid4().hex)
    _, run_df = train_and_record(features, config, run_dir)
    champion_df = predict(split_rows(features, config, "test"), champion)
    report_df = (
        classifier_report(champion_df, [])
        if config.is_classifier
        else price_report(champion_df, [])
    )
    metric_names = BACKTEST_METRICS if config.is_classifier else PRICE_METRICS
    metrics = map_from_arrays(lit(list(metric_names)), array(*metric_names)).alias(
        "metrics"
    )
    return derive(
        run_df.select("parameters", "trained_at", "train_rows", "test_rows", metrics),
        run_name=lit(name),
        model_location=lit(join(run_dir, "model")),
        champion_version=lit(champion.version),
        champion_metrics=report_df.select(metrics).scalar(),
    )
