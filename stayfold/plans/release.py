"""Train, evaluate, validate and register new model versions in one run."""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayfold.functions.columns import derive
from stayfold.models import evaluation
from stayfold.models.configs import CANCELLATION_MODEL, PRICE_MODEL, ModelConfig
from stayfold.models.gate import apply_rules
from stayfold.models.registry import (
    CANDIDATE,
    CHAMPION,
    Model,
    Registry,
    get_registry_table,
)
from stayfold.models.training import (
    prediction_columns,
    split_rows,
    train_and_save,
    training_table,
)
from stayfold.operators.keyed import lookup
from stayfold.operators.sets import keeping_groups, union_all
from stayfold.session import run_in_parallel
from stayfold.sources.files import join
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import publish

_GROUP_KEYS = ["model_version"]
_IMPACT_COLUMNS = ("booking_date", "booking_created_at", "total_amount")


class TrainingRun(NamedTuple):
    """A newly trained model version with its assigned alias and its result for each gate rule."""

    model: Model
    verdicts: DataFrame


def train_and_record(
    features: DataFrame, config: ModelConfig, run_dir: str, version: int = 0
) -> tuple[Model, DataFrame]:
    """Train and evaluate a model; save it, its test predictions and run record to ``run_dir``."""
    saved_model = train_and_save(features, config, join(run_dir, "model"), version)
    test_df = split_rows(features, config, "test")
    scored_df = saved_model.predict(test_df).selectExpr(
        f"{version} AS model_version", *prediction_columns(config), *_IMPACT_COLUMNS
    )
    predictions = publish(scored_df, run_dir, "test_predictions")
    run_record = derive(
        _build_evaluation_report(predictions, config, version),
        train_rows=f"{split_rows(features, config, 'train').count()}L",
        test_rows="bookings",
        parameters=lit(json.dumps(asdict(config))),
        trained_at="current_timestamp()",
    )
    return saved_model.model, publish(run_record, run_dir, "record")


def train_version(
    features: DataFrame, config: ModelConfig, version: int, root: str
) -> TrainingRun:
    """Train one model version under ``root`` and assign its alias based on the promotion gate."""
    run_dir = join(root, "models", "runs", config.name, str(version))
    model, run_record = train_and_record(features, config, run_dir, version)
    gate_results = apply_rules(run_record, config.name)
    alias = CHAMPION if gate_results.first().model_passed else CANDIDATE
    return TrainingRun(
        replace(model, alias=alias), derive(gate_results, model_alias=lit(alias))
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    configs: Sequence[ModelConfig] = (CANCELLATION_MODEL, PRICE_MODEL),
) -> DataFrame:
    """Train each model and register it as champion if it passes the gate, otherwise as candidate.

    The registry is written last, so an interrupted run leaves the previous registry in effect.
    """
    root = resolve_output_dir(spark, output_dir)
    registry_table = get_registry_table(spark, root)
    registry = Registry.load(spark, root if registry_table.exists() else data_dir)
    features = training_table(spark, data_dir, *configs)
    runs = run_in_parallel(
        spark,
        [
            partial(train_version, features, c, registry.next_version(c.name), root)
            for c in configs
        ],
    )
    registry_table.publish(registry.with_models([run.model for run in runs]).rows)
    return union_all(run.verdicts for run in runs).select(
        "model_name",
        "metric",
        "model_version",
        "train_rows",
        "test_rows",
        "metric_value",
        "threshold",
        "passed",
        "model_alias",
    )


def _build_evaluation_report(
    predictions: DataFrame, config: ModelConfig, version: int
) -> DataFrame:
    """Return one row of statistical and business metrics for a version's test predictions."""
    scored_df = keeping_groups(predictions, "model_version", [version])
    if not config.is_classifier:
        metric_columns = (
            "bookings",
            *evaluation.PRICE_METRICS,
            *evaluation.PRICE_IMPACT,
        )
        return evaluation.price_report(scored_df, _GROUP_KEYS).select(
            *_GROUP_KEYS, *metric_columns
        )
    flags_df = derive(scored_df, is_flagged="pred_is_cancelled = 1")
    impact_df = evaluation.flag_report(
        evaluation.tally_outcomes(flags_df, [*_GROUP_KEYS, "is_flagged"]), _GROUP_KEYS
    )
    metrics_df = evaluation.classifier_report(
        scored_df, _GROUP_KEYS, config.decision_threshold
    )
    return lookup(
        metrics_df, impact_df.select(*_GROUP_KEYS, *evaluation.FLAG_IMPACT), _GROUP_KEYS
    )
