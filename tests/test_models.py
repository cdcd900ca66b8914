import json
import math
import random
import subprocess
import sys
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from stayfold.errors import ModelError
from stayfold.kernels.trees import Ensemble, ModelInput, Node, make_batch_scorer
from stayfold.models.gate import model_quality_gate
from stayfold.models.holdout import regression_metrics
from stayfold.models.predict import predict
from stayfold.models.registry import (
    CLASSIFIER,
    REGRESSOR,
    Model,
    Registry,
    to_registry_rows,
)
from stayfold.models.scoring import SCORE_COLUMNS, batch_scoring
from stayfold.plans.release import train_and_register
from stayfold.sources.tables import Table
from tests.support import values


def make_stump(
    input_name: str, threshold: float, left_value: float, right_value: float
) -> tuple[Node, ...]:
    leaves = (
        Node(None, None, None, None, value, 1) for value in (left_value, right_value)
    )
    return (Node(input_name, threshold, 1, 2, None, 2), *leaves)


TOY_ENSEMBLE = Ensemble(
    base_value=100.0,
    inputs=(
        ModelInput("baths", "bathrooms", None, 3.0),
        ModelInput("in 'town'", "city", "L'Orvanne", None),
        ModelInput("fee", "service_fee", None, 9.0),
    ),
    trees=(
        make_stump("baths", 1.5, 0, 10),
        make_stump("in 'town'", 0.5, 0, 1),
        make_stump("fee", 5, 0, 0.5),
    ),
)


def test_predict_imputes_missing_numeric_values_and_matches_categories_exactly(spark):
    cases = [
        (1, 1.5, "L'Orvanne"),
        (2, 1.6, "l'orvanne"),
        (3, None, None),
        (4, math.nan, ""),
    ]
    df = spark.createDataFrame(cases, "id int, bathrooms double, city string")
    prices = values(
        predict(df, Model(REGRESSOR, TOY_ENSEMBLE)), "id", "predicted_price"
    )
    assert prices == [(1, 101.5), (2, 110.5), (3, 110.5), (4, 110.5)]


def test_pickled_scorer_runs_without_stayfold_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['stayfold'] = None;"
        "score, batch = pickle.load(sys.stdin.buffer); print(score(batch).to_pylist())"
    )
    batch = pa.array(
        [{"bathrooms_number": 1.0, "city_text": "", "service_fee_number": 1.0}]
    )
    payload = cloudpickle.dumps((make_batch_scorer([TOY_ENSEMBLE]), batch))
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output.strip() == b"[[100.0]]"


def test_champion_is_latest_aliased_version_with_fallback_to_latest(spark):
    def make_registry(*aliases: str | None) -> Registry:
        models = [
            Model(REGRESSOR, TOY_ENSEMBLE, version, alias)
            for version, alias in enumerate(aliases, 1)
        ]
        return Registry(to_registry_rows(spark, models))

    assert (
        make_registry("champion", "champion", "candidate").champion(REGRESSOR).version
        == 2
    )
    assert make_registry("candidate", None).champion(REGRESSOR) == Model(
        REGRESSOR, TOY_ENSEMBLE, 2
    )
    assert make_registry(None).next_version(CLASSIFIER) == 1
    with pytest.raises(ModelError, match=CLASSIFIER):
        make_registry(None).champion(CLASSIFIER)


def test_multi_pass_evaluation_produces_same_metrics(
    spark, small_data, expected, monkeypatch
):
    monkeypatch.setattr("stayfold.models.registry.VERSIONS_PER_PASS", 2)
    expected.check("regression_metrics", regression_metrics(spark, small_data))


def test_batch_scoring_rerun_overwrites_scored_table(
    spark, small_data, tmp_path, expected
):
    for _ in range(2):
        batch_scoring(spark, small_data, str(tmp_path))
    stored = Table(spark, str(tmp_path / "scored_bookings")).read()
    assert stored.columns == [*expected["gold_obt"].column_names, *SCORE_COLUMNS]
    assert stored.count() == expected["usable_bookings"].num_rows
