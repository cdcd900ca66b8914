"""Apply models to feature rows.

Trees are evaluated with NumPy on Arrow batches. As CASE expressions, even a few dozen trees exceed
the JVM's method size limit and fall back to interpreted execution. Scores are added as a column on
the input rows, so they cannot be matched to the wrong booking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, map_from_arrays

from stayfold.functions.columns import derive, typed_literal
from stayfold.kernels.trees import make_batch_scorer
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Model

# Each model's output column, and the SQL formula that derives it from the ensemble's raw score.
PREDICTIONS = {
    CLASSIFIER: ("cancel_prob", "1 / (1 + exp(-{score}))"),
    REGRESSOR: ("predicted_price", "{score}"),
}


def get_required_features(models: Sequence[Model]) -> set[str]:
    return {feature for model in models for feature in model.features}


def build_feature_struct(df: DataFrame, models: Sequence[Model]) -> Column:
    """Build a struct of the features ``models`` use, with nulls for columns missing from ``df``."""
    available_columns = {name.lower() for name in df.columns}
    fields = {}
    for model_input in (
        model_input for model in models for model_input in model.ensemble.inputs
    ):
        source = (
            _quote_identifier(model_input.feature)
            if model_input.feature.lower() in available_columns
            else "NULL"
        )
        data_type = "double" if model_input.category is None else "string"
        fields[model_input.field] = (
            f"CAST({source} AS {data_type}) AS {_quote_identifier(model_input.field)}"
        )
    return expr(f"struct({', '.join(fields.values())})")


def predict(df: DataFrame, *models: Model) -> DataFrame:
    """Add the classifier's ``cancel_prob`` and the regressor's ``predicted_price``, unrounded."""
    prediction_exprs = {}
    for index, model in enumerate(models):
        output_column, formula = PREDICTIONS[model.name]
        prediction_exprs[output_column] = formula.format(score=f"_scores[{index}]")
    return derive(_with_scores(df, models), **prediction_exprs).drop("_scores")


def predict_by_version(df: DataFrame, versions: Sequence[Model]) -> DataFrame:
    """Return each row once per version of a model, with ``model_version`` and its prediction."""
    output_column, formula = PREDICTIONS[versions[0].name]
    version_numbers = typed_literal([model.version for model in versions], "array<int>")
    version_scores = explode(map_from_arrays(version_numbers, "_scores")).alias(
        "model_version", "_score"
    )
    scored_df = _with_scores(df, versions).select("*", version_scores)
    return derive(scored_df, **{output_column: formula.format(score="_score")}).drop(
        "_scores", "_score"
    )


def _with_scores(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    score_udf = arrow_udf(
        make_batch_scorer([model.ensemble for model in models]), "array<double>"
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    return df.withColumn(
        "_scores", score_udf.asNondeterministic()(build_feature_struct(df, models))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
