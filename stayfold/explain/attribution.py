"""Decompose predicted prices into a base price and an exact attribution for each model input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from stayfold.features.store import FeatureStore
from stayfold.functions.columns import derive, typed_literal, alias_columns
from stayfold.kernels.shapley import make_batch_explainer, compute_expected_score
from stayfold.models.configs import PRICE_MODEL, ModelConfig
from stayfold.models.holdout import get_holdout_rows
from stayfold.models.predict import build_feature_struct
from stayfold.models.quotes import (
    OPTIONAL_FIELDS,
    price_request_features,
    split_complete_requests,
)
from stayfold.models.registry import REGRESSOR, Model, Registry, Versions
from stayfold.models.training import split_rows, train_and_save, training_table
from stayfold.sources.files import join
from stayfold.sources.inputs import read_input
from stayfold.sources.scratch import resolve_output_dir

# Attributions with an absolute value below this are omitted from quote explanations.
MIN_IMPACT = 0.05


def with_attributions(rows: DataFrame, model: Model) -> DataFrame:
    """Add ``base_price``, ``predicted_price`` and an ``attributions`` array in model input order.

    Every batch is checked for additivity: the job fails unless the base price and attributions
    sum to the prediction.
    """
    return_type = "struct<score double, attributions array<double>>"
    explain_udf = arrow_udf(
        make_batch_explainer(model.ensemble), return_type
    ).asNondeterministic()
    return derive(
        rows.withColumn("_explained", explain_udf(build_feature_struct(rows, [model]))),
        base_price=lit(compute_expected_score(model.ensemble)),
        predicted_price="_explained.score",
        attributions="_explained.attributions",
    ).drop("_explained")


def explode_attributions(explained_df: DataFrame, model: Model) -> DataFrame:
    """Explode each row into one row per model input, with ``input_name`` and ``attribution``."""
    exploded_df = explained_df.selectExpr(
        "*", "posexplode(attributions) AS (input_no, attribution)"
    )
    return exploded_df.withColumn("input_name", input_name(model, "input_no")).drop(
        "attributions"
    )


def sum_attributions_by_feature(
    explained_df: DataFrame, model: Model, features: tuple[str, ...]
) -> DataFrame:
    """Expand each row into one row per feature, summing attributions across its one-hot inputs."""
    terms_by_feature = {feature: ["0D"] for feature in features}
    for index, model_input in enumerate(model.ensemble.inputs):
        terms_by_feature[model_input.feature].append(f"attributions[{index}]")
    stack_args = ", ".join(
        f"'{feature}', {' + '.join(terms)}"
        for feature, terms in terms_by_feature.items()
    )
    stack_expr = (
        f"stack({len(terms_by_feature)}, {stack_args}) AS (feature_name, attribution)"
    )
    return explained_df.selectExpr("*", stack_expr).drop("attributions")


def rank_attributions(
    explained_df: DataFrame, model: Model, order: str, predicate: str = "true"
) -> DataFrame:
    """Explode the attributions matching ``predicate``, ranked as ``row_no`` by ascending ``order``.

    ``order`` and ``predicate`` are SQL expressions over ``attribution``; ties are broken by input
    index. Ranking is done within each row to avoid a shuffle.
    """
    entries_expr = f"""transform(attributions, (attribution, input_no) ->
        if({predicate}, struct({order} AS place, input_no AS input_no, attribution AS value), NULL))"""
    ranked_expr = (
        f"posexplode(sort_array(array_compact({entries_expr}))) AS (_position, _entry)"
    )
    return derive(
        explained_df.selectExpr("*", ranked_expr),
        row_no="_position + 1",
        input_name=input_name(model, "_entry.input_no"),
        attribution="_entry.value",
    ).drop("attributions", "_position", "_entry")


def input_name(model: Model, index_col: str) -> Column:
    return typed_literal(model.input_names, "array<string>")[col(index_col)]


def load_holdout_and_model(
    spark: SparkSession, data_dir: str, versions: Versions = None
) -> tuple[DataFrame, Model]:
    """Load the priced holdout bookings with features, and the price model (champion by default)."""
    model = Registry.load(spark, data_dir).chosen(REGRESSOR, versions)
    return get_holdout_rows(FeatureStore.load(spark, data_dir), [model]), model


def price_attribution(
    spark: SparkSession, data_dir: str, *, versions: Versions = None
) -> DataFrame:
    """Attribute each holdout booking's predicted price to the model inputs."""
    holdout_df, model = load_holdout_and_model(spark, data_dir, versions)
    return explode_attributions(with_attributions(holdout_df, model), model).select(
        "booking_id", "input_name", "attribution", "base_price", "predicted_price"
    )


def price_quote_explanations(
    spark: SparkSession, data_dir: str, *, versions: Versions = None
) -> DataFrame:
    """List the inputs that raise or lower each price quote, ranked by absolute impact."""
    model = Registry.load(spark, data_dir).chosen(REGRESSOR, versions)
    requests_df = read_input(spark, data_dir, "price_requests")
    valid_df, _ = split_complete_requests(
        requests_df, OPTIONAL_FIELDS["price_requests"]
    )
    explained_df = derive(
        with_attributions(price_request_features(valid_df), model),
        net_adjustment="round(aggregate(attributions, 0D, (total, part) -> total + part), 2)",
    )
    impact_order = "-round(abs(attribution), 2)"
    impact_filter = f"abs(attribution) >= {MIN_IMPACT}"
    return rank_attributions(explained_df, model, impact_order, impact_filter).select(
        "request_id",
        "input_name",
        *alias_columns(
            impact="round(attribution, 2)",
            direction="if(attribution > 0, 'Increases Price', 'Reduces Price')",
        ),
        "row_no",
        "net_adjustment",
    )


def retrained_price_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    config: ModelConfig = PRICE_MODEL,
) -> DataFrame:
    """Retrain the price model and compute per-feature attributions on the holdout set."""
    features_df = training_table(spark, data_dir, config)
    model_path = join(resolve_output_dir(spark, output_dir), "models", config.name)
    model = train_and_save(features_df, config, model_path).model
    explained_df = with_attributions(split_rows(features_df, config, "test"), model)
    return sum_attributions_by_feature(explained_df, model, config.features).select(
        "booking_id", "feature_name", "attribution", "base_price", "predicted_price"
    )
