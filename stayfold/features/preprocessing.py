"""Imputation, scaling and categorical encoding, fitted on the training set only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayfold.features.store import FeatureStore
from stayfold.functions.columns import derive
from stayfold.operators.ranks import compute_column_medians
from stayfold.operators.skew import attach
from stayfold.sources.scratch import materialize

MISSING_CATEGORY = "missing"

SCALED_COLUMNS = (
    "total_amount",
    "cleaning_fee",
    "service_fee",
    "accommodates",
    "bedrooms",
    "bathrooms",
)
ENCODED_COLUMNS = ("property_type", "room_type", "city", "price_per_night_tag")


def standardise(rows: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a median-imputed z-score ``NAME_scaled`` per column, using statistics from ``train``.

    The result is null for a column with no non-null training values.
    """
    medians = compute_column_medians(train, columns)
    imputed_exprs = {
        name: f"coalesce(double({name}), {median}D)" for name, median in medians.items()
    }
    stat_exprs = [
        f"array(avg({expr}), stddev_pop({expr}))" for expr in imputed_exprs.values()
    ]
    train_stats = train.selectExpr(*stat_exprs).first() if stat_exprs else ()
    scaled_exprs = {f"{name}_scaled": "double(NULL)" for name in columns}
    for (name, expr), (mean, stddev) in zip(imputed_exprs.items(), train_stats):
        scaled_exprs[f"{name}_scaled"] = f"({expr} - {mean}D) / {stddev or 1.0}D"
    return derive(rows, **scaled_exprs)


def encode_categories(
    rows: DataFrame, train: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``active_categories``, an array of ``COLUMN=VALUE`` labels for values seen in training.

    The vocabulary can be arbitrarily large, so it is materialized to allow a size check.
    """
    label_exprs = {
        name: f"concat('{name}=', ifnull({name}, '{MISSING_CATEGORY}'))"
        for name in columns
    }
    train_labels_df = train.selectExpr(
        f"explode(array({', '.join(label_exprs.values())})) AS _label"
    )
    vocabulary_df = materialize(train_labels_df.distinct(), "vocabulary")
    for name, label_expr in label_exprs.items():
        lookup_df = vocabulary_df.selectExpr("_label", f"_label AS _{name}")
        rows = attach(
            derive(rows, _label=label_expr), lookup_df, "_label", spread_by="*"
        )
    match_columns = [f"_{name}" for name in columns]
    encoded_df = derive(
        rows, active_categories=f"array_compact(array({', '.join(match_columns)}))"
    )
    return encoded_df.drop("_label", *match_columns)


def feature_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, standardise and one-hot encode the model inputs of every booking."""
    features_df = FeatureStore.load(spark, data_dir).rows(["split_name"])
    features_df = features_df.select(
        "booking_id", "split_name", *SCALED_COLUMNS, *ENCODED_COLUMNS
    )
    train_df = features_df.filter("split_name = 'train'")
    return (
        features_df.transform(standardise, train_df, SCALED_COLUMNS)
        .transform(encode_categories, train_df, ENCODED_COLUMNS)
        .drop(*SCALED_COLUMNS, *ENCODED_COLUMNS)
    )
