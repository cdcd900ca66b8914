"""Validate the serving path with shadow scoring and online/batch consistency checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from stayfold.features.store import FeatureStore
from stayfold.functions.columns import derive, alias_columns
from stayfold.models import policy
from stayfold.models.predict import predict
from stayfold.models.quotes import (
    FAIR_PRICE,
    PRICING_STATUS,
    load_accepted_requests,
    price_request_features,
    risk_request_features,
)
from stayfold.models.registry import (
    CANDIDATE,
    CLASSIFIER,
    REGRESSOR,
    Model,
    Registry,
    Versions,
)
from stayfold.operators.keyed import join_by_key
from stayfold.operators.sets import union_all

log = logging.getLogger(__name__)

FEATURE_TOLERANCE = 1e-6

# Model name -> (request table, feature function, prediction SQL expression).
_SERVING = {
    CLASSIFIER: (
        "cancellation_requests",
        risk_request_features,
        "round(cancel_prob, 4)",
    ),
    REGRESSOR: ("price_requests", price_request_features, "double(fair_price)"),
}


def compare_predictions(
    requests: DataFrame, champion: Model, candidate: Model | None
) -> DataFrame:
    """Compare ``champion`` and optional ``candidate`` predictions for each complete request."""
    _, build_features, prediction_sql = _SERVING[champion.name]
    df, output_columns = build_features(requests), []
    for role, model in (("champion", champion), ("candidate", candidate)):
        result_exprs = {
            "version": "int(NULL)",
            "value": "double(NULL)",
            "decision": "string(NULL)",
        }
        if model:
            df = predict(df, model)
            if model.name == REGRESSOR:
                df = derive(df, fair_price=FAIR_PRICE)
                decision_sql = PRICING_STATUS
            else:
                decision_sql = policy.risk_level("cancel_prob")
            result_exprs = {
                "version": str(model.version),
                "value": prediction_sql,
                "decision": decision_sql,
            }
        df = derive(
            df, **{f"{role}_{name}": expr for name, expr in result_exprs.items()}
        )
        output_columns += [f"{role}_{name}" for name in result_exprs]
    changed_sql = (
        "NOT champion_decision <=> candidate_decision" if candidate else "boolean(NULL)"
    )
    return df.selectExpr(
        f"'{champion.name}' AS model_name",
        "request_id",
        *output_columns,
        f"{changed_sql} AS decision_changed",
    )


def compare_online_and_batch(
    requests: DataFrame, bookings: DataFrame, model: Model
) -> DataFrame:
    """Join complete requests to their bookings and report both scores and mismatched features."""

    def score_path(df: DataFrame, path: str) -> DataFrame:
        columns = (
            col(name) if name in df.columns else lit(None) for name in model.features
        )
        features = struct(
            *(column.alias(name) for column, name in zip(columns, model.features))
        )
        return derive(
            predict(df, model), **{path: features, f"{path}_chance": "cancel_prob"}
        )

    online_df = score_path(
        risk_request_features(requests.dropna(subset="booking_id")), "online"
    )
    batch_df = score_path(bookings, "batch").select(
        "booking_id", "batch", "batch_chance"
    )
    string_columns = {
        name
        for name, dtype in (*online_df.dtypes, *bookings.dtypes)
        if dtype == "string"
    }
    mismatch_exprs = (
        f"if({_feature_mismatch_sql(name, name in string_columns)}, '{name}', NULL)"
        for name in sorted(model.features)
    )
    flag_sql = f"({{}}_chance >= {policy.DECISION_THRESHOLD})".format
    return join_by_key(online_df, batch_df, ["booking_id"], "inner").select(
        "request_id",
        "booking_id",
        *alias_columns(
            online_probability="round(online_chance, 4)",
            batch_probability="round(batch_chance, 4)",
            flag_differs=f"{flag_sql('online')} != {flag_sql('batch')}",
            differing_features=f"array_compact(array({', '.join(mismatch_exprs)}))",
        ),
    )


def candidate_shadow_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    versions: Versions = None,
) -> DataFrame:
    """Shadow-score requests to show which results would change if the candidates were promoted.

    Each model's latest candidate is used unless ``versions`` specifies another version.
    """
    registry = Registry.load(spark, data_dir)
    reports = []
    for name, (table, _, _) in _SERVING.items():
        version_or_alias = (versions or {}).get(name, CANDIDATE)
        if not (candidate := registry.find(name, version_or_alias)):
            log.warning(
                "The registry holds no version %s of %s to try", version_or_alias, name
            )
        requests = load_accepted_requests(spark, data_dir, output_dir, table)
        reports.append(
            compare_predictions(requests, registry.champion(name), candidate)
        )
    return union_all(reports)


def serving_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cancellation request's features and score with its booking's batch values."""
    champion = Registry.load(spark, data_dir).champion(CLASSIFIER)
    requests = load_accepted_requests(spark, data_dir, None, "cancellation_requests")
    bookings = FeatureStore.load(spark, data_dir).rows_named_in(
        requests, champion.features
    )
    return compare_online_and_batch(requests, bookings, champion)


def _feature_mismatch_sql(feature: str, is_string: bool) -> str:
    if is_string:
        return f"NOT online.{feature} <=> batch.{feature}"
    online_sql, batch_sql = (
        f"nanvl(double({path}.{feature}), NULL)" for path in ("online", "batch")
    )
    return f"coalesce(abs({online_sql} - {batch_sql}) > {FEATURE_TOLERANCE}D, NOT {online_sql} <=> {batch_sql})"
