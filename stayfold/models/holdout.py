"""Evaluate registered models and simple baselines on the holdout bookings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stayfold.features.store import FeatureStore
from stayfold.functions.columns import derive, alias_columns
from stayfold.functions.dates import whole_days_until
from stayfold.models import evaluation
from stayfold.models.policy import DECISION_THRESHOLD
from stayfold.models.predict import get_required_features, predict, predict_by_version
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Model, Registry
from stayfold.operators.ranks import compute_column_medians
from stayfold.operators.sets import keeping_groups, union_all

SWEEP_PERCENTS = tuple(range(5, 100, 5))

FLAGGING_STRATEGIES = {
    "never": "false",
    "lead_over_30": "lead > 30",
    "lead_45_or_more": "lead >= 45",
    "champion": f"cancel_prob >= {DECISION_THRESHOLD}",
}

HAS_PRICE = "price_per_night > 0"


def get_holdout_rows(store: FeatureStore, models: Sequence[Model]) -> DataFrame:
    """Return the test bookings for versions of one model. Price models get positive prices only."""
    holdout_df = store.rows(get_required_features(models), only_test=True)
    return holdout_df.filter(HAS_PRICE) if models[0].name == REGRESSOR else holdout_df


def score_holdout_by_version(
    store: FeatureStore, registry: Registry, name: str
) -> DataFrame:
    """Score the holdout with each model version. A null row per version preserves empty groups."""
    batch_dfs = []
    for versions in registry.version_batches(name):
        scored_df = predict_by_version(get_holdout_rows(store, versions), versions)
        batch_dfs.append(
            keeping_groups(
                scored_df, "model_version", [model.version for model in versions]
            )
        )
    return union_all(batch_dfs)


def build_version_report(
    store: FeatureStore, registry: Registry, name: str
) -> DataFrame:
    """Build the classifier or price report for each version of a model."""
    build_report = (
        evaluation.price_report if name == REGRESSOR else evaluation.classifier_report
    )
    return build_report(
        score_holdout_by_version(store, registry, name), ["model_version"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered classifier: confusion matrix, ROC-AUC, precision, Brier score."""
    return _evaluate_registered_versions(spark, data_dir, CLASSIFIER)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered price model by RMSE, MAE, R squared and MAPE."""
    report_df = _evaluate_registered_versions(spark, data_dir, REGRESSOR)
    return report_df.select("model_version", "bookings", *evaluation.PRICE_METRICS)


def pricing_business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure under- and overpricing by each price model, and the monthly uplift from repricing."""
    return _evaluate_registered_versions(spark, data_dir, REGRESSOR).select(
        "model_version", *evaluation.PRICE_IMPACT
    )


def cancellation_business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue at risk, protected and salvaged from each classifier's flags."""
    store = FeatureStore.load(spark, data_dir)
    registry = Registry.load(spark, data_dir)
    scored_df = score_holdout_by_version(store, registry, CLASSIFIER)
    with_flags_df = derive(scored_df, is_flagged=FLAGGING_STRATEGIES["champion"])
    outcomes_df = evaluation.tally_outcomes(
        with_flags_df, ["model_version", "is_flagged"]
    )
    report_df = evaluation.flag_report(outcomes_df, ["model_version"])
    return report_df.select("model_version", *evaluation.FLAG_IMPACT)


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the champion's flags, false alarms and salvaged revenue at each decision threshold."""
    when_clauses = " ".join(
        f"WHEN cancel_prob >= {p} / 100 THEN {p}" for p in reversed(SWEEP_PERCENTS)
    )
    scored_df = derive(
        _predict_champion_risks(spark, data_dir),
        reached_pct=f"CASE {when_clauses} ELSE 0 END",
    )
    outcomes_df = (
        evaluation.tally_outcomes(scored_df, ["reached_pct"])
        .selectExpr("*", f"explode(array{SWEEP_PERCENTS}) AS threshold_pct")
        .transform(derive, is_flagged="reached_pct >= threshold_pct")
        .transform(keeping_groups, "threshold_pct", SWEEP_PERCENTS)
    )
    return evaluation.flag_report(outcomes_df, ["threshold_pct"]).select(
        "threshold_pct",
        "flagged",
        "precision_score",
        "recall",
        "false_alarm_rate",
        "revenue_protected",
        "salvaged_revenue",
    )


def compare_cancellation_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion classifier with rule-based baselines on accuracy and revenue."""
    lead_days = whole_days_until("booking_date", "booking_created_at")
    flag_exprs = {
        name: f"coalesce({rule}, false)" for name, rule in FLAGGING_STRATEGIES.items()
    }
    scored_df = derive(
        derive(_predict_champion_risks(spark, data_dir), lead=lead_days), **flag_exprs
    )
    outcomes_df = evaluation.tally_outcomes(scored_df, list(flag_exprs))
    outcome_columns = [name for name in outcomes_df.columns if name not in flag_exprs]
    by_strategy_df = outcomes_df.unpivot(
        outcome_columns, list(flag_exprs), "strategy", "is_flagged"
    )
    report_df = evaluation.flag_report(
        keeping_groups(by_strategy_df, "strategy", flag_exprs), ["strategy"]
    )
    return report_df.select(
        "strategy",
        "flagged",
        "accuracy",
        "precision_score",
        "recall",
        "revenue_at_risk",
        "revenue_protected",
        "capture_rate",
        "salvaged_revenue",
    )


def compare_pricing_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion price model with flat prices and a linear regression on guest count."""
    champion = Registry.load(spark, data_dir).champion(REGRESSOR)
    store = FeatureStore.load(spark, data_dir)
    price_exprs = _build_baseline_prices(store.rows(["split_name"]).filter(HAS_PRICE))
    price_exprs["champion"] = col("predicted_price")
    scored_df = (
        predict(get_holdout_rows(store, [champion]), champion)
        .select("price_per_night", *alias_columns(**price_exprs))
        .unpivot("price_per_night", None, "strategy", "predicted_price")
    )
    report_df = evaluation.price_report(
        keeping_groups(scored_df, "strategy", price_exprs), ["strategy"]
    )
    return report_df.select("strategy", *evaluation.PRICE_METRICS, "mae_to_mean")


def _build_baseline_prices(priced: DataFrame) -> dict[str, Column]:
    train_price = "if(split_name = 'train', double(price_per_night), NULL)"
    baseline_stats = priced.agg(
        *alias_columns(
            test_mean="avg(double(price_per_night)) FILTER (WHERE split_name = 'test')",
            slope=f"regr_slope({train_price}, accommodates)",
            intercept=f"regr_intercept({train_price}, accommodates)",
            mean=f"regr_avgy({train_price}, accommodates)",
        )
    ).first()
    train_medians = compute_column_medians(
        priced.filter("split_name = 'train'"), ["price_per_night"]
    )
    test_mean, slope, intercept, train_mean = (
        lit(value).cast("double") for value in baseline_stats
    )
    return {
        "flat_mean": test_mean,
        "train_median": lit(train_medians.get("price_per_night")).cast("double"),
        "linear": coalesce(intercept + slope * col("accommodates"), train_mean),
    }


def _evaluate_registered_versions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return build_version_report(
        FeatureStore.load(spark, data_dir), Registry.load(spark, data_dir), name
    )


def _predict_champion_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    champion = Registry.load(spark, data_dir).champion(CLASSIFIER)
    return predict(
        get_holdout_rows(FeatureStore.load(spark, data_dir), [champion]), champion
    )
