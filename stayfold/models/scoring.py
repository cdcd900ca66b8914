"""Score all bookings with the champion models, and derive reports and actions from the scores."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayfold.features.store import FeatureStore
from stayfold.functions.arithmetic import exact_mean, sum_or_zero
from stayfold.functions.columns import derive, alias_columns
from stayfold.models import policy
from stayfold.models.predict import get_required_features, predict
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Model, Registry, Versions
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import publish

log = logging.getLogger(__name__)

SCORE_COLUMNS = (
    "pred_cancel_prob",
    "pred_is_cancelled",
    "pred_fair_price",
    "price_variance_pct",
)

# Trigger condition for each action. ``price`` is the nightly price if positive, otherwise null.
ACTIONS = {
    "underpriced_report": policy.underpriced_sql("price", "fair_price"),
    "yield_nudge": f"fair_price - price > {policy.YIELD_NUDGE_GAP}",
    "overpriced_warning": f"price > {policy.MAX_GUARDRAIL} * fair_price",
    "rebooking_credit": (
        f"lead_time_days > {policy.REBOOKING_LEAD_DAYS}"
        f" AND pred_cancel_prob >= {policy.DECISION_THRESHOLD}"
    ),
}


def score_bookings(
    store: FeatureStore, registry: Registry, versions: Versions = None
) -> DataFrame:
    """Score the feature store's bookings with the champion models or the requested ``versions``."""
    models = [registry.chosen(name, versions) for name in (CLASSIFIER, REGRESSOR)]
    return score_features(store.rows(get_required_features(models)), models)


def score_features(features_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``SCORE_COLUMNS`` using a classifier and a price model."""
    scored_df = derive(
        predict(features_df, *models),
        pred_cancel_prob="round(cancel_prob, 4)",
        pred_is_cancelled=f"int(cancel_prob >= {policy.DECISION_THRESHOLD})",
        pred_fair_price="CAST(predicted_price AS decimal(12,2))",
    )
    variance_sql = (
        "try_divide(100 * (price_per_night - pred_fair_price), pred_fair_price)"
    )
    return derive(scored_df, price_variance_pct=f"double(round({variance_sql}, 2))")


def summarise_risk_tiers(scored_df: DataFrame) -> DataFrame:
    """Aggregate booking count, share and value by cancellation risk level."""
    tiers_df = scored_df.groupBy(
        *alias_columns(risk_level=policy.risk_level("pred_cancel_prob"))
    ).agg(
        *alias_columns(
            bookings="count(*)",
            booking_value=sum_or_zero("total_amount"),
            mean_fair_price=exact_mean("pred_fair_price"),
        )
    )
    share_sql = "100 * bookings / sum(bookings) OVER () AS share_pct"
    return tiers_df.selectExpr(
        "risk_level", "bookings", share_sql, "booking_value", "mean_fair_price"
    )


def get_triggered_actions(scored_df: DataFrame) -> DataFrame:
    """Return one row per booking and triggered action in ``ACTIONS``."""
    actions_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in ACTIONS.items()
    )
    return (
        derive(
            scored_df,
            price="if(price_per_night > 0, price_per_night, NULL)",
            fair_price=f"greatest(pred_fair_price, {policy.MIN_FAIR_PRICE})",
        )
        .selectExpr(
            "booking_id",
            f"explode(array({actions_sql})) AS action_name",
            "listing_id",
            "fair_price",
            "pred_cancel_prob",
        )
        .filter("action_name IS NOT NULL")
    )


def summarise_city_opportunities(scored_df: DataFrame) -> DataFrame:
    """Aggregate supply, fair prices, underpricing and value at risk by city.

    Underpriced listings are weighted equally in the yield gap.
    """
    is_underpriced = f"price_per_night > 0 AND {policy.underpriced_sql('price_per_night', 'pred_fair_price')}"
    listings_df = (
        scored_df.filter("city IS NOT NULL")
        .groupBy("city", "listing_id")
        .agg(
            *alias_columns(
                bookings="count(*)",
                fair_prices="sum(pred_fair_price)",
                gap=exact_mean(
                    f"if({is_underpriced}, pred_fair_price - price_per_night, NULL)"
                ),
                at_risk="sum(total_amount) FILTER (WHERE pred_is_cancelled = 1)",
            )
        )
    )
    metrics = {
        "mean_fair_price": "double(sum(fair_prices)) / sum(bookings)",
        "underpriced_listings": "count(gap)",
        "monthly_yield_gap": f"{policy.BOOKED_NIGHTS_PER_MONTH} * coalesce(avg(gap), 0)",
        "value_at_risk": sum_or_zero("at_risk"),
    }
    cities_df = listings_df.groupBy("city").agg(
        *alias_columns(listings="count(listing_id)", **metrics)
    )
    share_sql = "100 * listings / sum(listings) OVER () AS supply_share_pct"
    return cities_df.selectExpr("city", "listings", share_sql, *metrics)


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    versions: Versions = None,
) -> DataFrame:
    """Score the wide table with both models and overwrite the ``scored_bookings`` table."""
    store = FeatureStore.load(spark, data_dir, columns=None)
    scored_df = score_bookings(store, Registry.load(spark, data_dir), versions)
    output_df = scored_df.select(*store.usable.columns, *SCORE_COLUMNS)
    published_df = publish(
        output_df, resolve_output_dir(spark, output_dir), "scored_bookings"
    )
    summary = published_df.selectExpr(
        "count(*)",
        f"count_if(pred_cancel_prob >= {policy.HIGH_RISK_THRESHOLD})",
        "round(avg(pred_fair_price), 2)",
    ).first()
    log.info("Scored %d bookings: %d at high risk, mean fair price %s", *summary)
    return published_df.select(
        "booking_id", "listing_id", "price_per_night", *SCORE_COLUMNS
    )


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scored bookings by cancellation risk level."""
    return summarise_risk_tiers(_load_and_score_bookings(spark, data_dir))


def action_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the host and guest actions triggered by the pricing and retention policies."""
    return get_triggered_actions(_load_and_score_bookings(spark, data_dir))


def market_opportunity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's supply share, mean fair price, yield gap and booking value at risk."""
    return summarise_city_opportunities(_load_and_score_bookings(spark, data_dir))


def _load_and_score_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_bookings(
        FeatureStore.load(spark, data_dir), Registry.load(spark, data_dir)
    )
