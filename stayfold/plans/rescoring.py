"""Propagate a delivery of CSV files to the persisted feature and score tables.

Features, quarantined rows and scores are written in that order, with the load number as their step.
An interrupted or repeated run therefore completes the same step and reports the same changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayfold.features.store import (
    FEATURE_TABLE_COLUMNS,
    FeatureStore,
    get_feature_table,
)
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Registry
from stayfold.models.scoring import SCORE_COLUMNS, score_features
from stayfold.plans.incremental import DeliveryLoader
from stayfold.plans.landing import land_delivery
from stayfold.sources.files import join
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import Table
from stayfold.warehouse.catalog import Warehouse
from stayfold.warehouse.ledger import LoadLedger

_SCORE_CHANGE_SQL = """CASE
    WHEN previous_cancel_prob IS NULL THEN 'new'
    WHEN pred_cancel_prob IS NULL THEN 'removed'
    WHEN (pred_cancel_prob, pred_fair_price) != (previous_cancel_prob, previous_fair_price)
        THEN 'changed'
    ELSE 'unchanged'
END"""


def get_score_table(spark: SparkSession, root: str) -> Table:
    """Return the table of champion model scores per booking, versioned by scored delivery."""
    return Table(spark, join(root, "booking_scores"))


def refresh_scores(spark: SparkSession, root: str, registry: Registry) -> None:
    """Write features and scores for the latest completed delivery, unless they are up to date.

    All bookings are rescored, because each new booking shifts the dataset split and a listing
    change can affect much older bookings.
    """
    load_no = max(LoadLedger(spark, root).finished(), default=0)
    wide_table = Warehouse(spark, root)["gold_obt"]
    feature_table = get_feature_table(spark, root)
    feature_store = FeatureStore(wide_table.read(load_no))
    source_version = wide_table.version(load_no)
    champions = [registry.champion(CLASSIFIER), registry.champion(REGRESSOR)]

    def refresh_if_stale(
        table: Table, build_df: Callable[[], DataFrame], made_from: str
    ) -> None:
        if not table.holds(load_no):
            table.replace(build_df(), load_no, made_from=made_from)
        elif table.made_from() != made_from:
            table.publish(build_df(), made_from=made_from)

    def compute_scores() -> DataFrame:
        return score_features(feature_table.read(), champions).select(
            "booking_id", *SCORE_COLUMNS
        )

    refresh_if_stale(
        feature_table,
        lambda: feature_store.rows().select(*FEATURE_TABLE_COLUMNS),
        source_version,
    )
    quarantine_table = get_feature_table(spark, root, "booking_features_quarantine")
    refresh_if_stale(quarantine_table, lambda: feature_store.set_aside, source_version)
    refresh_if_stale(
        get_score_table(spark, root),
        compute_scores,
        f"{source_version} {[model.version for model in champions]}",
    )


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return previous and current scores with ``score_change`` for each booking in either input."""
    previous_scores = before.selectExpr(
        "booking_id",
        "pred_cancel_prob AS previous_cancel_prob",
        "pred_fair_price AS previous_fair_price",
    )
    return after.join(previous_scores, "booking_id", "full").selectExpr(
        "booking_id",
        f"{_SCORE_CHANGE_SQL} AS score_change",
        "pred_cancel_prob",
        "pred_is_cancelled",
        "pred_fair_price",
        *previous_scores.columns[1:],
    )


def delivery_scoring_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered files into the warehouse, rescore all bookings and report score changes."""
    root = resolve_output_dir(spark, output_dir)
    registry = Registry.load(spark, data_dir)
    land_delivery(spark, data_dir, root)
    refresh_scores(spark, root, registry)
    DeliveryLoader(spark, data_dir, root).run_all()
    refresh_scores(spark, root, registry)
    score_table = get_score_table(spark, root)
    return compare_scores(
        score_table.read(sorted(score_table.steps())[-2:][0]), score_table.read()
    )
