"""Monthly feature drift from the training data, measured by population stability index (PSI)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayfold.features.store import FeatureStore
from stayfold.functions.columns import derive, alias_columns
from stayfold.functions.dates import period_start
from stayfold.models.predict import get_required_features
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Registry
from stayfold.operators.keyed import lookup
from stayfold.operators.ranks import compute_value_ranks
from stayfold.operators.sets import union_all
from stayfold.sources.scratch import materialize

NUM_BINS = 10
MIN_BIN_PROPORTION = 0.0001


def compute_psi(rows: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Compute ``psi`` per feature and ``by`` group, using the train split as the baseline.

    ``rows`` should be materialized. Nulls and each distinct string get their own bin; numeric
    features are binned by the training deciles.
    """
    counts_df = materialize(_count_by_bin(rows, features, by), "bins")
    group_sizes_df = counts_df.groupBy(by, "feature").agg(
        *alias_columns(bookings="sum(n)")
    )
    train_counts_df = counts_df.groupBy("feature", "bin").agg(
        *alias_columns(trained="sum(trained)")
    )
    train_totals_df = counts_df.groupBy("feature").agg(
        *alias_columns(total="sum(trained)")
    )
    baseline_df = lookup(train_counts_df, train_totals_df, ["feature"]).selectExpr(
        "feature",
        "bin",
        f"if(total > 0, {_proportion_sql('trained', 'total')}, NULL) AS expected",
    )
    # Start from the PSI with all bins empty and correct for populated bins, so empty bins need no rows.
    empty_bin_term = _psi_term_sql(f"{MIN_BIN_PROPORTION}D")
    empty_psi_df = baseline_df.groupBy("feature").agg(
        *alias_columns(all_empty=f"sum({empty_bin_term})")
    )
    correction_expr = (
        f"sum({_psi_term_sql(_proportion_sql('n', 'bookings'))} - {empty_bin_term})"
    )
    corrections_df = (
        lookup(
            lookup(counts_df, group_sizes_df, [by, "feature"]),
            baseline_df,
            ["feature", "bin"],
        )
        .groupBy(by, "feature", "bookings")
        .agg(
            *alias_columns(
                null_values="sum(if(bin IS NULL, n, 0))", correction=correction_expr
            )
        )
    )
    return lookup(corrections_df, empty_psi_df, ["feature"]).selectExpr(
        by, "feature", "bookings", "null_values", "abs(all_empty + correction) AS psi"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by booking month for every feature used by the two champion models."""
    registry = Registry.load(spark, data_dir)
    features = sorted(
        get_required_features(
            [registry.champion(CLASSIFIER), registry.champion(REGRESSOR)]
        )
    )
    features_df = FeatureStore.load(spark, data_dir).rows([*features, "split_name"])
    created_month = period_start("booking_created_at", "month").alias("created_month")
    materialized_df = materialize(
        features_df.select(created_month, "split_name", *features), "features"
    )
    return compute_psi(materialized_df, features, "created_month")


def _count_by_bin(rows: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Count all rows (``n``) and training rows (``trained``) per group, feature and bin."""
    dtypes, count_dfs = dict(rows.dtypes), []
    count_aggs = alias_columns(n="count(*)", trained="count_if(split_name = 'train')")
    if string_cols := [name for name in features if dtypes[name] == "string"]:
        unpivoted_df = rows.unpivot([by, "split_name"], string_cols, "feature", "bin")
        count_dfs.append(unpivoted_df.groupBy(by, "feature", "bin").agg(*count_aggs))
    if numeric_cols := [name for name in features if dtypes[name] != "string"]:
        unpivoted_df = _unpivot_and_round(rows, numeric_cols, [by, "split_name"])
        cuts = _compute_deciles(unpivoted_df.filter("split_name = 'train'"))
        grouped = unpivoted_df.groupBy(
            by, "feature", *alias_columns(bin=_bin_index_sql(cuts, len(numeric_cols)))
        )
        name = lit(numeric_cols)[col("feature")]
        count_dfs.append(
            derive(grouped.agg(*count_aggs), feature=name, bin="string(bin)")
        )
    return union_all(count_dfs)


def _unpivot_and_round(
    rows: DataFrame, numeric_cols: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` (column index) and ``value`` (six decimal places).

    ``round`` is slow because it converts through a decimal string, so it is used only where plain
    arithmetic could give a different result: very large values and values near a rounding tie.
    """
    values_sql = ", ".join(f"double({name})" for name in numeric_cols)
    can_use_rint = "abs(value) < 1e6 AND abs(value * 1e6 - rint(value * 1e6)) < 0.499D"
    return derive(
        rows.selectExpr(*kept, f"posexplode(array({values_sql})) AS (feature, value)"),
        value=f"if({can_use_rint}, rint(value * 1e6) / 1e6, round(value, 6))",
    )


def _compute_deciles(cells: DataFrame) -> dict[int, list[float]]:
    """Return each feature's deciles: the smallest values with a cumulative share >= 10%, ..., 90%."""
    decile_condition = f"{NUM_BINS} * at_or_below >= {{}} * group_size".format
    cuts_sql = ", ".join(
        f"min(if({decile_condition(decile)}, value, NULL))"
        for decile in range(1, NUM_BINS)
    )
    ranks_df = compute_value_ranks(cells, ["feature"], "value")
    return dict(
        ranks_df.groupBy("feature")
        .agg(*alias_columns(cuts=f"array({cuts_sql})"))
        .collect()
    )


def _bin_index_sql(cuts: dict[int, list[float]], num_features: int) -> str:
    """Build SQL that counts how many of a feature's cut points are below ``value``.

    Features without cut points use NaN, which no value exceeds in Spark.
    """
    cuts_by_decile = zip(
        *(
            cuts.get(feature, [math.nan] * (NUM_BINS - 1))
            for feature in range(num_features)
        )
    )
    literal_lists = (
        ", ".join(f"double('{cut}')" for cut in decile_cuts)
        for decile_cuts in cuts_by_decile
    )
    return " + ".join(
        f"int(value > array({literals})[feature])" for literals in literal_lists
    )


def _proportion_sql(part: str, total: str) -> str:
    return f"greatest(try_divide({part}, {total}), {MIN_BIN_PROPORTION}D)"


def _psi_term_sql(share: str) -> str:
    return f"({share} - expected) * ln({share} / expected)"
