"""Underpricing analysis: the inputs driving predicted prices, overall and for underpriced bookings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, desc, lit, sort_array, struct

from stayfold.explain.attribution import (
    load_holdout_and_model,
    explode_attributions,
    rank_attributions,
    with_attributions,
)
from stayfold.functions.arithmetic import rounded_ratio
from stayfold.functions.columns import derive, alias_columns
from stayfold.kernels.shapley import compute_expected_score
from stayfold.models.policy import underpriced_sql
from stayfold.models.predict import predict
from stayfold.models.registry import Model
from stayfold.operators.ranks import with_row_no
from stayfold.sources.exports import export_json
from stayfold.sources.files import join
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import publish

TOP_DRIVERS = 10
NUM_CASE_STUDIES = 3
INPUTS_PER_DIRECTION = 5
PROFILE_DIMENSIONS = ("room_type", "arrival_month", "city")

_IS_UNDERPRICED_SQL = underpriced_sql("price_per_night", "predicted_price")
_PRICE_GAP_SQL = "predicted_price - price_per_night"


def input_effects(rows: DataFrame, model: Model) -> DataFrame:
    """Compute mean attributions per input, over all bookings and over the underpriced cohort."""
    explained_df = derive(
        with_attributions(rows, model),
        gap=f"if({_IS_UNDERPRICED_SQL}, {_PRICE_GAP_SQL}, NULL)",
    )
    cohort_filter = "FILTER (WHERE gap IS NOT NULL)"
    effects_df = (
        explode_attributions(explained_df, model)
        .groupBy("input_name")
        .agg(
            *alias_columns(
                mean_abs_attribution="avg(abs(attribution))",
                mean_signed=f"avg(attribution) {cohort_filter}",
                mean_absolute=f"avg(abs(attribution)) {cohort_filter}",
                bookings="count(*)",
                underpriced_count="count(gap)",
                mean_gap="round(avg(gap), 2)",
            )
        )
    )
    return derive(
        effects_df, underpriced_pct=rounded_ratio("underpriced_count", "bookings", 4)
    )


def get_top_global_drivers(effects_df: DataFrame) -> DataFrame:
    """Return the top ``input_effects`` by mean absolute attribution across all bookings."""
    ranked_df = with_row_no(
        effects_df, [], "round(mean_abs_attribution, 6) DESC, input_name"
    )
    top_df = ranked_df.filter(f"row_no <= {TOP_DRIVERS}")
    return top_df.select("input_name", "mean_abs_attribution", "row_no")


def get_top_cohort_drivers(effects_df: DataFrame) -> DataFrame:
    """Return the underpriced cohort's top ``input_effects`` by signed and by absolute mean."""
    cohort_cols = ["underpriced_count", "underpriced_pct", "mean_gap"]
    measures_df = effects_df.filter("underpriced_count > 0").unpivot(
        ["input_name", *cohort_cols],
        ["mean_signed", "mean_absolute"],
        "measure",
        "driver_value",
    )
    ranked_df = with_row_no(
        measures_df, ["measure"], "round(driver_value, 6) DESC, input_name"
    )
    top_df = ranked_df.filter(f"row_no <= {TOP_DRIVERS}")
    return top_df.select(
        "measure", "input_name", "driver_value", "row_no", *cohort_cols
    )


def case_studies(rows: DataFrame, model: Model) -> DataFrame:
    """Return the most underpriced bookings with their highest and lowest attributions.

    All bookings are scored, but attributions are computed only for the selected ones.
    """
    underpriced_df = derive(
        predict(rows, model).filter(_IS_UNDERPRICED_SQL), gap=_PRICE_GAP_SQL
    )
    largest_gaps_df = underpriced_df.orderBy(desc("gap"), "booking_id").limit(
        NUM_CASE_STUDIES
    )
    cases_df = with_row_no(
        largest_gaps_df, [], "gap DESC, booking_id"
    ).withColumnRenamed("row_no", "case_no")
    directions_df = with_attributions(cases_df, model).selectExpr(
        "*", "stack(2, 'up', -1, 'down', 1) AS (direction, sign)"
    )
    ranked_df = rank_attributions(directions_df, model, "round(sign * attribution, 6)")
    return ranked_df.filter(f"row_no <= {INPUTS_PER_DIRECTION}").selectExpr(
        "case_no",
        "direction",
        "row_no",
        "booking_id",
        "listing_id",
        "price_per_night",
        "round(gap, 2) AS gap",
        "input_name",
        "round(attribution, 2) AS attribution",
    )


def build_cohort_profile(rows: DataFrame, model: Model) -> DataFrame:
    """Compute the count and share of underpriced bookings by each of ``PROFILE_DIMENSIONS``."""
    gaps_df = predict(rows, model).selectExpr(
        f"if({_IS_UNDERPRICED_SQL}, {_PRICE_GAP_SQL}, NULL) AS gap",
        *(f"string({name}) AS {name}" for name in PROFILE_DIMENSIONS),
    )
    cohorts_df = (
        gaps_df.unpivot("gap", None, "dimension_name", "cohort")
        .groupBy("dimension_name", "cohort")
        .agg(
            *alias_columns(
                bookings="count(*)", underpriced="count(gap)", mean_gap="avg(gap)"
            )
        )
    )
    total_underpriced_expr = "sum(underpriced) OVER (PARTITION BY dimension_name)"
    return cohorts_df.selectExpr(
        "dimension_name",
        "cohort",
        "bookings",
        "underpriced",
        f"try_divide(100 * underpriced, {total_underpriced_expr}) AS share_of_underpriced_pct",
        "mean_gap",
    )


def diagnose_underpricing(rows: DataFrame, model: Model, root: str) -> DataFrame:
    """Write the ``input_effects`` table and a JSON summary of the analysis; return the effects."""
    diagnosis_dir = join(root, "diagnosis")
    effects_df = publish(input_effects(rows, model), diagnosis_dir, "input_effects")

    def to_struct_array(report_df: DataFrame, *fields: str) -> Column:
        return report_df.select(sort_array(collect_list(struct(*fields)))).scalar()

    drivers_df = get_top_cohort_drivers(effects_df)
    stats_df = effects_df.agg(
        *alias_columns(
            bookings="coalesce(max(bookings), 0)",
            underpriced_count="coalesce(max(underpriced_count), 0)",
            underpriced_pct="max(underpriced_pct)",
            mean_gap="max(mean_gap)",
        )
    )
    summary_df = derive(
        stats_df,
        model_version=lit(model.version),
        base_price=lit(compute_expected_score(model.ensemble)),
        top_inputs=to_struct_array(
            get_top_global_drivers(effects_df),
            "row_no",
            "input_name",
            "mean_abs_attribution",
        ),
        top_cohort_inputs=to_struct_array(
            drivers_df, "measure", "row_no", "input_name", "driver_value"
        ),
        case_studies=to_struct_array(case_studies(rows, model), "*"),
    )
    export_json(summary_df, diagnosis_dir, "summary")
    return effects_df


def global_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten model inputs by mean absolute attribution on the holdout set."""
    return get_top_global_drivers(
        input_effects(*load_holdout_and_model(spark, data_dir))
    )


def underpriced_price_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis and return the top price drivers for underpriced bookings."""
    holdout_df, champion = load_holdout_and_model(spark, data_dir)
    return get_top_cohort_drivers(
        diagnose_underpricing(
            holdout_df, champion, resolve_output_dir(spark, output_dir)
        )
    )


def underpriced_case_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most underpriced holdout bookings and their top price attributions."""
    return case_studies(*load_holdout_and_model(spark, data_dir))


def underpriced_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down underpriced bookings by room type, arrival month and city."""
    return build_cohort_profile(*load_holdout_and_model(spark, data_dir))
