"""Significance testing and sample size estimation for booking conversion A/B tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from stayfold.functions.columns import derive, alias_columns
from stayfold.functions.statistics import two_proportion_z, two_sided_p
from stayfold.sources.inputs import read_input

SIGNIFICANCE_LEVEL = 0.05
TARGET_UPLIFTS_PCT = (1, 2, 5, 10)

# Standard normal quantiles for a two-sided significance level of 0.05 and a power of 0.8.
Z_ALPHA = 1.959964
Z_POWER = 0.841621


def count_by_arm(attempts: DataFrame) -> DataFrame:
    """Count attempts and conversions in both arms of each experiment, ignoring duplicates."""
    deduplicated_df = (
        attempts.filter(
            "experiment IS NOT NULL AND variant_name IN ('control', 'treatment')"
        )
        .select("attempt_id", "experiment", "variant_name", "converted")
        .distinct()
    )
    return deduplicated_df.groupBy("experiment").agg(
        *alias_columns(
            control_attempts="count_if(variant_name = 'control')",
            control_conversions="count_if(variant_name = 'control' AND converted)",
            treatment_attempts="count_if(variant_name = 'treatment')",
            treatment_conversions="count_if(variant_name = 'treatment' AND converted)",
        )
    )


def with_significance_test(
    arm_counts_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add uplift and a two-sided z-test to ``count_by_arm`` output (null if an arm is empty)."""
    control_rate = "control_conversions / control_attempts"
    treatment_rate = "treatment_conversions / treatment_attempts"
    stats_df = derive(
        arm_counts_df,
        uplift_pct=f"""CASE WHEN control_attempts = 0 OR treatment_attempts = 0 THEN NULL
                            WHEN control_conversions = 0 THEN 0D
                            ELSE 100 * ({treatment_rate} - {control_rate}) / ({control_rate}) END""",
        z_score=two_proportion_z(
            "control_conversions",
            "control_attempts",
            "treatment_conversions",
            "treatment_attempts",
        ),
    )
    return derive(stats_df, p_value=two_sided_p("z_score")).transform(
        derive,
        p_value="round(p_value, 4)",
        significant=f"coalesce(p_value < {alpha}, false)",
    )


def compute_required_sample_size(
    arm_counts_df: DataFrame, uplifts_pct: Sequence[int] = TARGET_UPLIFTS_PCT
) -> DataFrame:
    """Compute the attempts per arm needed to detect each feasible relative uplift (in percent)."""
    rates_df = (
        arm_counts_df.withColumn("target_uplift_pct", explode(lit(list(uplifts_pct))))
        .filter("control_conversions > 0")
        .filter(
            "control_conversions * (100 + target_uplift_pct) < 100 * control_attempts"
        )
        .transform(derive, p1="control_conversions / control_attempts")
        .transform(derive, p2="p1 * (1 + target_uplift_pct / 100)")
    )
    stddev_h0 = "sqrt((p1 + p2) * (1 - (p1 + p2) / 2))"
    stddev_h1 = "sqrt(p1 * (1 - p1) + p2 * (1 - p2))"
    margin = f"{Z_ALPHA}D * {stddev_h0} + {Z_POWER}D * {stddev_h1}"
    return derive(
        rates_df, required_per_arm=f"ceil(pow(({margin}) / (p2 - p1), 2))"
    ).selectExpr(
        "experiment",
        "target_uplift_pct",
        "p1 AS control_rate",
        "required_per_arm",
        "least(control_attempts, treatment_attempts) >= required_per_arm AS has_enough",
    )


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment for a statistically significant change in conversion rate."""
    return with_significance_test(
        count_by_arm(read_input(spark, data_dir, "experiment_attempts"))
    )


def ab_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's required sample size per target uplift and whether it is met."""
    return compute_required_sample_size(
        count_by_arm(read_input(spark, data_dir, "experiment_attempts"))
    )
