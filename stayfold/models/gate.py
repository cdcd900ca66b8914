"""The release thresholds that a model must meet on the holdout set."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayfold.features.store import FeatureStore
from stayfold.models.holdout import build_version_report
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Registry
from stayfold.operators.sets import union_all
from stayfold.session import run_in_parallel


class Rule(NamedTuple):
    metric: str
    comparison: str
    threshold: float

    @property
    def test(self) -> str:
        """The SQL condition that a report's rounded metric must satisfy. A null metric fails."""
        return f"coalesce({self.metric} {self.comparison} {self.threshold}, false)"


RULES = {
    REGRESSOR: (
        Rule("r2_score", ">=", 0.85),
        Rule("mape", "<=", 0.20),
        Rule("within_guardrails_pct", ">=", 0.50),
    ),
    CLASSIFIER: (
        Rule("accuracy", ">=", 0.60),
        Rule("pr_auc", ">=", 0.25),
        Rule("recall", ">=", 0.10),
    ),
}


def apply_rules(report_df: DataFrame, model_name: str) -> DataFrame:
    """Expand each report row to one row per rule, with the rule's result and ``model_passed``."""
    rules = RULES[model_name]
    verdicts = ", ".join(
        f"""struct('{rule.metric}' AS metric, {rule.metric} AS metric_value,
                   {rule.threshold}D AS threshold, {rule.test} AS passed)"""
        for rule in rules
    )
    return report_df.selectExpr(
        "*",
        f"'{model_name}' AS model_name",
        f"inline(array({verdicts}))",
        f"{' AND '.join(rule.test for rule in rules)} AS model_passed",
    )


def get_champion_failures(verdicts: DataFrame) -> list[str]:
    """List the ``model_quality_gate`` rules that champions fail. Deploy only if there are none."""
    return sorted(
        f"{row.model_name} version {row.model_version}: {row.metric} is {row.metric_value},"
        f" the threshold is {row.threshold}"
        for row in verdicts.filter("is_champion AND NOT passed").collect()
    )


def model_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every registered model against the release thresholds."""
    registry = Registry.load(spark, data_dir)
    store = FeatureStore.load(spark, data_dir)

    def check_model(name: str) -> DataFrame:
        return apply_rules(
            build_version_report(store, registry, name), name
        ).selectExpr(
            "model_name",
            "model_version",
            "metric",
            "metric_value",
            "threshold",
            "passed",
            f"model_version = {registry.champion(name).version} AS is_champion",
            "model_passed",
        )

    return union_all(
        run_in_parallel(spark, [partial(check_model, name) for name in RULES])
    )
