"""Summarize all data quality checks in one table, with a status for each check."""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.sets import union_all
from stayfold.quality import checks, rules
from stayfold.quality.gatekeeper import violation_sql
from stayfold.sources.files import join
from stayfold.sources.inputs import create_literal_df
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import publish
from stayfold.warehouse.catalog import Layers
from stayfold.warehouse.silver import ENTITIES

log = logging.getLogger(__name__)

GATEKEEPER_CHECK = "source_gatekeeper"


def scorecard(layers: Layers) -> DataFrame:
    """Run every check, even if others fail. Only ``source_gatekeeper`` has severity 'warn'."""
    result_dfs = [
        _run_row_count_checks(layers),
        _to_check_results(checks.find_duplicate_keys(layers), "unique", "1"),
        _to_check_results(
            checks.find_unaccepted_values(layers), "accepted_values", "1"
        ),
        _to_check_results(
            checks.find_orphan_keys(layers), "relationships", "occurrences"
        ),
        _default_check_results(layers.spark),
    ]
    totals_df = (
        union_all(result_dfs)
        .groupBy("check_name")
        .agg(*alias_columns(failures="sum(failures)"))
    )
    with_severity_df = derive(
        totals_df, severity=f"if(check_name = '{GATEKEEPER_CHECK}', 'warn', 'error')"
    )
    return with_severity_df.selectExpr(
        "check_name",
        "severity",
        "failures",
        "if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status",
    )


def get_failed_checks(scorecard_df: DataFrame) -> list[str]:
    """Return the names of failed 'error' checks. The warehouse passes if there are none."""
    return sorted(
        row.check_name for row in scorecard_df.filter("status = 'fail'").collect()
    )


def publish_scorecard(layers: Layers, root: str) -> DataFrame:
    """Publish the scorecard under ``root`` and log the overall result."""
    scorecard_df = publish(scorecard(layers), join(root, "audit"), "scorecard")
    failed_checks = get_failed_checks(scorecard_df)
    if failed_checks:
        log.error(
            "The warehouse fails %d data checks: %s",
            len(failed_checks),
            ", ".join(failed_checks),
        )
    else:
        log.info("The warehouse passes its data checks")
    return scorecard_df


def quality_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks across the warehouse layers and publish each check's status."""
    layers = checks.load_layers_for_checks(
        spark, data_dir, rules.get_checked_columns("silver", "gold")
    )
    layers.compute_once(["gold_obt"], rules.get_checked_columns("gold"))
    return publish_scorecard(layers, resolve_output_dir(spark, output_dir))


def _run_row_count_checks(layers: Layers) -> DataFrame:
    """Run all count-based checks, scanning each table once.

    For reconciliation, the source row count and the negated target row count are summed under
    the same ``balance`` key. The check fails if the sum is nonzero.
    """
    aggs_by_table = defaultdict(list)
    for table, columns in rules.REQUIRED_COLUMNS.items():
        for column in columns:
            aggs_by_table[table].append(
                (f"not_null.{table}.{column}", "", f"count(*) - count({column})")
            )
    for rule in rules.RANGE_RULES:
        aggs_by_table[rule.table].append((rule.name, "", f"count_if({rule.violation})"))
    for name in ENTITIES:
        aggs_by_table[f"raw_{name}"].append(
            (GATEKEEPER_CHECK, "", f"count_if({violation_sql(name)})")
        )
    for recon_rule in rules.RECONCILIATION_RULES:
        aggs_by_table[recon_rule.source].append(
            (recon_rule.check, recon_rule.entity, "count(*)")
        )
        aggs_by_table[recon_rule.target].append(
            (recon_rule.check, recon_rule.entity, "-count(*)")
        )

    count_dfs = []
    for table, aggs in aggs_by_table.items():
        structs_sql = ", ".join(
            f"struct('{check}' AS check_name, '{balance_key}' AS balance, {count_expr} AS amount)"
            for check, balance_key, count_expr in aggs
        )
        totals_df = layers[table].selectExpr(f"array({structs_sql}) AS tallies")
        count_dfs.append(totals_df.selectExpr("inline(tallies)"))
    return (
        union_all(count_dfs)
        .groupBy("check_name", "balance")
        .agg(
            *alias_columns(
                failures="if(balance = '', sum(amount), bigint(sum(amount) != 0))"
            )
        )
        .drop("balance")
    )


def _to_check_results(
    report_df: DataFrame, check_type: str, failures: str
) -> DataFrame:
    return report_df.selectExpr(
        f"concat_ws('.', '{check_type}', table_name, column_name) AS check_name",
        f"bigint({failures}) AS failures",
    )


def _default_check_results(spark: SparkSession) -> DataFrame:
    """Return a zero-failure row for each check whose report is empty when it passes."""
    check_names = [
        *(f"unique.{table}.{key}" for table, key in rules.UNIQUE_KEYS.items()),
        *(
            f"accepted_values.{rule.table}.{rule.column}"
            for rule in rules.ACCEPTED_VALUES_RULES
        ),
        *(
            f"relationships.{fk_rule.table}.{fk_rule.column}"
            for fk_rule in rules.FOREIGN_KEY_RULES
        ),
    ]
    default_rows = [{"check_name": name, "failures": 0} for name in check_names]
    return create_literal_df(spark, default_rows, "check_name string, failures bigint")
