"""Report violations of the rules in ``stayfold.quality.rules``, with one report per check type.

Functions that take ``tables`` accept any mapping from table names to DataFrames.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stayfold.errors import DataQualityError
from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.keyed import join_by_key
from stayfold.operators.sets import union_all
from stayfold.quality import rules
from stayfold.warehouse.catalog import SILVER_TABLES, Layers

Tables = Mapping[str, DataFrame]


def count_nulls(
    tables: Tables, required: Mapping[str, Sequence[str]] = rules.REQUIRED_COLUMNS
) -> DataFrame:
    """Count nulls in each required column, scanning each table once."""
    report_dfs = []
    for table, columns in required.items():
        counts_df = tables[table].selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            *(f"count(*) - count({name}) AS {name}" for name in columns),
        )
        report_dfs.append(
            counts_df.unpivot(
                ["table_name", "row_count"], None, "column_name", "failures"
            )
        )
    return union_all(report_dfs).select(
        "table_name", "column_name", "row_count", "failures"
    )


def find_duplicate_keys(
    tables: Tables, keys: Mapping[str, str] = rules.UNIQUE_KEYS
) -> DataFrame:
    """Return non-null keys that occur more than once."""
    return union_all(
        _count_occurrences(tables[table], key)
        .filter("occurrences > 1")
        .selectExpr(
            *_source_label_exprs(table, key),
            f"string({key}) AS key_value",
            "occurrences",
        )
        for table, key in keys.items()
    )


def find_unaccepted_values(
    tables: Tables,
    accepted: Sequence[rules.AcceptedValuesRule] = rules.ACCEPTED_VALUES_RULES,
) -> DataFrame:
    """Return non-null values outside their column's accepted values, scanning each table once."""
    unpivoted_dfs = []
    for table in dict.fromkeys(rule.table for rule in accepted):
        invalid_value_exprs = [
            when(~col(rule.column).isin(*rule.values), col(rule.column)).alias(
                rule.column
            )
            for rule in accepted
            if rule.table == table
        ]
        values_df = tables[table].select(
            *alias_columns(table_name=f"'{table}'"), *invalid_value_exprs
        )
        unpivoted_dfs.append(
            values_df.unpivot("table_name", None, "column_name", "bad_value")
        )
    return (
        union_all(unpivoted_dfs)
        .filter("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "bad_value")
        .agg(*alias_columns(occurrences="count(*)"))
    )


def find_orphan_keys(
    tables: Tables, fk_rules: Iterable[rules.ForeignKeyRule] = rules.FOREIGN_KEY_RULES
) -> DataFrame:
    """Return non-null foreign keys that are missing from the referenced table.

    Keys are aggregated before the anti join, so each distinct key is looked up only once.
    """
    return union_all(
        join_by_key(
            _count_occurrences(tables[table], column),
            tables[target].select(column),
            [column],
            "anti",
        ).selectExpr(
            *_source_label_exprs(table, column),
            f"{column} AS missing_id",
            "occurrences",
        )
        for table, column, target in fk_rules
    )


def find_out_of_range_rows(
    tables: Tables, range_rules: Iterable[rules.RangeRule] = rules.RANGE_RULES
) -> DataFrame:
    """Return the key and checked values of rows with an out-of-range amount, capacity or rate."""
    return union_all(
        tables[rule.table]
        .filter(rule.violation)
        .select(
            *alias_columns(
                check_name=f"'{rule.name}'", record_identifier=f"string({rule.key})"
            ),
            *rule.shown,
        )
        for rule in range_rules
    )


def reconcile_row_counts(
    tables: Tables,
    reconciliation_rules: Iterable[
        rules.ReconciliationRule
    ] = rules.RECONCILIATION_RULES,
) -> DataFrame:
    """Compare source and target row counts.

    Counts of null-key and superseded source rows are included to help explain any difference.
    """
    count_dfs = []
    for rule in reconciliation_rules:
        entity_expr = f"'{rule.entity}' AS entity"
        source_counts_df = tables[rule.source].selectExpr(
            entity_expr,
            "count(*) AS source_rows",
            f"count(*) - count({rule.key}) AS null_key_rows",
            f"count({rule.key}) - count(DISTINCT {rule.key}) AS superseded_rows",
        )
        count_dfs += [
            source_counts_df,
            tables[rule.target].selectExpr(entity_expr, "count(*) AS target_rows"),
        ]
    count_columns = ("source_rows", "target_rows", "null_key_rows", "superseded_rows")
    summary_df = (
        union_all(count_dfs)
        .groupBy("entity")
        .agg(*alias_columns(**{c: f"max({c})" for c in count_columns}))
    )
    return derive(summary_df, counts_match="source_rows = target_rows")


def verify_wide_table(wide: DataFrame, bookings: DataFrame) -> None:
    """Raise ``DataQualityError`` if the wide table and current bookings differ in row count."""
    actual_count = wide.count()
    expected_count = bookings.count()
    if actual_count != expected_count:
        raise DataQualityError(
            f"The wide table has {actual_count} rows for {expected_count} bookings"
        )


def verify_facts(facts: DataFrame, dimensions: Tables) -> None:
    """Raise ``DataQualityError`` if ``facts`` has duplicate booking IDs or orphan foreign keys."""
    tables = {"gold_facts": facts, **dimensions}
    fk_rules = [rule for rule in rules.FOREIGN_KEY_RULES if rule.table == "gold_facts"]
    violation_count = union_all(
        [
            find_duplicate_keys(tables, {"gold_facts": "booking_id"}),
            find_orphan_keys(tables, fk_rules),
        ]
    ).count()
    if violation_count:
        raise DataQualityError(
            f"The fact table has {violation_count} repeated or unmatched ids"
        )


def load_layers_for_checks(
    spark: SparkSession, data_dir: str, columns: Collection[str] = ()
) -> Layers:
    """Load the warehouse layers, computing silver IDs and ``columns`` once for all checks."""
    return Layers(spark, data_dir).compute_once(SILVER_TABLES, columns)


def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required column of the bronze, silver and gold layers."""
    return count_nulls(
        load_layers_for_checks(
            spark, data_dir, rules.get_checked_columns("silver", "gold")
        )
    )


def duplicate_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary key values in each layer."""
    return find_duplicate_keys(load_layers_for_checks(spark, data_dir))


def accepted_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statuses, types, tiers and bands that are outside their accepted values."""
    columns = [rule.column for rule in rules.ACCEPTED_VALUES_RULES]
    return find_unaccepted_values(load_layers_for_checks(spark, data_dir, columns))


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List listing and host IDs that violate referential integrity."""
    return find_orphan_keys(
        load_layers_for_checks(spark, data_dir).compute_once(["gold_obt"], [])
    )


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver records with out-of-range totals, prices, capacities or response rates."""
    return find_out_of_range_rows(Layers(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from bronze to silver to the wide table, and explain the differences."""
    return reconcile_row_counts(load_layers_for_checks(spark, data_dir))


def _count_occurrences(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*alias_columns(occurrences="count(*)"))
    )


def _source_label_exprs(table: str, column: str) -> tuple[str, str]:
    return f"'{table}' AS table_name", f"'{column}' AS column_name"
