"""Validate staged records before they are loaded into the warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stayfold.functions.columns import alias_columns
from stayfold.operators.sets import union_all
from stayfold.sources.files import join
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import publish
from stayfold.warehouse.catalog import Layers
from stayfold.warehouse.silver import ENTITIES

log = logging.getLogger(__name__)

# Violation predicates by entity and column. A null value violates only the IS NULL rules.
SOURCE_RULES = {
    "bookings": {
        "booking_id": "IS NULL",
        "listing_id": "IS NULL",
        "booking_date": "IS NULL",
        "nights_booked": "<= 0",
        "booking_amount": "< 0",
        "cleaning_fee": "< 0",
        "service_fee": "< 0",
    },
    "listings": {
        "listing_id": "IS NULL",
        "host_id": "IS NULL",
        "price_per_night": "<= 0",
        "accommodates": "< 1",
    },
    "hosts": {
        "host_id": "IS NULL",
        "host_name": "IS NULL",
        # Check NaN explicitly: Parquet statistics omit it, so a range filter alone could skip it.
        "response_rate": "NOT BETWEEN 0 AND 100 OR isnan(response_rate)",
    },
}

# Fixed failure message reported for each entity's violations.
FAILURE_REASONS = {
    "bookings": "Invalid booking values: NULL ID, non-positive nights, or negative amount/fees",
    "listings": "Invalid listing values: NULL ID, non-positive price, or accommodates < 1",
    "hosts": "Invalid host values: NULL ID, NULL name, or response rate not in 0-100 range",
}


def violation_sql(entity: str) -> str:
    """Return a SQL predicate matching staged ``entity`` records that violate any rule."""
    return " OR ".join(
        f"({column} {predicate})" for column, predicate in SOURCE_RULES[entity].items()
    )


def broken_columns(entity: str) -> Column:
    """Return an array of the column names that fail validation for a record, in rule order."""
    checks_sql = ", ".join(
        f"if({column} {predicate}, '{column}', NULL)"
        for column, predicate in SOURCE_RULES[entity].items()
    )
    return expr(f"array_compact(array({checks_sql}))")


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each staged record that violates a rule."""
    return union_all(
        tables[f"raw_{name}"]
        .filter(violation_sql(name))
        .select(
            *alias_columns(
                source_table=f"'staging.{name}'",
                record_identifier=f"string({entity.key})",
                record_no="record_no",
                failure_reason=lit(FAILURE_REASONS[name]),
            )
        )
        for name, entity in ENTITIES.items()
    )


def run_gatekeeper(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish the violations under ``root`` and log a warning if there are any."""
    violations_df = publish(
        find_violations(tables), join(root, "audit"), "source_violations"
    )
    count = violations_df.count()
    if count:
        log.warning(
            "%d staged records break the source rules; see audit/source_violations",
            count,
        )
    return violations_df


def source_gatekeeper(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find invalid staged records. Violations log a warning and never fail the run."""
    return run_gatekeeper(
        Layers(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
