"""Row-level booking audits for incremental load data loss and invalid cancellation times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayfold.errors import DataQualityError, require_columns
from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.keyed import lookup
from stayfold.sources.inputs import read_input
from stayfold.warehouse.bronze import filter_by_load_watermarks
from stayfold.warehouse.catalog import load_current_bookings
from stayfold.warehouse.silver import BOOKINGS


def check_outcome_time(created_at: str) -> Column:
    """Return why a cancellation time is invalid for point-in-time features, or null if valid."""
    return expr(f"""CASE
            WHEN booking_status = 'cancelled' AND cancelled_at IS NULL THEN 'missing_cancel_time'
            WHEN cancelled_at < {created_at} THEN 'cancelled_before_created'
        END""")


def split_by_outcome_time(
    bookings: DataFrame, created_at: str = "created_at", *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate cancellation times and return the valid and invalid bookings.

    Invalid bookings include a ``problem`` column. With ``strict``, raise ``DataQualityError`` if
    a cancelled booking has no cancellation time.
    """
    required_columns = ["booking_status", "cancelled_at", created_at]
    require_columns(
        bookings, required_columns, "telling when a cancellation became known"
    )
    flagged_df = derive(bookings, problem=check_outcome_time(created_at))
    if strict and (
        count := flagged_df.filter("problem = 'missing_cancel_time'").count()
    ):
        raise DataQualityError(f"{count} cancelled bookings have no cancellation time")
    return flagged_df.filter("problem IS NULL").drop("problem"), flagged_df.filter(
        "problem IS NOT NULL"
    )


def compare_bookings(full_df: DataFrame, incremental_df: DataFrame) -> DataFrame:
    """Return silver bookings from ``full_df`` that are missing or stale in ``incremental_df``."""
    values_sql = f"struct({', '.join(BOOKINGS.columns[1:])})"
    joined_df = lookup(
        full_df.selectExpr("booking_id", f"{values_sql} AS expected"),
        incremental_df.selectExpr("booking_id", f"{values_sql} AS stored"),
        ["booking_id"],
    )
    return joined_df.filter("NOT expected <=> stored").select(
        "booking_id",
        *alias_columns(
            finding="if(stored IS NULL, 'missing', 'stale')",
            full_status="expected.booking_status",
            incremental_status="stored.booking_status",
            full_total="expected.total_amount",
            incremental_total="stored.total_amount",
        ),
    )


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that a watermark-based incremental load misses or leaves stale."""
    staged_df = read_input(spark, data_dir, "raw_bookings")
    return compare_bookings(
        BOOKINGS.silver(staged_df),
        BOOKINGS.silver(filter_by_load_watermarks(staged_df)),
    )


def outcome_time_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find bookings whose cancellation time is missing or precedes their creation time."""
    _, invalid_df = split_by_outcome_time(
        load_current_bookings(spark, data_dir), strict=strict
    )
    return invalid_df.select(
        "booking_id",
        "problem",
        "listing_id",
        "booking_status",
        "created_at",
        "cancelled_at",
    )
