"""The bronze layer: staged records appended unchanged, using a high watermark.

An entity's first load is ingested in full. Later loads ingest only records strictly newer than all
stored ones, so late-arriving records and records with a null timestamp are skipped.
"""

from pyspark.sql import DataFrame

from stayfold.functions.columns import alias_columns
from stayfold.operators.keyed import lookup
from stayfold.sources.scratch import materialize
from stayfold.sources.tables import Table

# Fallback watermark for a table whose timestamps are all null.
INITIAL_WATERMARK = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"


def append_load(bronze: Table, load_df: DataFrame, load_no: int) -> None:
    """Append the records in ``load_df`` that are newer than the table's watermark."""
    if not bronze.holds(load_no):
        bronze.append(load_df.filter(_build_watermark_filter(bronze)), load_no)


def filter_by_load_watermarks(staged_df: DataFrame) -> DataFrame:
    """Return the records that appending each load in order would ingest, without appending."""
    prior_loads = (
        "OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    watermarks = (
        staged_df.groupBy("load_no")
        .agg(*alias_columns(newest="max(created_at)"))
        .selectExpr(
            "load_no",
            f"count(*) {prior_loads} = 0 AS _is_first",
            f"""greatest(max(newest) {prior_loads}, coalesce(first(newest) {prior_loads}, {INITIAL_WATERMARK}))
                AS _watermark""",
        )
    )
    joined_df = lookup(staged_df, materialize(watermarks, "watermarks"), ["load_no"])
    return joined_df.filter("_is_first OR created_at > _watermark").select(
        *staged_df.columns
    )


def _build_watermark_filter(bronze: Table) -> str:
    """Build the next load's filter, with the watermark as a literal for predicate pushdown.

    Each append is strictly newer than the previous ones, so only the latest append with a non-null
    timestamp needs to be read.
    """
    has_records = False
    for df in bronze.newest_first():
        row_count, max_created_at = df.selectExpr(
            "count(*)", "string(max(created_at))"
        ).first()
        if max_created_at is not None:
            return f"created_at > TIMESTAMP_NTZ '{max_created_at}'"
        has_records = has_records or row_count > 0
    return f"created_at > {INITIAL_WATERMARK}" if has_records else "true"
