"""Append-only streams: landing, bronze ingestion, validation and risk scoring."""

from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import derive
from stayfold.models.quotes import (
    OPTIONAL_FIELDS,
    assess_risks,
    split_complete_requests,
)
from stayfold.models.registry import CLASSIFIER, Registry, Versions
from stayfold.operators.sets import union_all
from stayfold.quality.gatekeeper import broken_columns
from stayfold.sources import landing
from stayfold.sources.files import join
from stayfold.sources.inputs import stream_input
from stayfold.sources.tables import Table
from stayfold.streaming.runner import (
    append_streams,
    cached,
    for_each_batch,
    resolve_stream_dir,
)

ROUTE_FILTERS = {
    "accepted": "size(broken_columns) = 0",
    "quarantine": "size(broken_columns) > 0",
}


def stream_landing_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming booking CSV files into typed staging rows and quarantine malformed lines."""
    folder = resolve_stream_dir(spark, output_dir, "landing_bookings")
    staging = Table(spark, join(folder, "staging"))
    quarantine = Table(spark, join(folder, "quarantine"))

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(landing.parse_lines(landing.add_line_numbers(lines))) as parsed_df:
            staging.append(landing.get_loaded_records(parsed_df, "bookings"), batch_id)
            quarantine.append(landing.get_rejected_lines(parsed_df), batch_id)

    for_each_batch(
        landing.stream_lines(spark, data_dir, "bookings"), folder, load_batch
    )
    return staging.read().drop("line_id")


def stream_bronze_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each staged booking record to bronze exactly once, however late duplicates arrive.

    The stream is stateless. Duplicates share a load number, so each batch is deduplicated against
    the stored records of the same loads.
    """
    folder = resolve_stream_dir(spark, output_dir, "bronze_bookings")
    bronze = Table(spark, join(folder, "bronze"), ["load_no", "record_no"])
    for_each_batch(
        stream_input(spark, data_dir, "raw_bookings"), folder, bronze.append_new
    )
    return bronze.read()


def stream_gatekeeper(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route valid bookings to the accepted table and invalid ones, with reasons, to quarantine."""
    records = stream_input(spark, data_dir, "raw_bookings")
    validated_df = derive(records, broken_columns=broken_columns("bookings"))
    streams = {
        route: validated_df.filter(condition)
        for route, condition in ROUTE_FILTERS.items()
    }
    tables = append_streams(
        streams, resolve_stream_dir(spark, output_dir, "gatekeeper")
    )
    return union_all(
        df.selectExpr(
            "record_no", "booking_id", f"'{route}' AS route", "broken_columns"
        )
        for route, df in tables.items()
    )


def stream_cancellation_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    versions: Versions = None,
) -> DataFrame:
    """Score each incoming request once for cancellation risk, using the champion classifier."""
    model = Registry.load(spark, data_dir).chosen(CLASSIFIER, versions)
    folder = resolve_stream_dir(spark, output_dir, "cancellation_scoring")
    predictions = Table(spark, join(folder, "answers"), ["request_id"])
    quarantine = Table(spark, join(folder, "rejected"), ["request_id"])

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        accepted_df, rejected_df = split_complete_requests(
            requests, OPTIONAL_FIELDS["cancellation_requests"]
        )
        predictions.append_new(assess_risks(accepted_df, model), batch_id)
        quarantine.append_new(rejected_df, batch_id)

    for_each_batch(
        stream_input(spark, data_dir, "cancellation_requests"), folder, score_batch
    )
    return predictions.read()
