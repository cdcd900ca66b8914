"""Incremental aggregates over current bookings as they are created, amended and cancelled.

When a booking gets a newer record, the old record's contribution is retracted and the new one's is
added. Each batch therefore writes only the affected groups.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayfold.features.trailing import (
    WINDOW_DAYS,
    TRAILING_FEATURES,
    with_cancellation_rate,
)
from stayfold.functions.columns import derive, alias_columns
from stayfold.metrics.registry import GOVERNED_REGISTRY
from stayfold.operators.keyed import semi_join
from stayfold.operators.skew import attach
from stayfold.quality.audits import split_by_outcome_time
from stayfold.sources.files import join
from stayfold.sources.inputs import stream_input
from stayfold.sources.tables import Table
from stayfold.streaming.entities import EntityState
from stayfold.streaming.runner import cached, for_each_batch, resolve_stream_dir
from stayfold.warehouse.catalog import Layers
from stayfold.warehouse.silver import BOOKINGS

DAILY_METRICS = (
    "total_revenue",
    "total_bookings",
    "confirmed_bookings",
    "cancelled_bookings",
    "cancellation_rate",
)


def add_to_totals(totals: Table, deltas: DataFrame, batch_id: int) -> None:
    """Add the non-key columns of ``deltas`` to the stored totals with matching keys."""
    sum_exprs = {
        name: f"CAST(sum({name}) AS {dtype})"
        for name, dtype in deltas.dtypes
        if name not in totals.keys
    }
    existing_df = semi_join(
        totals.read(if_absent_like=deltas, keys_of=deltas), deltas, totals.keys
    )
    totals.upsert(
        deltas.unionByName(existing_df)
        .groupBy(*totals.keys)
        .agg(*alias_columns(**sum_exprs)),
        batch_id,
    )


def compute_latest_listing_features(days: DataFrame) -> DataFrame:
    """Compute trailing features from daily counts, at the end of each listing's last active day."""
    last_day = "max(if(made + cancelled > 0, day, NULL)) OVER (PARTITION BY listing_id)"
    window_filter = f"FILTER (WHERE day > date_sub(last_day, {WINDOW_DAYS}))"
    bookings_col, cancellations_col, _ = TRAILING_FEATURES
    agg_exprs = {
        "as_of": "CAST(date_add(max(last_day), 1) AS timestamp_ntz)",
        bookings_col: f"sum(made) {window_filter}",
        cancellations_col: f"sum(cancelled) {window_filter}",
    }
    latest_df = (
        derive(days, last_day=last_day)
        .groupBy("listing_id")
        .agg(*alias_columns(**agg_exprs))
    )
    return with_cancellation_rate(latest_df)


def stream_city_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain booking metrics by city and arrival date from the booking stream."""
    folder = resolve_stream_dir(spark, output_dir, "city_daily_metrics")
    totals = Table(spark, join(folder, "measures"), ["city", "booking_date"])
    cities = Layers(spark, data_dir).stored("silver_listings", ["listing_id", "city"])

    def update_totals(changelog_df: DataFrame, batch_id: int) -> None:
        delta_columns = alias_columns(
            total_booking_revenue="CAST(sign * total_amount AS decimal(38,2))",
            priced_count="if(total_amount IS NULL, 0, sign)",
            booking_count="sign",
            confirmed_booking_count="if(booking_status = 'confirmed', sign, 0)",
            cancelled_booking_count="if(booking_status = 'cancelled', sign, 0)",
        )
        add_to_totals(
            totals, changelog_df.select(*totals.keys, *delta_columns), batch_id
        )

    # Store the city with each booking so that retractions apply to the city it was counted in.
    with_city = partial(attach, table=cities, key="listing_id", spread_by="booking_id")
    bookings = EntityState(spark, folder, BOOKINGS, with_city)
    _process_booking_changes(spark, data_dir, folder, bookings, update_totals)
    measures = derive(
        totals.read().filter("booking_count > 0"),
        total_booking_revenue="if(priced_count > 0, total_booking_revenue, NULL)",
    )
    return GOVERNED_REGISTRY.finish(measures.drop("priced_count"), DAILY_METRICS)


def stream_listing_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each listing's latest 30-day booking and cancellation counts for scoring."""
    folder = resolve_stream_dir(spark, output_dir, "listing_features")
    daily_counts = Table(spark, join(folder, "listing_days"), ["listing_id", "day"])
    features = Table(spark, join(folder, "features"), ["listing_id"])

    def update_features(changelog_df: DataFrame, batch_id: int) -> None:
        valid_df, _ = split_by_outcome_time(
            changelog_df.dropna(subset=["listing_id", "created_at"])
        )
        events = valid_df.selectExpr(
            "listing_id",
            """stack(2, date(created_at), sign, 0L, date(cancelled_at), 0L, sign)
               AS (day, made, cancelled)""",
        )
        add_to_totals(daily_counts, events.filter("day IS NOT NULL"), batch_id)
        affected_df = semi_join(
            daily_counts.read(keys_of=valid_df), valid_df, ["listing_id"]
        )
        features.upsert(compute_latest_listing_features(affected_df), batch_id)

    _process_booking_changes(
        spark, data_dir, folder, EntityState(spark, folder, BOOKINGS), update_features
    )
    # A listing whose bookings were all reassigned to other listings has no last active day.
    return features.read().filter("as_of IS NOT NULL")


def _process_booking_changes(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    bookings: EntityState,
    update: Callable[[DataFrame, int], None],
) -> None:
    """Call ``update`` with each batch's changelog: ``sign`` is 1 for new rows, -1 for replaced."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(bookings.changes(batch_df)) as changes:
            changelog_df = changes.selectExpr(
                "stack(2, new, 1L, old, -1L) AS (booking, sign)"
            )
            update(
                changelog_df.filter("booking IS NOT NULL").select("booking.*", "sign"),
                batch_id,
            )
            bookings.commit(changes, batch_id)

    for_each_batch(stream_input(spark, data_dir, "raw_bookings"), folder, process_batch)
