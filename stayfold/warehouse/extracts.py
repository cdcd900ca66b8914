"""Small extracts for analysts exploring the warehouse layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import alias_columns
from stayfold.sources.inputs import read_input
from stayfold.warehouse.catalog import Layers

MULTI_NIGHT_STAYS = 1
SINGLE_NIGHT_STAYS = 2

LISTING_LABEL_COLUMNS = ("property_type", "room_type", "city", "country")


def filter_stays_by_length(
    bookings: DataFrame, columns: Sequence[str], stay_type: int
) -> DataFrame:
    """Select ``columns`` of multi-night stays for ``MULTI_NIGHT_STAYS``, else of one-night stays."""
    condition = (
        "nights_booked > 1" if stay_type == MULTI_NIGHT_STAYS else "nights_booked = 1"
    )
    return bookings.filter(condition).select(*columns)


def count_label_variants(
    listings: DataFrame, columns: Sequence[str] = LISTING_LABEL_COLUMNS
) -> DataFrame:
    """Count the listings and distinct raw variants for each trimmed label."""
    variant_counts = (
        listings.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(*alias_columns(listings="count(*)"))
    )
    return variant_counts.groupBy(
        "column_name", *alias_columns(label="trim(spelling)")
    ).agg(
        *alias_columns(
            listings="sum(listings)",
            padded_listings="sum(if(spelling != trim(spelling), listings, 0))",
            spellings="count(spelling)",
        )
    )


def single_night_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, nights and nightly rate of every staged record for a one-night stay."""
    columns = ["booking_id", "nights_booked", "booking_amount"]
    return filter_stays_by_length(
        read_input(spark, data_dir, "raw_bookings"), columns, SINGLE_NIGHT_STAYS
    )


def trimmed_listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and variants for each trimmed property type, room type, city and country."""
    return count_label_variants(Layers(spark, data_dir)["silver_listings"])
