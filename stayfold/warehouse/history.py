"""SCD Type 2 histories of listings and hosts, and point-in-time joins for bookings."""

from pyspark.sql import DataFrame, SparkSession

from stayfold.operators.history import with_scd2_columns
from stayfold.operators.keyed import get_latest_per_key
from stayfold.operators.temporal import as_of
from stayfold.sources.inputs import read_input
from stayfold.sources.scratch import materialize, resolve_output_dir
from stayfold.warehouse.catalog import Warehouse, load_current_bookings
from stayfold.warehouse.silver import HOSTS, LISTINGS, Entity

LISTING_HISTORY_COLUMNS = (
    "host_id",
    "city",
    "accommodates",
    "price_per_night",
    "price_per_night_tag",
)
HOST_HISTORY_COLUMNS = (
    "host_name",
    "is_superhost",
    "response_rate",
    "response_rate_band",
)


def prepare_versions(entity: Entity, records: DataFrame) -> DataFrame:
    """Standardize staged records into versions with ``valid_from``, dropping null keys and times."""
    valid_records = records.dropna(subset=[entity.key, "created_at"])
    return entity.standardise(valid_records).withColumnRenamed(
        "created_at", "valid_from"
    )


def build_scd2_history(entity: Entity, versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the output of ``prepare_versions``.

    Versions are ordered by event time, even if they arrived late. Duplicates on key and
    ``valid_from`` resolve to the last loaded record.
    """
    deduplicated = get_latest_per_key(
        versions, [entity.key, "valid_from"], ["record_no"]
    )
    return with_scd2_columns(deduplicated, entity.key, spread_like=versions)


def load_staged_history(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read all staged records for ``entity`` and return its SCD Type 2 history."""
    records = read_input(spark, data_dir, f"raw_{entity.name}")
    return build_scd2_history(entity, prepare_versions(entity, records))


def join_dimensions_as_of_booking(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Join silver bookings to the staged listing and host versions valid at booking creation."""
    booking_events = bookings.selectExpr(
        "booking_id", "created_at AS booking_created_at", "listing_id"
    )
    listing_versions = listings.selectExpr(
        "listing_id",
        "record_no",
        "host_id",
        "price_per_night",
        "created_at AS listing_valid_from",
    )
    host_versions = HOSTS.standardise(hosts).selectExpr(
        "host_id",
        "record_no",
        "is_superhost",
        "response_rate",
        "created_at AS host_valid_from",
    )
    with_listings = _join_as_of_booking(
        booking_events, listing_versions, "listing_id", "listing_valid_from"
    )
    return _join_as_of_booking(
        with_listings, host_versions, "host_id", "host_valid_from"
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the full SCD Type 2 history of all listings."""
    return _rebuild_history_table(
        spark,
        data_dir,
        output_dir,
        LISTINGS,
        LISTING_HISTORY_COLUMNS,
        "listing_history",
    )


def host_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the full SCD Type 2 history of all hosts."""
    return _rebuild_history_table(
        spark, data_dir, output_dir, HOSTS, HOST_HISTORY_COLUMNS, "host_history"
    )


def bookings_as_of_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the listing price and host attributes as of its creation time."""
    return join_dimensions_as_of_booking(
        load_current_bookings(spark, data_dir),
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "raw_hosts"),
    )


def _join_as_of_booking(
    bookings: DataFrame, versions: DataFrame, key: str, valid_from_column: str
) -> DataFrame:
    return as_of(
        materialize(bookings, "bookings"),
        versions,
        key,
        time="booking_created_at",
        row_id="booking_id",
        version_time=valid_from_column,
        version_order="record_no",
    )


def _rebuild_history_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    entity: Entity,
    values: tuple[str, ...],
    table_name: str,
) -> DataFrame:
    history = load_staged_history(spark, data_dir, entity).select(
        entity.key, "version_no", *values, "valid_from", "valid_to", "is_current"
    )
    return Warehouse(spark, resolve_output_dir(spark, output_dir))[table_name].publish(
        history
    )
