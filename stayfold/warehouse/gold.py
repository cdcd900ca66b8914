"""Gold layer: the denormalized wide table, dimensions, fact table and time spine."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from stayfold.functions.columns import derive
from stayfold.operators.history import (
    as_current_versions,
    get_current_versions,
    compute_snapshot_changes,
)
from stayfold.operators.keyed import lookup
from stayfold.operators.skew import attach, can_broadcast, find_hot_keys, salted_lookup
from stayfold.sources.scratch import materialize
from stayfold.sources.tables import Table
from stayfold.warehouse.silver import BOOKINGS, HOSTS, LISTINGS, Entity

SPINE_START = date(2020, 1, 1)
SPINE_DAYS = 3650

DIMENSION_ATTRIBUTES = {
    "bookings": ("booking_date", "booking_status"),
    "listings": (
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night_tag",
    ),
    "hosts": (
        "host_name",
        "host_since",
        "is_superhost",
        "response_rate",
        "response_rate_band",
    ),
}

FACT_COLUMNS = (
    "booking_id",
    "listing_id",
    "host_id",
    "cleaning_fee",
    "service_fee",
    "total_amount",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "price_per_night",
    "response_rate",
)


def build_one_big_table(
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each silver booking to its listing and that listing's host.

    ``listing_id`` and ``host_id`` come from the matched rows, so an unmatched id becomes null.
    Hosts are joined to listings first, so bookings are joined only once. If that side is too large
    to broadcast, hot listing keys are salted. Pass ``spread_like`` to detect hot keys from another
    DataFrame when the bookings are expensive to read twice.
    """
    listings_with_hosts = lookup(
        _select_wide_columns(LISTINGS, listings).withColumnRenamed("host_id", "_host"),
        derive(_select_wide_columns(HOSTS, hosts), _host="host_id"),
        ["_host"],
    ).transform(derive, _listing="listing_id")
    keyed_bookings = _select_wide_columns(BOOKINGS, bookings).withColumnRenamed(
        "listing_id", "_listing"
    )
    if can_broadcast(listings, hosts):
        wide = lookup(keyed_bookings, broadcast(listings_with_hosts), ["_listing"])
    else:
        hot_keys = find_hot_keys(
            bookings if spread_like is None else spread_like, "listing_id"
        )
        wide = salted_lookup(
            keyed_bookings,
            listings_with_hosts,
            "_listing",
            row_id="booking_id",
            hot=hot_keys,
        )
    return wide.drop("_listing", "_host")


def extract_dimension_rows(entity: Entity, wide: DataFrame) -> DataFrame:
    """Select the entity's key, attributes and ``valid_from`` from wide rows with a non-null key."""
    return wide.filter(f"{entity.key} IS NOT NULL").selectExpr(
        entity.key,
        *DIMENSION_ATTRIBUTES[entity.name],
        f"{created_column(entity)} AS valid_from",
    )


def snapshot_dimension(
    dimension: Table, entity: Entity, wide: DataFrame, step: int | None = None
) -> None:
    """Upsert new and changed rows from the wide table into a dimension table."""
    rows = extract_dimension_rows(entity, wide)
    source = rows if entity is BOOKINGS else rows.distinct()
    if dimension.exists():
        history = dimension.read(keys_of=rows, by_key=True)
        dimension.upsert(
            compute_snapshot_changes(history, source, entity.key, null_keys=False), step
        )
    else:
        dimension.upsert(as_current_versions(source), step)


def build_booking_facts(
    wide: DataFrame, dim_listings: DataFrame, dim_hosts: DataFrame
) -> DataFrame:
    """Build booking facts that reference the current listing and host dimension versions.

    Both versions are looked up once per listing. They nearly always match those in the stored
    ``wide`` table, so only mismatches are joined back to bookings, by broadcast if there are few.
    """
    facts = build_initial_facts(wide)
    version_columns = ("listing_valid_from", "host_valid_from")
    listings = get_current_versions(dim_listings).selectExpr(
        "listing_id", "valid_from listing_valid_from"
    )
    hosts = get_current_versions(dim_hosts).selectExpr(
        "host_id", "valid_from host_valid_from"
    )
    version_struct = f"struct({', '.join(version_columns)})"
    booked_listings = facts.selectExpr(
        "listing_id", "host_id", f"{version_struct} AS _shown"
    ).distinct()
    joined = lookup(
        lookup(booked_listings, listings, ["listing_id"]), hosts, ["host_id"]
    )
    mismatches = joined.filter(f"NOT _shown <=> {version_struct}").selectExpr(
        "listing_id", f"{version_struct} AS _open"
    )
    facts = attach(
        facts, materialize(mismatches, "versions"), "listing_id", spread_by="booking_id"
    )
    return facts.selectExpr(
        *FACT_COLUMNS, *(f"nvl2(_open, _open.{c}, {c}) {c}" for c in version_columns)
    )


def build_initial_facts(wide: DataFrame) -> DataFrame:
    """Build booking facts without a join, for dimensions derived from this same wide table."""
    version_exprs = (
        "listing_created_at AS listing_valid_from",
        "host_created_at AS host_valid_from",
    )
    return wide.selectExpr(*FACT_COLUMNS, *version_exprs)


def generate_spine_days() -> Column:
    """Return a ``date_day`` column that explodes to one row per day of the time spine."""
    start_date = f"DATE '{SPINE_START}'"
    return expr(
        f"explode(transform(sequence(0, {SPINE_DAYS - 1}), n -> date_add({start_date}, n))) AS date_day"
    )


def build_time_spine(spark: SparkSession) -> DataFrame:
    """Build the contiguous daily time spine used for metric time series."""
    return spark.range(0, 1, numPartitions=1).select(generate_spine_days())


def created_column(entity: Entity) -> str:
    """Return the name of the entity's ``created_at`` column in the wide table."""
    return entity.key.removesuffix("_id") + "_created_at"


def _select_wide_columns(entity: Entity, silver: DataFrame) -> DataFrame:
    return silver.select(*entity.columns).withColumnRenamed(
        "created_at", created_column(entity)
    )
