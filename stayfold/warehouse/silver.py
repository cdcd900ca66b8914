"""Silver layer: the latest standardized record for each booking, listing and host."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayfold.functions.arithmetic import finite_or_null
from stayfold.functions.columns import derive
from stayfold.functions.labels import price_tier, response_band, stay_total
from stayfold.operators.keyed import get_latest_per_key

# Deduplication keeps the latest record per key, breaking ties in favor of the last one loaded.
RECENCY_COLUMNS = ("created_at", "record_no")


@dataclass(frozen=True)
class Entity:
    """Definition of a source entity: bookings, listings or hosts."""

    name: str
    key: str
    standardise: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]

    def winners(self, records: DataFrame) -> DataFrame:
        """Return the latest staged record per key, dropping records with a null key."""
        return get_latest_per_key(
            records.filter(f"{self.key} IS NOT NULL"), [self.key], RECENCY_COLUMNS
        )

    def silver(self, records: DataFrame) -> DataFrame:
        """Deduplicate and standardize staged or bronze ``records`` into silver rows."""
        return self.standardise(self.winners(records)).select(*self.columns)


def _standardize_bookings(records: DataFrame) -> DataFrame:
    total = stay_total("nights_booked", "booking_amount", "cleaning_fee", "service_fee")
    return derive(records, total_amount=total)


def _standardize_listings(records: DataFrame) -> DataFrame:
    return derive(
        records,
        bathrooms=finite_or_null("bathrooms"),
        price_per_night_tag=price_tier("price_per_night"),
    )


def _standardize_hosts(records: DataFrame) -> DataFrame:
    cleaned = derive(
        records,
        host_name="replace(host_name, ' ', '_')",
        response_rate=finite_or_null("response_rate"),
    )
    return derive(cleaned, response_rate_band=response_band("response_rate"))


BOOKINGS = Entity(
    "bookings",
    "booking_id",
    _standardize_bookings,
    (
        "booking_id",
        "listing_id",
        "booking_date",
        "cleaning_fee",
        "service_fee",
        "total_amount",
        "booking_status",
        "created_at",
        "cancelled_at",
    ),
)
LISTINGS = Entity(
    "listings",
    "listing_id",
    _standardize_listings,
    (
        "listing_id",
        "host_id",
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night",
        "price_per_night_tag",
        "created_at",
    ),
)
HOSTS = Entity(
    "hosts",
    "host_id",
    _standardize_hosts,
    (
        "host_id",
        "host_name",
        "is_superhost",
        "host_since",
        "response_rate",
        "response_rate_band",
        "created_at",
    ),
)
ENTITIES = {entity.name: entity for entity in (BOOKINGS, LISTINGS, HOSTS)}
