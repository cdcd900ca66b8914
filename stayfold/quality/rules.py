"""Warehouse data quality rules. New rules are picked up by their report and the scorecard."""

from typing import NamedTuple

from stayfold.functions.labels import PRICE_TIERS, RESPONSE_BANDS
from stayfold.warehouse.silver import BOOKINGS, ENTITIES, HOSTS, LISTINGS


class AcceptedValuesRule(NamedTuple):
    table: str
    column: str
    values: tuple[str, ...]


class ForeignKeyRule(NamedTuple):
    table: str
    column: str
    target: str


class RangeRule(NamedTuple):
    name: str
    table: str
    key: str
    violation: str
    shown: tuple[str, ...]


class ReconciliationRule(NamedTuple):
    check: str
    entity: str
    key: str
    source: str
    target: str


_STATUSES = ("confirmed", "cancelled")
_ID_AND_AMOUNT_COLUMNS = (
    "booking_id",
    "listing_id",
    "host_id",
    "cleaning_fee",
    "service_fee",
    "total_amount",
)

REQUIRED_COLUMNS = {
    "bronze_bookings": ("booking_id", "listing_id", "booking_date", "created_at"),
    "bronze_listings": ("listing_id", "host_id", "price_per_night", "created_at"),
    "bronze_hosts": ("host_id", "host_name", "is_superhost", "created_at"),
    "silver_bookings": tuple(
        name for name in BOOKINGS.columns if name != "cancelled_at"
    ),
    "silver_listings": LISTINGS.columns,
    "silver_hosts": HOSTS.columns,
    "gold_facts": _ID_AND_AMOUNT_COLUMNS,
    "gold_obt": (
        *_ID_AND_AMOUNT_COLUMNS,
        "is_superhost",
        "booking_status",
        "price_per_night",
        "price_per_night_tag",
        "response_rate_band",
    ),
}

UNIQUE_KEYS = {
    **{
        f"{layer}_{name}": entity.key
        for layer in ("bronze", "silver")
        for name, entity in ENTITIES.items()
    },
    "gold_obt": "booking_id",
    "gold_facts": "booking_id",
}

ACCEPTED_VALUES_RULES = (
    AcceptedValuesRule("silver_bookings", "booking_status", _STATUSES),
    AcceptedValuesRule(
        "silver_listings", "property_type", ("Apartment", "Condo", "House")
    ),
    AcceptedValuesRule("silver_listings", "room_type", ("Entire home", "Private room")),
    AcceptedValuesRule("silver_listings", "price_per_night_tag", PRICE_TIERS),
    AcceptedValuesRule("silver_hosts", "response_rate_band", RESPONSE_BANDS),
    AcceptedValuesRule("gold_obt", "booking_status", _STATUSES),
    AcceptedValuesRule("gold_obt", "price_per_night_tag", PRICE_TIERS),
    AcceptedValuesRule("gold_obt", "response_rate_band", RESPONSE_BANDS),
)

FOREIGN_KEY_RULES = (
    ForeignKeyRule("silver_bookings", "listing_id", "silver_listings"),
    ForeignKeyRule("silver_listings", "host_id", "silver_hosts"),
    ForeignKeyRule("gold_facts", "listing_id", "dim_listings"),
    ForeignKeyRule("gold_facts", "host_id", "dim_hosts"),
)

RANGE_RULES = (
    RangeRule(
        "total_amount_positive",
        "silver_bookings",
        "booking_id",
        "total_amount <= 0",
        ("total_amount",),
    ),
    RangeRule(
        "price_and_capacity",
        "silver_listings",
        "listing_id",
        "price_per_night <= 0 OR accommodates < 1",
        ("price_per_night", "accommodates"),
    ),
    RangeRule(
        "response_rate_range",
        "silver_hosts",
        "host_id",
        "response_rate < 0 OR response_rate > 100",
        ("response_rate",),
    ),
)

RECONCILIATION_RULES = (
    *(
        ReconciliationRule(
            "bronze_silver_counts", name, entity.key, f"bronze_{name}", f"silver_{name}"
        )
        for name, entity in ENTITIES.items()
    ),
    ReconciliationRule("obt_count", "obt", "booking_id", "silver_bookings", "gold_obt"),
)


def get_checked_columns(*layers: str) -> set[str]:
    """Return the columns referenced by any rule on tables in the given layers."""
    table_columns = [
        *REQUIRED_COLUMNS.items(),
        *((table, [key]) for table, key in UNIQUE_KEYS.items()),
        *(
            (rule.table, [rule.column])
            for rule in (*ACCEPTED_VALUES_RULES, *FOREIGN_KEY_RULES)
        ),
        *((rule.table, rule.shown) for rule in RANGE_RULES),
    ]
    return {
        name
        for table, columns in table_columns
        if table.startswith(layers)
        for name in columns
    }
