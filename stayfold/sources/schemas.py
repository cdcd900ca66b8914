"""Input table schemas. Timestamps are timezone-naive and represent UTC."""

MONEY = "decimal(12,2)"
TIMESTAMP_NTZ = "timestamp_ntz"

# Landing record fields for each entity, in CSV column order.
RECORD_FIELDS = {
    "bookings": {
        "booking_id": "string",
        "listing_id": "bigint",
        "booking_date": "date",
        "nights_booked": "int",
        "booking_amount": MONEY,
        "cleaning_fee": MONEY,
        "service_fee": MONEY,
        "booking_status": "string",
        "created_at": TIMESTAMP_NTZ,
        "cancelled_at": TIMESTAMP_NTZ,
    },
    "listings": {
        "listing_id": "bigint",
        "host_id": "bigint",
        "property_type": "string",
        "room_type": "string",
        "city": "string",
        "country": "string",
        "accommodates": "int",
        "bedrooms": "int",
        "bathrooms": "double",
        "price_per_night": MONEY,
        "created_at": TIMESTAMP_NTZ,
    },
    "hosts": {
        "host_id": "bigint",
        "host_name": "string",
        "is_superhost": "boolean",
        "host_since": "date",
        "response_rate": "double",
        "created_at": TIMESTAMP_NTZ,
    },
}

_LOAD_METADATA_FIELDS = {"load_no": "int", "record_no": "bigint"}

_REQUEST_FIELDS = {
    "request_id": "bigint",
    "received_at": TIMESTAMP_NTZ,
    "booking_date": "string",
    "booking_created_at": "string",
    "cleaning_fee": MONEY,
    "accommodates": "int",
    "bedrooms": "int",
    "bathrooms": "double",
    "property_type": "string",
    "room_type": "string",
    "city": "string",
    "is_superhost": "string",
    "response_rate": "string",
    "response_rate_band": "string",
}

INPUT_FIELDS = {
    **{
        f"raw_{entity}": fields | _LOAD_METADATA_FIELDS
        for entity, fields in RECORD_FIELDS.items()
    },
    "landing_lines": {
        "line_id": "bigint",
        "entity": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "cancellation_requests": {
        **_REQUEST_FIELDS,
        "booking_id": "string",
        "listing_id": "bigint",
        "total_amount": MONEY,
        "service_fee": MONEY,
        "price_per_night": MONEY,
        "price_per_night_tag": "string",
    },
    "price_requests": {**_REQUEST_FIELDS, "actual_price": MONEY},
    "experiment_attempts": {
        "attempt_id": "bigint",
        "experiment": "string",
        "variant_name": "string",
        "attempted_at": TIMESTAMP_NTZ,
        "converted": "boolean",
    },
    "market_policies": {
        "policy_id": "bigint",
        "city": "string",
        "policy_name": "string",
        "start_date": "date",
    },
    "metric_requests": {
        "request_id": "bigint",
        "metrics": "array<string>",
        "dimensions": "array<string>",
        "time_dimension": "string",
        "time_grain": "string",
        "filters": "array<struct<field string, operands array<string>>>",
        "row_limit": "int",
    },
    "model_versions": {
        "model_key": "string",
        "model_name": "string",
        "model_version": "int",
        "model_alias": "string",
        "base_value": "double",
        "inputs": "array<struct<name string, feature string, category string, fill double>>",
        "trees": (
            "array<array<struct<input_name string, threshold double, left_child int,"
            " right_child int, leaf_value double, cover bigint>>>"
        ),
    },
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format fields as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
