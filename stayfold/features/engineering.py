"""Row-level feature engineering.

To avoid training/serving skew, the same transforms handle typed warehouse rows and requests whose
dates, flags and rates are raw strings. Column names are case-insensitive, missing columns are
treated as null, and output features are never null.
"""

import math
from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from stayfold.errors import require_columns
from stayfold.functions.arithmetic import finite_or_null
from stayfold.functions.columns import derive
from stayfold.functions.dates import parse_utc_date
from stayfold.functions.text import parse_boolean, parse_percent, strip_whitespace
from stayfold.sources.inputs import read_input

MAX_LEAD_DAYS = 730
DEFAULT_RESPONSE_RATE = 80

LEAD_TIME_FEATURES = (
    "lead_time_days",
    "lead_time_missing",
    "lead_time_invalid",
    "is_last_minute",
    "is_short_notice",
    "is_far_advance",
    "lead_time_log",
)
CALENDAR_FEATURES = (
    "arrival_date_missing",
    "arrival_month",
    "arrival_dow",
    "arrival_quarter",
    "is_weekend_arrival",
    "arrival_month_sin",
    "arrival_month_cos",
    "arrival_dow_sin",
    "arrival_dow_cos",
)
FEE_FEATURES = (
    "total_amount_invalid",
    "accommodates_invalid",
    "cleaning_fee_ratio",
    "service_fee_ratio",
    "bedroom_to_accommodates_ratio",
    "cleaning_fee_per_bedroom",
    "cleaning_fee_per_accommodate",
    "price_per_accommodate",
)
HOST_FEATURES = ("is_superhost_binary", "response_rate_missing", "host_response_rate")
ENGINEERED_FEATURES = (
    *LEAD_TIME_FEATURES,
    *CALENDAR_FEATURES,
    *FEE_FEATURES,
    *HOST_FEATURES,
)

DATE_INPUTS = ("booking_date", "booking_created_at")
FEE_INPUTS = (
    "total_amount",
    "cleaning_fee",
    "service_fee",
    "price_per_night",
    "accommodates",
    "bedrooms",
)
HOST_INPUTS = ("is_superhost", "response_rate")


def with_lead_time(rows: DataFrame) -> DataFrame:
    """Add the calendar days from booking to arrival, with validity flags and bins."""
    return (
        rows.transform(_with_utc_date, "booking_date", "_arrival")
        .transform(_with_utc_date, "booking_created_at", "_booked")
        .transform(derive, _lead="datediff(_arrival, _booked)")
        .transform(
            derive,
            lead_time_days=f"least(greatest(_lead, 0), {MAX_LEAD_DAYS})",
            lead_time_missing="int(_lead IS NULL)",
            lead_time_invalid="if(_lead < 0, 1, 0)",
        )
        .transform(
            derive,
            is_last_minute="int(lead_time_days <= 3)",
            is_short_notice="int(lead_time_days >= 4 AND lead_time_days <= 7)",
            is_far_advance="int(lead_time_days >= 45)",
            lead_time_log="log1p(lead_time_days)",
        )
        .drop("_arrival", "_booked", "_lead")
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add calendar features for the arrival date. A missing date defaults to a Wednesday in June."""
    month_expr = "month(_arrival) - 1"
    weekday_expr = "weekday(_arrival)"
    return derive(
        _with_utc_date(rows, "booking_date", "_arrival"),
        arrival_date_missing="int(_arrival IS NULL)",
        arrival_month="coalesce(month(_arrival), 6)",
        arrival_dow=f"coalesce({weekday_expr}, 2)",
        arrival_quarter="coalesce(quarter(_arrival), 2)",
        is_weekend_arrival=f"if({weekday_expr} IN (4, 5), 1, 0)",
        arrival_month_sin=_cyclical_encoding_sql(math.sin, month_expr, 12),
        arrival_month_cos=_cyclical_encoding_sql(math.cos, month_expr, 12),
        arrival_dow_sin=_cyclical_encoding_sql(math.sin, weekday_expr, 7),
        arrival_dow_cos=_cyclical_encoding_sql(math.cos, weekday_expr, 7),
    ).drop("_arrival")


def with_fees_and_capacity(rows: DataFrame) -> DataFrame:
    """Add fee ratios and per-guest and per-bedroom features. Missing or negative fees count as 0."""
    dtypes = _get_column_types(rows)
    total, cleaning_fee, service_fee, price, guests, bedrooms = (
        f"try_cast({name if name in dtypes else 'NULL'} AS double)"
        for name in FEE_INPUTS
    )
    sanitized_cols = {
        "_total": f"if({total} > 0, {total}, NULL)",
        "_guests": f"if({guests} > 0, {guests}, NULL)",
        "_bedrooms": f"if({bedrooms} < 0, 0, {bedrooms})",
        "_cleaning": f"greatest({cleaning_fee}, 0)",
        "_service": f"greatest({service_fee}, 0)",
        "_price": f"greatest({price}, 0)",
    }
    return derive(
        derive(rows, **sanitized_cols),
        total_amount_invalid="int(_total IS NULL)",
        accommodates_invalid="int(_guests IS NULL)",
        cleaning_fee_ratio="least(coalesce(_cleaning / _total, 0), 1)",
        service_fee_ratio="least(coalesce(_service / _total, 0), 1)",
        bedroom_to_accommodates_ratio="least(coalesce(_bedrooms / _guests, 0.5), 2)",
        cleaning_fee_per_bedroom="_cleaning / if(_bedrooms > 0, _bedrooms, 1)",
        cleaning_fee_per_accommodate="_cleaning / coalesce(_guests, 1)",
        price_per_accommodate="coalesce(_price / _guests, 0)",
    ).drop(*sanitized_cols)


def with_host_standing(rows: DataFrame) -> DataFrame:
    """Add the superhost flag and the response rate as numeric features."""
    dtypes = _get_column_types(rows)
    if dtypes.get("response_rate") == "string":
        rate_expr = parse_percent("response_rate")
    else:
        rate_expr = finite_or_null(
            "double(response_rate)" if "response_rate" in dtypes else "double(NULL)"
        )
    if dtypes.get("is_superhost") == "boolean":
        superhost_expr = "is_superhost"
    else:
        superhost_expr = (
            parse_boolean("is_superhost") if "is_superhost" in dtypes else "false"
        )
    return derive(
        derive(rows, _flag=superhost_expr, _rate=rate_expr),
        is_superhost_binary="if(_flag, 1, 0)",
        response_rate_missing="int(_rate IS NULL)",
        host_response_rate=f"least(greatest(0, coalesce(_rate, {DEFAULT_RESPONSE_RATE})), 100)",
    ).drop("_flag", "_rate")


def with_engineered_features(rows: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add all ``ENGINEERED_FEATURES``. With ``strict``, raise if a date column is missing."""
    if strict:
        require_columns(rows, DATE_INPUTS, "the lead time of a booking")
    return (
        rows.transform(with_lead_time)
        .transform(with_calendar)
        .transform(with_fees_and_capacity)
        .transform(with_host_standing)
    )


class FeatureEngineer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A ``pyspark.ml`` pipeline stage that applies ``with_engineered_features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_engineered_features(dataset)


def lead_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lead time, its flags and its bins for each cancellation request."""
    requests_df = _read_distinct_requests(
        spark, data_dir, "cancellation_requests", DATE_INPUTS
    )
    return with_lead_time(requests_df).select("request_id", *LEAD_TIME_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive month, weekday, weekend and cyclical features for each cancellation request."""
    requests_df = _read_distinct_requests(
        spark, data_dir, "cancellation_requests", ("booking_date",)
    )
    return with_calendar(requests_df).select("request_id", *CALENDAR_FEATURES)


def fee_capacity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fee ratios and per-guest and per-bedroom features for each cancellation request."""
    requests_df = _read_distinct_requests(
        spark, data_dir, "cancellation_requests", FEE_INPUTS
    )
    return with_fees_and_capacity(requests_df).select("request_id", *FEE_FEATURES)


def host_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the superhost flag and response rate of each price request into numeric features."""
    requests_df = _read_distinct_requests(
        spark, data_dir, "price_requests", HOST_INPUTS
    )
    return with_host_standing(requests_df).select("request_id", *HOST_FEATURES)


def _read_distinct_requests(
    spark: SparkSession, data_dir: str, table: str, columns: tuple[str, ...]
) -> DataFrame:
    return read_input(spark, data_dir, table).select("request_id", *columns).distinct()


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in rows.dtypes}


def _with_utc_date(rows: DataFrame, column: str, day: str) -> DataFrame:
    """Convert a date, timestamp or string column to a UTC date in the column named by ``day``."""
    match _get_column_types(rows).get(column):
        case "date" | "timestamp_ntz":
            date_expr = f"date({column})"
        case "timestamp":
            date_expr = (
                f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"
            )
        case None:
            date_expr = "date(NULL)"
        case _:
            rows = rows.withColumn(day, strip_whitespace(column))
            date_expr = parse_utc_date(day)
    return derive(rows, **{day: date_expr})


def _cyclical_encoding_sql(
    trig_fn: Callable[[float], float], step: str, steps: int
) -> str:
    """Build SQL that looks up the precomputed sine or cosine of ``step``, treating null as step 0."""
    values = (round(trig_fn(math.tau * n / steps), 12) + 0.0 for n in range(steps))
    return f"array({', '.join(f'{value}D' for value in values)})[coalesce({step}, 0)]"
