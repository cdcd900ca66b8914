"""Score price and cancellation risk requests. Each request is scored independently."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from stayfold.features.engineering import with_engineered_features
from stayfold.features.trailing import TRAILING_FEATURES
from stayfold.functions.columns import derive, alias_columns
from stayfold.models import policy
from stayfold.models.predict import predict
from stayfold.models.registry import CLASSIFIER, REGRESSOR, Model, Registry, Versions
from stayfold.sources.inputs import read_input
from stayfold.sources.scratch import resolve_output_dir
from stayfold.sources.tables import publish

OPTIONAL_FIELDS = {
    "price_requests": ("booking_date", "booking_created_at", "actual_price"),
    "cancellation_requests": ("booking_id", "listing_id"),
}

# Default for price requests without a booking date: a Saturday in early summer.
DEFAULT_ARRIVAL = "2024-06-15"

FAIR_PRICE = (
    f"CAST(greatest(predicted_price, {policy.MIN_FAIR_PRICE}) AS decimal(12,2))"
)
PRICING_STATUS = f"""CASE
    WHEN {policy.underpriced_sql("actual_price", "fair_price")} THEN 'UNDERPRICED'
    WHEN {policy.overpriced_sql("actual_price", "fair_price")} THEN 'OVERPRICED'
    WHEN actual_price IS NOT NULL THEN 'WITHIN_GUARDRAILS'
END"""


def split_complete_requests(
    requests: DataFrame, optional_fields: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated complete and incomplete requests, the latter with ``missing_fields``."""
    required_fields = [name for name in requests.columns if name not in optional_fields]
    missing_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in required_fields
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in required_fields)
    complete_df = requests.filter(is_complete).dropDuplicates(["request_id"])
    incomplete_df = requests.filter(f"NOT ({is_complete})").dropDuplicates(
        ["request_id"]
    )
    return complete_df, derive(
        incomplete_df, missing_fields=f"array_compact(array({missing_sql}))"
    )


def price_request_features(requests: DataFrame) -> DataFrame:
    """Add the price model's features to complete price requests."""
    return with_engineered_features(requests.fillna({"booking_date": DEFAULT_ARRIVAL}))


def quote_prices(requests: DataFrame, model: Model) -> DataFrame:
    """Quote a fair price and guardrails for each complete request and classify the host's price."""
    is_underpriced = policy.underpriced_sql("actual_price", "fair_price")
    gap_sql = "(fair_price - actual_price)"
    quotes_df = derive(
        predict(price_request_features(requests), model), fair_price=FAIR_PRICE
    )
    return quotes_df.selectExpr(
        "request_id",
        "fair_price",
        f"CAST(fair_price * {policy.MIN_GUARDRAIL} AS decimal(12,2)) AS min_guardrail",
        f"CAST(fair_price * {policy.MAX_GUARDRAIL} AS decimal(12,2)) AS max_guardrail",
        "actual_price",
        f"CAST({gap_sql} AS decimal(24,2)) AS price_gap",
        f"{PRICING_STATUS} AS pricing_status",
        f"""CAST(if({is_underpriced}, {gap_sql} * {policy.BOOKED_NIGHTS_PER_MONTH}, NULL) AS decimal(24,2))
            AS monthly_opportunity""",
    )


def risk_request_features(requests: DataFrame) -> DataFrame:
    """Add features to complete cancellation requests, assuming the listing has no history."""
    return derive(
        with_engineered_features(requests), **dict.fromkeys(TRAILING_FEATURES, "0")
    )


def assess_risks(requests: DataFrame, model: Model) -> DataFrame:
    """Predict the cancellation risk of each complete request."""
    return predict(risk_request_features(requests), model).select(
        "request_id",
        *alias_columns(
            cancellation_probability="round(cancel_prob, 4)",
            risk_level=policy.risk_level("cancel_prob"),
            predicted_is_cancelled=f"int(cancel_prob >= {policy.DECISION_THRESHOLD})",
        ),
    )


def price_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    versions: Versions = None,
) -> DataFrame:
    """Score price requests in batch, rejecting those with missing required fields."""
    model = Registry.load(spark, data_dir).chosen(REGRESSOR, versions)
    return quote_prices(
        load_accepted_requests(spark, data_dir, output_dir, "price_requests"), model
    )


def cancellation_risk_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    versions: Versions = None,
) -> DataFrame:
    """Score cancellation requests in batch, rejecting those with missing required fields."""
    model = Registry.load(spark, data_dir).chosen(CLASSIFIER, versions)
    requests = load_accepted_requests(
        spark, data_dir, output_dir, "cancellation_requests"
    )
    return assess_risks(requests, model)


def load_accepted_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    """Return the complete requests in ``table`` and write the rest to ``rejected_<table>``."""
    accepted_df, rejected_df = split_complete_requests(
        read_input(spark, data_dir, table), OPTIONAL_FIELDS[table]
    )
    publish(rejected_df, resolve_output_dir(spark, output_dir), f"rejected_{table}")
    return accepted_df
