"""The business rules that turn model scores into decisions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Minimum cancellation probabilities for flagging a booking and for classifying it as high risk.
DECISION_THRESHOLD = 0.35
HIGH_RISK_THRESHOLD = 0.60
# The fraction of a flagged cancellation's value that is recovered by relisting in time.
SALVAGE_RATE = 0.35

# Bounds on a host's own price, as multiples of the fair price.
UNDERPRICED_BELOW = 0.9
OVERPRICED_ABOVE = 1.1
MIN_GUARDRAIL = 0.85
MAX_GUARDRAIL = 1.25

MIN_FAIR_PRICE = 25
BOOKED_NIGHTS_PER_MONTH = 15

YIELD_NUDGE_GAP = 20
REBOOKING_LEAD_DAYS = 21


def risk_level(probability: str) -> Column:
    """Classify a cancellation probability as 'HIGH', 'MEDIUM' or 'LOW' risk."""
    return expr(f"""CASE WHEN {probability} >= {HIGH_RISK_THRESHOLD} THEN 'HIGH'
                 WHEN {probability} >= {DECISION_THRESHOLD} THEN 'MEDIUM'
                 ELSE 'LOW' END""")


def underpriced_sql(price: str, fair_price: str) -> str:
    """Return the SQL condition for underpricing. It is exact if both operands are decimals."""
    return f"({price} < {UNDERPRICED_BELOW} * {fair_price})"


def overpriced_sql(price: str, fair_price: str) -> str:
    """Return the SQL condition for overpricing. It is exact if both operands are decimals."""
    return f"({price} > {OVERPRICED_ABOVE} * {fair_price})"
