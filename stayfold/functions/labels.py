"""Standard marketplace definitions of stay totals, price tiers and response rate bands."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

PRICE_TIERS = ("LOW", "MEDIUM", "HIGH")
RESPONSE_BANDS = ("VERY GOOD", "GOOD", "AVERAGE", "POOR")


def stay_total(nights: str, nightly_rate: str, *fees: str) -> Column:
    """Return the total cost of a stay, exact to the cent, or null if any input is null."""
    return expr(
        f"CAST({' + '.join([f'{nights} * {nightly_rate}', *fees])} AS decimal(24,2))"
    )


def price_tier(price: str) -> Column:
    """Bucket a nightly price, rounded to a whole amount, into a tier. Null maps to HIGH."""
    return expr(f"""CASE WHEN round({price}) < 100 THEN 'LOW'
                 WHEN round({price}) < 200 THEN 'MEDIUM'
                 ELSE 'HIGH' END""")


def response_band(rate: str) -> Column:
    """Bucket a host's response rate (in percent) into a band. Null maps to POOR."""
    return expr(f"""CASE WHEN {rate} > 95 THEN 'VERY GOOD'
                 WHEN {rate} > 80 THEN 'GOOD'
                 WHEN {rate} > 60 THEN 'AVERAGE'
                 ELSE 'POOR' END""")
