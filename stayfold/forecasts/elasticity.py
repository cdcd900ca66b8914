"""Estimate the price elasticity of demand and the revenue-maximizing price range.

The tables record bookings but not visits, so demand is inferred from supply. Each listing active at
the start of a month is one offer per lead-time band, labelled booked or unbooked for that month.
Prices are relative to the listing's own average and adjusted for market-wide drift. Comparing each
listing only with itself controls for quality differences between cheap and expensive listings.

Guardrails change only if price improves predictions on the holdout listings. Even then, the
estimate is observational rather than causal: hosts may raise prices when they expect demand.
"""

from pyspark.ml.feature import RFormula
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from stayfold.errors import ModelError
from stayfold.features.engineering import with_lead_time
from stayfold.features.market import build_monthly_market, with_market_month
from stayfold.forecasts.regression import fit_predict_logistic
from stayfold.functions.columns import derive, alias_columns
from stayfold.models.policy import MAX_GUARDRAIL, MIN_GUARDRAIL
from stayfold.operators.keyed import lookup
from stayfold.operators.sets import union_all
from stayfold.sources.scratch import materialize
from stayfold.warehouse.catalog import Layers
from stayfold.warehouse.history import load_staged_history
from stayfold.warehouse.silver import LISTINGS

LEAD_BANDS = {
    "last_minute": "is_last_minute = 1",
    "short_notice": "is_short_notice = 1",
    "regular": "is_last_minute + is_short_notice + is_far_advance = 0",
    "far_advance": "is_far_advance = 1",
}

# Price grid for the demand curve, as a percentage of the listing's average price.
PRICE_LEVELS_PCT = tuple(range(70, 135, 5))
# The guardrails span the prices that yield at least this share of the maximum expected revenue.
GUARDRAIL_REVENUE_SHARE = 0.95
NUM_FOLDS = 5
# Minimum gain in holdout log-likelihood for price to be considered predictive.
MIN_EVIDENCE = 3

_LOG_PRICE = "ln(price_per_night)"
_BASELINE_FORMULA = "booked ~ season + lead_band"
_FORMULA = f"{_BASELINE_FORMULA} + log_price + log_price:season + log_price:lead_band"
_SEGMENT_COLUMNS = ("season", "lead_band")
_SEGMENT_WINDOW_SQL = "OVER (PARTITION BY season, lead_band)"


def aggregate_demand(market_df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count ``offers`` by holdout flag, season, lead band, relative price and outcome."""
    offer_keys = ["listing_id", "market_month"]
    centered_df = derive(
        market_df,
        change=f"{_LOG_PRICE} - avg({_LOG_PRICE}) OVER (PARTITION BY listing_id)",
    )
    drift_df = centered_df.groupBy("market_month").agg(
        *alias_columns(drift="avg(change)")
    )
    lead_times_df = with_lead_time(
        bookings.withColumnRenamed("created_at", "booking_created_at")
    )
    demand_df = (
        lead_times_df.filter("lead_time_missing + lead_time_invalid = 0")
        .groupBy(*offer_keys)
        .agg(
            *alias_columns(
                **{
                    band: f"bool_or({predicate})"
                    for band, predicate in LEAD_BANDS.items()
                }
            )
        )
    )
    outcomes_df = lookup(
        lookup(centered_df, drift_df, ["market_month"]), demand_df, offer_keys
    ).selectExpr(
        f"pmod(xxhash64(listing_id), {NUM_FOLDS}) = 0 AS held_out",
        "concat('Q', quarter(market_month)) AS season",
        "round(change - drift, 2) AS log_price",
        *(f"if({band}, 1D, 0D) AS {band}" for band in LEAD_BANDS),
    )
    return (
        outcomes_df.unpivot(
            ["held_out", "season", "log_price"], None, "lead_band", "booked"
        )
        .groupBy("held_out", *_SEGMENT_COLUMNS, "log_price", "booked")
        .agg(*alias_columns(offers="count(*)"))
    )


def fit_demand_curves(cells: DataFrame) -> DataFrame:
    """Fit a logistic model to materialized ``aggregate_demand`` output; score ``PRICE_LEVELS_PCT``.

    ``elasticity`` is the percentage change in booking probability per 1% change in price.
    ``revenue_index`` is expected revenue relative to the segment's maximum. ``holdout_log_loss``
    is reported alongside ``blind_log_loss``, the loss of a baseline without price features.
    """
    train_df = cells.filter("NOT held_out")
    test_df = cells.filter("held_out")
    if not train_df.selectExpr("max(booked) > 0 AND min(booked) < 1").first()[0]:
        raise ModelError("Price elasticity needs both booked and unbooked offers")
    price_grid_df = (
        cells.groupBy(*_SEGMENT_COLUMNS)
        .agg(*alias_columns(offers="sum(offers)"))
        .selectExpr("*", f"explode(array{PRICE_LEVELS_PCT}) AS price_pct")
        .transform(derive, log_price="ln(price_pct / 100)")
    )
    slope_window = """OVER (PARTITION BY season, lead_band ORDER BY price_pct
                          ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""
    revenue_expr = "price_pct * booking_probability"
    scored_df, baseline_df = (
        fit_predict_logistic(
            df,
            train_df,
            RFormula(formula=formula, handleInvalid="keep"),
            "booked",
            "offers",
        )
        for df, formula in (
            (union_all([price_grid_df, test_df]), _FORMULA),
            (test_df, _BASELINE_FORMULA),
        )
    )
    (loss, num_offers), (baseline_loss, _) = _compute_log_loss(
        scored_df.filter("held_out")
    ), _compute_log_loss(baseline_df)
    return (
        scored_df.filter("price_pct IS NOT NULL")
        .selectExpr(
            *_SEGMENT_COLUMNS, "price_pct", "offers", "estimate AS booking_probability"
        )
        .transform(
            derive,
            elasticity=f"regr_slope(ln(booking_probability), ln(price_pct)) {slope_window}",
            revenue_index=f"{revenue_expr} / max({revenue_expr}) {_SEGMENT_WINDOW_SQL}",
            holdout_log_loss=lit(loss).cast("double"),
            blind_log_loss=lit(baseline_loss).cast("double"),
            price_helps=lit(
                bool(num_offers) and (baseline_loss - loss) * num_offers >= MIN_EVIDENCE
            ),
        )
        .transform(_with_guardrails)
    )


def price_elasticity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict monthly booking probability by price, lead time and season, with price guardrails."""
    columns = ["listing_id", "booking_date", "created_at"]
    bookings = with_market_month(
        Layers(spark, data_dir).stored("silver_bookings", columns)
    )
    market_df = build_monthly_market(
        load_staged_history(spark, data_dir, LISTINGS), bookings
    )
    demand_df = aggregate_demand(materialize(market_df, "market"), bookings)
    return fit_demand_curves(materialize(demand_df, "demand"))


def _compute_log_loss(scored_df: DataFrame) -> Row:
    """Return the offer-weighted mean log loss and the total offer count."""
    loss_expr = "-ln(greatest(if(booked = 1, estimate, 1 - estimate), 1e-15))"
    return scored_df.selectExpr(
        f"sum(offers * {loss_expr}) / sum(offers)", "sum(offers)"
    ).first()


def _with_guardrails(curves: DataFrame) -> DataFrame:
    """Add guardrails around the optimal price when revenue peaks inside the price grid.

    If revenue is monotonic or price is not predictive, the data cannot identify the optimal
    price, so the default guardrails apply.
    """
    near_optimal_price = (
        f"if(revenue_index >= {GUARDRAIL_REVENUE_SHARE}, price_pct, NULL)"
    )
    optimal_price = f"max_by(price_pct, revenue_index) {_SEGMENT_WINDOW_SQL}"
    grid_bounds = PRICE_LEVELS_PCT[0], PRICE_LEVELS_PCT[-1]
    flagged_df = derive(
        curves, has_peak=f"price_helps AND {optimal_price} NOT IN {grid_bounds}"
    )
    return derive(
        flagged_df,
        min_guardrail_pct=f"if(has_peak, min({near_optimal_price}) {_SEGMENT_WINDOW_SQL}, {100 * MIN_GUARDRAIL:.0f})",
        max_guardrail_pct=f"if(has_peak, max({near_optimal_price}) {_SEGMENT_WINDOW_SQL}, {100 * MAX_GUARDRAIL:.0f})",
    )
