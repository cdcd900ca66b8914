"""Measure and metric definitions, the governed registry, and the supported dimensions."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayfold.errors import MetricError
from stayfold.functions.arithmetic import rounded_ratio

TIME_DIMENSIONS = ("booking_date", "booking_created_at")

# Dimensions that requests can group and filter by, mapped to their wide-table columns.
DIMENSIONS = {
    **{
        name: name
        for name in (
            "booking_id",
            "listing_id",
            "host_id",
            *TIME_DIMENSIONS,
            "booking_status",
            "property_type",
            "room_type",
            "city",
            "country",
            "price_per_night_tag",
            "is_superhost",
            "response_rate_band",
            "accommodates",
            "bedrooms",
            "bathrooms",
            "price_per_night",
            "cleaning_fee",
        )
    },
    "price_tier": "price_per_night_tag",
}

# Listing and host attributes used as dashboard slicers.
SLICERS = ("city", "property_type", "room_type", "price_per_night_tag", "is_superhost")

_AGGREGATIONS = {
    "sum": "sum({})",
    "count": "count({})",
    "count_distinct": "count(DISTINCT {})",
    "avg": "try_divide(double(sum({0})), count({0}))",
    "min": "min({})",
    "max": "max({})",
}


@dataclass(frozen=True)
class Measure:
    """An aggregation of an expression over the wide table."""

    name: str
    aggregation: str
    expression: str
    result_type: str | None = None

    def __post_init__(self) -> None:
        if self.aggregation not in _AGGREGATIONS:
            raise MetricError(
                f"Measure {self.name} has unknown aggregation {self.aggregation}"
            )

    def column(self) -> Column:
        return self._typed(_AGGREGATIONS[self.aggregation].format(self.expression))

    def summed(self) -> Column:
        """Roll up partial aggregates, which must not share any counted rows or ids."""
        if self.aggregation not in ("sum", "count", "count_distinct"):
            raise MetricError(f"Measure {self.name} cannot be summed over parts")
        return self._typed(f"sum({self.name})")

    def _typed(self, expr: str) -> Column:
        typed_expr = f"CAST({expr} AS {self.result_type})" if self.result_type else expr
        return F.expr(f"{typed_expr} AS {self.name}")


@dataclass(frozen=True)
class Metric:
    """A measure with a business name or, if ``per`` is set, a ratio rounded to two decimals.

    Both ``measure`` and ``per`` can reference either a measure or a non-ratio metric.
    """

    name: str
    description: str
    measure: str
    per: str | None = None
    percent: bool = False


class MetricRegistry:
    """Measures and metrics by name. Construction fails if a metric uses an undefined measure."""

    def __init__(self, measures: Iterable[Measure], metrics: Iterable[Metric]):
        self.measures = {measure.name: measure for measure in measures}
        self.metrics = {metric.name: metric for metric in metrics}
        for name in (*self.measures, *self.metrics):
            if not re.fullmatch(r"[a-z][a-z0-9_]*", name) or name in DIMENSIONS:
                raise MetricError(
                    f"{name!r} is no lower-case word, or is the name of a dimension"
                )
        self.measures_of(self.metrics)

    def measures_of(self, metrics: Iterable[str]) -> list[Measure]:
        """Return the distinct measures that ``metrics`` depend on."""
        return list(
            dict.fromkeys(measure for name in metrics for measure in self._parts(name))
        )

    def value(self, name: str) -> Column:
        """Build the expression that computes a metric from its measure columns."""
        numerator, *denominators = self._parts(name)
        if not denominators:
            return col(numerator.name)
        factor = 100 if self.metrics[name].percent else 1
        return rounded_ratio(f"{factor} * {numerator.name}", denominators[0].name, 2)

    def finish(self, measures_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
        """Replace the measure columns in ``measures_df`` with the computed ``metrics``."""
        group_cols = [name for name in measures_df.columns if name not in self.measures]
        return measures_df.select(
            *group_cols, *(self.value(name).alias(name) for name in metrics)
        )

    def measure(
        self, df: DataFrame, group_cols: Sequence[str | Column], metrics: Iterable[str]
    ) -> DataFrame:
        """Group the wide table by ``group_cols`` and aggregate the measures for ``metrics``."""
        return df.groupBy(*group_cols).agg(
            *(measure.column() for measure in self.measures_of(metrics))
        )

    def evaluate(
        self, df: DataFrame, group_cols: Sequence[str | Column], metrics: Sequence[str]
    ) -> DataFrame:
        """Compute ``metrics`` over the wide table by ``group_cols`` in a single aggregation."""
        return self.finish(self.measure(df, group_cols, metrics), metrics)

    def _parts(self, name: str) -> list[Measure]:
        if name not in self.metrics:
            raise MetricError(f"Unknown metric {name}")
        metric = self.metrics[name]
        measures = []
        for ref in filter(None, (metric.measure, metric.per)):
            ref_metric = self.metrics.get(ref)
            measure_name = (
                ref_metric.measure if ref_metric and ref_metric.per is None else ref
            )
            if measure_name not in self.measures:
                raise MetricError(
                    f"Metric {name} uses the undefined measure {measure_name}"
                )
            measures.append(self.measures[measure_name])
        return measures


_MONEY_TOTAL = "decimal(38,2)"
_CONFIRMED = "if(booking_status = 'confirmed', booking_id, NULL)"
_CANCELLED = "if(booking_status = 'cancelled', booking_id, NULL)"

GOVERNED_REGISTRY = MetricRegistry(
    measures=[
        Measure("total_booking_revenue", "sum", "total_amount", _MONEY_TOTAL),
        Measure("total_cleaning_fees", "sum", "cleaning_fee", _MONEY_TOTAL),
        Measure("total_service_fees", "sum", "service_fee", _MONEY_TOTAL),
        Measure("booking_count", "count", "booking_id"),
        Measure("confirmed_booking_count", "count", _CONFIRMED),
        Measure("cancelled_booking_count", "count", _CANCELLED),
        Measure("distinct_listings", "count_distinct", "listing_id"),
        Measure("distinct_hosts", "count_distinct", "host_id"),
    ],
    metrics=[
        Metric(
            "total_revenue",
            "Value of all bookings, cancelled too",
            "total_booking_revenue",
        ),
        Metric("total_bookings", "Bookings of any status", "booking_count"),
        Metric("confirmed_bookings", "Bookings that stand", "confirmed_booking_count"),
        Metric(
            "cancelled_bookings",
            "Bookings that were called off",
            "cancelled_booking_count",
        ),
        Metric("active_listings_count", "Listings with a booking", "distinct_listings"),
        Metric(
            "booking_confirmation_rate",
            "Percentage of bookings that stand",
            "confirmed_bookings",
            per="total_bookings",
            percent=True,
        ),
        Metric(
            "booking_conversion_rate",
            "Another name for the confirmation rate",
            "confirmed_bookings",
            per="total_bookings",
            percent=True,
        ),
        Metric(
            "cancellation_rate",
            "Percentage of bookings that were called off",
            "cancelled_bookings",
            per="total_bookings",
            percent=True,
        ),
        Metric(
            "average_booking_value",
            "Revenue per booking, counting bookings without a total",
            "total_revenue",
            per="total_bookings",
        ),
        Metric(
            "revenue_per_active_listing",
            "Revenue per listing with a booking",
            "total_revenue",
            per="active_listings_count",
        ),
    ],
)
