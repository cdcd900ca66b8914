"""KPIs and summary tables for the executive dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, first

from stayfold.errors import DataQualityError
from stayfold.functions.arithmetic import sum_or_zero, rounded_ratio
from stayfold.functions.columns import derive, typed_literal, alias_columns
from stayfold.functions.labels import PRICE_TIERS
from stayfold.metrics.registry import GOVERNED_REGISTRY
from stayfold.metrics.views import aggregate_by_city_and_month
from stayfold.operators.keyed import lookup
from stayfold.operators.ranks import with_row_no
from stayfold.operators.sets import keeping_groups
from stayfold.sources.scratch import materialize, resolve_output_dir
from stayfold.sources.tables import publish
from stayfold.warehouse.catalog import load_current_bookings, load_wide_table

KEY_MARKETS = ("Averlune", "Brackwater Quay", "Corvessa", "Dunmarrow")
HOST_PROGRAMS = {
    "All Hosts": "true",
    "Superhosts Only": "is_superhost",
    "Standard Hosts": "NOT is_superhost",
}
KPI_METRICS = (
    "total_revenue",
    "total_bookings",
    "booking_confirmation_rate",
    "average_booking_value",
    "active_listings_count",
)

_LISTING_ATTRIBUTES = (
    "host_id",
    "property_type",
    "room_type",
    "city",
    "accommodates",
    "price_per_night",
    "is_superhost",
)
_FIRST_BOOKING_COLUMNS = ("booking_id", "booking_date", "cleaning_fee", "total_amount")


def build_kpi_cards(
    wide_df: DataFrame, cities: Sequence[str], tiers: Sequence[str]
) -> DataFrame:
    """Compute KPIs per host program for ``cities`` and ``tiers``, zero-filling empty programs."""
    filtered_df = wide_df.filter(
        col("city").isin(*cities) & col("price_per_night_tag").isin(*tiers)
    )
    programs_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in HOST_PROGRAMS.items()
    )
    exploded_df = filtered_df.selectExpr(
        "*", f"explode(array({programs_sql})) AS host_program"
    )
    programs_df = keeping_groups(
        exploded_df.dropna(subset="host_program"), "host_program", HOST_PROGRAMS
    )
    kpis_df = GOVERNED_REGISTRY.evaluate(programs_df, ["host_program"], KPI_METRICS)
    return derive(kpis_df, **{name: f"coalesce({name}, 0)" for name in KPI_METRICS})


def compute_year_over_year(monthly_df: DataFrame) -> DataFrame:
    """Compute year-over-year KPI changes from the output of ``aggregate_by_city_and_month``."""
    prior_year_sql = f"""first(struct({", ".join(KPI_METRICS)})) OVER (
        PARTITION BY city ORDER BY year(booking_month) * 12 + month(booking_month)
        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"""

    def pct_change_sql(metric: str) -> str:
        change = f"100 * double({metric} - prior.{metric}) / double(prior.{metric})"
        return f"if(prior.{metric} > 0, {change}, NULL)"

    def difference_sql(metric: str) -> str:
        return f"round({metric} - prior.{metric}, 2)"

    return derive(
        monthly_df.dropna(subset=["city", "booking_month"]), prior=prior_year_sql
    ).select(
        "city",
        "booking_month",
        "total_revenue",
        "total_bookings",
        *alias_columns(
            revenue_change_pct=pct_change_sql("total_revenue"),
            bookings_change_pct=pct_change_sql("total_bookings"),
            listings_change_pct=pct_change_sql("active_listings_count"),
            confirmation_change_pts=difference_sql("booking_confirmation_rate"),
            booking_value_change=difference_sql("average_booking_value"),
        ),
    )


def revenue_grid(wide_df: DataFrame) -> DataFrame:
    """Compute revenue for every combination of observed months and cities, zero-filling gaps."""
    revenue_df = materialize(
        wide_df.dropna(subset=["city", "booking_date"])
        .groupBy(*alias_columns(booking_month="trunc(booking_date, 'month')"), "city")
        .agg(*alias_columns(revenue=sum_or_zero("total_amount"))),
        "revenue",
    )
    months = revenue_df.selectExpr("collect_set(booking_month)").scalar()
    cities_df = derive(revenue_df.select("city").distinct(), months=months)
    grid_df = cities_df.selectExpr("explode(months) AS booking_month", "city")
    return derive(
        lookup(grid_df, revenue_df, ["booking_month", "city"]),
        booking_month="format_string('%04d-%02d', year(booking_month), month(booking_month))",
        revenue="coalesce(revenue, 0)",
    )


def pivot_by_city(grid_df: DataFrame) -> DataFrame:
    """Pivot the output of ``revenue_grid`` to one row per month and one column per city."""
    max_pivot_values = int(grid_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    cities = sorted(
        row.city for row in grid_df.select("city").distinct().take(max_pivot_values + 1)
    )
    if len(cities) > max_pivot_values:
        raise DataQualityError(
            f"More than {max_pivot_values} cities; raise spark.sql.pivotMaxValues"
        )
    city_index = array_position(typed_literal(cities, "array<string>"), col("city"))
    by_month = derive(grid_df, place=city_index).groupBy("booking_month")
    pivoted_df = by_month.pivot("place", list(range(1, len(cities) + 1))).agg(
        first("revenue")
    )
    return pivoted_df.toDF(*_deduplicate_column_names(["booking_month", *cities]))


def summarize_by_city(wide_df: DataFrame) -> DataFrame:
    """Aggregate revenue, volume and supply per city. Average stay value excludes null totals."""
    totals_df = wide_df.groupBy("city").agg(
        *alias_columns(
            total_revenue="CAST(sum(total_amount) AS decimal(38,2))",
            bookings="count(*)",
            confirmed="count_if(booking_status = 'confirmed')",
            priced="count(total_amount)",
            active_listings="count(DISTINCT listing_id)",
        )
    )
    ratio_columns = alias_columns(
        confirmation_rate=rounded_ratio("100 * confirmed", "bookings", 1),
        average_stay_value=rounded_ratio("total_revenue", "priced", 2),
    )
    return totals_df.select(
        "city", "total_revenue", "bookings", *ratio_columns, "active_listings"
    )


def build_listing_directory(wide_df: DataFrame) -> DataFrame:
    """Return each booked listing with the earliest non-null value of each booking column."""
    sort_key = "struct(booking_created_at IS NULL, booking_created_at, booking_id)"
    first_non_null_exprs = {
        name: f"min_by({name}, if({name} IS NULL, NULL, {sort_key}))"
        for name in _FIRST_BOOKING_COLUMNS
    }
    booked_df = wide_df.filter("listing_id IS NOT NULL")
    return booked_df.groupBy("listing_id", *_LISTING_ATTRIBUTES).agg(
        *alias_columns(**first_non_null_exprs)
    )


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Sequence[str] = KEY_MARKETS,
    tiers: Sequence[str] = PRICE_TIERS,
) -> DataFrame:
    """Compute the KPI cards for the selected cities and price tiers, by host program."""
    return build_kpi_cards(load_wide_table(spark, data_dir), cities, tiers)


def kpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly KPIs with the same month a year earlier."""
    return compute_year_over_year(
        aggregate_by_city_and_month(load_wide_table(spark, data_dir))
    )


def monthly_city_revenue_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish zero-filled revenue by month and city in both long and wide formats."""
    target_dir = resolve_output_dir(spark, output_dir)
    grid_df = publish(
        revenue_grid(load_wide_table(spark, data_dir)), target_dir, "revenue_grid"
    )
    publish(pivot_by_city(grid_df), target_dir, "revenue_grid_wide")
    return grid_df


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by their current status, most frequent first."""
    by_status = load_current_bookings(spark, data_dir).groupBy("booking_status")
    counts_df = by_status.agg(*alias_columns(bookings="count(*)"))
    return with_row_no(counts_df, [], "bookings DESC, booking_status NULLS LAST")


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue, volume, confirmation rate, stay value and supply for each city."""
    return summarize_by_city(load_wide_table(spark, data_dir))


def active_listing_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every booked listing once, with the earliest non-null values from its bookings."""
    return build_listing_directory(load_wide_table(spark, data_dir))


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names case-insensitively unique, since Spark and spreadsheets ignore case."""
    headers: dict[str, str] = {}
    for name in names:
        header = base_name = name or "(blank)"
        suffix = 1
        while header.lower() in headers:
            suffix += 1
            header = f"{base_name} ({suffix})"
        headers[header.lower()] = header
    return list(headers.values())
