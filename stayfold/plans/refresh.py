"""Full refreshes: rebuild one table, or the whole warehouse, from all staged records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import alias_columns
from stayfold.operators.sets import keeping_groups, union_all
from stayfold.quality.checks import verify_wide_table
from stayfold.quality.gatekeeper import run_gatekeeper
from stayfold.quality.scorecard import publish_scorecard
from stayfold.session import run_in_parallel
from stayfold.sources.scratch import resolve_output_dir
from stayfold.warehouse.catalog import (
    BRONZE_TABLES,
    DIMENSION_TABLES,
    SILVER_TABLES,
    Layers,
    Warehouse,
)
from stayfold.warehouse.gold import build_booking_facts
from stayfold.warehouse.ledger import LoadLedger
from stayfold.warehouse.silver import ENTITIES

_TABLE_KEYS = {
    **{
        f"{layer}_{name}": entity.key
        for layer in ("bronze", "silver", "dim")
        for name, entity in ENTITIES.items()
    },
    "gold_obt": "booking_id",
    "gold_facts": "booking_id",
    "time_spine": "date_day",
}


def build_warehouse(spark: SparkSession, data_dir: str, root: str) -> Layers:
    """Write all tables under ``root``, along with the data quality violations and scorecard.

    Failed checks are logged but do not stop the build. It is safe to rerun after an interruption or
    against an existing warehouse, in which case dimension history is preserved.
    """
    layers = Layers(spark, data_dir, from_staging=True, root=root)
    warehouse = Warehouse(spark, root)
    ledger = LoadLedger(spark, root)

    def publish_tables(*table_names: str, made_from: str | None = None) -> None:
        writes = [
            partial(warehouse[name].publish, layers[name], None, made_from)
            for name in table_names
        ]
        layers.update(zip(table_names, run_in_parallel(spark, writes)))

    setup_actions = [
        layers.delivery_sizes,
        ledger.begin_build,
        partial(run_gatekeeper, layers, root),
    ]
    delivery_sizes, *_ = run_in_parallel(spark, setup_actions)
    publish_tables(*BRONZE_TABLES, "time_spine")
    publish_tables(*SILVER_TABLES)
    publish_tables("gold_obt", made_from=warehouse.silver_version())
    has_history = any(warehouse[name].exists() for name in DIMENSION_TABLES)
    warehouse.snapshot(ENTITIES.values(), layers["gold_obt"])
    layers.update({name: warehouse[name].read() for name in DIMENSION_TABLES})
    if has_history:
        sources = (layers[name] for name in ("gold_obt", "dim_listings", "dim_hosts"))
        layers["gold_facts"] = build_booking_facts(*sources)
    publish_tables("gold_facts")
    ledger.record_build(delivery_sizes)
    publish_scorecard(layers, root)
    return layers


def compute_table_totals(layers: Layers) -> DataFrame:
    """Return each table's row count, distinct key count and total booking amount."""
    table_dfs = [
        layers[name].selectExpr(
            f"'{name}' AS table_name",
            "1 AS present",
            f"string({key}) AS id",
            *({"total_amount"} & set(layers[name].columns)),
        )
        for name, key in _TABLE_KEYS.items()
    ]
    return (
        keeping_groups(union_all(table_dfs), "table_name", _TABLE_KEYS)
        .groupBy("table_name")
        .agg(
            *alias_columns(
                row_count="count(present)",
                key_count="count(DISTINCT id)",
                total_amount="CAST(sum(total_amount) AS decimal(38,2))",
            )
        )
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build bronze, silver and gold from staging, run all checks and report each table's totals."""
    return compute_table_totals(
        build_warehouse(spark, data_dir, resolve_output_dir(spark, output_dir))
    )


def silver_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh silver bookings: the latest record of each booking, with its total amount."""
    return _refresh_table(spark, data_dir, output_dir, "silver_bookings")


def silver_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh silver listings: the latest version of each listing, with its price tier."""
    return _refresh_table(spark, data_dir, output_dir, "silver_listings")


def silver_hosts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh silver hosts: the latest profile of each host, with its response band."""
    return _refresh_table(spark, data_dir, output_dir, "silver_hosts")


def gold_obt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the one big table, unless its joins dropped or duplicated a booking."""
    layers = Layers(spark, data_dir, from_staging=True, root=output_dir)
    table = Warehouse(spark, resolve_output_dir(spark, output_dir))["gold_obt"]
    # An Observation would avoid this count, but in Spark 4.1 it makes the session unserialisable,
    # which breaks any later model that holds a training summary.
    booking_ids = layers["bronze_bookings"].select("booking_id").dropna().distinct()
    return table.publish(
        layers["gold_obt"], audit=partial(verify_wide_table, bookings=booking_ids)
    )


def _refresh_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    df = Layers(spark, data_dir, from_staging=True, root=output_dir)[name]
    return Warehouse(spark, resolve_output_dir(spark, output_dir))[name].publish(df)
