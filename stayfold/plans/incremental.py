"""Load the warehouse incrementally, one delivery at a time.

Writes are idempotent: each uses the delivery's load number as its step, and tables skip steps they
have already committed. A repeated or interrupted run therefore resumes exactly where it left off.
Deliveries are processed in ascending order, and the ledger rejects loads that would skip records.

Tables are updated from each delivery's changes. Only a large wide table that would be rewritten
anyway is rebuilt, along with its facts: silver rows are far cheaper to shuffle than wide ones.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayfold.errors import OutOfOrderError, find_missing_columns
from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.keyed import semi_join, replace_by_key
from stayfold.operators.sets import keeping_groups, union_all
from stayfold.quality.checks import verify_facts
from stayfold.session import run_in_parallel
from stayfold.sources.inputs import create_literal_df
from stayfold.sources.scratch import (
    materialize,
    resolve_output_dir,
    short_lived_results,
)
from stayfold.sources.tables import Table
from stayfold.warehouse import gold
from stayfold.warehouse.bronze import append_load
from stayfold.warehouse.catalog import SILVER_TABLES, TABLES, Layers, Warehouse
from stayfold.warehouse.ledger import LoadLedger
from stayfold.warehouse.silver import BOOKINGS, ENTITIES, HOSTS, LISTINGS, Entity

_ALL_ENTITIES = tuple(ENTITIES.values())
_LOGGED_TABLES = tuple(name for name in TABLES if name != "time_spine")
_LOG_SCHEMA = (
    "load_no int, table_name string, row_count bigint, watermark timestamp_ntz"
)


class DeliveryLoader:
    """Loads the staged deliveries of ``entities`` into the warehouse under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        entities: Collection[Entity] = _ALL_ENTITIES,
    ):
        self._spark = spark
        self._layers = Layers(spark, data_dir, from_staging=True, root=root)
        self._entities = entities
        self._sizes = self._layers.delivery_sizes(entity.name for entity in entities)
        self._ledger = LoadLedger(spark, root)
        self.warehouse = Warehouse(spark, root)
        self.run_log = self._ledger.run_log

    def deliveries(self) -> list[int]:
        """Return the staged load numbers not yet applied to every table, in ascending order."""
        return sorted({load_no for load_no, _ in self._sizes} - self._ledger.finished())

    def rows(self, table_name: str) -> DataFrame:
        """Read a table's current rows, or return an empty DataFrame if it does not exist yet."""
        table = self.warehouse[table_name]
        return (
            table.read() if table.exists() else self._layers[table_name].filter("false")
        )

    def table_sizes(self) -> DataFrame:
        """Return the row count of every table after each processed delivery."""
        return self.run_log.read(
            if_absent_like=create_literal_df(self._spark, [], _LOG_SCHEMA)
        )

    def run_delivery(self, load_no: int) -> None:
        """Apply one delivery to every table. It must be next in order or already loaded."""
        if not any(staged_load_no == load_no for staged_load_no, _ in self._sizes):
            raise OutOfOrderError(f"No staged record belongs to delivery {load_no}")
        pending_loads = self.deliveries()
        if pending_loads and pending_loads[0] < load_no:
            raise OutOfOrderError(
                f"Delivery {pending_loads[0]} must be loaded before {load_no}"
            )
        self._ledger.accept(self._sizes, [load_no])
        if load_no in pending_loads:
            for stage in (self.load_bronze, self.load_silver, self.refresh_gold):
                stage(load_no)

    def run_all(self) -> DataFrame:
        """Process all pending deliveries and return the log of table row counts."""
        self.catch_up(self.load_bronze, self.load_silver, self.refresh_gold)
        return self.table_sizes()

    def catch_up(self, *stages: Callable[[int], None]) -> None:
        """Run every pending delivery through ``stages`` in order.

        Stages are pipelined: each reads its upstream tables as of its own delivery, so earlier
        stages can process later deliveries concurrently.
        """
        pending_loads = self.deliveries()
        self._ledger.accept(self._sizes, pending_loads)
        for cycle in range(len(pending_loads) + len(stages) - 1):
            scheduled = [(stage, cycle - lag) for lag, stage in enumerate(stages)]
            actions = [
                partial(stage, pending_loads[i])
                for stage, i in scheduled
                if 0 <= i < len(pending_loads)
            ]
            run_in_parallel(self._spark, actions)

    def load_bronze(self, load_no: int) -> None:
        """Append a delivery's records that are newer than the high watermarks to bronze."""
        run_in_parallel(
            self._spark, [partial(self._append, e, load_no) for e in self._entities]
        )

    def load_silver(self, load_no: int) -> None:
        """Merge a delivery's new bronze records into silver."""
        run_in_parallel(
            self._spark, [partial(self._merge, e, load_no) for e in self._entities]
        )

    def refresh_gold(self, load_no: int) -> None:
        """Update all gold tables for the bookings a delivery affects, and log table row counts.

        If another job has written to silver or gold since the last run, all bookings are affected.
        """
        warehouse = self.warehouse
        previous_load_no = load_no - 1
        in_sync = warehouse["gold_obt"].made_from(
            previous_load_no
        ) == warehouse.silver_version(previous_load_no)
        source_version = warehouse.silver_version(load_no)
        write = partial(
            Table.upsert if in_sync else Table.replace,
            step=load_no,
            made_from=source_version,
        )
        record_count = sum(
            size
            for (staged_load_no, _), size in self._sizes.items()
            if staged_load_no == load_no
        )
        with short_lived_results(self._spark):
            if in_sync and warehouse["gold_obt"].is_costly_to_fold(record_count):
                self._rewrite_gold(load_no, source_version)
            else:
                wide_df = (
                    self.wide_changes(load_no) if in_sync else self._wide_table(load_no)
                )
                wide_df = materialize(wide_df, "wide")
                write_snapshot = partial(
                    warehouse.snapshot, _ALL_ENTITIES, wide_df, load_no
                )
                run_in_parallel(
                    self._spark,
                    [partial(write, warehouse["gold_obt"], wide_df), write_snapshot],
                )
                facts = gold.build_booking_facts(
                    wide_df, **self._dimensions(load_no, keys_of=wide_df)
                )
                write(warehouse["gold_facts"], facts)
        self.run_log.append(self._sizes_after(load_no, in_sync), load_no)

    def wide_changes(self, load_no: int) -> DataFrame:
        """Build wide rows for a delivery's bookings and those whose listing or host it changed."""
        bookings, listings, hosts = (
            self.warehouse[name].read(load_no) for name in SILVER_TABLES
        )
        changed_bookings = BOOKINGS.silver(self._arrived(BOOKINGS, load_no))
        changed_host_listings = semi_join(
            listings, self._arrived(HOSTS, load_no), ["host_id"]
        )
        changed_listings = union_all(
            [self._arrived(LISTINGS, load_no), changed_host_listings]
        ).select("listing_id")
        # Materialize so Spark knows the size and can broadcast a small set before shuffling bookings.
        changed_listings = materialize(changed_listings.distinct(), "changed-listings")
        if not changed_listings.isEmpty():
            affected_bookings = semi_join(
                bookings.select(*BOOKINGS.columns), changed_listings, ["listing_id"]
            )
            changed_bookings = replace_by_key(
                affected_bookings, changed_bookings, ["booking_id"]
            )
        return gold.build_one_big_table(
            changed_bookings, listings, hosts, self._booking_records(load_no)
        )

    def booked_supply(self, load_no: int) -> DataFrame:
        """Return one wide row per booked listing that a delivery may have added or changed."""
        bookings, listings, hosts = (self.warehouse[name] for name in SILVER_TABLES)
        if all(
            self._arrived(entity, load_no).isEmpty() for entity in (LISTINGS, HOSTS)
        ):
            bookings_df = BOOKINGS.silver(self._arrived(BOOKINGS, load_no))
        else:
            bookings_df = bookings.read(load_no, by_key=True)
        supply_dfs = listings.read(load_no), hosts.read(load_no)
        deduplicated_df = bookings_df.dropDuplicates(["listing_id"])
        return gold.build_one_big_table(
            deduplicated_df, *supply_dfs, spread_like=supply_dfs[0]
        )

    def rebuild_facts(self, load_no: int) -> None:
        """Rebuild the fact table from silver if its key and referential integrity checks pass."""
        columns = (*gold.FACT_COLUMNS, *map(gold.created_column, (LISTINGS, HOSTS)))
        wide_df = materialize(self._wide_table(load_no).select(*columns), "facts")
        dimensions = self._dimensions(load_no)
        audit = partial(verify_facts, dimensions=dimensions)
        self.warehouse["gold_facts"].replace(
            gold.build_booking_facts(wide_df, **dimensions), load_no, audit
        )

    def _rewrite_gold(self, load_no: int, source_version: str) -> None:
        """Overwrite the wide and fact tables, and snapshot the delivery into the dimensions."""
        warehouse = self.warehouse
        warehouse["gold_obt"].replace(
            self._wide_table(load_no), load_no, made_from=source_version
        )
        wide_df = warehouse["gold_obt"].read(load_no)
        changed_bookings = BOOKINGS.silver(self._arrived(BOOKINGS, load_no))
        changed_bookings = changed_bookings.withColumnRenamed(
            "created_at", gold.created_column(BOOKINGS)
        )
        sources = (([BOOKINGS], changed_bookings), ([LISTINGS, HOSTS], wide_df))
        run_in_parallel(
            self._spark,
            [partial(warehouse.snapshot, *source, load_no) for source in sources],
        )
        facts = gold.build_booking_facts(wide_df, **self._dimensions(load_no))
        warehouse["gold_facts"].replace(facts, load_no, made_from=source_version)

    def _wide_table(self, load_no: int) -> DataFrame:
        silver_dfs = (self.warehouse[name].read(load_no) for name in SILVER_TABLES)
        return gold.build_one_big_table(*silver_dfs, self._booking_records(load_no))

    def _booking_records(self, load_no: int) -> DataFrame:
        """Read bronze bookings, where a plain scan is enough to detect skewed listing keys."""
        return self.warehouse["bronze_bookings"].read(load_no)

    def _dimensions(
        self, load_no: int, keys_of: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        table_names = ("dim_listings", "dim_hosts")
        return {
            name: self.warehouse[name].read(load_no, keys_of=keys_of)
            for name in table_names
        }

    def _arrived(self, entity: Entity, load_no: int) -> DataFrame:
        """Return the records a delivery appended to bronze, excluding null keys."""
        return (
            self.warehouse[f"bronze_{entity.name}"]
            .read_step(load_no)
            .dropna(subset=entity.key)
        )

    def _append(self, entity: Entity, load_no: int) -> None:
        delivery_df = self._layers[f"raw_{entity.name}"].filter(f"load_no = {load_no}")
        append_load(self.warehouse[f"bronze_{entity.name}"], delivery_df, load_no)

    def _merge(self, entity: Entity, load_no: int) -> None:
        """Upsert new bronze records into silver; they are always newer than the stored rows."""
        silver = self.warehouse[f"silver_{entity.name}"]
        if silver.holds(load_no):
            return
        incoming_df = self._arrived(entity, load_no)
        changes = entity.silver(incoming_df)
        if entity is BOOKINGS:
            stored = silver.read(
                if_absent_like=changes, keys_of=incoming_df, by_key=True
            )
            changes = _with_lineage(changes, stored, load_no)
        silver.upsert(changes, load_no)

    def _sizes_after(self, load_no: int, in_sync: bool) -> DataFrame:
        """Compute row counts and watermarks, incrementally from the previous load when possible."""
        previous_load_no = max(
            (n for n in self._ledger.load_numbers() if n < load_no), default=None
        )
        is_incremental = (
            in_sync and previous_load_no in self.run_log.steps() - self._ledger.built()
        )
        count_dfs = (
            [self.run_log.read_step(previous_load_no).drop("load_no")]
            if is_incremental
            else []
        )
        for name in _LOGGED_TABLES:
            table = self.warehouse[name]
            name_expr = f"'{name}' AS table_name"
            before_df, after_df = (
                table.touched_by(load_no)
                if is_incremental
                else (None, table.read(load_no))
            )
            watermark_exprs = (
                ["created_at AS watermark"] if "created_at" in after_df.columns else []
            )
            count_dfs.append(
                after_df.selectExpr(name_expr, "1L AS row_count", *watermark_exprs)
            )
            if is_incremental:
                count_dfs.append(before_df.selectExpr(name_expr, "-1L AS row_count"))
        return (
            keeping_groups(union_all(count_dfs), "table_name", _LOGGED_TABLES)
            .groupBy("table_name")
            .agg(
                *alias_columns(
                    row_count="coalesce(sum(row_count), 0)", watermark="max(watermark)"
                )
            )
            .selectExpr(f"int({load_no}) AS load_no", "*")
        )


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each pending delivery into the warehouse and report table row counts after each load."""
    return DeliveryLoader(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).run_all()


def bronze_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each delivery's records above the high watermark and list all bronze records."""
    loader = DeliveryLoader(spark, data_dir, resolve_output_dir(spark, output_dir))
    loader.catch_up(loader.load_bronze)
    return union_all(
        loader.rows(f"bronze_{name}").selectExpr(
            f"'{name}' AS entity",
            f"string({entity.key}) AS record_identifier",
            "created_at",
            "load_no",
            "record_no",
        )
        for name, entity in ENTITIES.items()
    )


def silver_bookings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each delivery into silver bookings, tracking each row's first and last load number."""
    loader = DeliveryLoader(
        spark, data_dir, resolve_output_dir(spark, output_dir), [BOOKINGS]
    )
    loader.catch_up(loader.load_bronze, loader.load_silver)
    return _with_lineage_columns(loader.rows("silver_bookings"))


def dim_bookings_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 history of booking arrival dates and statuses for each delivery."""
    loader = DeliveryLoader(
        spark, data_dir, resolve_output_dir(spark, output_dir), [BOOKINGS]
    )

    def write_snapshot(load_no: int) -> None:
        bookings = loader.warehouse["silver_bookings"].read_step(load_no)
        upserted_df = bookings.filter(f"last_load_no = {load_no}")
        snapshot_df = upserted_df.withColumnRenamed("created_at", "booking_created_at")
        loader.warehouse.snapshot([BOOKINGS], snapshot_df, load_no)

    loader.catch_up(loader.load_bronze, loader.load_silver, write_snapshot)
    return loader.rows("dim_bookings")


def dim_listings_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 history of booked listings for each delivery."""
    loader = _load_snapshots(spark, data_dir, output_dir, [LISTINGS])
    return loader.rows("dim_listings")


def dim_hosts_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 history of hosts with booked listings for each delivery."""
    loader = _load_snapshots(spark, data_dir, output_dir, [HOSTS])
    return loader.rows("dim_hosts")


def gold_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries, then build the fact table and validate it against the dimensions."""
    loader = _load_snapshots(spark, data_dir, output_dir, [LISTINGS, HOSTS])
    last_load_no = loader.warehouse["dim_listings"].last_step()
    if last_load_no is not None:
        loader.rebuild_facts(last_load_no)
    return loader.rows("gold_facts")


def _load_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None, entities: list[Entity]
) -> DeliveryLoader:
    """Load all deliveries into the dimensions of ``entities`` without writing the wide table."""
    loader = DeliveryLoader(spark, data_dir, resolve_output_dir(spark, output_dir))
    columns = [
        name
        for entity in entities
        for name in (
            entity.key,
            *gold.DIMENSION_ATTRIBUTES[entity.name],
            gold.created_column(entity),
        )
    ]

    def write_snapshot(load_no: int) -> None:
        with short_lived_results(spark):
            supply_df = loader.booked_supply(load_no).select(*columns)
            snapshot_df = (
                materialize(supply_df, "supply") if len(entities) > 1 else supply_df
            )
            loader.warehouse.snapshot(entities, snapshot_df, load_no)

    loader.catch_up(loader.load_bronze, loader.load_silver, write_snapshot)
    return loader


def _with_lineage(changes: DataFrame, stored: DataFrame, load_no: int) -> DataFrame:
    """Add each booking's earliest known load number and set its last load number to ``load_no``."""
    first_loads = _with_lineage_columns(stored).select("booking_id", "first_load_no")
    return derive(
        changes.join(first_loads, "booking_id", "left"),
        first_load_no=f"coalesce(first_load_no, {load_no})",
        last_load_no=f"int({load_no})",
    )


def _with_lineage_columns(bookings: DataFrame) -> DataFrame:
    """Add missing lineage columns as nulls, since a full refresh does not write them."""
    missing_columns = find_missing_columns(bookings, ["first_load_no", "last_load_no"])
    return derive(bookings, **dict.fromkeys(missing_columns, "int(NULL)"))
