"""Ingest each delivered CSV file into staging exactly once, then load it into the warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.keyed import join_by_key, lookup, get_latest_per_key
from stayfold.operators.running import running_sum, with_window_columns
from stayfold.operators.sets import union_all
from stayfold.plans.incremental import DeliveryLoader
from stayfold.plans.refresh import build_warehouse
from stayfold.session import run_in_parallel
from stayfold.sources.files import join
from stayfold.sources.inputs import read_input
from stayfold.sources.landing import (
    get_loaded_records,
    parse_lines,
    read_lines,
    get_rejected_lines,
)
from stayfold.sources.schemas import RECORD_FIELDS
from stayfold.sources.scratch import materialize, resolve_output_dir
from stayfold.sources.tables import Table
from stayfold.warehouse.bronze import INITIAL_WATERMARK
from stayfold.warehouse.catalog import Layers, Warehouse
from stayfold.warehouse.ledger import LoadLedger
from stayfold.warehouse.silver import BOOKINGS, ENTITIES, HOSTS, LISTINGS, Entity

_FILE_KEY = ("entity", "file_name")


class Staging:
    """The typed staging tables, quarantine table and manifest of loaded files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.records = {
            name: Table(spark, join(root, "staging", name)) for name in ENTITIES
        }
        self.quarantine = Table(spark, join(root, "staging", "quarantine"))
        self.manifest = Table(spark, join(root, "staging", "manifest"))
        self._received = Table(spark, join(root, "staging", "received"))
        self._numbers = Table(spark, join(root, "staging", "numbers"))

    def load(self, lines: DataFrame) -> None:
        """Load ``lines`` into staging, skipping files that were already loaded.

        Parsed lines are written first and the manifest last. An interrupted run is completed from
        those stored lines, regardless of which files have arrived since.
        """
        step = self._received.last_step() or 0
        if step:
            self._distribute(step)
            lines = join_by_key(
                lines, self.manifest.read().select(*_FILE_KEY), _FILE_KEY, "left_anti"
            )
            if lines.isEmpty():
                return
        self._received.append(parse_lines(lines), step + 1)
        self._distribute(step + 1)

    def number_deliveries(self, data_dir: str) -> None:
        """Assign load and record numbers to each landed batch, continuing from all staged records.

        The offsets are written before the records, so data staged later cannot renumber a batch.
        """
        warehouse = Warehouse(self._spark, self._root)
        for step in sorted(self.manifest.steps()):
            if not self._numbers.holds(step):
                self._numbers.append(self._last_numbers(data_dir), step)
            landed_tables = {name: warehouse[f"landed_{name}"] for name in ENTITIES}
            writes = [
                partial(self._number, name, table, step)
                for name, table in landed_tables.items()
            ]
            run_in_parallel(self._spark, writes)

    def _last_numbers(self, data_dir: str) -> DataFrame:
        layers = Layers(self._spark, data_dir, from_staging=True, root=self._root)
        max_load_no = max(LoadLedger(self._spark, self._root).load_numbers(), default=0)
        return union_all(layers[f"raw_{name}"] for name in ENTITIES).agg(
            *alias_columns(
                load_no=f"greatest(max(load_no), {max_load_no})",
                record_no="nvl(max(record_no), 0)",
            )
        )

    def _number(self, entity: str, landed_table: Table, step: int) -> None:
        if landed_table.holds(step):
            return
        offsets = self._numbers.read_step(step).first()
        records = self.records[entity].read_step(step)
        numbered_df = with_window_columns(
            records, [], ["line_id"], {"place": running_sum("1")}
        ).selectExpr(
            *RECORD_FIELDS[entity],
            f"{offsets.load_no + 1} AS load_no",
            f"{offsets.record_no} + place AS record_no",
        )
        landed_table.append(numbered_df, step)

    def _distribute(self, step: int) -> None:
        if self.manifest.holds(step):
            return
        parsed_df = self._received.read_step(step)
        outputs = [
            (table, derive(get_loaded_records(parsed_df, name), landing_no=str(step)))
            for name, table in self.records.items()
        ]
        outputs.append((self.quarantine, get_rejected_lines(parsed_df)))
        run_in_parallel(
            self._spark, [partial(table.append, df, step) for table, df in outputs]
        )
        self.manifest.append(_summarise_files(parsed_df, self.records), step)


def merge_staged(entity: Entity, silver: Table, staged_df: DataFrame) -> DataFrame:
    """Upsert the staged records that are newer than the high watermark of ``silver``.

    Returns the merged table with a ``merge_action`` column: inserted, updated or unchanged.
    """
    existing_df = silver.read()
    watermark = existing_df.selectExpr(
        f"coalesce(max(created_at), {INITIAL_WATERMARK})"
    ).scalar()
    incoming_df = staged_df.dropna(subset=[entity.key]).filter(
        col("created_at") > watermark
    )
    latest_df = get_latest_per_key(incoming_df, [entity.key], ["created_at", "line_id"])
    existing_keys = existing_df.selectExpr(entity.key, "'updated' AS merge_action")
    changes = lookup(
        entity.standardise(latest_df).select(*entity.columns),
        existing_keys,
        [entity.key],
    )
    changes = materialize(changes.fillna({"merge_action": "inserted"}), "changes")
    silver.upsert(changes.drop("merge_action"))
    merge_actions = changes.select(entity.key, "merge_action")
    merged_df = lookup(
        silver.read().select(*entity.columns), merge_actions, [entity.key]
    )
    return derive(merged_df, merge_action="coalesce(merge_action, 'unchanged')")


def land_delivery(spark: SparkSession, data_dir: str, root: str) -> None:
    """Stage new files as the next delivery, building the warehouse under ``root`` if it is new."""
    staging = Staging(spark, root)
    actions = [partial(staging.load, read_lines(spark, data_dir))]
    if not LoadLedger(spark, root).finished():
        actions.append(partial(build_warehouse, spark, data_dir, root))
    run_in_parallel(spark, actions)
    staging.number_deliveries(data_dir)


def landing_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files into typed staging tables and report each file's line counts."""
    staging = Staging(spark, resolve_output_dir(spark, output_dir))
    staging.load(read_lines(spark, data_dir))
    return staging.manifest.read()


def landing_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered lines that would be quarantined and why, without loading anything."""
    return get_rejected_lines(parse_lines(read_lines(spark, data_dir)))


def landing_warehouse_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV files through bronze, silver and gold as a single delivery.

    A new warehouse is first built from the raw tables; an existing one first loads their pending
    deliveries. Returns the row count of every table after each processed delivery.
    """
    root = resolve_output_dir(spark, output_dir)
    land_delivery(spark, data_dir, root)
    return DeliveryLoader(spark, data_dir, root).run_all()


def landing_hosts_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered host CSV files and merge them into the silver hosts table."""
    return _land_and_merge(spark, data_dir, output_dir, HOSTS)


def landing_listings_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered listing CSV files and merge them into the silver listings table."""
    return _land_and_merge(spark, data_dir, output_dir, LISTINGS)


def landing_bookings_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered booking CSV files and merge them into the silver bookings table."""
    return _land_and_merge(spark, data_dir, output_dir, BOOKINGS)


def _land_and_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None, entity: Entity
) -> DataFrame:
    root = resolve_output_dir(spark, output_dir)
    staging = Staging(spark, root)
    silver = Warehouse(spark, root)[f"silver_{entity.name}"]
    lines = read_lines(spark, data_dir).filter(col("entity") == entity.name)
    actions = [partial(staging.load, lines)]
    if not silver.exists():
        raw_df = read_input(spark, data_dir, f"raw_{entity.name}")
        actions.append(partial(silver.publish, entity.silver(raw_df)))
    run_in_parallel(spark, actions)
    return merge_staged(entity, silver, staging.records[entity.name].read())


def _summarise_files(parsed_df: DataFrame, entities: Iterable[str]) -> DataFrame:
    created_at_columns = ", ".join(f"{entity}.created_at" for entity in entities)
    return parsed_df.groupBy(*_FILE_KEY).agg(
        *alias_columns(
            skipped="count_if(outcome = 'skipped')",
            loaded="count_if(outcome = 'loaded')",
            rejected="count_if(outcome = 'rejected')",
            max_created_at=f"max(coalesce({created_at_columns})) FILTER (WHERE outcome = 'loaded')",
        )
    )
