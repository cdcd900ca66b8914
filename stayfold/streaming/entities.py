"""Maintain an entity's current state or full history from out-of-order records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayfold.operators.keyed import lookup, semi_join
from stayfold.sources.files import join
from stayfold.sources.inputs import stream_input
from stayfold.sources.tables import Table
from stayfold.streaming.runner import cached, for_each_batch, resolve_stream_dir
from stayfold.warehouse.history import (
    HOST_HISTORY_COLUMNS,
    prepare_versions,
    build_scd2_history,
)
from stayfold.warehouse.silver import HOSTS, LISTINGS, RECENCY_COLUMNS, Entity


class EntityState:
    """An entity's current silver rows, with their record number and any ``enrich`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity: Entity,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._entity = entity
        self._enrich = enrich
        self.table = Table(spark, join(folder, f"silver_{entity.name}"), [entity.key])

    def changes(self, records: DataFrame) -> DataFrame:
        """Return the ``new`` and ``old`` rows for each key that is unseen or newer in ``records``."""
        entity, key = self._entity, self._entity.key
        latest_df = entity.standardise(entity.winners(records))
        incoming_df = self._enrich(latest_df.select(*entity.columns, "record_no"))
        existing_df = semi_join(
            self.table.read(if_absent_like=incoming_df, keys_of=records), records, [key]
        )
        joined_df = lookup(
            incoming_df.selectExpr(key, "struct(*) AS new"),
            existing_df.selectExpr(key, "struct(*) AS old"),
            [key],
        )
        new_recency, old_recency = (
            ", ".join(f"{side}.{name}" for name in RECENCY_COLUMNS)
            for side in ("new", "old")
        )
        return joined_df.filter(
            f"old IS NULL OR struct({new_recency}) > struct({old_recency})"
        ).select("new", "old")

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the new rows. Call this last so that a replayed batch finds the same changes."""
        self.table.upsert(changes.select("new.*"), batch_id)


def stream_listings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed listings into silver; a late, older version never overwrites a newer one."""
    folder = resolve_stream_dir(spark, output_dir, "listings")
    listings = EntityState(spark, folder, LISTINGS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(listings.changes(batch_df)) as changes:
            listings.commit(changes, batch_id)

    for_each_batch(stream_input(spark, data_dir, "raw_listings"), folder, upsert_batch)
    return listings.table.read().select(*LISTINGS.columns)


def stream_host_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 host history from a stream, inserting late versions in time order."""
    folder = resolve_stream_dir(spark, output_dir, "host_history")
    history = Table(spark, join(folder, "history"), ["host_id", "valid_from"])
    columns = ("host_id", *HOST_HISTORY_COLUMNS, "valid_from", "record_no")

    def update_history(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = prepare_versions(HOSTS, batch_df).select(*columns)
        candidate_df = history.read(if_absent_like=incoming_df, keys_of=batch_df)
        existing_df = semi_join(candidate_df, incoming_df, ["host_id"])
        with cached(incoming_df.unionByName(existing_df.select(*columns))) as versions:
            history.upsert(
                build_scd2_history(HOSTS, versions).select(*columns, "valid_to"),
                batch_id,
            )

    for_each_batch(stream_input(spark, data_dir, "raw_hosts"), folder, update_history)
    return history.read().drop("record_no")
