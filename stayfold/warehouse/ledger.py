"""Track the loads a warehouse has accepted and their record counts at acceptance.

Loads are processed in ascending order and only once, so late-arriving records staged under an
earlier load number would never be ingested. The ledger detects these records.
"""

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from stayfold.errors import OutOfOrderError
from stayfold.operators.sets import union_all
from stayfold.sources.files import join
from stayfold.sources.inputs import create_literal_df
from stayfold.sources.tables import Table

# Record counts keyed by (load number, entity name).
RecordCounts = Mapping[tuple[int, str], int]

_SCHEMA = "load_no int, entity string, records bigint, in_full_build boolean"
_UNFINISHED_BUILD = "an unfinished build"


def delivery_sizes(staged: Mapping[str, DataFrame]) -> RecordCounts:
    """Count ``staged`` records per load and entity, with zero for entities absent from a load."""
    loads = union_all(
        staged[name].selectExpr("load_no", f"'{name}' AS entity") for name in staged
    )
    counts = {
        row[:2]: row[2] for row in loads.groupBy("load_no", "entity").count().collect()
    }
    return {(load_no, name): 0 for load_no, _ in counts for name in staged} | counts


class LoadLedger:
    """Load ledger for the warehouse under ``root``. Entries are cached on first access."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(spark, join(root, "audit", "ledger"))
        self.run_log = Table(spark, join(root, "audit", "run_log"))

    def load_numbers(self) -> set[int]:
        return {entry.load_no for entry in self._entries}

    def built(self) -> set[int]:
        """Return the load numbers included in the last full build."""
        return {entry.load_no for entry in self._entries if entry.in_full_build}

    def finished(self) -> set[int]:
        """Return the load numbers that have been applied to every table."""
        return self.built() | self.run_log.steps()

    def waiting(self, staged_counts: RecordCounts) -> list[int]:
        """Return the load numbers with staged records that no completed run has processed."""
        unfinished = {load_no for load_no, _ in staged_counts} - self.finished()
        return sorted(
            unfinished | {load_no for load_no, _ in self._grown(staged_counts)}
        )

    def accept(self, staged_counts: RecordCounts, loads: Collection[int]) -> None:
        """Register ``loads`` before they run. Raise on out-of-order records or an unfinished build."""
        if self._table.made_from() == _UNFINISHED_BUILD:
            raise OutOfOrderError(
                "A full build has stopped half way. Run it again before loading"
            )
        for load_no, entity in sorted(self._grown(staged_counts)):
            if any(
                entry.entity == entity and entry.load_no >= load_no
                for entry in self._entries
            ):
                raise OutOfOrderError(
                    f"Delivery {load_no} has {entity} that came after its turn."
                    " Stage them under a new number, or take them in with a full build"
                )
        existing_keys = {entry[:2] for entry in self._entries}
        if new_counts := {
            key: n
            for key, n in staged_counts.items()
            if key[0] in loads and key not in existing_keys
        }:
            self._table.append(self._rows(new_counts, in_full_build=False))
            del self._entries

    def begin_build(self) -> None:
        """Block loads until ``record_build``, since bronze will be ahead of the other tables."""
        self._table.publish(
            self._rows({}, in_full_build=True), made_from=_UNFINISHED_BUILD
        )

    def record_build(self, staged_counts: RecordCounts) -> None:
        """Record that a full build has ingested all staged records."""
        self._table.publish(self._rows(staged_counts, in_full_build=True))

    @cached_property
    def _entries(self) -> list[Row]:
        return self._table.read().collect() if self._table.exists() else []

    def _grown(self, staged_counts: RecordCounts) -> list[tuple[int, str]]:
        accepted_counts = {entry[:2]: entry.records for entry in self._entries}
        return [
            key
            for key, count in staged_counts.items()
            if count > accepted_counts.get(key, 0)
        ]

    def _rows(self, counts: RecordCounts, in_full_build: bool) -> DataFrame:
        entries = [
            dict(
                load_no=load_no,
                entity=entity,
                records=count,
                in_full_build=in_full_build,
            )
            for (load_no, entity), count in counts.items()
        ]
        return create_literal_df(self._table.spark, entries, _SCHEMA)
