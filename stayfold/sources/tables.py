"""Parquet tables with atomic overwrite, append and upsert.

Every write goes to a new numbered directory that becomes visible only once it is committed, so an
interrupted write leaves the previous version readable. A write may specify a step, such as a load
number or a batch id; a step that is already committed is skipped, which makes reruns idempotent.
Nothing is ever deleted, and a table supports only one writer at a time.

As a keyed table grows it is hash-partitioned on its first key column, with each partition sorted
by key. A batch then reads and writes only the partitions that contain its keys.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stayfold.errors import MissingTableError, OutOfOrderError
from stayfold.operators.keyed import join_by_key, get_latest_per_key, replace_by_key
from stayfold.operators.sets import union_all
from stayfold.operators.sieve import prefilter_by_key, should_prefilter
from stayfold.operators.skew import can_broadcast
from stayfold.sources.files import Folder, join, parquet_writer

REWRITE_BYTES_SETTING = "spark.stayfold.upsert.rewriteBytes"
REWRITE_BYTES = 256 * 1024 * 1024
PARTITION_BYTES_SETTING = "spark.stayfold.table.partitionBytes"
PARTITION_BYTES = 1024 * 1024 * 1024
MAX_PENDING_UPSERTS = 16

# Write kinds: full snapshot, rewritten partitions, appended rows, or upsert delta.
_FULL = "full"
_FOLDED = "folded"
_ADDED = "added"
_CHANGED = "changed"
_PUBLISHED_MARKER = "_PUBLISHED"
_METADATA_FILE = "_description.json"
_PARTITION_COLUMN = "key_partition"

Audit = Callable[[DataFrame], None]


class _WriteDir(NamedTuple):
    """The directory of a write, or of one of its partitions."""

    path: str
    kind: str
    step: int | None


class Table:
    """A versioned Parquet table. Pass ``keys`` to enable lookups and upserts by key.

    With ``fold_at_once``, upserts are copy-on-write: they cost more, but reads never merge deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        fold_at_once: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._fold_at_once = fold_at_once
        self._folder = Folder(spark, path)
        self._descriptions: dict[str, dict] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def version(self, as_of: int | None = None) -> str | None:
        """Return an identifier for the data that ``read`` returns; it changes with every write."""
        return max((write.path for write in self._live_writes(as_of)), default=None)

    def made_from(self, as_of: int | None = None) -> str | None:
        """Return the source ``version`` recorded by the latest write."""
        writes = self._live_writes(as_of)
        return self._description(writes[-1]).get("made_from") if writes else None

    def steps(self) -> set[int]:
        return {write.step for write in self._writes() if write.step is not None}

    def last_step(self) -> int | None:
        return max(self.steps(), default=None)

    def holds(self, step: int | None) -> bool:
        """Return whether this exact ``step`` has been committed."""
        return step is not None and step in self.steps()

    def read(
        self,
        as_of: int | None = None,
        if_absent_like: DataFrame | None = None,
        keys_of: DataFrame | None = None,
        by_key: bool = False,
    ) -> DataFrame:
        """Read the current rows, or the snapshot before any step later than ``as_of``.

        A missing table raises, or reads as empty with the schema of ``if_absent_like`` if given.
        With ``keys_of``, rows may be pruned if their first key does not appear in that DataFrame.
        With ``by_key``, deltas are merged in one shuffle on that key, which a join can reuse.
        """
        live_writes = self._live_writes(as_of)
        if not live_writes:
            if if_absent_like is None:
                raise MissingTableError(f"Nothing has been written to {self.path}")
            return if_absent_like.filter("false")
        keys_df = None if keys_of is None or self._is_small(live_writes) else keys_of
        if keys_of is None or self._partition_count(live_writes) == 1:
            return self._rows(live_writes, None, by_key, keys_df)
        partition_ids, range_filter = self._places_of(keys_of, live_writes)
        return self._rows(live_writes, partition_ids, by_key, keys_df).filter(
            range_filter
        )

    def read_step(self, step: int) -> DataFrame:
        """Read the rows written by ``step``. For an upsert, these may include unchanged rows."""
        writes = [write for write in self._writes() if write.step == step]
        if not writes:
            raise MissingTableError(f"Step {step} has not been written to {self.path}")
        return self._rows(writes, by_key=True)

    def touched_by(self, step: int) -> tuple[DataFrame, DataFrame]:
        """Return the data affected by ``step``, before and after it. No other rows changed."""
        live_writes = self._live_writes(step)
        step_writes = [write for write in live_writes if write.step == step]
        if step_writes and step_writes[0].kind == _ADDED:
            return self._rows(step_writes).filter("false"), self._rows(step_writes)
        partition_ids = (
            self._partitions(step_writes)
            if step_writes and step_writes[0].kind != _FULL
            else None
        )
        after_df = self._rows(live_writes, partition_ids)
        prior_writes = self._live_writes(step - 1)
        return (
            self._rows(prior_writes, partition_ids)
            if prior_writes
            else after_df.filter("false")
        ), after_df

    def is_costly_to_fold(self, num_changes: int) -> bool:
        """Return whether the table is large and ``num_changes`` rows would hit most partitions."""
        live_writes = self._live_writes()
        return not self._is_small(
            live_writes
        ) and num_changes >= self._partitions_wanted(live_writes)

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per write of an append-only table, newest first."""
        return (self._rows([write]) for write in reversed(self._live_writes()))

    def publish(
        self, rows: DataFrame, audit: Audit | None = None, made_from: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        ``audit`` checks the written rows before commit. If it raises, the table is unchanged.
        """
        return self._rows(
            [self._write(rows, _FULL, None, audit, {"made_from": made_from})]
        )

    def replace(
        self,
        rows: DataFrame,
        step: int,
        audit: Audit | None = None,
        made_from: str | None = None,
    ) -> None:
        """Overwrite the table like ``publish``, unless ``step`` is already committed."""
        if self._is_due(step):
            self._write(rows, _FULL, step, audit, {"made_from": made_from})

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        if self._is_due(step):
            self._write(rows, _ADDED, step)

    def append_new(self, rows: DataFrame, step: int | None = None) -> None:
        """Deduplicate ``rows`` by key and append those whose key is not yet in the table."""
        self._require_keys()
        if self._is_due(step):
            self._grow()
            existing_keys = self.read(if_absent_like=rows, keys_of=rows).select(
                *self.keys
            )
            new_df = join_by_key(
                rows.dropDuplicates(self.keys), existing_keys, self.keys, "left_anti"
            )
            self._write(new_df, _ADDED, step)

    def upsert(
        self, changes: DataFrame, step: int | None = None, made_from: str | None = None
    ) -> None:
        """Insert or replace rows by key; ``changes`` must have at most one row per key.

        A large table stores only deltas, which are merged on read. A partition is compacted once
        it has ``MAX_PENDING_UPSERTS`` deltas, and a small table is rewritten immediately.
        """
        self._require_keys()
        if not self._is_due(step):
            return
        live_writes = self._grow()
        is_single_dir = (
            len(live_writes) == 1 and self._partition_count(live_writes) == 1
        )
        if not live_writes:
            rows, kind = changes, _FULL
        elif is_single_dir and (self._fold_at_once or self._is_small(live_writes)):
            rows = self._overlay([self._rows(live_writes), changes])
            kind = _FULL
        elif self._fold_at_once:
            existing_df = self._rows(
                live_writes, self._places_of(changes, live_writes)[0]
            )
            rows = replace_by_key(existing_df, changes, self.keys)
            kind = _FOLDED
        else:
            rows, kind = changes, _CHANGED
        write = self._write(rows, kind, step, None, {"made_from": made_from})
        if kind == _CHANGED:
            self._fold([*live_writes, write], step)

    def superseded_folders(self) -> list[str]:
        """List directories whose Parquet files no new reader needs, for retention cleanup.

        Their other files must be kept: they record which steps have been committed.
        """
        live_writes = self._live_writes()
        live_paths = {
            part.path
            for parts in self._partitions(live_writes).values()
            for part in parts
        }
        live_paths |= {path.rpartition("/")[0] for path in live_paths}
        older_paths = (
            path
            for path in self._folder.glob("[0-9]*")
            if live_writes and path < live_writes[-1].path
        )
        return [path for path in older_paths if path not in live_paths]

    def _is_due(self, step: int | None) -> bool:
        """Return whether ``step`` is uncommitted. Raise if it is and a later step is committed."""
        steps = set() if step is None else self.steps()
        if step not in steps and any(step < other for other in steps):
            raise OutOfOrderError(
                f"{self.path} lacks step {step}, and is already at {max(steps)}"
            )
        return step not in steps

    def _fold(self, live_writes: list[_WriteDir], step: int | None) -> None:
        """Compact the partitions that have too many pending deltas."""
        partitions = self._partitions(live_writes)
        to_compact = [
            partition_id
            for partition_id, parts in partitions.items()
            if len(parts) > MAX_PENDING_UPSERTS
        ]
        if to_compact:
            kind = _FULL if len(to_compact) == len(partitions) else _FOLDED
            self._write(
                self._rows(live_writes, to_compact),
                kind,
                step,
                None,
                {"made_from": self.made_from()},
            )

    def _grow(self) -> list[_WriteDir]:
        """Repartition once partitions average twice their target size; return the live writes."""
        live_writes = self._live_writes()
        target_count = self._partitions_wanted(live_writes)
        if target_count < 2 * self._partition_count(live_writes):
            return live_writes
        metadata = {
            "partitions": 2 ** math.ceil(math.log2(target_count)),
            "made_from": self.made_from(),
        }
        return [self._write(self._rows(live_writes), _FULL, None, None, metadata)]

    def _partitions_wanted(self, live_writes: list[_WriteDir]) -> float:
        return self._size(live_writes) / self._setting(
            PARTITION_BYTES_SETTING, PARTITION_BYTES
        )

    def _places_of(
        self, rows: DataFrame, live_writes: list[_WriteDir]
    ) -> tuple[list[int], Column]:
        """Return the partition ids and a range filter for the first key column of ``rows``."""
        key_name = self.keys[0]
        key = col(key_name).cast(self._schema(live_writes[-1])[key_name].dataType)
        partition_id = _hash_partition_id(key, self._partition_count(live_writes))
        partition_ids, min_key, max_key = rows.agg(
            collect_set(partition_id), F.min(key), F.max(key)
        ).first()
        return partition_ids, isnull(key_name) | col(key_name).between(min_key, max_key)

    def _partitions(self, writes: Sequence[_WriteDir]) -> dict[int, list[_WriteDir]]:
        """Map each partition id to its live directories after ``writes``, oldest first."""
        if self._partition_count(writes) == 1:
            return {0: list(writes)}
        partitions = defaultdict(list)
        for write in writes:
            for path in Folder(self.spark, write.path).glob(f"{_PARTITION_COLUMN}=*"):
                parts = partitions[int(path.rpartition("=")[2])]
                if write.kind == _FOLDED:
                    parts.clear()
                parts.append(write._replace(path=path))
        return partitions

    def _rows(
        self,
        writes: Sequence[_WriteDir],
        partition_ids: Collection[int] | None = None,
        by_key: bool = False,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge ``writes``, for all partitions or only those in ``partition_ids``.

        Rows may be pruned if their first key does not appear in ``wanted``.
        """
        partitions = self._partitions(writes)
        base_paths = []
        delta_paths = defaultdict(list)
        for parts in (
            partitions.get(i, [])
            for i in (partitions if partition_ids is None else partition_ids)
        ):
            for seq_no, part in enumerate(parts):
                (delta_paths[seq_no] if part.kind == _CHANGED else base_paths).append(
                    part.path
                )
        read_parquet = self.spark.read.schema(self._schema(writes[-1])).parquet
        upserts = [read_parquet(*delta_paths[seq_no]) for seq_no in sorted(delta_paths)]
        base_df = read_parquet(*base_paths)
        if wanted is not None and should_prefilter(
            union_all([base_df, *upserts]), wanted
        ):
            base_df, *upserts = (
                prefilter_by_key(df, wanted, self.keys[0])[0]
                for df in (base_df, *upserts)
            )
        if not upserts:
            return base_df
        if by_key:
            return self._overlay([base_df, *upserts], by_key)
        delta_df = union_all(upserts)
        if not should_prefilter(base_df, delta_df) or can_broadcast(delta_df):
            return replace_by_key(base_df, self._overlay(upserts), self.keys)
        candidate_df, unchanged_df = prefilter_by_key(base_df, delta_df, self.keys[0])
        return unchanged_df.unionByName(
            replace_by_key(candidate_df, self._overlay(upserts), self.keys)
        )

    def _overlay(self, dfs: Sequence[DataFrame], by_key: bool = False) -> DataFrame:
        """Merge ``dfs`` by key, keeping the row from the last DataFrame that contains each key."""
        self._require_keys()
        sequenced_df = union_all(
            df.selectExpr("*", f"{i} AS _turn") for i, df in enumerate(dfs)
        )
        if by_key:
            sequenced_df = sequenced_df.repartition(self.keys[0])
        return get_latest_per_key(sequenced_df, self.keys, ["_turn"]).drop("_turn")

    def _require_keys(self) -> None:
        if not self.keys:
            raise ValueError(f"Upserts to {self.path} need the table's keys")

    def _is_small(self, live_writes: list[_WriteDir]) -> bool:
        return self._size(live_writes) <= self._setting(
            REWRITE_BYTES_SETTING, REWRITE_BYTES
        )

    def _size(self, live_writes: list[_WriteDir]) -> int:
        all_parts = (
            part for parts in self._partitions(live_writes).values() for part in parts
        )
        base_paths = (part.path for part in all_parts if part.kind != _CHANGED)
        return sum(Folder(self.spark, path).size_in_bytes() for path in base_paths)

    def _setting(self, name: str, default: int) -> int:
        return int(self.spark.conf.get(name, str(default)))

    def _writes(self) -> list[_WriteDir]:
        writes = []
        for marker in self._folder.glob(f"[0-9]*/{_PUBLISHED_MARKER}"):
            path = marker.removesuffix(f"/{_PUBLISHED_MARKER}")
            _, kind, *step = _split_basename(path)
            writes.append(_WriteDir(path, kind, int(step[0]) if step else None))
        return writes

    def _live_writes(self, as_of: int | None = None) -> list[_WriteDir]:
        writes = self._writes()
        if as_of is not None:
            writes = list(
                takewhile(lambda w: w.step is None or w.step <= as_of, writes)
            )
        start = max(
            (i for i, write in enumerate(writes) if write.kind == _FULL), default=0
        )
        return writes[start:]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        step: int | None,
        audit: Audit | None = None,
        extra_metadata: dict | None = None,
    ) -> _WriteDir:
        write_ids = [
            int(_split_basename(path)[0]) for path in self._folder.glob("[0-9]*")
        ]
        dir_name = f"{max(write_ids, default=0) + 1:010d}_{kind}" + (
            "" if step is None else f"_{step}"
        )
        write = _WriteDir(join(self.path, dir_name), kind, step)
        num_partitions = self._partition_count(self._writes()) if self.keys else 1
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partitions": num_partitions,
            **(extra_metadata or {}),
        }
        if metadata["partitions"] == 1:
            parquet_writer(rows).save(write.path)
        else:
            partition_id = _hash_partition_id(col(self.keys[0]), metadata["partitions"])
            partitioned_df = rows.withColumn(_PARTITION_COLUMN, partition_id).hint(
                "rebalance", _PARTITION_COLUMN
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *self.keys
            )
            parquet_writer(sorted_df).partitionBy(_PARTITION_COLUMN).save(write.path)
        self._descriptions[dir_name] = metadata
        if audit:
            audit(self._rows([write]))
        folder = Folder(self.spark, write.path)
        folder.write_text(_METADATA_FILE, json.dumps(metadata))
        folder.write_text(_PUBLISHED_MARKER, "")
        return write

    def _description(self, write: _WriteDir) -> dict:
        """Return a write's schema and layout metadata; empty if it predates partition support."""
        dir_name = write.path.rpartition("/")[2]
        if dir_name not in self._descriptions:
            text = Folder(self.spark, write.path).read_text(_METADATA_FILE)
            self._descriptions[dir_name] = json.loads(text or "{}")
        return self._descriptions[dir_name]

    def _schema(self, write: _WriteDir) -> StructType:
        schema_json = self._description(write).get("schema")
        return (
            StructType.fromJson(schema_json)
            if schema_json
            else self.spark.read.parquet(write.path).schema
        )

    def _partition_count(self, writes: Sequence[_WriteDir]) -> int:
        return self._description(writes[-1]).get("partitions", 1) if writes else 1


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``rows``."""
    return Table(rows.sparkSession, join(folder, name)).publish(rows)


def _hash_partition_id(key: Column, count: int) -> Column:
    return pmod(xxhash64(key), lit(count))


def _split_basename(path: str) -> list[str]:
    return path.rsplit("/", 1)[-1].split("_")
