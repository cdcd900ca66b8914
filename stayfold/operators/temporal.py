"""Point-in-time operators: trailing totals and as-of joins.

Both combine query rows and events into one sorted timeline and scan it once. This avoids range joins
and sliding window frames, whose sums Spark recomputes for every row. The cost is that of a sort,
even for a key with millions of rows in one window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from stayfold.functions.columns import derive, alias_columns
from stayfold.operators.running import (
    last_non_null,
    running_sum,
    with_window_columns,
    with_sliced_window_columns,
)
from stayfold.operators.sets import union_all
from stayfold.operators.skew import find_range_boundaries

# Timeline sort order. ``_turn`` orders query rows and events that share a timestamp, and the
# ``_tie`` tiebreaker lets many rows with the same timestamp be split across range partitions.
_ORDER = ("_at", "_turn", "_tie")
_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

# Maps each event time expression to the delta expression for each total it affects.
_Deltas = dict[str, dict[str, str]]


@dataclass(frozen=True)
class TrailingSum:
    """The sum of the integer ``value`` over the rows whose ``at`` is in the last ``days``."""

    name: str
    at: str
    days: int
    value: str = "1"

    @property
    def micros(self) -> int:
        return self.days * _MICROS_PER_DAY


def with_trailing_totals(
    rows: DataFrame,
    key: str,
    totals: Sequence[TrailingSum],
    *,
    time: str,
    row_id: str,
    wanted: str = "true",
) -> DataFrame:
    """Return the ``wanted`` rows with ``totals`` over all rows of their key in [time - days, time).

    Rows with a null key or time get zeros and do not contribute to other rows' totals.
    ``rows`` is scanned more than once.
    """
    aggregator = _TrailingAggregator(
        key, totals, time, row_id, f"coalesce({wanted}, false)"
    )
    boundaries = find_range_boundaries(aggregator.with_expiries(rows), [key], _ORDER)
    if boundaries is None:
        return aggregator.totals_in_whole_groups(rows)
    skewed_df = aggregator.with_expiries(rows.filter(boundaries.in_cut_group))
    sums = {total.name: running_sum(total.name) for total in totals}
    skewed_totals = (
        with_sliced_window_columns(boundaries, skewed_df, [key], _ORDER, sums)
        .filter("_turn = 0")
        .drop(*_ORDER)
    )
    return skewed_totals.unionByName(
        aggregator.totals_in_whole_groups(rows.filter(~boundaries.in_cut_group))
    )


def as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    time: str,
    row_id: str,
    version_time: str,
    version_order: str,
) -> DataFrame:
    """Join each row to the latest version of its key at or before its ``time``.

    Timestamp ties are broken by the highest integer ``version_order``. Null keys and times never
    match. Both DataFrames are scanned more than once.
    """
    value_columns = [
        name for name in versions.columns if name not in (key, version_order)
    ]
    events_df = versions.dropna(subset=[key, version_time]).select(
        key,
        *alias_columns(
            _at=version_time,
            _turn="0",
            _tie=version_order,
            _version=struct(*value_columns),
        ),
    )
    queries_df = derive(rows, _at=time, _turn="1", _tie=f"xxhash64({row_id})")
    timeline = with_window_columns(
        union_all([queries_df, events_df]),
        [key],
        _ORDER,
        {"_version": last_non_null("_version")},
    )
    return timeline.filter("_turn = 1").select(*rows.columns, "_version.*")


@dataclass(frozen=True)
class _TrailingAggregator:
    """Trailing total strategies for keys that fit in a single task and for skewed keys."""

    key: str
    totals: Sequence[TrailingSum]
    time: str
    row_id: str
    wanted: str

    def totals_in_whole_groups(self, rows: DataFrame) -> DataFrame:
        """Subtract the running sum before the window start from the one before each row's time.

        A ``wanted`` row uses one timeline row as both the query and the event at its own timestamp.
        """
        query_deltas = {
            total.name: f"if({self._counts}, {total.value}, 0L)"
            for total in self.totals
            if total.at == self.time
        }
        event_deltas: _Deltas = {}
        for total in self.totals:
            event_time = (
                f"if({self.wanted}, NULL, {total.at})"
                if total.name in query_deltas
                else total.at
            )
            event_deltas.setdefault(_epoch_micros_sql(event_time), {})[
                total.name
            ] = total.value

        def build_prefix_sum(total: TrailingSum, offset_micros: int) -> str:
            frame = (
                f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_micros + 1} PRECEDING"
            )
            window = f"PARTITION BY {self.key} ORDER BY _at {frame}"
            return f"coalesce(sum({total.name}) OVER ({window}), 0)"

        sums = {
            t.name: f"{build_prefix_sum(t, 0)} - {build_prefix_sum(t, t.micros)}"
            for t in self.totals
        }
        return (
            derive(self._entries(rows, query_deltas, event_deltas), **sums)
            .filter("_turn = 0")
            .drop(*_ORDER)
        )

    def with_expiries(self, rows: DataFrame) -> DataFrame:
        """Build a timeline that adds each value at its event time and subtracts it on expiry.

        Its running sums equal the trailing totals and can be computed per range partition.
        """
        event_deltas: _Deltas = {}
        for total in self.totals:
            event_time = _epoch_micros_sql(total.at)
            event_deltas.setdefault(event_time, {})[total.name] = total.value
            event_deltas.setdefault(f"{event_time} + {total.micros}", {})[
                total.name
            ] = f"-({total.value})"
        return self._entries(rows, {}, event_deltas)

    @property
    def _counts(self) -> str:
        return f"{self.key} IS NOT NULL AND {self.time} IS NOT NULL"

    def _entries(
        self, rows: DataFrame, query_deltas: dict[str, str], event_deltas: _Deltas
    ) -> DataFrame:
        """Explode ``rows`` into query and event entries with their deltas in a single pass."""

        def build_entry(
            condition: str, timestamp: str, sort_rank: int, deltas: dict[str, str]
        ) -> str:
            fields = ", ".join(
                f"bigint({deltas.get(t.name, 0)}) AS {t.name}" for t in self.totals
            )
            return f"struct({timestamp} AS _at, if({condition}, {sort_rank}, NULL) AS _turn, {fields})"

        entries = [
            build_entry(self.wanted, _epoch_micros_sql(self.time), 0, query_deltas)
        ]
        entries += [
            build_entry(self._counts, timestamp, 1, deltas)
            for timestamp, deltas in event_deltas.items()
        ]
        payload_columns = [name for name in rows.columns if name != self.key]
        return (
            derive(rows, _tie=f"hash({self.row_id})")
            .selectExpr("*", f"inline(array({', '.join(entries)}))")
            .filter("_turn = 0 OR _turn = 1 AND _at IS NOT NULL")
            .transform(
                derive,
                **{name: f"if(_turn = 0, `{name}`, NULL)" for name in payload_columns},
            )
        )


def _epoch_micros_sql(time: str) -> str:
    return f"({time} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND"
