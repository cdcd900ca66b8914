"""Detect skewed keys and distribute their rows across tasks by salting or range partitioning.

Sampling and size estimates affect only where rows are processed. Every row is still processed.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from stayfold.functions.columns import derive
from stayfold.operators.keyed import lookup

ROWS_PER_TASK_SETTING = "spark.stayfold.skew.rowsPerTask"
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 50_000

# Splits are hash-partitioned across tasks, so use several per task to balance the load.
_SPLITS_PER_TASK = 16
# Above this slice count, use fewer slices per task (at least one) to keep the query plan small.
_EVEN_SLICES = 2**15
_SAMPLES_PER_SPLIT = 8
_STORED_BYTES_PER_ROW = 16
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def can_broadcast(*tables: DataFrame) -> bool:
    """Return whether the combined size of ``tables`` is within the broadcast join threshold."""
    threshold = tables[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        sum(
            _estimate_plan_bytes(table._jdf.queryExecution().optimizedPlan())
            for table in tables
        )
        <= threshold
    )


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    Inputs too small to need salting are not scanned. Hot keys beyond ``MAX_HOT_KEYS`` are left to
    adaptive query execution, which splits a partition once it is several times the median size.
    """
    if _is_small_input(rows):
        return {}
    rows_per_bucket = math.ceil(_get_rows_per_task(rows) / _SPLITS_PER_TASK)
    fraction = min(100 / rows_per_bucket, 1.0)
    bucket_counts_df = (
        rows.selectExpr(f"xxhash64({key}) AS hashed")
        .sample(fraction, seed=0)
        .groupBy("hashed")
        .agg(
            expr(
                f"bigint(pow(2, ceil(log2(count(*) / {fraction * rows_per_bucket})))) AS pieces"
            )
        )
    )
    return dict(
        bucket_counts_df.filter("pieces > 1").orderBy(desc("pieces")).take(MAX_HOT_KEYS)
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, *, row_id: str, hot: Mapping[int, int]
) -> DataFrame:
    """Run a salted ``lookup``, replicating each hot key's ``table`` row once per salt bucket.

    ``hot`` is the output of ``find_hot_keys``.
    """
    if not hot:
        return lookup(rows, table, [key])
    when_clauses = " ".join(
        f"WHEN {_hash_in_set_sql(key, (key_hash for key_hash in hot if hot[key_hash] == count))} THEN {count}"
        for count in set(hot.values())
    )
    num_buckets_sql = f"CASE {when_clauses} ELSE 1 END"
    salted_df = derive(rows, _salt=f"pmod(hash({row_id}), {num_buckets_sql})")
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {num_buckets_sql} - 1)) AS _salt"
    )
    return lookup(salted_df, replicated_df, [key, "_salt"]).drop("_salt")


def attach(rows: DataFrame, table: DataFrame, key: str, *, spread_by: str) -> DataFrame:
    """Left join to a materialized lookup ``table``, broadcasting it if its files are small enough.

    Otherwise hot keys are salted using the SQL expression ``spread_by``.
    """
    if can_broadcast(table):
        return lookup(rows, broadcast(table), [key])
    return salted_lookup(
        rows, table, key, row_id=spread_by, hot=find_hot_keys(rows, key)
    )


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted, JSON-encoded boundaries that range-partition rows into 2**n slices."""

    points: list[str]
    position: StructType
    in_cut_group: Column

    def with_slice(self, rows: DataFrame, slice_column: str) -> DataFrame:
        """Add each row's slice number, which is non-decreasing in its group's sort order.

        This is a binary search with one projection per step, which Spark compiles. Rows in
        groups that fit in one task skip the search and stay in slice 0.
        """
        sort_key = when(
            self.in_cut_group, struct(*self.position.names).cast(self.position)
        )
        rows = derive(rows, _position=sort_key, **{slice_column: "0"})
        stride = len(self.points) + 1
        while stride > 1:
            midpoints_json = lit(
                f"[{','.join(self.points[stride // 2 - 1 :: stride])}]"
            )
            midpoint = get(
                from_json(
                    midpoints_json, ArrayType(self.position), _LOSSLESS_JSON_OPTIONS
                ),
                slice_column,
            )
            upper_half = when(col("_position") >= midpoint, 1).otherwise(0)
            rows = rows.withColumn(
                slice_column, expr(f"2 * {slice_column}") + upper_half
            )
            stride //= 2
        return rows.drop("_position")


def find_range_boundaries(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> RangeBoundaries | None:
    """Sample evenly spaced range boundaries for groups too large for one task, if there are any."""
    if _is_small_input(rows):
        return None
    group_sql = ", ".join(by) or "0"
    rows_per_task = _get_rows_per_task(rows)
    group_sizes_df = rows.groupBy(expr(f"xxhash64({group_sql})")).count()
    skewed_groups = dict(group_sizes_df.filter(f"count > {rows_per_task}").collect())
    if not skewed_groups:
        return None
    is_skewed = expr(_hash_in_set_sql(group_sql, skewed_groups))
    num_skewed_rows = sum(skewed_groups.values())
    sort_keys_df = rows.select(*by, *order).filter(is_skewed)
    num_tasks = num_skewed_rows / rows_per_task
    num_slices = 2 ** math.ceil(
        math.log2(max(min(num_tasks * _SPLITS_PER_TASK, _EVEN_SLICES), num_tasks))
    )
    quantiles_sql = f"transform(sequence(1L, {num_slices - 1}), n -> drawn[int(n * size(drawn) / {num_slices})])"
    boundary_rows = (
        sort_keys_df.sample(
            min(num_slices * _SAMPLES_PER_SPLIT / num_skewed_rows, 1.0), seed=0
        )
        .selectExpr("sort_array(collect_list(struct(*))) AS drawn")
        .selectExpr(f"inline({quantiles_sql})")
        .select(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    sort_key_schema = StructType(
        [StructField(field.name, field.dataType) for field in sort_keys_df.schema]
    )
    return RangeBoundaries(
        [point for (point,) in boundary_rows], sort_key_schema, is_skewed
    )


def _hash_in_set_sql(columns: str, hashes: Iterable[int]) -> str:
    """Build an IN predicate that Spark compiles to one set lookup for any number of ``hashes``."""
    return f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in sorted(hashes))})"


def _is_small_input(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in a single task, judging by the size of its input files."""
    return get_input_bytes(rows) <= _get_rows_per_task(rows) * _STORED_BYTES_PER_ROW


def _estimate_plan_bytes(plan: JavaObject) -> int:
    """Return the size estimate Spark uses for join planning, which is derived from file sizes."""
    return int(str(plan.stats().sizeInBytes()))


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
