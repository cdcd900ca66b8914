"""Compare skew-resistant operators with brute-force results, with and without range slicing."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stayfold.operators import skew
from stayfold.operators.history import as_current_versions, compute_snapshot_changes
from stayfold.operators.keyed import lookup, get_latest_per_key
from stayfold.operators.ranks import (
    compute_column_medians,
    compute_group_medians,
    compute_value_ranks,
)
from stayfold.operators.running import (
    next_value,
    last_non_null,
    running_sum,
    with_window_columns,
)
from stayfold.operators.temporal import TrailingSum, as_of, with_trailing_totals
from stayfold.sources.scratch import materialize
from tests.marketplace import at
from tests.support import get_physical_plan, count_column_scans, values


@pytest.fixture(params=[skew.ROWS_PER_TASK, 20], ids=["whole", "sliced"])
def either_way(request, configure) -> None:
    configure(skew.ROWS_PER_TASK_SETTING, request.param)


def generate_events(count: int, seed: int) -> list[tuple]:
    """Generate (id, key, time, amount) rows with a hot key, ties, nulls and exact ten-day gaps."""
    choose = random.Random(seed).choice
    times = [datetime(2024, 3, 1) + timedelta(days=5 * step) for step in range(8)]
    times += [time + timedelta.resolution for time in times[::2]]
    return [
        (
            n,
            choose(["hot"] * 6 + ["a", "b", f"k{n}", None]),
            choose([*times, None]),
            choose([2, -3, None]),
        )
        for n in range(count)
    ]


EVENT_SCHEMA = "id bigint, key string, time timestamp_ntz, amount bigint"


def make_skewed_df(spark, num_rows: int = 60_000):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_window_columns_match_brute_force(spark, either_way):
    rows = generate_events(300, seed=1)
    columns = {
        "sum": running_sum("amount"),
        "seen": last_non_null("amount"),
        "next": next_value("id"),
    }
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    result = with_window_columns(df, ["key"], ["time", "id"], columns)

    expected = []
    for key in {row[1] for row in rows}:
        group = sorted(
            (r for r in rows if r[1] == key), key=lambda r: (r[2] or datetime.min, r[0])
        )
        for position, row in enumerate(group, 1):
            amounts = [r[3] for r in group[:position] if r[3] is not None]
            next_id = group[position][0] if position < len(group) else None
            expected.append(
                (row[0], sum(amounts), amounts[-1] if amounts else None, next_id)
            )
    assert values(result, "id", *columns) == sorted(expected)


def test_trailing_totals_include_window_start_and_exclude_window_end(spark, either_way):
    rows = generate_events(300, seed=2)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    totals = [
        TrailingSum("events", "time", 10),
        TrailingSum("amounts", "time", 20, "amount"),
    ]
    result = with_trailing_totals(
        df, "key", totals, time="time", row_id="id", wanted="amount > 0"
    )

    def get_window_rows(row: tuple, days: int) -> list[tuple]:
        if None in row[1:3]:
            return []
        start = row[2] - timedelta(days)
        return [e for e in rows if e[1] == row[1] and e[2] and start <= e[2] < row[2]]

    expected = [
        (
            r[0],
            len(get_window_rows(r, 10)),
            sum(e[3] or 0 for e in get_window_rows(r, 20)),
        )
        for r in rows
    ]
    assert values(result, "id", "events", "amounts") == [
        e for e in expected if rows[e[0]][3] == 2
    ]


def test_as_of_join_returns_latest_version_including_null_values(spark, either_way):
    rows = generate_events(200, seed=3)
    versions = generate_events(80, seed=4)
    result = as_of(
        spark.createDataFrame(rows, EVENT_SCHEMA).drop("amount"),
        spark.createDataFrame(
            versions, "no bigint, key string, since timestamp_ntz, price bigint"
        ),
        "key",
        time="time",
        row_id="id",
        version_time="since",
        version_order="no",
    )

    def get_version_as_of(key: str, time: datetime) -> tuple:
        candidates = [
            v
            for v in versions
            if key and time and v[1] == key and v[2] and v[2] <= time
        ]
        return (
            max(candidates, key=lambda v: (v[2], v[0]))[2:]
            if candidates
            else (None, None)
        )

    assert values(result, "id", "since", "price") == [
        (r[0], *get_version_as_of(*r[1:3])) for r in rows
    ]


def test_medians_are_exact_for_odd_and_even_groups(spark, either_way):
    randrange = random.Random(5).randrange
    groups = {
        size: [randrange(60) for _ in range(size)] for size in (1, 2, 3, 4, 101, 200)
    }
    rows = [(size, x) for size, numbers in groups.items() for x in [*numbers, None]]
    ranks = compute_value_ranks(
        spark.createDataFrame(rows, "size int, x int"), ["size"], "x"
    )
    actual = dict(compute_group_medians(ranks, ["size"], "x").collect())
    assert actual == {
        size: statistics.median(numbers) for size, numbers in groups.items()
    }


def test_column_medians_omit_all_null_columns(spark):
    df = spark.sql("VALUES (1D, NULL), (4D, NULL), (double('NaN'), NULL) AS t(a, b)")
    assert compute_column_medians(df, ["a", "b"]) == {"a": 2.5}


def test_snapshot_adds_versions_only_for_new_keys_or_strictly_later_timestamps(spark):
    def make_df(*rows: tuple):
        parsed_rows = [(key, value, at(time)) for key, value, time in rows]
        return spark.createDataFrame(
            parsed_rows, "key int, value string, valid_from timestamp_ntz"
        )

    may, june = "2024-05-01", "2024-06-01"
    history = as_current_versions(
        make_df((1, "a", may), (2, "a", may), (3, "a", None), (4, "a", may))
    )
    source = make_df(
        (1, "b", june), (2, "b", may), (3, "b", june), (4, "b", None), (5, "b", None)
    )
    assert values(
        compute_snapshot_changes(history, source, "key"), "key", "value", "valid_to"
    ) == [
        (1, "a", at(june)),
        (1, "b", at("9999-12-31")),
        (5, "b", at("9999-12-31")),
    ]


def test_hot_key_is_sliced_evenly_when_timestamps_are_identical(spark, configure):
    configure(skew.ROWS_PER_TASK_SETTING, 5_000)
    df = make_skewed_df(spark).selectExpr(
        "*", "TIMESTAMP_NTZ '2024-01-01 10:00:00.000123' AS time"
    )
    sliced = skew.find_range_boundaries(df, ["key"], ["time", "id"]).with_slice(
        df, "slice"
    )
    assert sliced.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 1_000


def test_only_large_groups_are_sliced_and_slice_count_scales_with_size(
    spark, configure, monkeypatch
):
    configure(skew.ROWS_PER_TASK_SETTING, 100)
    monkeypatch.setattr(skew, "_EVEN_SLICES", 4)
    boundaries = skew.find_range_boundaries(make_skewed_df(spark), ["key"], ["id"])
    assert len(boundaries.points) + 1 == 256
    assert values(
        make_skewed_df(spark).filter(boundaries.in_cut_group).select("key").distinct(),
        "key",
    ) == [(0,)]
    assert (
        skew.find_range_boundaries(
            make_skewed_df(spark).filter("key > 0"), ["key"], ["id"]
        )
        is None
    )


@pytest.mark.parametrize(("rows_per_task", "scans"), [(skew.ROWS_PER_TASK, 1), (20, 3)])
def test_trailing_totals_scan_count(spark, configure, rows_per_task, scans):
    configure(skew.ROWS_PER_TASK_SETTING, rows_per_task)
    df = materialize(
        spark.createDataFrame(generate_events(300, seed=2), EVENT_SCHEMA), "events"
    )
    result = with_trailing_totals(
        df, "key", [TrailingSum("n", "time", 10)], time="time", row_id="id"
    )
    assert count_column_scans(result, "key") == scans


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_distributes_hot_key_and_matches_every_row_once(
    spark, configure, hot_key
):
    configure(skew.ROWS_PER_TASK_SETTING, 5_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    df = make_skewed_df(spark).selectExpr("id", f"if(key = 0, {hot_key}, key) AS key")
    lookup_df = spark.range(50_000).selectExpr("id AS key", "id + 1 AS value")
    joined = skew.salted_lookup(
        df, lookup_df, "key", row_id="id", hot=skew.find_hot_keys(df, "key")
    )

    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000
    assert joined.filter("NOT value <=> if(key < 50000, key + 1, NULL)").isEmpty()


def test_aqe_skew_join_applies_when_lookup_table_is_grouped_by_join_key(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    lookup_df = get_latest_per_key(
        spark.range(900).selectExpr("id % 300 key", "id no"), ["key"], ["no"]
    )
    joined = lookup(make_skewed_df(spark), lookup_df, ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined)


def test_latest_per_key_applies_partial_window_limit_before_shuffle(spark):
    plan = get_physical_plan(get_latest_per_key(make_skewed_df(spark), ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")
