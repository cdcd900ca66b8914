"""Validate and execute requests to the metric layer.

Names in a request are resolved against the registry and operands are only ever bound as literals,
so caller input never reaches Spark as SQL text.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    ifnull,
    lit,
    map_from_arrays,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, IntegralType

from stayfold.errors import MetricError
from stayfold.functions.columns import derive, typed_literal, alias_columns
from stayfold.functions.dates import TIME_GRAINS, period_start
from stayfold.functions.text import normal_name
from stayfold.metrics.filters import (
    Filters,
    Operand,
    as_operands,
    build_filter_condition,
    format_as_text,
)
from stayfold.metrics.registry import (
    DIMENSIONS,
    GOVERNED_REGISTRY,
    TIME_DIMENSIONS,
    Measure,
    MetricRegistry,
)
from stayfold.operators.ranks import with_row_no
from stayfold.operators.sets import keeping_groups, union_all
from stayfold.sources.inputs import create_literal_df, read_input
from stayfold.sources.schemas import INPUT_FIELDS, to_ddl
from stayfold.sources.scratch import materialize
from stayfold.warehouse.catalog import load_wide_table

log = logging.getLogger(__name__)

DEFAULT_GRAIN = "month"
DEFAULT_ROWS = 100
MAX_ROWS = 1000
MAX_OPERANDS = 100
# Each request in a scan uses one bit of a 64-bit mask.
REQUESTS_PER_SCAN = 50

PERIOD = "period_start"
_ANSWER_SCHEMA = "request_id bigint, row_no int, metric string, group_values array<string>, metric_value double"


@dataclass(frozen=True)
class MetricRequest:
    """A validated request, with dimension names resolved to wide-table columns."""

    request_id: int
    metrics: tuple[str, ...]
    dimensions: tuple[str, ...]
    time_dimension: str | None
    time_grain: str
    filters: tuple[tuple[str, tuple[Operand, ...]], ...]
    row_limit: int

    @classmethod
    def from_row(cls, row: Row) -> "MetricRequest":
        """Parse a ``validate_requests`` row. Null operands match nothing and are dropped."""
        return cls(
            request_id=row.request_id,
            metrics=tuple(dict.fromkeys(row.metrics)),
            dimensions=tuple(DIMENSIONS[name] for name in row.dimensions or ()),
            time_dimension=row.time_dimension,
            time_grain=row.time_grain,
            filters=tuple(
                (
                    DIMENSIONS[name],
                    tuple(value for value in operands if value is not None),
                )
                for name, operands in row.filters or ()
            ),
            row_limit=row.row_limit,
        )

    @classmethod
    def checked(
        cls,
        spark: SparkSession,
        registry: MetricRegistry,
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
        time_dimension: str | None = None,
        time_grain: str | None = None,
        filters: Filters | None = None,
        row_limit: int | None = None,
    ) -> "MetricRequest":
        """Build an ad hoc request, validated like a saved one. Operand types are preserved."""
        operands = {name: as_operands(value) for name, value in (filters or {}).items()}
        payload = {
            "request_id": 0,
            "metrics": list(metrics),
            "dimensions": list(dimensions),
            "time_dimension": time_dimension,
            "time_grain": time_grain,
            "filters": [
                {"field": name, "operands": list(map(str, operands[name]))}
                for name in operands
            ],
            "row_limit": row_limit,
        }
        request_df = create_literal_df(
            spark, [payload], to_ddl(INPUT_FIELDS["metric_requests"])
        )
        row = validate_requests(request_df, registry).first()
        if row.reason:
            raise MetricError(
                f"The request is rejected for its {row.reason}: {payload}"
            )
        request = cls.from_row(row)
        columns = (column for column, _ in request.filters)
        return replace(request, filters=tuple(zip(columns, operands.values())))

    @property
    def group_names(self) -> tuple[str, ...]:
        return (*self.dimensions, PERIOD) if self.time_dimension else self.dimensions

    def groups(self) -> dict[str, Column]:
        """Return the grouping expressions, keyed by output column name."""
        group_exprs = {name: col(name) for name in self.dimensions}
        if self.time_dimension:
            group_exprs[PERIOD] = period_start(self.time_dimension, self.time_grain)
        return group_exprs

    def evaluate(self, wide_df: DataFrame, registry: MetricRegistry) -> DataFrame:
        """Compute the metrics for every group, without sorting or applying the row limit."""
        filtered_df = wide_df.filter(
            build_filter_condition(self.filters, _get_column_types(wide_df))
        )
        return registry.evaluate(
            filtered_df, alias_columns(**self.groups()), self.metrics
        )


def validate_requests(
    requests_df: DataFrame, registry: MetricRegistry = GOVERNED_REGISTRY
) -> DataFrame:
    """Normalise names, fill in defaults, and add each request's first rejection ``reason``."""
    normalised_df = derive(
        requests_df,
        metrics=transform("metrics", normal_name),
        dimensions=transform("dimensions", normal_name),
        time_dimension=nullif(normal_name("time_dimension"), lit("")),
        time_grain=ifnull(
            nullif(normal_name("time_grain"), lit("")), lit(DEFAULT_GRAIN)
        ),
        filters=transform(
            "filters", lambda f: f.withField("field", normal_name(f["field"]))
        ),
        row_limit=f"coalesce(row_limit, {DEFAULT_ROWS})",
    )
    dimensions = tuple(DIMENSIONS)
    metrics = f"({', '.join(map(repr, registry.metrics))})"
    reason_sql = f"""CASE
        WHEN row_limit NOT BETWEEN 1 AND {MAX_ROWS} THEN 'limit'
        WHEN exists(dimensions, d -> d IS NULL OR d NOT IN {dimensions}) THEN 'dimension'
        WHEN time_dimension NOT IN {TIME_DIMENSIONS} THEN 'time_dimension'
        WHEN time_dimension IS NOT NULL AND time_grain NOT IN {TIME_GRAINS} THEN 'time_grain'
        WHEN metrics IS NULL OR size(metrics) = 0
            OR exists(metrics, m -> m IS NULL OR m NOT IN {metrics}) THEN 'metric'
        WHEN exists(filters, f -> f.field IS NULL OR f.field NOT IN {dimensions}
            OR f.operands IS NULL OR size(f.operands) > {MAX_OPERANDS}
            OR arrays_overlap(f.operands, array('NaN', 'Infinity', '-Infinity'))) THEN 'filter'
    END"""
    return derive(normalised_df, reason=reason_sql)


def query_metrics(
    wide_df: DataFrame,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    *,
    time_dimension: str | None = None,
    time_grain: str | None = None,
    filters: Filters | None = None,
    row_limit: int | None = None,
    registry: MetricRegistry = GOVERNED_REGISTRY,
) -> DataFrame:
    """Run one request and return a typed column per dimension and metric, sorted by group.

    Each filter takes one value or a list of values: booleans, numbers, dates, times or strings.
    """
    request_args = dimensions, time_dimension, time_grain, filters, row_limit
    request = MetricRequest.checked(
        wide_df.sparkSession, registry, metrics, *request_args
    )
    result_df = request.evaluate(wide_df, registry)
    if request.group_names:
        result_df = result_df.orderBy(*map(asc_nulls_last, request.groups()))
    return result_df.limit(request.row_limit)


def answer_requests(wide_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return long-format results for a table of requests, logging and skipping invalid ones.

    Requests determine the query plan, so the driver reads them in batches of ``REQUESTS_PER_SCAN``.
    Each batch shares one scan and one aggregation of ``wide_df``, and is materialized before the
    next batch starts.
    """

    def iter_valid_requests() -> Iterator[MetricRequest]:
        for row in validate_requests(requests_df).toLocalIterator():
            if row.reason:
                log.warning(
                    "Metric request %d is rejected for its %s",
                    row.request_id,
                    row.reason,
                )
            else:
                yield MetricRequest.from_row(row)

    result_dfs = [create_literal_df(wide_df.sparkSession, [], _ANSWER_SCHEMA)]
    for batch in batched(iter_valid_requests(), REQUESTS_PER_SCAN):
        result_df = _answer_batch(wide_df, batch)
        result_dfs.append(
            materialize(result_df, "answers")
            if len(batch) == REQUESTS_PER_SCAN
            else result_df
        )
    return union_all(result_dfs[1:] or result_dfs)


def metric_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved request against the governed metrics, dimensions and grains."""
    validated_df = validate_requests(read_input(spark, data_dir, "metric_requests"))
    return validated_df.selectExpr("request_id", "reason IS NULL AS accepted", "reason")


def metric_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid saved request, each with its own metrics, grouping, filters and limit."""
    requests_df = read_input(spark, data_dir, "metric_requests")
    return answer_requests(load_wide_table(spark, data_dir), requests_df)


def _answer_batch(wide_df: DataFrame, requests: Sequence[MetricRequest]) -> DataFrame:
    column_types = _get_column_types(wide_df)
    metrics = list(
        dict.fromkeys(name for request in requests for name in request.metrics)
    )
    group_names = list(
        dict.fromkeys([PERIOD, *(name for r in requests for name in r.dimensions)])
    )
    keys = {name: f"_group_{name}" for name in group_names}

    # An ungrouped request returns one row even if no booking matches its filters.
    ungrouped_ids = [
        request.request_id for request in requests if not request.group_names
    ]
    measures = GOVERNED_REGISTRY.measures_of(metrics)
    subtotals_df = keeping_groups(
        _compute_subtotals(wide_df, requests, keys, measures),
        "request_id",
        ungrouped_ids,
    )
    totals_df = subtotals_df.groupBy("request_id", *keys.values()).agg(
        *map(_merge_subtotals, measures)
    )

    sort_keys = array(
        *(_build_sort_key(key, column_types[name]) for name, key in keys.items())
    )
    with_settings_df = derive(
        totals_df,
        _cells=sort_keys,
        _asked=_lookup_request_settings(requests, group_names),
    )
    sortable_df = derive(
        with_settings_df, _cells="transform(_asked.cells, i -> _cells[i])"
    )
    # The constant bound lets Spark limit each request's rows before the shuffle.
    limited_df = with_row_no(sortable_df, ["request_id"], "_cells").filter(
        f"row_no <= {MAX_ROWS} AND row_no <= _asked.row_limit"
    )
    metric_values = array(
        *(GOVERNED_REGISTRY.value(name).cast("double") for name in metrics)
    )
    return (
        derive(limited_df, _values=map_from_arrays(lit(metrics), metric_values))
        .selectExpr("*", "explode(_asked.metrics) AS metric")
        .selectExpr(
            "request_id",
            "row_no",
            "metric",
            "_cells.text AS group_values",
            "_values[metric] AS metric_value",
        )
    )


def _compute_subtotals(
    wide_df: DataFrame,
    requests: Sequence[MetricRequest],
    keys: Mapping[str, str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Partially aggregate ``measures`` for each request, with nulls in unused grouping keys.

    Requests with the same grouping and distinct counts share one copy of each booking, with a
    bitmask of the requests whose filters it matches. Only the subtotals are exploded per request.
    For a distinct count, the measure's column holds the values still to be counted.
    """
    column_types = _get_column_types(wide_df)
    bits_by_grouping = defaultdict(list)
    for bit, request in enumerate(requests):
        period = request.time_dimension and (request.time_dimension, request.time_grain)
        distinct_measures = frozenset(
            filter(_is_distinct, GOVERNED_REGISTRY.measures_of(request.metrics))
        )
        bits_by_grouping[
            frozenset(request.dimensions), period, distinct_measures
        ].append(bit)
    conditions = [
        build_filter_condition(request.filters, column_types) for request in requests
    ]
    bitmasks = []
    key_exprs = defaultdict(
        list, {keys[name]: [lit(None).cast(column_types[name])] for name in keys}
    )
    for (*_, distinct_measures), bits in bits_by_grouping.items():
        bitmasks.append(
            sum(when(conditions[bit], expr(f"{2**bit}L")).otherwise(0) for bit in bits)
        )
        in_grouping = expr(f"(_keepers & {sum(2**bit for bit in bits)}L) != 0")
        for name, value in requests[bits[0]].groups().items():
            key_exprs[keys[name]].append(when(in_grouping, value))
        for measure in distinct_measures:
            key_exprs[measure.name].append(when(in_grouping, expr(measure.expression)))
    ids_sql = ", ".join(f"{request.request_id}L" for request in requests)
    matching_ids_sql = (
        f"explode(filter(array({ids_sql}), (id, bit) -> getbit(_keepers, bit) = 1))"
    )
    return (
        wide_df.filter(reduce(or_, conditions))
        .withColumn("_keepers", explode(array(*bitmasks)))
        .filter("_keepers != 0")
        .groupBy(
            "_keepers",
            *(coalesce(*exprs).alias(name) for name, exprs in key_exprs.items()),
        )
        .agg(count("*"), *(m.column() for m in measures if not _is_distinct(m)))
        .transform(derive, request_id=matching_ids_sql)
    )


def _merge_subtotals(measure: Measure) -> Column:
    if _is_distinct(measure):
        return replace(measure, expression=measure.name).column()
    if measure.aggregation == "count":
        return expr(f"nvl(sum({measure.name}), 0) AS {measure.name}")
    return measure.summed()


def _is_distinct(measure: Measure) -> bool:
    return measure.aggregation == "count_distinct"


def _lookup_request_settings(
    requests: Sequence[MetricRequest], group_names: Sequence[str]
) -> Column:
    """Look up the row limit, metrics and ``group_names`` indices for each row's request."""
    settings = {
        request.request_id: {
            "row_limit": request.row_limit,
            "metrics": request.metrics,
            "cells": [group_names.index(name) for name in request.group_names],
        }
        for request in requests
    }
    data_type = (
        "map<string, struct<row_limit int, metrics array<string>, cells array<int>>>"
    )
    return typed_literal(settings, data_type)[expr("string(request_id)")]


def _build_sort_key(column: str, data_type: DataType) -> Column:
    """Build a nulls-last sort key struct for any type. Its last field is the value as text."""
    is_exact = isinstance(data_type, (IntegralType, DecimalType))
    return struct(
        *alias_columns(
            missing=f"{column} IS NULL",
            exact=f"CAST({column if is_exact else 'NULL'} AS decimal(22,2))",
            inexact=f"double({column if isinstance(data_type, DoubleType) else 'NULL'})",
            text=format_as_text(col(column), data_type),
        )
    )


def _get_column_types(wide_df: DataFrame) -> dict[str, DataType]:
    return {
        PERIOD: DateType(),
        **{f.name.lower(): f.dataType for f in wide_df.schema.fields},
    }
