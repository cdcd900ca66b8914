"""Dimension filters that compare against typed literals to enable predicate pushdown."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_string, lit, rpad, upper, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    NumericType,
    TimestampNTZType,
)

from stayfold.errors import MetricError

Operand = str | bool | int | float | Decimal | date
Filters = Mapping[str, Operand | Iterable[Operand]]


def format_as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to the string format used in saved requests and their results."""
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        return upper(text)
    if isinstance(data_type, TimestampNTZType):
        return concat(text.substr(1, 19), lit("."), rpad(text.substr(21, 6), 6, "0"))
    if isinstance(data_type, DoubleType):
        return when(value.isNotNull(), format_string("%.1f", value))
    return text


def as_operands(value: Operand | Iterable[Operand]) -> tuple:
    return (
        tuple(value) if isinstance(value, (list, tuple, set, frozenset)) else (value,)
    )


def build_filter_condition(
    filters: Iterable[tuple[str, tuple]], column_types: Mapping[str, DataType]
) -> Column:
    """Build a predicate requiring each column to equal one of its operands. Nulls never match.

    String operands must match the ``format_as_text`` output exactly. Other operands must match the
    column's data type: a boolean, finite number, date or timestamp.
    """
    conditions = [
        _build_isin_condition(name, column_types[name], operands)
        for name, operands in filters
    ]
    return reduce(and_, conditions, lit(True))


def _build_isin_condition(
    col_name: str, data_type: DataType, operands: tuple
) -> Column:
    text_operands = [operand for operand in operands if isinstance(operand, str)]
    literals = [
        _to_typed_literal(col_name, data_type, operand)
        for operand in operands
        if not isinstance(operand, str)
    ]
    if isinstance(data_type, DoubleType) and text_operands:
        # Many doubles format to the same string, so a single literal cannot represent it.
        return col(col_name).isin(literals) | format_as_text(
            col(col_name), data_type
        ).isin(text_operands)
    for text in text_operands:
        value = lit(text).try_cast(data_type)
        literals.append(when(format_as_text(value, data_type) == text, value))
    return col(col_name).isin(literals)


def _to_typed_literal(col_name: str, data_type: DataType, operand: object) -> Column:
    """Convert ``operand`` to a ``data_type`` literal, or null if the type cannot represent it."""
    match operand, data_type:
        case bool(), BooleanType():
            return lit(operand)
        case datetime(), TimestampNTZType():
            naive_utc = (
                operand.astimezone(UTC).replace(tzinfo=None)
                if operand.tzinfo
                else operand
            )
            return lit(naive_utc.isoformat()).cast(data_type)
        case date(), DateType() if not isinstance(operand, datetime):
            return lit(operand.isoformat()).cast(data_type)
        case int() | float() | Decimal(), NumericType() if not isinstance(
            operand, bool
        ):
            number = Decimal(str(operand))
            if not number.is_finite():
                raise MetricError(
                    f"The filter on {col_name} needs a finite number, not {operand}"
                )
            scale = -number.normalize().as_tuple().exponent
            fits_scale = isinstance(data_type, DoubleType) or scale <= getattr(
                data_type, "scale", 0
            )
            return lit(f"{number.normalize():f}" if fits_scale else None).try_cast(
                data_type
            )
    raise MetricError(
        f"The filter on {col_name} takes {data_type.simpleString()} or text, not {operand!r}"
    )
