"""Helpers for building named columns from SQL expressions or Column objects."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def derive(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace one column per keyword argument. Designed for ``DataFrame.transform``."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in expressions.items()
        }
    )


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to an array, map or struct literal of type ``data_type``."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
