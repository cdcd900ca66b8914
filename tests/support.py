"""Run cross-check SQL in DuckDB, and compare tables whatever their row order."""

import math
import re
import tomllib
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stayfold.crosscheck import statements, steps_of
from stayfold.sources.schemas import INPUT_FIELDS
from stayfold.sources.tables import Table

RESULT_TYPES = tomllib.loads((Path(__file__).parent / "result_types.toml").read_text())


class Expected:
    """What the cross-check statements give for a data folder. Each is computed once."""

    def __init__(self, data_dir: str | Path):
        self._connection = duckdb.connect(config={"temp_directory": ""})
        for name in INPUT_FIELDS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self._connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM '{files}'"
                )

    def __getitem__(self, name: str) -> pa.Table:
        for step in steps_of(name):
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {statements()[step]}"
            )
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._connection.sql(sql))

    def check(self, name: str, result: DataFrame) -> None:
        """Assert that ``result`` holds exactly the rows of the statement ``name``."""
        found = differences(result.toArrow(), self[name])
        assert not found, f"{name}: {found}"


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """How two tables differ, or empty text if they don't. Doubles may differ in the last digits."""
    if sorted(actual.column_names) != sorted(expected.column_names):
        return f"columns {actual.column_names} instead of {expected.column_names}"
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    got = _sorted_rows(actual, names)
    wanted = _sorted_rows(expected, names)
    unequal = [(a, b) for a, b in zip(got, wanted) if not all(map(_same, a, b))]
    if len(got) == len(wanted) and not unequal:
        return ""
    return f"{len(got)} rows for {len(wanted)}, {len(unequal)} unequal: {unequal[:2]} in {names}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    found = differences(actual.toArrow(), expected.toArrow())
    assert not found, found


def assert_result_types(job: str, found: list[tuple[str, str]]) -> None:
    wanted = StructType.fromDDL(RESULT_TYPES[job])
    assert dict(found) == {
        field.name: field.dataType.simpleString() for field in wanted
    }


def scans_of(rows: DataFrame, column: str) -> int:
    """How many of the plan's file scans read ``column``."""
    scans = re.findall(r"FileScan \S+ \S+", physical_plan(rows))
    return sum(f"{column}#" in scan for scan in scans)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """The ``columns`` of ``rows`` as tuples, sorted with nulls first."""
    return [tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()]


def physical_plan(rows: DataFrame) -> str:
    """The plan as text; after ``rows.collect()``, as adaptive execution left it."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at(table_name: str, step: int | None = None) -> Iterator[None]:
    """Make the enclosed job die just before it writes ``step`` to the named table."""
    write = Table._write

    def write_or_stop(
        table: Table, rows: DataFrame, kind: str, own_step: int | None, *rest
    ):
        if table.path.endswith(f"/{table_name}") and own_step == step:
            raise RuntimeError("stopped by the test")
        return write(table, rows, kind, own_step, *rest)

    with patch.object(Table, "_write", write_or_stop):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    def order(row: tuple) -> list[str]:
        return [
            f"{cell + 0.0:.6e}" if isinstance(cell, float) else repr(cell)
            for cell in row
        ]

    return sorted(zip(*(table[name].to_pylist() for name in names)), key=order)


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
