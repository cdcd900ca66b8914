"""Input tables for the tests. All names, IDs and corrupt values are synthetic."""

import csv
import io
import itertools
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayfold.metrics.registry import DIMENSIONS, GOVERNED_REGISTRY
from stayfold.sources.schemas import INPUT_FIELDS, RECORD_FIELDS, to_ddl

_numbers = itertools.count(1)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in ``data_dir``. Requires an active Spark session."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_FIELDS[name])))
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), path / "_arriving")
        (path / "_arriving").rename(path / f"{next(_numbers):08d}.parquet")
    return str(data_dir)


def copy_inputs(
    source_dir: str, target_dir: Path, table_names: Iterable[str] = INPUT_FIELDS
) -> str:
    """Copy the given input tables from ``source_dir`` to ``target_dir``."""
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    return write_inputs(target_dir, **tables)


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_booking(booking_id: str | None, created_at: str | None, **overrides) -> dict:
    return {
        "booking_id": booking_id,
        "listing_id": 1,
        "booking_date": date(2024, 6, 1),
        "nights_booked": 2,
        "booking_amount": Decimal(100),
        "cleaning_fee": Decimal(30),
        "service_fee": Decimal(20),
        "booking_status": "confirmed",
        "cancelled_at": None,
        **_make_load_metadata(created_at),
        **overrides,
    }


def make_listing(listing_id: int | None, created_at: str | None, **overrides) -> dict:
    return {
        "listing_id": listing_id,
        "host_id": 1,
        "property_type": "House",
        "room_type": "Entire home",
        "city": "Averlune",
        "country": "Norvany",
        "accommodates": 4,
        "bedrooms": 2,
        "bathrooms": 1.5,
        "price_per_night": Decimal(120),
        **_make_load_metadata(created_at),
        **overrides,
    }


def make_host(host_id: int | None, created_at: str | None, **overrides) -> dict:
    return {
        "host_id": host_id,
        "host_name": "Test Host",
        "is_superhost": False,
        "host_since": date(2020, 1, 1),
        "response_rate": 90.0,
        **_make_load_metadata(created_at),
        **overrides,
    }


def _make_load_metadata(created_at: str | None) -> dict:
    return {"created_at": at(created_at), "load_no": 1, "record_no": next(_numbers)}


def _to_decimals(*amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts]


_NAN, _INFINITY = float("nan"), float("inf")
_EDGE_CASE_TEXTS = ["", " ", "missing", 'a "b", c\\', "tab\tand gap ", "\U0001f3e1 x"]

# Maps each column to (typical values, edge cases).
_VALUE_POOLS = {
    "listing_id": ([1] * 8 + list(range(18)), [999, -1]),
    "host_id": ([1] * 3 + list(range(8)), [999]),
    "nights_booked": ([1, 1, 2, 7], [0, -3, 400]),
    "booking_amount": (
        _to_decimals("80", "133.33", "250.05"),
        _to_decimals("0", "-400", "9999999.99"),
    ),
    "total_amount": (_to_decimals("180.10", "950"), _to_decimals("0", "-1", "0.01")),
    "cleaning_fee": (_to_decimals("25", "40.50", "90"), _to_decimals("0", "-5")),
    "service_fee": (_to_decimals("11.11", "60"), _to_decimals("0", "-0.01")),
    "booking_status": (
        ["confirmed", "confirmed", "cancelled"],
        ["Cancelled", "confirmed ", ""],
    ),
    "property_type": (
        ["Apartment", "Condo", "House"],
        [" House", "Yurt", *_EDGE_CASE_TEXTS],
    ),
    "room_type": (["Entire home", "Private room"], ["private room", "missing"]),
    "city": (
        ["Averlune", "Corvessa", "Élisford", "霧見浜"],
        ["AVERLUNE", "Ａ", *_EDGE_CASE_TEXTS],
    ),
    "country": (["Norvany", "Ulvessia"], ["Norvany  "]),
    "accommodates": ([1, 2, 4, 10], [0, -2]),
    "bedrooms": ([0, 1, 3], [-1, 30]),
    "bathrooms": ([1.0, 1.5, 10.0], [_NAN, _INFINITY]),
    "price_per_night": (
        _to_decimals("60", "99.49", "99.50", "199.50", "310"),
        _to_decimals("0", "-99.50"),
    ),
    "actual_price": (_to_decimals("50", "150", "400"), _to_decimals("0", "-1")),
    "price_per_night_tag": (["LOW", "MEDIUM", "HIGH"], ["low"]),
    "response_rate_band": (["GOOD", "POOR"], ["?"]),
    "host_name": (["Ana Test", "Bo  Test "], _EDGE_CASE_TEXTS),
    "is_superhost": ([True, False], []),
    "host_since": ([date(2019, 5, 5)], []),
    "response_rate": ([60.0, 80.0, 95.0, 95.1, 100.0], [-1.0, 140.0, _NAN, -_INFINITY]),
}
_DATE_STRING_POOL = (
    ["2024-03-10", "02/29/2024", "2024-03-10 02:30:00", "2024-06-01T01:00:00+09:00"],
    [
        "\t2021-12-31T23:30:00.5-01:00 ",
        "2024-02-30",
        "2024-6-1",
        "2024-01-01T24:00:00",
        "soon",
        "",
    ],
)
_REQUEST_VALUE_POOLS = {
    **_VALUE_POOLS,
    "booking_id": (["B1"], []),
    "booking_date": _DATE_STRING_POOL,
    "booking_created_at": _DATE_STRING_POOL,
    "is_superhost": (["TRUE", "f", "1"], [" y\t", "maybe", ""]),
    "response_rate": (
        ["95", " 87.5 % "],
        ["1e1%%", "-4", "+.5", "250.", "NaN", "87,5", "9% %"],
    ),
}


class EdgeCaseMarketplace:
    """Generates random tables with frequent nulls, ties, duplicates and boundary values."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self, bookings: int = 700) -> dict[str, list[dict]]:
        return {
            "raw_bookings": self._staged("bookings", bookings),
            "raw_listings": self._staged("listings", 70),
            "raw_hosts": self._staged("hosts", 30),
            "landing_lines": self._landing_lines(),
            "cancellation_requests": self._requests("cancellation_requests"),
            "price_requests": self._requests("price_requests"),
            "experiment_attempts": self._repeated(
                [self._attempt(n) for n in range(150)]
            ),
            "market_policies": [self._policy(n) for n in range(5)],
            "metric_requests": [self._metric_request(n) for n in range(24)],
        }

    def _draw(self, typical_values: list, edge_cases: list, nulls: float = 0.06):
        sample = self._random.random()
        if sample < nulls:
            return None
        return self._random.choice(
            edge_cases if edge_cases and sample > 0.85 else typical_values
        )

    def _record(self, entity: str, num_ids: int) -> dict:
        """Generate a record on a 15-day grid, so many timestamps tie or are exactly a period apart."""
        choice = self._random.choice
        row = {
            name: self._draw(*_VALUE_POOLS[name])
            for name in RECORD_FIELDS[entity]
            if name in _VALUE_POOLS
        }
        created_at = datetime(2024, 3, 10) + timedelta(
            days=15 * self._random.randint(-24, 18)
        )
        created_at += choice(
            [timedelta(0), timedelta(0), timedelta(hours=2.5), -timedelta.resolution]
        )
        row["created_at"] = self._draw([created_at], [])
        if entity == "bookings":
            is_cancelled = row["booking_status"] == "cancelled"
            row["booking_id"] = self._draw(
                [f"B{self._random.randrange(num_ids)}"], ["b1", "B1 ", ""]
            )
            arrival_date = created_at.date() + timedelta(
                choice([0, 3, 4, 7, 22, 31, 45, 46])
            )
            outlier_dates = [date(1970, 1, 1), date(2029, 12, 29)]
            row["booking_date"] = self._draw([arrival_date], outlier_dates, nulls=0.03)
            cancel_times = [created_at + timedelta(days) for days in (0, 15, 30, 45)]
            before_creation = [created_at - timedelta(1)]
            row["cancelled_at"] = self._draw(
                cancel_times, before_creation, nulls=0.1 if is_cancelled else 0.9
            )
        return row

    def _staged(self, entity: str, count: int) -> list[dict]:
        rows = [self._record(entity, count) for _ in range(count)]
        for row in rows:
            start = datetime(2023, 1, 1)
            scheduled_load = 1 + ((row["created_at"] or start) - start).days // 250
            row |= {
                "load_no": scheduled_load + (self._random.random() < 0.2),
                "record_no": next(_numbers),
            }
        return self._repeated(rows)

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10)
        return self._random.sample(rows, len(rows))

    def _landing_lines(self) -> list[dict]:
        lines = []
        for entity, file_no in itertools.product([*RECORD_FIELDS, "reviews"], range(2)):
            record_type = entity if entity in RECORD_FIELDS else "hosts"
            csv_lines = ["HEADER", *(self._line(record_type) for _ in range(60))]
            source = {"entity": entity, "file_name": f"{entity} {file_no}.csv"}
            lines += [
                source | {"line_no": n, "line_text": text}
                for n, text in enumerate(csv_lines, 1)
            ]
        ids = self._random.sample(range(len(lines)), len(lines))
        return [line | {"line_id": line_id} for line, line_id in zip(lines, ids)]

    def _line(self, entity: str) -> str:
        choice = self._random.choice
        record = self._record(entity, 40)
        record["created_at"] = choice(
            [record["created_at"], datetime(2025, 1, choice([1, 2]))]
        )
        fields = [record[name] for name in RECORD_FIELDS[entity]]
        if self._random.random() < 0.3:
            edge_cases = [
                "1.234",
                "+1",
                "1e2",
                " 1",
                "3000000000",
                "9" * 20,
                "007",
                "2025-02-30",
            ]
            edge_cases += [
                "2025-01-01 24:00:00",
                "2025-01-01T00:00:00",
                "tRuE",
                "1.",
                "-0",
            ]
            fields[self._random.randrange(len(fields))] = choice(edge_cases)
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        malformed = ["", "  ", "\t", line[:-3], f"{line},"]
        malformed += [line.replace(",", ";"), f'"{line}', f"#{line}"]
        return self._draw([line], malformed, nulls=0)

    def _requests(self, table: str) -> list[dict]:
        columns = [name for name in INPUT_FIELDS[table] if name in _REQUEST_VALUE_POOLS]
        return self._repeated(
            [
                {"request_id": request_id, "received_at": datetime(2024, 1, 1)}
                | {
                    name: self._draw(*_REQUEST_VALUE_POOLS[name], nulls=0.02)
                    for name in columns
                }
                for request_id in range(150)
            ]
        )

    def _attempt(self, attempt_id: int) -> dict:
        experiment = self._draw(["a", "b", "never", "one_arm"], ["A"])
        variants = ["control"] if experiment == "one_arm" else ["control", "treatment"]
        return {
            "attempt_id": attempt_id,
            "experiment": experiment,
            "variant_name": self._draw(variants, ["Control"]),
            "attempted_at": datetime(2024, 1, 1),
            "converted": self._draw([experiment != "never", False], []),
        }

    def _policy(self, policy_id: int) -> dict:
        return {
            "policy_id": policy_id,
            "city": self._draw(["Averlune", "Corvessa"], ["Nowhere"], nulls=0.15),
            "start_date": self._draw(
                [date(2024, 3, 10), date(2024, 6, 8)], [date(2030, 1, 1)]
            ),
        }

    def _metric_request(self, request_id: int) -> dict:
        choices = self._random.choices
        filters = [
            {"field": "city", "operands": ["Averlune", None, ""]},
            {"field": " IS_SUPERHOST", "operands": ["FALSE"]},
            {"field": "bathrooms", "operands": ["1.0", "10.0", "1.50"]},
            {"field": "booking_created_at", "operands": ["2024-03-10 02:30:00.000000"]},
            {"field": "price_tier", "operands": []},
        ]
        invalid_filters = [
            [{"field": None, "operands": ["1"]}],
            [{"field": "city", "operands": None}],
        ]
        return {
            "request_id": request_id,
            "metrics": self._draw(
                [choices(list(GOVERNED_REGISTRY.metrics), k=3)],
                [["\tTotal_Bookings "], [None]],
            ),
            "dimensions": self._draw(
                [choices(list(DIMENSIONS), k=size) for size in range(4)], []
            ),
            "time_dimension": self._draw(
                ["booking_date", "booking_created_at", ""], [], nulls=0.3
            ),
            "time_grain": self._draw(["day", "week", "quarter", " YEAR", ""], ["hour"]),
            "filters": self._draw(
                [choices(filters, k=size) for size in (0, 0, 1, 1, 2)], invalid_filters
            ),
            "row_limit": self._draw([1, 7, 1000], [1001]),
        }
