"""Look up warehouse tables by name.

Jobs take a data directory. If it contains a built warehouse they read the stored tables, with a
warning if any staged records have not been loaded; otherwise the same tables are derived from the
staged records as part of the job's query plan.
"""

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error

from stayfold.operators.history import as_current_versions
from stayfold.session import run_in_parallel
from stayfold.sources.files import Folder, join
from stayfold.sources.inputs import read_input
from stayfold.sources.scratch import materialize
from stayfold.sources.tables import Table
from stayfold.warehouse import gold
from stayfold.warehouse.ledger import LoadLedger, RecordCounts, delivery_sizes
from stayfold.warehouse.silver import ENTITIES, Entity

log = logging.getLogger(__name__)

BRONZE_TABLES = tuple(f"bronze_{name}" for name in ENTITIES)
SILVER_TABLES = tuple(f"silver_{name}" for name in ENTITIES)
DIMENSION_TABLES = tuple(f"dim_{name}" for name in ENTITIES)
TABLES = (
    *BRONZE_TABLES,
    *SILVER_TABLES,
    "gold_obt",
    *DIMENSION_TABLES,
    "gold_facts",
    "time_spine",
)


class Warehouse(dict[str, Table]):
    """The stored tables under ``root``, in the ``bronze``, ``silver`` and ``gold`` directories."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark = spark
        self.root = root

    def is_built(self) -> bool:
        """Return whether the fact table, which a build writes last, exists."""
        return self["gold_facts"].exists()

    def silver_version(self, as_of: int | None = None) -> str:
        """Return the combined version of the silver tables that the wide table is built from."""
        return " ".join(str(self[name].version(as_of)) for name in SILVER_TABLES)

    def snapshot(
        self, entities: Iterable[Entity], wide_df: DataFrame, step: int | None = None
    ) -> None:
        """Snapshot changes from the wide table into the dimension tables of ``entities``."""
        tasks = [
            partial(
                gold.snapshot_dimension,
                self[f"dim_{entity.name}"],
                entity,
                wide_df,
                step,
            )
            for entity in entities
        ]
        run_in_parallel(self.spark, tasks)

    def __missing__(self, name: str) -> Table:
        match name.split("_", 1):
            case ["landed", _]:
                layer, keys = "staging", []
            case ["bronze", _]:
                layer, keys = "bronze", []
            case ["silver", entity]:
                layer, keys = "silver", [ENTITIES[entity].key]
            case ["dim", entity]:
                layer = "gold"
                keys = [ENTITIES[entity].key, "valid_from"]
            case ["gold", _]:
                layer, keys = "gold", ["booking_id"]
            case _:
                layer, keys = "gold", []
        # Use copy-on-write for the wide and fact tables: they are read far more than updated.
        table = Table(
            self.spark, join(self.root, layer, name), keys, name.startswith("gold_")
        )
        return self.setdefault(name, table)


class Layers(dict[str, DataFrame]):
    """A data directory's tables as DataFrames, from ``raw_bookings`` to ``gold_facts``.

    The raw tables include files landed as loads of the warehouse under ``root``, which defaults to
    the data directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        from_staging: bool = False,
        root: str | None = None,
    ):
        super().__init__()
        self.spark = spark
        self._data_dir = data_dir
        self._warehouse = Warehouse(spark, root or data_dir)
        self._is_stored = not from_staging and self._warehouse.is_built()
        if self._is_stored:
            self._warn_if_stale()

    def delivery_sizes(self, entities: Iterable[str] = ENTITIES) -> RecordCounts:
        return delivery_sizes({name: self[f"raw_{name}"] for name in entities})

    def version(self, name: str) -> str | None:
        """Return the version of a stored table, or ``None`` for a derived table."""
        return self._warehouse[name].version() if self._is_stored else None

    def create_views(self) -> None:
        """Register the staged records and every table as temporary views for ``spark.sql``."""
        for name in (*(f"raw_{entity}" for entity in ENTITIES), *TABLES):
            self[name].createOrReplaceTempView(name)

    def compute_once(
        self, names: Collection[str], columns: Collection[str]
    ) -> "Layers":
        """Materialize the keys and ``columns`` of the named tables for reuse, via ``stored``.

        Downstream layers are still derived as usual. A pruned column raises only if evaluated.
        """
        required_columns = {*columns, *(entity.key for entity in ENTITIES.values())}

        def prune_columns(name: str) -> DataFrame:
            pruned_df = self.stored(name, required_columns)
            error_expr = raise_error(lit(f"A column of {name} was not kept"))
            placeholders = {
                field.name: error_expr.cast(field.dataType)
                for field in self[name].schema
            }
            return pruned_df.withColumns(
                {c: placeholders[c] for c in placeholders if c not in pruned_df.columns}
            )

        self.update(
            zip(
                names,
                run_in_parallel(self.spark, [partial(prune_columns, n) for n in names]),
            )
        )
        return self

    def stored(self, name: str, columns: Collection[str] | None = None) -> DataFrame:
        """Return a table materialized for cheap rereads, limited to matching ``columns`` if given."""
        df = self[name]
        if columns is not None:
            df = df.select(
                *(column for column in df.columns if column.lower() in columns)
            )
        return df if self._is_stored else materialize(df, name)

    def __missing__(self, name: str) -> DataFrame:
        if name.startswith("raw_"):
            df = read_input(self.spark, self._data_dir, name)
            if (
                landed_table := self._warehouse[name.replace("raw", "landed", 1)]
            ).exists():
                df = df.unionByName(landed_table.read())
        elif self._is_stored and name != "time_spine":
            df = self._warehouse[name].read()
        else:
            df = self._derive(name)
        return self.setdefault(name, df)

    def _warn_if_stale(self) -> None:
        folder = Folder(self.spark, self._data_dir)
        staged_entities = [
            name for name in ENTITIES if folder.glob(f"raw_{name}.parquet")
        ]
        ledger = LoadLedger(self.spark, self._warehouse.root)
        if staged_entities and (
            pending_loads := ledger.waiting(self.delivery_sizes(staged_entities))
        ):
            log.warning(
                "The stored warehouse lacks staged records of deliveries %s",
                pending_loads,
            )

    def _derive(self, name: str) -> DataFrame:
        """Derive a table as a full build would, treating all loads as a single batch."""
        match name.split("_", 1):
            case ["bronze", entity]:
                return self[f"raw_{entity}"]
            case ["silver", entity]:
                return ENTITIES[entity].silver(self[f"bronze_{entity}"])
            case ["gold", "obt"]:
                silver_dfs = [self[table] for table in SILVER_TABLES]
                return gold.build_one_big_table(
                    *silver_dfs, spread_like=self["bronze_bookings"]
                )
            case ["dim", entity]:
                dim_df = gold.extract_dimension_rows(ENTITIES[entity], self["gold_obt"])
                return as_current_versions(
                    dim_df.dropDuplicates([ENTITIES[entity].key])
                )
            case ["gold", "facts"]:
                return gold.build_initial_facts(self["gold_obt"])
            case ["time", "spine"]:
                return gold.build_time_spine(self.spark)
        raise KeyError(name)


def load_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current booking joined to its current listing and host."""
    return Layers(spark, data_dir)["gold_obt"]


def load_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each booking."""
    return Layers(spark, data_dir)["silver_bookings"]
