"""The model registry: a table with one row per model version, including its preprocessing."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from stayfold.errors import ModelError
from stayfold.features.preprocessing import MISSING_CATEGORY
from stayfold.kernels.trees import Ensemble, ModelInput, Node
from stayfold.sources.files import join
from stayfold.sources.inputs import create_literal_df, read_input
from stayfold.sources.schemas import INPUT_FIELDS, to_ddl
from stayfold.sources.tables import Table

CLASSIFIER = "cancellation_classifier"
REGRESSOR = "price_regressor"

CHAMPION = "champion"
CANDIDATE = "candidate"

# Maximum number of model versions shipped to executors in one pass over the data.
VERSIONS_PER_PASS = 16

# Maps a model name to the version number or alias to use instead of its champion.
Versions = Mapping[str, int | str] | None


@dataclass(frozen=True)
class Model:
    """A model version. The regressor predicts a nightly price; the classifier predicts log-odds."""

    name: str
    ensemble: Ensemble
    version: int = 0
    alias: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Model":
        # A null feature matches only the placeholder category used for nulls during training.
        inputs = tuple(
            ModelInput(
                name,
                feature,
                category,
                fill_value if category in (None, MISSING_CATEGORY) else None,
            )
            for name, feature, category, fill_value in row.inputs
        )
        trees = tuple(tuple(Node(*node) for node in tree) for tree in row.trees)
        ensemble = Ensemble(row.base_value, inputs, trees)
        return cls(row.model_name, ensemble, row.model_version, row.model_alias)

    @property
    def features(self) -> list[str]:
        """The feature table columns required by the model."""
        return list(
            dict.fromkeys(model_input.feature for model_input in self.ensemble.inputs)
        )

    @property
    def input_names(self) -> list[str]:
        return [model_input.name for model_input in self.ensemble.inputs]


class Registry:
    """Look up, register and promote model versions in a registry table."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Registry":
        """Load the latest registry released to ``data_dir``, falling back to ``model_versions``."""
        released_table = get_registry_table(spark, data_dir)
        if released_table.exists():
            return cls(released_table.read())
        return cls(read_input(spark, data_dir, "model_versions"))

    def champion(self, name: str) -> Model:
        """Return the highest version with the champion alias, or the highest if none has it."""
        is_champion = col("model_alias").eqNullSafe(CHAMPION)
        sorted_df = self._named(name).orderBy(is_champion.desc(), desc("model_version"))
        return self._models(name, sorted_df.take(1))[0]

    def find(self, name: str, version_or_alias: int | str) -> Model | None:
        """Return the highest version matching a version number or alias, or None if not found."""
        column = "model_alias" if isinstance(version_or_alias, str) else "model_version"
        matches_df = (
            self._named(name)
            .filter(col(column) == version_or_alias)
            .orderBy(desc("model_version"))
        )
        return next(map(Model.from_row, matches_df.take(1)), None)

    def chosen(self, name: str, versions: Versions) -> Model:
        """Return the version requested in ``versions``, which must exist, or else the champion."""
        if unknown_names := set(versions or ()) - {CLASSIFIER, REGRESSOR}:
            raise ModelError(
                f"There is no model named {', '.join(sorted(unknown_names))}"
            )
        if name not in (versions or ()):
            return self.champion(name)
        if not (model := self.find(name, versions[name])):
            raise ModelError(
                f"The registry holds no version {versions[name]} of {name}"
            )
        return model

    def version_batches(self, name: str) -> Iterator[list[Model]]:
        """Yield all versions in ascending order, loading ``VERSIONS_PER_PASS`` at a time."""
        version_rows = self._named(name).select("model_version").collect()
        for version_numbers in batched(
            sorted(row[0] for row in version_rows) or [0], VERSIONS_PER_PASS
        ):
            rows = (
                self._named(name)
                .filter(col("model_version").isin(*version_numbers))
                .collect()
            )
            yield sorted(self._models(name, rows), key=lambda model: model.version)

    def next_version(self, name: str) -> int:
        return (self._named(name).agg(F.max("model_version")).first()[0] or 0) + 1

    def with_models(self, models: list[Model]) -> "Registry":
        """Return a registry with ``models`` added. A new champion demotes the previous one."""
        promoted_names = [model.name for model in models if model.alias == CHAMPION]
        is_demoted = col("model_name").isin(promoted_names) & (
            col("model_alias") == CHAMPION
        )
        existing_df = self.rows.withColumn(
            "model_alias", when(~is_demoted, col("model_alias"))
        )
        return Registry(
            existing_df.unionByName(to_registry_rows(self.rows.sparkSession, models))
        )

    def with_champion(self, name: str, version: int) -> "Registry":
        """This registry with the champion alias moved to a version that it already holds."""
        target_model = self.chosen(name, {name: version})
        is_target = (col("model_name") == name) & (col("model_version") == version)
        remaining_df = self.rows.filter(~is_target)
        return Registry(remaining_df).with_models(
            [replace(target_model, alias=CHAMPION)]
        )

    def _named(self, name: str) -> DataFrame:
        return self.rows.filter(col("model_name") == name)

    @staticmethod
    def _models(name: str, rows: list[Row]) -> list[Model]:
        if not rows:
            raise ModelError(
                f"The registry holds no version of {name}; train and register one"
            )
        return [Model.from_row(row) for row in rows]


def get_registry_table(spark: SparkSession, root_dir: str) -> Table:
    return Table(spark, join(root_dir, "models", "registry"))


def to_registry_rows(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Convert ``models`` to a DataFrame with the registry schema."""
    rows = [
        {
            "model_key": f"{model.name}/{model.version}",
            "model_name": model.name,
            "model_version": model.version,
            "model_alias": model.alias,
            "base_value": model.ensemble.base_value,
            "inputs": [model_input._asdict() for model_input in model.ensemble.inputs],
            "trees": [
                [node._asdict() for node in tree] for tree in model.ensemble.trees
            ],
        }
        for model in models
    ]
    return create_literal_df(spark, rows, to_ddl(INPUT_FIELDS["model_versions"]))
