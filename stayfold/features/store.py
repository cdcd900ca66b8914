"""The feature table shared by both models for training and scoring."""

from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from stayfold.errors import find_missing_columns, require_columns
from stayfold.features import split, trailing
from stayfold.features.engineering import (
    DATE_INPUTS,
    ENGINEERED_FEATURES,
    with_engineered_features,
)
from stayfold.features.trailing import TRAILING_FEATURES
from stayfold.functions.columns import derive
from stayfold.operators.keyed import lookup, semi_join
from stayfold.quality.audits import split_by_outcome_time
from stayfold.session import run_in_parallel
from stayfold.sources.files import join
from stayfold.sources.scratch import materialize, resolve_output_dir
from stayfold.sources.tables import Table
from stayfold.warehouse.catalog import Layers, Warehouse

PASSTHROUGH_COLUMNS = (
    *DATE_INPUTS,
    "total_amount",
    "cleaning_fee",
    "service_fee",
    "price_per_night",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "property_type",
    "room_type",
    "city",
    "price_per_night_tag",
    "response_rate_band",
)
FEATURE_TABLE_COLUMNS = (
    "booking_id",
    "listing_id",
    "split_name",
    "is_cancelled",
    *PASSTHROUGH_COLUMNS,
    *ENGINEERED_FEATURES,
    *TRAILING_FEATURES,
)

_TIMELINE_COLUMNS = (
    "booking_id",
    "listing_id",
    "booking_status",
    "booking_created_at",
    "cancelled_at",
)
_SOURCE_COLUMNS = tuple(
    dict.fromkeys(
        (*_TIMELINE_COLUMNS, *PASSTHROUGH_COLUMNS, "is_superhost", "response_rate")
    )
)
_NULL_DATE_EXPRS = {
    "booking_date": "date(NULL)",
    "booking_created_at": "CAST(NULL AS timestamp_ntz)",
}


class FeatureStore:
    """Booking features built from a wide table. Materialize it first, as it is read repeatedly.

    Bookings with a missing or invalid cancellation time are ``quarantined``: they get no features
    and are excluded from other bookings' history. With ``strict``, a missing date column raises.
    If given, ``stored`` is a feature table precomputed from the same wide table and is reused.
    """

    def __init__(
        self,
        wide_df: DataFrame,
        *,
        strict: bool = False,
        stored: DataFrame | None = None,
    ):
        self._stored = stored
        if strict:
            require_columns(wide_df, DATE_INPUTS, "the lead time of a booking")
        null_exprs = {
            name: _NULL_DATE_EXPRS[name]
            for name in find_missing_columns(wide_df, DATE_INPUTS)
        }
        self._wide = derive(
            wide_df.toDF(*(name.lower() for name in wide_df.columns)), **null_exprs
        )
        self.usable, self.quarantined = split_by_outcome_time(
            self._wide, "booking_created_at"
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        columns: Collection[str] | None = _SOURCE_COLUMNS,
        *,
        strict: bool = False,
    ) -> "FeatureStore":
        """Load a store from the wide table, reading whichever ``columns`` exist (all if None)."""
        layers = Layers(spark, data_dir)
        table = get_feature_table(spark, data_dir)
        source_version = layers.version("gold_obt")
        is_current = (
            columns == _SOURCE_COLUMNS
            and source_version
            and table.made_from() == source_version
        )
        stored_df = table.read() if is_current else None
        return cls(layers.stored("gold_obt", columns), strict=strict, stored=stored_df)

    @property
    def set_aside(self) -> DataFrame:
        """The quarantined bookings, projected to the quarantine table's schema."""
        return self.quarantined.select(*_TIMELINE_COLUMNS, "problem")

    def rows(
        self,
        needed: Collection[str] = FEATURE_TABLE_COLUMNS,
        *,
        only_test: bool = False,
    ) -> DataFrame:
        """Return valid bookings with their label and features, optionally only the test split.

        The split and the trailing features require extra passes, so they are computed only if
        ``needed``. Trailing features always use the full history, regardless of the split.
        """
        df = self.usable
        predicate = "split_name = 'test'" if only_test else "true"
        if self._stored is not None:
            return self._stored.filter(predicate)
        if only_test or "split_name" in needed:
            df = df.withColumn("split_name", self._split_name)
        return _with_features(df, needed, predicate)

    def rows_named_in(
        self, requested_df: DataFrame, needed: Collection[str]
    ) -> DataFrame:
        """Return ``rows`` for the IDs in ``requested_df``, using other bookings only as history."""
        if self._stored is not None:
            return semi_join(self._stored, requested_df, ["booking_id"])
        ids_df = requested_df.selectExpr("booking_id", "true AS _named").distinct()
        df = materialize(lookup(self.usable, ids_df, ["booking_id"]), "named-bookings")
        if "split_name" in needed:
            df = df.withColumn("split_name", self._split_name)
        return _with_features(df, needed, "_named").drop("_named")

    def publish(
        self, features_df: DataFrame, root: str, name: str, made_from: str | None = None
    ) -> DataFrame:
        """Write the feature and quarantine tables under ``root`` and return the features."""
        spark = features_df.sparkSession
        write_tasks = [
            partial(
                get_feature_table(spark, root, name).publish,
                features_df,
                made_from=made_from,
            ),
            partial(
                get_feature_table(spark, root, f"{name}_quarantine").publish,
                self.set_aside,
            ),
        ]
        return run_in_parallel(spark, write_tasks)[0]

    @cached_property
    def _split_name(self) -> Column:
        return split.split_name(self._wide)


def get_feature_table(
    spark: SparkSession, root: str, name: str = "booking_features"
) -> Table:
    return Table(spark, join(root, "features", name))


def booking_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the feature table with each booking's point-in-time and engineered features."""
    source_version = Warehouse(spark, data_dir)["gold_obt"].version()
    store = FeatureStore.load(spark, data_dir, strict=strict)
    features_df = store.rows().select(*FEATURE_TABLE_COLUMNS)
    return store.publish(
        features_df,
        resolve_output_dir(spark, output_dir),
        "booking_features",
        source_version,
    )


def trailing_listing_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the listing's bookings and cancellations in the 30 days before each booking."""
    store = FeatureStore.load(spark, data_dir, _TIMELINE_COLUMNS)
    history_df = trailing.with_listing_history(store.usable)
    features_df = history_df.select("booking_id", "listing_id", *TRAILING_FEATURES)
    return store.publish(
        features_df, resolve_output_dir(spark, output_dir), "trailing_listing_features"
    )


def trailing_60d_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing's trailing 60-day and 30-day cancellation rates for each booking."""
    bookings = FeatureStore.load(spark, data_dir, _TIMELINE_COLUMNS).usable
    return trailing.with_listing_history(bookings, periods=(30, 60)).select(
        "booking_id",
        *trailing.get_listing_feature_names(60),
        "trailing_30d_cancellation_rate",
    )


def trailing_host_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute host and city activity in the 30 days before each booking was created."""
    columns = (*_TIMELINE_COLUMNS, "booking_date", "host_id", "city")
    return trailing.compute_host_and_city_history(
        FeatureStore.load(spark, data_dir, columns).usable
    )


def _with_features(rows: DataFrame, needed: Collection[str], wanted: str) -> DataFrame:
    if any(name in needed for name in TRAILING_FEATURES):
        rows = trailing.with_listing_history(rows, wanted=wanted)
    else:
        rows = rows.filter(wanted)
    labelled_df = derive(rows, is_cancelled="if(booking_status = 'cancelled', 1, 0)")
    return with_engineered_features(labelled_df)
