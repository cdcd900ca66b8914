"""Spark session defaults and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# One listing can account for a third of all bookings, so always split skewed join partitions.
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and any ``overrides``."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("stayfold").config(map=conf).getOrCreate()


def set_default_conf(spark: SparkSession, key: str, value: str) -> SparkSession:
    """Set a config value on an existing session unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> SparkSession:
    return set_default_conf(spark, FORCE_SKEW_JOIN_SETTING, "true")


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first exception is raised, so none is interrupted midway.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
