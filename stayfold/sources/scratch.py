"""Scratch storage in the directory shared by all executors.

Intermediate results are written there as Parquet. This truncates lineage in a way that survives
executor loss, and lets later passes read only the columns they need.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stayfold.errors import StayfoldError
from stayfold.sources.files import Folder, join

_SETUP_LOCK = threading.Lock()
_SCOPED_TEMP_DIR: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for Spark's own checkpoints too.

    Only a session on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise StayfoldError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = _create_subdir(
                spark, f"file://{tempfile.gettempdir()}", "session"
            )
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that lasts until the application exits."""
    return _create_subdir(spark, get_shared_dir(spark), purpose)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return str(output_dir) if output_dir else create_scratch_dir(spark, "output")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, so reusing it does not recompute it."""
    spark = df.sparkSession
    parent_dir = _SCOPED_TEMP_DIR.get() or get_shared_dir(spark)
    path = join(_create_subdir(spark, parent_dir, purpose), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results this thread wrote with ``materialize`` inside the block."""
    path = join(get_shared_dir(spark), f"stayfold-step-{uuid.uuid4().hex}")
    with Folder(spark, path).created_for_now():
        token = _SCOPED_TEMP_DIR.set(path)
        try:
            yield
        finally:
            _SCOPED_TEMP_DIR.reset(token)


def _create_subdir(spark: SparkSession, parent_dir: str, purpose: str) -> str:
    path = join(parent_dir, f"stayfold-{purpose}-{uuid.uuid4().hex}")
    Folder(spark, path).create_until_exit()
    return path
