"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from stayfold.functions.columns import typed_literal
from stayfold.session import enable_skew_join_optimization
from stayfold.sources.files import escape_glob, join
from stayfold.sources.schemas import INPUT_FIELDS, to_ddl

FILES_PER_BATCH_SETTING = "spark.stayfold.stream.filesPerBatch"
FILES_PER_BATCH = 1000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` (a file or directory) with its declared schema."""
    reader = enable_skew_join_optimization(spark).read.schema(
        to_ddl(INPUT_FIELDS[name])
    )
    return reader.parquet(join(data_dir, f"{name}.parquet"))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` as a file stream with its declared schema."""
    # A plain streaming source path must be a directory; a glob can also match a single file.
    pattern = join(escape_glob(str(data_dir)), f"{{{name}.parquet}}")
    return (
        enable_skew_join_optimization(spark)
        .readStream.schema(to_ddl(INPUT_FIELDS[name]))
        .option("maxFilesPerTrigger", get_files_per_batch(spark))
        .parquet(pattern)
    )


def get_files_per_batch(spark: SparkSession) -> int:
    """Return the maximum files per micro-batch. Remaining files are read in later batches."""
    return int(spark.conf.get(FILES_PER_BATCH_SETTING, str(FILES_PER_BATCH)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals so that evaluating it needs no Python worker."""
    values = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(values))
