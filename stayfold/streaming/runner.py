"""Start streaming queries, checkpointed alongside their tables, and await termination.

By default a query processes the available data and stops, resuming from its checkpoint on the next
run. If ``spark.stayfold.stream.interval`` is set, for example to ``1 minute``, it keeps running.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayfold.errors import OutOfOrderError
from stayfold.sources.files import Folder, join
from stayfold.sources.scratch import resolve_output_dir

TRIGGER_INTERVAL_SETTING = "spark.stayfold.stream.interval"


def resolve_stream_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the directory of a job's tables and checkpoints. Only move or delete them together."""
    folder = join(resolve_output_dir(spark, output_dir), "streams", job_name)
    if (
        Folder(spark, folder).glob("*")
        and not Folder(spark, join(folder, "checkpoints")).exists()
    ):
        raise OutOfOrderError(
            f"{folder} has tables but no checkpoints, and would skip new batches"
        )
    return folder


def append_streams(
    streams: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Append each stream exactly once to the Parquet table of the same name; return the tables."""
    _await_queries(
        [
            _create_stream_writer(df, folder, name)
            .format("parquet")
            .start(join(folder, name))
            for name, df in streams.items()
        ]
    )
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(join(folder, name))
        for name, df in streams.items()
    }


def for_each_batch(
    rows: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each micro-batch and its id. A restart may replay the last one."""
    _await_queries(
        [
            _create_stream_writer(rows, folder, "batches")
            .foreachBatch(process_batch)
            .start()
        ]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while several tables are updated from it, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_stream_writer(rows: DataFrame, folder: str, name: str) -> DataStreamWriter:
    interval = rows.sparkSession.conf.get(TRIGGER_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = join(folder, "checkpoints", name)
    return rows.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
