"""Corpus table readers and helpers shared by all text operators.

All operators handle dirty input the same way. Each selects only the columns it needs, so other
columns may have any name. Null text is treated as empty. Rows are keyed by ``doc_id`` and a hash of
the text, so rows with a null or duplicate id are each evaluated on their own text.
"""

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayfold.errors import StayfoldError
from stayfold.llm.kernels.ragged import iter_batch_slices
from stayfold.session import set_default_conf
from stayfold.sources.files import join
from stayfold.sources.scratch import materialize

WORDS_SQL = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
TEXT_HASH_SQL = "xxhash64(coalesce(text, ''))"

# A document key is only two numbers, and the alternative is to shuffle every text, so it is worth
# broadcasting more keys than Spark's general threshold would allow.
BROADCAST_THRESHOLD_SETTING = "spark.stayfold.llm.broadcastVerdicts"
DEFAULT_BROADCAST_THRESHOLD = 1_000_000

# Small enough for a task's arrays to fit in the CPU cache, regardless of Spark's batch size.
_BYTES_PER_BATCH = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise StayfoldError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` as non-null valid UTF-8, and ``extra_cols``."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{TEXT_HASH_SQL} AS text_hash",
        "make_valid_utf8(coalesce(text, '')) AS text",
        *extra_cols,
    )


def held_out(n_folds: int) -> str:
    """Return a SQL predicate for the fold held out from training. Null ids are always held out."""
    return f"coalesce(crc32(string(doc_id)) % {n_folds} = 0, true)"


def anti_join_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no matching key in ``rejected_df``, keeping all columns."""
    return _join_on_doc_keys(docs, rejected_df, "left_anti")


def semi_join_docs(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``anti_join_docs`` would remove."""
    return _join_on_doc_keys(docs, selected_df, "left_semi")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets a limit.

    Several copies of each batch are held off-heap, while executors are sized by their heap.
    """
    set_default_conf(
        df.sparkSession, _BATCH_BYTES_SETTING, str(_BYTES_PER_BATCH * 7 // 4)
    )
    return df


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    heavy: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` on batches split by the size of the text or array column ``heavy``.

    ``func`` yields dicts of columns keyed by name. A row is never split, regardless of its size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_split_batches(batches, heavy)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[list[dict]]], Iterable[list[dict]]],
    schema: str,
    heavy: str = "text",
) -> DataFrame:
    """Run ``map_batches`` with a function that consumes and yields lists of row dicts."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for records in func(batch.to_pylist() for batch in batches):
            yield {name: [record[name] for record in records] for name in column_names}

    return map_batches(df, process_partition, schema, heavy)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def _split_batches(
    batches: Iterator[pa.RecordBatch], heavy: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[heavy].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[heavy]).fill_null(0).to_numpy()
        item_size = max(batch[heavy].nbytes // max(sizes.sum(), 1), 1)
        yield from (
            batch[chunk]
            for chunk in iter_batch_slices(sizes * item_size, _BYTES_PER_BATCH)
        )


def _join_on_doc_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = materialize(keys_df.select("doc_id", "text_hash"), "verdicts")
    hash_matches = xxhash64(coalesce(docs["text"], lit(""))) == keys["text_hash"]
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches
    threshold = int(
        docs.sparkSession.conf.get(
            BROADCAST_THRESHOLD_SETTING, str(DEFAULT_BROADCAST_THRESHOLD)
        )
    )
    # If the texts must be shuffled, a hash join at least avoids sorting them.
    strategy = "broadcast" if keys.count() <= threshold else "shuffle_hash"
    return docs.join(keys.hint(strategy), join_condition, how)
