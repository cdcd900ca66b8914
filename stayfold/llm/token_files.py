"""Write a corpus as a single stream of bit-packed token ids, with random-access reads.

A store is a directory with two parts:

- ``ids/*.bin``: blocks of token ids, packed LSB first at the minimum bit width for the vocabulary.
  Each block is byte-aligned and contains whole documents, each terminated by the EOS token.
- ``blocks/``: a Parquet index with each block's file and byte offset, its ``start`` in the stream,
  and the ids and lengths of its documents.

Each task attempt writes its own file, and readers only use files listed in the index. Failed or
retried tasks therefore have no effect, and writing the index commits the store.
"""

import math
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get
from tokenizers import Tokenizer

from stayfold.errors import StayfoldError
from stayfold.functions.columns import derive, typed_literal
from stayfold.llm.corpus import (
    map_batches,
    read_table,
    select_texts,
    resolve_tokenizer_path,
)
from stayfold.llm.kernels.bitpack import get_bit_width, get_byte_range, pack, unpack
from stayfold.llm.kernels.byte_level import TextEncoder, splits_at_words
from stayfold.llm.kernels.ragged import to_list_array, lengths_to_offsets
from stayfold.sources.files import Folder, join
from stayfold.sources.scratch import materialize, resolve_output_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_TOKENS_PER_TASK = 2**24
_BLOCK_SCHEMA = """
    task int, start bigint, n_tokens bigint, file string, byte_offset bigint, bits int,
    doc_ids array<bigint>, lengths array<bigint>"""
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def packed_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to the ``tokens`` store and return their offsets and checksums."""
    store_path = join(resolve_output_dir(spark, output_dir), "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path(TOKENIZER),
    )
    return read_documents(spark, store_path, with_ids=False)


def write_tokens(
    docs_df: DataFrame, store_path: str, tokenizer_path: str, end_id: int = END_ID
) -> None:
    """Tokenize each document in full into a new store, in ascending ``doc_id`` order.

    Null or empty text is encoded as just the EOS token, ``end_id``. Null ids sort first, and ties
    are broken by text hash. Duplicate rows are kept, and empty input produces an empty store.
    ``store_path`` must be accessible to both Spark and PyArrow, e.g. HDFS, S3 or a shared mount.
    """
    spark = docs_df.sparkSession
    if Folder(spark, join(store_path, "blocks")).glob("*.parquet"):
        raise StayfoldError(f"{store_path} already holds tokens")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = get_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    by_word = splits_at_words(tokenizer_json)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    ids_uri = _resolve_ids_path(spark, store_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        output = None
        file_name = f"{partition_id:06}-{uuid.uuid4().hex}.bin"
        with ExitStack() as stack:
            for batch in batches:
                if output is None:
                    encode = TextEncoder(tokenizer_bc.value, by_word)
                    fs, path = FileSystem.from_uri(ids_uri)
                    fs.create_dir(path)
                    output = stack.enter_context(
                        fs.open_output_stream(f"{path}/{file_name}")
                    )
                ids, offsets = encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                block = {
                    "task": partition_id,
                    "start": start,
                    "n_tokens": len(ids),
                    "bits": bit_width,
                }
                block |= {"file": file_name, "byte_offset": output.tell()}
                block |= {
                    "doc_ids": batch["doc_id"].to_pylist(),
                    "lengths": np.diff(offsets) + 1,
                }
                output.write(pack(ids, bit_width))
                start += len(ids)
                yield {column: [value] for column, value in block.items()}

    sort_keys = ["doc_id", "text_hash"]
    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks_df = _with_global_offsets(
        materialize(map_batches(sorted_df, write_partition, _BLOCK_SCHEMA), "blocks")
    )
    index_df = derive(
        blocks_df, first_doc_id="array_min(doc_ids)", last_doc_id="array_max(doc_ids)"
    )
    index_df.write.mode("append").parquet(join(store_path, "blocks"))


def read_documents(
    spark: SparkSession,
    store_path: str,
    doc_ids: Sequence[int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return each document's ``start`` offset, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    The checksum is computed over the token ids as little-endian 32-bit integers. If ``doc_ids`` is
    given, only the byte ranges of those documents are read.
    """
    blocks_df = derive(spark.read.parquet(join(store_path, "blocks")), skip="0L")
    if doc_ids is not None:
        min_id = min(doc_ids, default=0)
        max_id = max(doc_ids, default=0)
        blocks_df = (
            blocks_df.filter(f"first_doc_id <= {max_id} AND last_doc_id >= {min_id}")
            .selectExpr("*", "posexplode(doc_ids) AS (at, doc_id)")
            .filter(col("doc_id").isin(*doc_ids))
            .transform(
                derive,
                skip="aggregate(slice(lengths, 1, at), 0L, (sum, length) -> sum + length)",
                n_tokens="lengths[at]",
                doc_ids="array(doc_id)",
                lengths="array(lengths[at])",
            )
        )
    return _read_runs(blocks_df, store_path, with_ids)


def read_range(
    spark: SparkSession, store_path: str, start: int, count: int
) -> DataFrame:
    """Read ``count`` tokens from offset ``start``, as contiguous runs with ``start`` and ``ids``.

    Only the required bytes are read. The range is truncated at the end of the stream.
    """
    end = start + count
    runs_df = (
        spark.read.parquet(join(store_path, "blocks"))
        .filter(f"start < {end} AND start + n_tokens > {start} AND {count} > 0")
        .transform(
            derive, skip=f"greatest({start} - start, 0)", doc_ids="array(bigint(NULL))"
        )
        .transform(derive, n_tokens=f"least(n_tokens, {end} - start) - skip")
        .transform(derive, lengths="array(n_tokens)")
    )
    return _read_runs(runs_df, store_path, with_ids=True).select("start", "ids")


def _resolve_ids_path(spark: SparkSession, store_path: str) -> str:
    """Return a PyArrow-compatible URI for the store's ``ids`` directory."""
    return re.sub("^s3a:", "s3:", Folder(spark, join(store_path, "ids")).uri())


def _with_global_offsets(blocks_df: DataFrame) -> DataFrame:
    """Convert partition-local block offsets to global ones via a prefix sum of partition totals."""
    totals = dict(blocks_df.groupBy("task").sum("n_tokens").collect())
    offsets = accumulate(
        (totals.get(task, 0) for task in range(max(totals, default=0))), initial=0
    )
    start = get(typed_literal(list(offsets), "array<bigint>"), "task") + col("start")
    return derive(blocks_df, start=start).drop("task")


def _read_runs(runs_df: DataFrame, store_path: str, with_ids: bool) -> DataFrame:
    """Read ``n_tokens`` ids from offset ``skip`` in each block and split them by ``lengths``."""
    spark = runs_df.sparkSession
    ids_uri = _resolve_ids_path(spark, store_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(ids_uri)
        for run in (run for batch in batches for run in batch.to_pylist()):
            range_args = run["skip"], run["n_tokens"], run["bits"]
            offset, size = get_byte_range(*range_args)
            with fs.open_input_file(f"{path}/{run['file']}") as source:
                data = source.read_at(size, run["byte_offset"] + offset)
            if len(data) < size:
                raise EOFError(f"{run['file']} is shorter than its blocks")
            ids, offsets = unpack(data, *range_args), lengths_to_offsets(run["lengths"])
            yield {
                "doc_id": run["doc_ids"],
                "start": run["start"] + run["skip"] + offsets[:-1],
                "n_tokens": run["lengths"],
                "ids_crc32": [
                    zlib.crc32(tokens) for tokens in np.split(ids, offsets[1:-1])
                ],
                "ids": to_list_array(ids.view(np.int32), offsets),
            }

    # Size partitions by token count, since the index is tiny compared to the data it references.
    total_tokens = runs_df.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / _TOKENS_PER_TASK),
    )
    schema = _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    return map_batches(
        runs_df.repartition(num_partitions), read_partition, schema, heavy="lengths"
    )
