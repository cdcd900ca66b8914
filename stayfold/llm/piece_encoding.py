"""Distributed SentencePiece encoding and decoding for documents of any size.

Encoding finds the best path through the piece lattice. A large document is split into chunks at
fixed offsets, even mid-word. Each chunk yields a transfer matrix between the pieces that can span
its two boundaries. The max-plus scan selects those pieces, and each chunk is then backtraced
independently on any executor. Single-chunk documents skip the scan and need no shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from stayfold.functions.columns import derive, alias_columns
from stayfold.llm import max_plus
from stayfold.llm.corpus import (
    TEXT_HASH_SQL,
    batch_to_columns,
    map_batches,
    map_records,
    read_table,
    select_texts,
    resolve_tokenizer_path,
)
from stayfold.llm.kernels.byte_grams import find_runs
from stayfold.llm.kernels.piece_lattice import Chunk, Lattice, BoundaryState
from stayfold.llm.kernels.piece_model import SPACE, build_lattice_tables
from stayfold.llm.kernels.ragged import flatten_bytes, to_list_array, lengths_to_offsets
from stayfold.sources.scratch import materialize

MODEL = "piece_bpe_32k.model"

_STATE = "struct<piece int, before int, after int>"
_CHUNK = "sequence bigint, chunk bigint"


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(MODEL)
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    chunk_bytes: int = 32_768,
    fan_in: int = max_plus.FAN_IN,
) -> DataFrame:
    """Encode each row of ``docs`` into ``n_chunks``, ``n_tokens``, ``ids`` and ``round_trip``.

    The ids match SentencePiece's output for the whole text regardless of ``chunk_bytes``, except
    that a unigram model may break ties differently. ``round_trip`` is true if they decode to the
    original text. It is false where the model is lossy: SentencePiece treats U+2581 as a space,
    and without byte fallback emits one unknown id per run of out-of-vocabulary characters. Null or
    empty text produces no tokens. Null and duplicate document ids are preserved, and empty input
    returns no rows.
    """
    tables = _broadcast_model(docs.sparkSession, model_path)
    if chunk_bytes < Lattice(tables.value).shortest_chunk:
        raise ValueError("chunk_bytes is too small for the longest piece of this model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lattice = Lattice(tables.value)
        codec = _PieceCodec(tables.value)
        for batch in batches:
            spans = [
                (codec.normalise(text), BoundaryState(), BoundaryState())
                for text in batch["text"].to_pylist()
            ]
            ids = codec.in_vocabulary(to_list_array(*lattice.trace(spans)))
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}

    texts = select_texts(docs)
    fits_one_chunk = f"octet_length(text) <= {chunk_bytes}"
    schema = "doc_id bigint, ids array<int>, round_trip boolean"
    small_encoded = derive(
        map_batches(texts.filter(fits_one_chunk).drop("text_hash"), encode, schema),
        n_chunks="1",
    )
    chunks = materialize(
        _split_into_chunks(texts.filter(f"NOT {fits_one_chunk}"), tables, chunk_bytes),
        "chunks",
    )
    states = max_plus.compute_boundary_states(
        _compute_transfer_matrices(chunks, tables), fan_in
    )
    ordered_ids_sql = "flatten(sort_array(collect_list((chunk, ids))).ids)"
    reassembled = (
        _backtrace(chunks, states, tables)
        .groupBy("sequence", "doc_id", "text_hash")
        .agg(*alias_columns(n_chunks="int(count(*))", ids=ordered_ids_sql))
    )
    large_encoded = derive(
        _decode(reassembled, tables, traced=True),
        round_trip=f"{TEXT_HASH_SQL} = text_hash",
    )
    columns = [
        "doc_id",
        "n_chunks",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "round_trip",
    ]
    return small_encoded.selectExpr(*columns).union(large_encoded.selectExpr(*columns))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Control, null and unknown ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    token_ids = encoded.selectExpr(
        "doc_id", "CAST(coalesce(ids, array()) AS array<int>) AS ids"
    )
    return _decode(token_ids, _broadcast_model(encoded.sparkSession, model_path)).drop(
        "ids"
    )


class _PieceCodec:
    """Normalises text to bytes for piece matching, and decodes token ids back to text."""

    def __init__(self, tables: dict):
        self._normaliser = SentencePieceProcessor(model_proto=tables["model"])
        self._n_pieces = tables["n_pieces"]
        self._unknown_id = tables["unknown_id"]
        self._spelled = pa.array(
            [*tables["spelled"][: self._n_pieces], b""], pa.large_binary()
        )
        self._prefix = b" " if self.normalise("a").startswith(b" ") else b""

    def normalise(self, text: str) -> bytes:
        return self._normaliser.normalize(text).replace(SPACE, " ").encode()

    def in_vocabulary(self, paths: pa.Array) -> pa.Array:
        """Replace each run of out-of-vocabulary bytes with a single unknown id."""
        flat_ids = paths.flatten().to_numpy()
        keep_mask = flat_ids < self._n_pieces
        if keep_mask.all():
            return paths
        ids = np.where(keep_mask, flat_ids, self._unknown_id)
        offsets = lengths_to_offsets(paths.value_lengths().to_numpy())
        keep_mask[find_runs(~keep_mask, offsets)[0]] = True
        return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, piece_offsets = flatten_bytes(
            self._spelled.take(np.minimum(flat_ids, len(self._spelled) - 1))
        )
        text_offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().to_numpy())
        ].tolist()
        raw_texts = (data[start:end].tobytes() for start, end in pairwise(text_offsets))
        decoded = [
            text.removeprefix(self._prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(decoded, pa.string())


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Broadcast the model's lattice tables, whose size depends only on the vocabulary."""
    return _broadcast_tables(spark.sparkContext, Path(model_path).read_bytes())


@lru_cache(maxsize=2)
def _broadcast_tables(context: SparkContext, model: bytes) -> Broadcast:
    """Broadcast the tables once for reuse across calls, keeping no extra copy on the driver."""
    return context.broadcast(build_lattice_tables(model))


def _split_into_chunks(
    large_docs: DataFrame, tables: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Split texts evenly on character boundaries, listing each chunk's entry and exit states."""

    def split(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        lattice = Lattice(tables.value)
        codec = _PieceCodec(tables.value)
        for doc in chain.from_iterable(batches):
            chunks = lattice.split(Chunk(codec.normalise(doc["text"])), chunk_bytes)
            yield [
                dict(doc, chunk=index, **chunk._asdict())
                for index, chunk in enumerate(chunks)
            ]

    states_schema = f"entries array<{_STATE}>, exits array<{_STATE}>"
    schema = f"{_CHUNK}, doc_id bigint, text_hash bigint, text binary, {states_schema}"
    return map_records(
        derive(large_docs, sequence="monotonically_increasing_id()"), split, schema
    )


def _compute_transfer_matrices(chunks: DataFrame, tables: Broadcast) -> DataFrame:
    def compute_matrices(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        lattice = Lattice(tables.value)
        for batch in batches:
            entries, exits = (
                [
                    tuple(BoundaryState(**state) for state in row[column])
                    for row in batch
                ]
                for column in ("entries", "exits")
            )
            matrices = lattice.transfer(
                [*map(Chunk, (row["text"] for row in batch), entries, exits)]
            )
            yield [
                row | {"matrix": matrix.tolist()}
                for row, matrix in zip(batch, matrices)
            ]

    return map_records(
        chunks, compute_matrices, f"{_CHUNK}, matrix array<array<double>>"
    )


def _backtrace(chunks: DataFrame, states: DataFrame, tables: Broadcast) -> DataFrame:
    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lattice = Lattice(tables.value)
        for batch in batches:
            rows = batch.to_pylist()
            spans = [
                (
                    row["text"],
                    BoundaryState(**row["entry"]),
                    BoundaryState(**row["exit"]),
                )
                for row in rows
            ]
            yield batch_to_columns(batch) | {
                "ids": to_list_array(*lattice.trace(spans))
            }

    join_keys = ["sequence", "chunk"]
    with_states = chunks.repartition(*join_keys).join(states, join_keys)
    with_states = derive(with_states, entry="entries[entry]", exit="exits[exit]").drop(
        "entries", "exits"
    )
    return map_batches(
        with_states, trace, f"{_CHUNK}, doc_id bigint, text_hash bigint, ids array<int>"
    )


def _decode(encoded: DataFrame, tables: Broadcast, traced: bool = False) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, first mapping them to the vocabulary if ``traced``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = _PieceCodec(tables.value)
        for batch in batches:
            ids = codec.in_vocabulary(batch["ids"]) if traced else batch["ids"]
            yield batch_to_columns(batch) | {"ids": ids, "text": codec.decode(ids)}

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in encoded.dtypes)
    return map_batches(encoded, decode, f"{input_schema}, text string", heavy="ids")
