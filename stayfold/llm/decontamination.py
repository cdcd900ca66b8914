"""Find documents that contain benchmark items, verbatim or paraphrased.

All corpus and benchmark passages are embedded with latent semantic analysis. Cosine similarity is
computed blockwise between every passage and every benchmark query. An inverted index of the query
words adds excerpts and loose paraphrases with low similarity. Each candidate is then verified
exactly, by computing its longest common subsequence with the item and searching for the answer.
The texts are scanned in place and never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayfold.errors import find_missing_columns
from stayfold.functions.columns import alias_columns
from stayfold.llm.corpus import (
    batch_to_columns,
    map_batches,
    read_table,
    select_texts,
    anti_join_docs,
)
from stayfold.llm.kernels.leak_checks import (
    MatchCriteria,
    BenchmarkItems,
    WordIndex,
    verify_candidates,
    find_similar_pairs,
)
from stayfold.llm.kernels.passages import Passages, hash_to_column
from stayfold.llm.kernels.ragged import lengths_to_offsets, concat_ranges
from stayfold.llm.latent_space import LatentSettings, fit_latent_space
from stayfold.operators.keyed import lookup
from stayfold.sources.inputs import create_literal_df

_LEAK_SCHEMA = """
    doc_id bigint, text_hash bigint, item_id bigint, overlap double, answer_found boolean,
    word bigint"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return one row per row of ``docs``, with a ``contaminated`` flag and the ``leaks`` found."""
    leaks_expr = "sort_array(collect_list((item_id, overlap, answer_found, word)))"
    leaks_by_doc = (
        find_leaks(docs, benchmark, **settings)
        .groupBy("doc_id", "text_hash")
        .agg(*alias_columns(overlap="max(overlap)", leaks=leaks_expr))
    )
    return lookup(
        select_texts(docs).drop("text"), leaks_by_doc, ["doc_id", "text_hash"]
    ).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "nvl(overlap, 0) AS overlap",
        "nvl(leaks, array()) AS leaks",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` not matched by ``find_leaks``, keeping all columns."""
    return anti_join_docs(docs, find_leaks(docs, benchmark, **settings))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    criteria: MatchCriteria = MatchCriteria(),
    latent: LatentSettings = LatentSettings(),
    shard_bytes: int = 1_000_000,
) -> DataFrame:
    """Return the (document, item) pairs that meet ``criteria``.

    The ``word`` column is the approximate word offset of the first match.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. An item longer than 64 words
    matches if any 64-word section does. Items under four words, including null or empty ones, never
    match, as they could occur by chance. Null or empty documents are clean. Duplicate rows in
    either table produce one result, null ids are preserved, and an empty table produces no leaks.

    A benchmark larger than ``shard_bytes`` is split into shards to limit the broadcast size.
    """
    answer_expr = "NULL" if find_missing_columns(benchmark, ["answer"]) else "answer"
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id",
        "make_valid_utf8(nvl(text, '')) AS text",
        f"make_valid_utf8(nvl(string({answer_expr}), '')) AS answer",
    ).distinct()
    total_bytes = items_df.selectExpr(
        "nvl(sum(8 + octet_length(text || answer)), 0)"
    ).first()[0]
    n_shards = math.ceil(total_bytes / shard_bytes)
    texts_df = select_texts(docs)
    shards = (
        items_df.filter(f"pmod(xxhash64(*), {n_shards}) = {i}").toArrow()
        for i in range(n_shards)
    )
    leak_dfs = (_search(texts_df, shard, criteria, latent) for shard in shards)
    return (
        reduce(
            DataFrame.union,
            leak_dfs,
            create_literal_df(docs.sparkSession, [], _LEAK_SCHEMA),
        )
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            *alias_columns(
                overlap="max(overlap)",
                answer_found="max(answer_found)",
                word="min(word)",
            )
        )
    )


def _search(
    texts_df: DataFrame,
    table: pa.Table,
    criteria: MatchCriteria,
    latent: LatentSettings,
) -> DataFrame:
    """Find every passage in ``texts_df`` that matches a benchmark item in ``table``."""
    items = BenchmarkItems(table)
    if not len(items.item_of_query):
        return create_literal_df(texts_df.sparkSession, [], _LEAK_SCHEMA)
    columns = hash_to_column(
        items.words[concat_ranges(*items.queries)], latent.n_columns
    )
    offsets = lengths_to_offsets(items.queries[1])
    space = fit_latent_space(texts_df, (columns, offsets), latent)
    vectors = space.word_vectors()
    queries = np.array(
        [vectors[cols].sum(axis=0) for cols in np.split(columns, offsets[1:-1])]
    )
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (table, space.idf, vectors, queries)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table, idf, vectors, queries = broadcast.value
        items = BenchmarkItems(table)
        index = WordIndex(items, idf) if criteria.min_cosine is None else None
        for batch in batches:
            passages = Passages(batch["text"], latent.n_columns)
            similar_pairs = find_similar_pairs(
                passages.times(vectors), queries, criteria.min_cosine
            )
            for pairs in chain(similar_pairs, index.pairs(passages) if index else ()):
                if leaks := list(
                    verify_candidates(passages, items, pairs, idf, criteria)
                ):
                    leak_cols = {
                        name: [leak[name] for leak in leaks] for name in leaks[0]
                    }
                    yield leak_cols | batch_to_columns(
                        batch.drop_columns("text").take(leak_cols["row"])
                    )

    return map_batches(texts_df, search_partition, _LEAK_SCHEMA)
