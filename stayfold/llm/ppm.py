"""Score texts with byte-level prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts with next-byte counts. A byte is coded in its longest context.
If it was never seen there, an escape backs off to the next shorter context, excluding the bytes
already ruled out. Escape probabilities are estimated with method C (Moffat, 1990).

The counts cover all training text and stay in DataFrames, so the model scales with the corpus.
Only a bounded table of the most frequent entries, which are also the hot keys, is broadcast; the
rest are joined. Without a model, a text can be scored adaptively using counts from its own prefix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayfold.functions.columns import derive, alias_columns
from stayfold.llm.corpus import (
    batch_to_columns,
    held_out,
    map_batches,
    read_table,
    select_texts,
)
from stayfold.llm.kernels.adaptive_ppm import compute_adaptive_scores
from stayfold.llm.kernels.byte_grams import (
    MAX_ORDER,
    extract_ngrams,
    to_lowercase_bytes,
    sum_scores_and_find_misses,
    split_words,
)
from stayfold.llm.kernels.ragged import to_list_array
from stayfold.operators.keyed import lookup
from stayfold.operators.skew import attach
from stayfold.sources.scratch import materialize

FOLDS = 10
SMOOTHING = 0.1

_MAX_BROADCAST_WORD_LENGTH = 32
_MAX_RESTART_BYTES = 2**24
_PARTIAL_SCHEMA = """
    doc_id bigint, n_bytes bigint, n_tokens bigint, score double, word_score double,
    rare_grams array<bigint>, rare_words array<binary>"""


@dataclass(frozen=True)
class LanguageModel:
    """Materialized corpus ``counts``: the frequency ``n`` of each ``gram`` or ``word``.

    A gram packs ``order`` context bytes and the next byte into one integer. The table can be
    saved, and counts from different corpora can be merged by summing.
    """

    order: int
    counts: DataFrame

    @property
    def grams(self) -> DataFrame:
        return self.counts.where("gram IS NOT NULL").select("gram", "n")

    @property
    def words(self) -> DataFrame:
        """Word counts, with the end-of-text marker stored as the empty word."""
        return self.counts.where("word IS NOT NULL").select("word", "n")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents not ``held_out`` and return every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, train_model(docs.where(f"NOT {held_out(FOLDS)}")))
    return scores.selectExpr(
        "doc_id", f"{held_out(FOLDS)} AS held_out", *scores.columns[1:]
    )


def train_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Count byte n-grams and words in ASCII-lowercased ``docs``, including duplicate rows."""
    _check_order(order)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            text = to_lowercase_bytes(batch["text"])
            grams, n = np.unique(extract_ngrams(*text, order)[0], return_counts=True)
            yield {"gram": grams, "word": pa.nulls(len(n), pa.binary()), "n": n}
            words, n = pc.value_counts(split_words(*text)[0]).flatten()
            yield {"gram": pa.nulls(len(n), pa.int64()), "word": words, "n": n}

    partial_counts = map_batches(
        select_texts(docs).select("text"),
        count_terms,
        "gram bigint, word binary, n bigint",
    )
    counts = partial_counts.groupBy("gram", "word").agg(*alias_columns(n="sum(n)"))
    return LanguageModel(order, materialize(counts, "counts"))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    shared_grams: int = 1_000_000,
    shared_words: int = 250_000,
) -> DataFrame:
    """Score each row of ``docs`` with the PPM model and the unigram baseline.

    ``score`` is the log10 probability of the bytes, and ``base_score`` that of the words under
    additive smoothing. Both include the end-of-text marker, which is all that is scored for null
    or empty text. ``n_known`` of the ``n_tokens`` occur among the model's ``train_tokens``.
    An empty model is uniform over all 256 symbols. Null and duplicate ids are preserved, and empty
    input returns no rows. ``shared_grams`` and ``shared_words`` limit the broadcast size without
    affecting results.
    """
    train_tokens, vocab_size = model.words.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    word_scores = derive(model.words, score=f"log10(n + {SMOOTHING}D)")
    context_total_sql = "sum(n + 1) OVER (PARTITION BY shiftright(gram, 8))"
    seen_grams = derive(model.grams, score=f"log10(n / {context_total_sql})")
    short_words = word_scores.where(f"length(word) <= {_MAX_BROADCAST_WORD_LENGTH}")
    frequent_terms = _collect_most_frequent(
        seen_grams, shared_grams
    ), _collect_most_frequent(short_words, shared_words)
    partial_scores = _score_frequent_terms(docs, model.order, *frequent_terms)
    partial_scores = materialize(
        derive(partial_scores, row="monotonically_increasing_id()"), "scores"
    )

    rare_grams = partial_scores.selectExpr("row", "explode(rare_grams) AS gram")
    gram_scores = materialize(
        compute_log_probabilities(rare_grams.select("gram").distinct(), model), "scores"
    )
    rare_words = partial_scores.selectExpr("row", "explode(rare_words) AS word")
    rare_scores = (
        attach(rare_words, word_scores, "word", spread_by="row")
        .selectExpr(
            "row",
            f"nvl(score, log10({SMOOTHING}D)) AS word_score",
            "n IS NULL AS unknown",
        )
        .unionByName(
            attach(rare_grams, gram_scores, "gram", spread_by="row"),
            allowMissingColumns=True,
        )
        .groupBy("row")
        .agg(
            *alias_columns(
                rest="sum(score)",
                word_rest="sum(word_score)",
                unknown="count_if(unknown)",
            )
        )
    )
    log_normaliser = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return (
        lookup(partial_scores.drop("rare_grams", "rare_words"), rare_scores, ["row"])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - nvl(unknown, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"word_score + nvl(word_rest, 0) - n_tokens * {log_normaliser!r}D AS base_score",
            "score + nvl(rest, 0) AS score",
            "n_bytes",
        )
        .transform(_with_bits_per_byte)
    )


def score_adaptively(
    docs: DataFrame, order: int = 4, restart_bytes: int = 2**18
) -> DataFrame:
    """Compute a ``score`` for each row of ``docs`` with an adaptive model of that text alone.

    This measures compressibility: ``bits_per_byte`` is low for repetitive text and high for noise.
    It needs no training and no shuffle. The model resets every ``restart_bytes``, as a compressor
    does at its memory limit. Null or empty text costs 8 bits, for the end-of-text marker. Null
    and duplicate ids are preserved, and empty input returns no rows.
    """
    _check_order(order)
    if not 1 <= restart_bytes <= _MAX_RESTART_BYTES:
        raise ValueError(f"restart_bytes must be from 1 to {_MAX_RESTART_BYTES}")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            data, offsets = to_lowercase_bytes(batch["text"])
            scores = compute_adaptive_scores(
                *extract_ngrams(data, offsets, order), order, restart_bytes
            )
            yield {
                "doc_id": batch["doc_id"],
                "score": scores,
                "n_bytes": np.diff(offsets),
            }

    schema = "doc_id bigint, score double, n_bytes bigint"
    return _with_bits_per_byte(
        map_batches(select_texts(docs).drop("text_hash"), score_batches, schema)
    )


def build_context_trie(model: LanguageModel) -> DataFrame:
    """Build a trie with one row per ``node``: a context of any length, prefixed by a sentinel bit.

    Each row holds the next-symbol ``counts`` and their ``total``. ``excluded`` is the total count
    of the same symbols in the context that is one byte shorter.
    """
    edges = (
        model.grams.selectExpr(
            "gram", "n", f"explode(sequence(0, {model.order})) AS level"
        )
        .groupBy("level", expr(f"{_suffix_key_sql('gram', 'level + 1')} AS edge"))
        .agg(*alias_columns(n="sum(n)"))
        .transform(
            derive,
            shorter=f"sum(n) OVER (PARTITION BY {_suffix_key_sql('edge', 'level')})",
        )
    )
    counts_sql = "map_from_entries(collect_list((edge & 255, n)))"
    return edges.groupBy(expr("shiftright(edge, 8) AS node")).agg(
        *alias_columns(counts=counts_sql, total="sum(n)", excluded="sum(shorter)")
    )


def compute_log_probabilities(grams: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each distinct ``gram`` as the log10 probability of its last byte given its context.

    Any symbol seen in a context is also seen in its shorter suffixes, so each level only needs to
    exclude the symbols of the next higher order.
    """
    node_sql = _suffix_key_sql("shiftright(gram, 8)", "level")
    levels = grams.selectExpr("gram", f"explode(sequence(0, {model.order})) AS level")
    trie = materialize(build_context_trie(model), "trie")
    context_stats = (
        attach(derive(levels, node=node_sql), trie, "node", spread_by="gram")
        .transform(derive, n="counts[gram & 255]", kinds="array_size(map_keys(counts))")
        .select("gram", "level", "n", "kinds", "total", "excluded")
    )

    def higher_order_sql(column: str) -> str:
        return f"lag({column}, 1, 0) OVER (PARTITION BY gram ORDER BY level DESC)"

    after_exclusion = derive(
        context_stats.fillna(0),
        escaped=f"{higher_order_sql('n')} = 0",
        escapes=f"kinds - {higher_order_sql('kinds')}",
        mass=f"total - {higher_order_sql('excluded')}",
    )
    log_prob_sql = "if(escapes = 0, 0, log10(if(n > 0, n, escapes) / (mass + escapes)))"
    uniform_cost_sql = "if(level = 0 AND n = 0, log10(256 - kinds), 0)"
    return (
        after_exclusion.where("escaped")
        .groupBy("gram")
        .agg(*alias_columns(score=f"sum({log_prob_sql} - {uniform_cost_sql})"))
    )


def _check_order(order: int) -> None:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")


def _with_bits_per_byte(scores: DataFrame) -> DataFrame:
    return derive(scores, bits_per_byte="-score * log2(10) / (n_bytes + 1)")


def _suffix_key_sql(value: str, n_bytes: str) -> str:
    """Return SQL for the last ``n_bytes`` of ``value``, with a leading 1 bit to mark the length."""
    sentinel_bit = f"shiftleft(1L, 8 * ({n_bytes}))"
    return f"({value} & ({sentinel_bit} - 1) | {sentinel_bit})"


def _collect_most_frequent(term_scores: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``n``, using a histogram to avoid a sort."""
    bucketed = derive(term_scores, band="int(8 * log2(n))")
    running_total, cutoff = 0, -1
    for bucket, size in sorted(
        bucketed.groupBy("band").count().collect(), reverse=True
    ):
        if (running_total := running_total + size) > limit:
            cutoff = bucket
            break
    return (
        bucketed.where(f"band > {cutoff}").drop("band", "n").toArrow().combine_chunks()
    )


def _score_frequent_terms(
    docs: DataFrame, order: int, grams: pa.Table, words: pa.Table
) -> DataFrame:
    """Sum each text's scores from the broadcast tables and list its unmatched grams and words."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast((grams, words))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gram_table, word_table = broadcast_tables.value
        known_grams = pd.Index(gram_table["gram"].to_numpy())
        for batch in batches:
            text = to_lowercase_bytes(batch["text"])
            batch_grams, gram_offsets = extract_ngrams(*text, order)
            batch_words, word_offsets = split_words(*text)
            indices = known_grams.get_indexer(batch_grams)
            scores, misses, offsets = sum_scores_and_find_misses(
                gram_table["score"].to_numpy(), indices, gram_offsets
            )
            result = {
                "score": scores,
                "rare_grams": to_list_array(batch_grams[misses], offsets),
            }
            indices = (
                pc.index_in(batch_words, word_table["word"]).fill_null(-1).to_numpy()
            )
            scores, misses, offsets = sum_scores_and_find_misses(
                word_table["score"].to_numpy(), indices, word_offsets
            )
            result.update(
                word_score=scores,
                rare_words=to_list_array(batch_words.take(misses), offsets),
            )
            sizes = {"n_bytes": np.diff(text[1]), "n_tokens": np.diff(word_offsets)}
            yield batch_to_columns(batch) | sizes | result

    return map_batches(
        select_texts(docs).drop("text_hash"), score_batches, _PARTIAL_SCHEMA
    )
