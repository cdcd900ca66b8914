"""Group near-duplicate documents by SimHash, with an exact self-join of a binary trie.

Fingerprints are deduplicated first. The join then traverses pairs of trie nodes, pruning a pair
once the Hamming distance between its prefixes exceeds the limit. Pairs with many fingerprints are
expanded level by level in Spark; the rest are traversed within a task. Buckets are never truncated,
so no matches are lost.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from stayfold.functions.columns import derive, alias_columns
from stayfold.llm.components import connected_components
from stayfold.llm.corpus import (
    semi_join_docs,
    batch_to_columns,
    map_batches,
    read_table,
    select_texts,
    anti_join_docs,
)
from stayfold.llm.kernels.hamming_trie import find_components
from stayfold.llm.kernels.ragged import lengths_to_offsets, offsets_to_row_ids
from stayfold.operators.skew import attach
from stayfold.sources.scratch import materialize

SEED = 42

_BITS_PER_LEVEL = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_sql = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return groups.selectExpr("doc_id", hex_sql, "component_id", "component_size")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Among rows with the same id and text, keep the one that sorts first as JSON.
    """
    groups = find_near_duplicate_groups(docs, **settings)
    leader_counts = groups.filter("leads").groupBy("doc_id", "text_hash").count()
    duplicate_keys = materialize(
        leader_counts.filter("count > 1").drop("count"), "repeated"
    )
    unique_docs = anti_join_docs(
        docs,
        groups.filter("NOT leads").select(duplicate_keys.columns).union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = semi_join_docs(docs, duplicate_keys).selectExpr(
        "doc_id", "nvl(text, '') AS text", "struct(*) AS row"
    )
    deduplicated = duplicates.groupBy("doc_id", "text").agg(
        *alias_columns(row="min_by(row, to_json(row))")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    task_keys: int = 500_000,
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. The
    component id is the minimum ``doc_id``, and is null only if all ids are null. ``leads`` flags
    the rows with that id, breaking ties by lowest text hash. Texts without words, including nulls,
    have fingerprint 0 and are matched normally. Empty input returns no rows. ``task_keys`` limits
    the trie size per task without affecting results.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    fingerprint_aggs = alias_columns(
        leader="min((doc_id IS NULL AS unnamed, doc_id, text_hash))", size="count(*)"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*fingerprint_aggs), "fingerprints"
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, task_keys)
    )

    def with_root(df: DataFrame, spread_by: str) -> DataFrame:
        root_lookup = roots.withColumnRenamed("node", "fingerprint")
        joined = attach(df, root_lookup, "fingerprint", spread_by=spread_by)
        return derive(joined, root="coalesce(root, fingerprint)")

    component_aggs = alias_columns(leader="min(leader)", component_size="sum(size)")
    components = materialize(
        with_root(distinct_fingerprints, "size").groupBy("root").agg(*component_aggs),
        "components",
    )
    members = with_root(fingerprints, "doc_id, text_hash")
    return attach(
        members, components, "root", spread_by="doc_id, text_hash"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "component_size",
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS leads",
        "text_hash",
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in over half the XXH64 hashes of the word shingles. Text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in raw_texts
            ]
            yield batch_to_columns(batch) | {"fingerprint": fingerprints}

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return map_batches(select_texts(docs), fingerprint_batches, schema)


def compute_error_budgets(max_distance: int) -> list[int]:
    """Return the allowed prefix Hamming distance at depths 0 to 64, increasing by one per block.

    Split the 64 bits into ``max_distance + 1`` cyclic blocks. Near-duplicate fingerprints differ in
    fewer bits than there are blocks. By the cycle lemma (Dvoretzky and Motzkin, 1947), there is a
    rotation whose first n blocks contain fewer than n differing bits, for every n.
    """
    block_bits = 64 // (max_distance + 1)
    return [min(max(depth - 1, 0) // block_bits, max_distance) for depth in range(65)]


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, task_keys: int
) -> DataFrame:
    """Find edges from ``a`` to ``b`` that yield the same components as all near-duplicate pairs.

    One trie is built per block, with that block rotated to the front. Each near-duplicate pair
    satisfies ``compute_error_budgets`` in at least one trie, so top-level nodes pair only with
    themselves. A candidate row pairs the node containing ``key`` with the node whose prefix is
    ``partner``.
    """
    if not 0 <= max_distance < 64 or task_keys < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_keys at least 2")
    depth = 64 // (max_distance + 1)
    candidates = (
        distinct_fingerprints.selectExpr(
            "fingerprint", f"explode(sequence(0, {max_distance})) AS block"
        )
        .transform(derive, turn=f"block * {depth}")
        .selectExpr("turn", f"{_rotate_left_sql('fingerprint', 'turn')} AS key")
        .transform(derive, partner=_prefix(depth))
    )
    task_sized_pairs = []
    while True:
        prefix_sql = _prefix(depth)
        pair_sql = f"(turn, least({prefix_sql}, partner) AS low, greatest({prefix_sql}, partner) AS high)"
        paired = derive(candidates, pair=pair_sql)
        has_both_sides = (
            "min(partner) = pair.low AND max(partner) = pair.high AND count(*) > 1"
        )
        pair_sizes = paired.groupBy("pair").agg(
            *alias_columns(size="count(*)", alive=has_both_sides)
        )
        oversized_pairs = materialize(
            pair_sizes.filter(f"size > {task_keys}"), "crowded"
        )
        paired = attach(paired, oversized_pairs, "pair", spread_by="key")
        pair_aggs = alias_columns(keys="collect_list(key)", alive=has_both_sides)
        task_sized_pairs.append(
            paired.filter("size IS NULL")
            .groupBy("pair")
            .agg(*pair_aggs)
            .filter("alive")
        )
        if oversized_pairs.filter("alive").isEmpty():
            return _traverse_in_partitions(
                reduce(DataFrame.union, task_sized_pairs), max_distance
            )
        bits = min(_BITS_PER_LEVEL, 64 - depth)
        depth += bits
        children_sql = f"transform(sequence(0, {2**bits - 1}), low -> shiftleft(partner, {bits}) | low)"
        expanded = paired.filter("alive").selectExpr(
            "turn", "key", f"explode({children_sql}) AS partner"
        )
        within_budget = f"bit_count({_prefix(depth)} ^ partner) <= {compute_error_budgets(max_distance)[depth]}"
        candidates = materialize(expanded.filter(within_budget), "pairs")


def _traverse_in_partitions(pairs: DataFrame, max_distance: int) -> DataFrame:
    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            offsets = lengths_to_offsets(batch["keys"].value_lengths().to_numpy())
            keys = batch["keys"].flatten().to_numpy().view(np.uint64)
            row_ids = offsets_to_row_ids(offsets)
            keys = keys[np.lexsort((keys, row_ids))]
            is_cross_node = batch["across"].to_numpy(zero_copy_only=False)
            roots = find_components(
                keys, offsets, is_cross_node, compute_error_budgets(max_distance)
            )
            non_root_mask = roots != np.arange(len(keys))
            signed_keys = keys.view(np.int64)
            rotations = batch["turn"].to_numpy()[row_ids[non_root_mask]]
            yield {
                "turn": rotations,
                "a": signed_keys[non_root_mask],
                "b": signed_keys[roots[non_root_mask]],
            }

    key_groups = pairs.selectExpr(
        "pair.turn", "pair.low != pair.high AS across", "keys"
    )
    edges = map_batches(
        key_groups, traverse, "turn int, a bigint, b bigint", heavy="keys"
    )
    return edges.select(
        *alias_columns(
            a=_rotate_left_sql("a", "-turn"), b=_rotate_left_sql("b", "-turn")
        )
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_TO_BITS
    )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )


def _prefix(depth: int) -> str:
    return f"shiftrightunsigned(key, {64 - depth})"


def _rotate_left_sql(value: str, bits: str) -> str:
    """Return SQL that rotates ``value`` left by ``bits``. Spark takes shift amounts modulo 64."""
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, -({bits}))"
