import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stayfold.llm.components import connected_components
from stayfold.llm.kernels.hamming_trie import find_components
from stayfold.llm.simhash import (
    drop_near_duplicates,
    compute_error_budgets,
    compute_fingerprints,
    find_near_duplicate_groups,
    simhash_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(fingerprints: list[int], max_distance: int) -> list[int]:
    keys = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    component_ids = np.arange(len(keys))
    while not np.array_equal(
        component_ids,
        updated_ids := np.where(adjacency, component_ids, len(keys)).min(axis=1),
    ):
        component_ids = updated_ids
    return component_ids.tolist()


def generate_clustered_keys(seed: int, count: int, bits: range) -> list[int]:
    """Generate distinct keys that form chains and clusters by flipping a few bits of earlier keys."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, 0x8123456789ABCDEF]
    while len(keys) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        keys.append(rng.choice(keys[-9:]) ^ flip_mask)
    return sorted(set(keys))


def signed(key: int) -> int:
    return key - (key >> 63 << 64)


def test_groups_match_brute_force(spark, small_data):
    docs = sorted(
        (doc["doc_id"], reference_simhash(doc["text"]))
        for doc in stored(small_data, "documents")
    )
    component_ids = reference_component_ids([key for _, key in docs], 3)
    expected = [
        (doc_id, f"{key:016x}", docs[root_index][0])
        for (doc_id, key), root_index in zip(docs, component_ids)
    ]
    actual = collect_sorted_tuples(
        simhash_groups(spark, small_data), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sort_rows(expected) and len(set(component_ids)) < len(docs)


def test_edge_case_fingerprints_match_reference(spark):
    expected = sort_rows(
        (doc_id, signed(reference_simhash(text)))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        collect_sorted_tuples(
            compute_fingerprints(make_documents_df(spark, make_edge_case_rows())),
            "doc_id",
            "fingerprint",
        )
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
@pytest.mark.parametrize("bits", [range(64), range(20, 38)])
def test_trie_traversal_matches_brute_force(distance, bits):
    key_groups = [generate_clustered_keys(seed, 900, bits) for seed in range(2)] + [[5]]
    offsets = np.cumsum([0, *map(len, key_groups)])
    actual = find_components(
        np.array(sum(key_groups, []), np.uint64), offsets, np.zeros(3, bool), distance
    )
    expected = [
        start + reference_component_ids(keys, distance)
        for keys, start in zip(key_groups, offsets)
    ]
    assert np.array_equal(actual, np.concatenate(expected))


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 6, 20, 40])
def test_bit_differences_fit_error_budgets_in_at_least_one_rotation(distance):
    rng = random.Random(0)
    sampled_positions = (rng.sample(range(64), distance) for _ in range(20_000))
    bit_positions = np.array(
        list(combinations(range(64), distance) if distance <= 4 else sampled_positions)
    )
    budgets = np.array(compute_error_budgets(distance))
    within_budget = np.zeros(len(bit_positions), bool)
    for block in range(distance + 1):
        depths = np.sort((bit_positions - block * (64 // (distance + 1))) % 64 + 1)
        within_budget |= (budgets[depths] > np.arange(distance)).all(axis=1)
    assert within_budget.all() and budgets[64] == distance


@pytest.mark.parametrize(("distance", "task_keys"), [(3, 40), (4, 1000)])
def test_splitting_oversized_trie_nodes_preserves_connectivity(
    spark, distance, task_keys
):
    keys = sorted(map(signed, generate_clustered_keys(0, 400, range(64))))
    edges_df = find_spanning_edges(
        table(spark, zip(keys), "fingerprint bigint"), distance, task_keys
    )
    component_ids = reference_component_ids([key % 2**64 for key in keys], distance)
    expected = sort_rows(
        (key, keys[root_index])
        for key, root_index in zip(keys, component_ids)
        if key != keys[root_index]
    )
    assert (
        collect_sorted_tuples(connected_components(edges_df), "node", "root")
        == expected
    )


def test_path_and_star_graphs_each_form_one_component(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((300, n) for n in range(100, 300)),
        (7, 7),
        (100, 300),
    ]
    components_df = connected_components(table(spark, edges, "a bigint, b bigint"))
    expected = [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 301)]
    assert collect_sorted_tuples(components_df, "node", "root") == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 9000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    expected_rows = [(1, long_text), (1, other_text), (4, None), (None, null_id_text)]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, long_text.replace(" ", "\t")),
        (None, long_text),
        (5, ""),
        (6, " "),
    ]
    docs_df = make_documents_df(
        spark, expected_rows + duplicate_rows + expected_rows[1:]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == sort_rows(expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
