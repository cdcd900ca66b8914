"""Tests for decontamination. The benchmark items and paraphrases in this file are synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from stayfold.llm.decontamination import (
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from stayfold.llm.kernels import leak_checks
from stayfold.llm.kernels.leak_checks import MatchCriteria, common_subsequence
from stayfold.llm.kernels.passages import Passages, hash_to_column, hash_words
from stayfold.llm.latent_space import LatentSettings, fit_latent_space
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)

ITEM_SCHEMA = "item_id bigint, text string, answer string"


def insert_into_random_text(seed: int, words: list[str]) -> str:
    filler_words = generate_text(seed, 200).split()
    position = seed * 37 % 201
    return " ".join(filler_words[:position] + words + filler_words[position:])


def paraphrase(seed: int, text: str) -> list[str]:
    """Return the words of ``text`` with about 25% replaced, deleted or followed by an insertion."""
    rng = random.Random(seed)
    noise_words = generate_text(-seed, 300).split()
    edits = [
        ([word], [noise], [], [word, noise])
        for word, noise in zip(text.split(), noise_words)
    ]
    return [
        word for choices in edits for word in rng.choices(choices, [75, 15, 5, 5])[0]
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_data):
    items = stored(medium_data, "benchmark")
    expected = [
        (
            doc["doc_id"],
            sorted(item["item_id"] for item in items if item["text"] in doc["text"]),
        )
        for doc in stored(medium_data, "documents")
    ]
    actual = collect_sorted_tuples(
        benchmark_leaks(spark, medium_data), "doc_id", "leaks.item_id", "contaminated"
    )
    assert actual == sort_rows(
        (doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected
    )


def test_latent_search_has_high_recall_against_exhaustive_search(spark):
    items = [(n, generate_text(1000 + n, 20 + n)) for n in range(80)]
    rows = [(n, insert_into_random_text(n, paraphrase(n, text))) for n, text in items]
    docs = make_documents_df(
        spark, rows + [(n, generate_text(n, 200)) for n in range(100, 200)]
    )
    benchmark = table(spark, items, ITEM_SCHEMA)
    leaks = set(collect_sorted_tuples(find_leaks(docs, benchmark), "doc_id", "item_id"))
    exhaustive = find_leaks(docs, benchmark, criteria=MatchCriteria(min_cosine=-1))
    assert (
        leaks
        <= set(collect_sorted_tuples(exhaustive, "doc_id", "item_id"))
        <= {(n, n) for n, _ in items}
    )
    assert len(leaks) >= 0.95 * len(items)


def test_full_recall_of_excerpts_and_loose_paraphrases_with_many_items(spark):
    items = [
        (n, generate_text(1000 + n, 24 + n % 40), f"answer {n}") for n in range(200)
    ]
    rows = []
    for n, text, answer in items:
        words, keep_fraction = text.split(), 0.35 + 0.05 * (n % 6)
        keep_indices = set(
            random.Random(n).sample(
                range(len(words)), round(keep_fraction * len(words))
            )
        )
        loose_paraphrase = [
            word if i in keep_indices else "other" for i, word in enumerate(words)
        ]
        rows += [(n, insert_into_random_text(n, words[n % 11 :][:13]))]
        rows += [
            (200 + n, insert_into_random_text(200 + n, [*loose_paraphrase, answer]))
        ]
    docs = make_documents_df(spark, rows)
    benchmark = table(spark, items, ITEM_SCHEMA)
    expected = collect_sorted_tuples(
        find_leaks(docs, benchmark, criteria=MatchCriteria(min_cosine=-1)), "*"
    )
    assert (
        len(expected) > 300
        and collect_sorted_tuples(find_leaks(docs, benchmark), "*") == expected
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = generate_text(1, 30)
    words = question.upper().split()
    loose_paraphrase = [*words[:6], "indeed", *words[6:13]]
    rows = [
        (1, insert_into_random_text(2, [*loose_paraphrase, "it", "is", "“Forty-two”"])),
        (2, insert_into_random_text(3, loose_paraphrase)),
    ]
    rows += [(3, insert_into_random_text(4, ["forty", "two"]))]
    leaks = find_leaks(
        make_documents_df(spark, rows),
        table(spark, [(7, question, "forty two")], ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(leaks, "doc_id", "item_id", "answer_found") == [
        (1, 7, True)
    ]


def test_excerpt_match_requires_thirteen_consecutive_words(spark):
    item = generate_text(1, 60)
    rows = [
        (n, insert_into_random_text(n, item.split()[24 : 24 + n])) for n in (12, 13)
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows), table(spark, [(7, item)], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(leaks, "doc_id") == [(13,)]


def test_detects_unsegmented_cjk_and_high_frequency_items(spark):
    cjk_text = "".join(chr(0x4E00 + 37 * n) for n in range(200))
    items = [(1, generate_text(1000, 30)), (2, cjk_text[81:105])]
    rows = [
        (n, insert_into_random_text(n, items[0][1].split() * (n % 3 == 0)))
        for n in range(90)
    ]
    leaks = find_leaks(
        make_documents_df(spark, [*rows, (90, cjk_text)]),
        table(spark, items, ITEM_SCHEMA),
    )
    expected = [*((n, 1) for n in range(0, 90, 3)), (90, 2)]
    assert collect_sorted_tuples(leaks, "doc_id", "item_id") == sort_rows(expected)


def test_sharded_benchmark_drops_all_leaks_and_preserves_edge_case_rows(spark):
    items = [
        (1, generate_text(1, 300)),
        (None, generate_text(2, 6)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    contaminated_rows = [
        (None, insert_into_random_text(9, items[0][1].split()[100:170])),
        (-7, items[1][1]),
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + contaminated_rows * 2)
    clean_docs = drop_contaminated(
        docs, table(spark, items * 2, ITEM_SCHEMA), shard_bytes=1000
    )
    assert clean_docs.columns == docs.columns and collect_sorted_tuples(
        clean_docs, "doc_id", "text"
    ) == sort_rows(make_edge_case_rows())


def test_empty_benchmark_or_corpus_returns_no_leaks(spark):
    rows = [(1, generate_text(1, 30))]
    flags = flag_contaminated(
        make_documents_df(spark, rows), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(flags, "contaminated", "leaks") == [(False, [])]
    assert flag_contaminated(
        make_documents_df(spark, []), table(spark, rows, ITEM_SCHEMA)
    ).isEmpty()


def test_randomized_svd_matches_exact_svd(spark):
    texts = [generate_text(n, 5 + 7 * n) for n in range(30)]
    n_columns = 32
    word_hashes, offsets = hash_words(pa.array(texts))
    counts = np.array(
        [
            np.bincount(doc_features[max(start, 0) : start + 16], minlength=n_columns)
            for doc_features in np.split(
                hash_to_column(word_hashes, n_columns), offsets[1:-1]
            )
            for start in range(-8, len(doc_features), 8)
        ]
    )
    idf = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1
    _, singular_values, singular_vectors = np.linalg.svd(counts * idf)
    settings = LatentSettings(n_columns, rank=20, power_iterations=2)
    empty_topics = np.empty(0, int), np.zeros(1, int)
    space = fit_latent_space(
        make_documents_df(spark, enumerate(texts)), empty_topics, settings
    )
    assert space.idf[:-1] == pytest.approx(idf)
    assert space.singular_values[:5] == pytest.approx(singular_values[:5], rel=0.02)
    assert abs(space.vectors[:-1, 0] @ singular_vectors[0]) == pytest.approx(
        1, abs=1e-4
    )


def test_common_subsequences_match_brute_force():
    @cache
    def reference_lcs(a: tuple, b: tuple) -> tuple[int, int]:
        if not a or not b:
            return 0, 0
        length, weight = reference_lcs(a[1:], b[1:])
        match_score = (length + 1, weight + 10 * a[0]) if a[0] == b[0] != 0 else (0, 0)
        return max(match_score, reference_lcs(a[1:], b), reference_lcs(a, b[1:]))

    rng = np.random.default_rng(0)
    queries = rng.integers(0, 6, (50, 12))
    passages = rng.integers(0, 6, (50, 20))
    expected = [
        reference_lcs(tuple(a), tuple(b))
        for a, b in zip(queries.tolist(), passages.tolist())
    ]
    assert list(zip(*common_subsequence(queries, 10 * queries, passages))) == expected


def confirm_all_pairs(
    items: list[str], texts: list[str], criteria: MatchCriteria
) -> list[dict]:
    """Run ``verify_candidates`` on every (passage, query) pair and return the matches."""
    columns = {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    benchmark = leak_checks.BenchmarkItems(pa.table(columns))
    passages = Passages(pa.array(texts), 64)
    pairs = np.indices(
        (len(passages.words) // 8 - 1, len(benchmark.item_of_query))
    ).reshape(2, -1)
    return list(
        leak_checks.verify_candidates(
            passages, benchmark, pairs, np.append(np.ones(64), 0), criteria
        )
    )


def test_out_of_order_overlap_skips_full_alignment(monkeypatch):
    words = [f"word{number}" for number in range(60)]
    monkeypatch.delattr(leak_checks, "common_subsequence")
    assert (
        confirm_all_pairs(
            [" ".join(words)], [" ".join(reversed(words)), ""], MatchCriteria()
        )
        == []
    )


@pytest.mark.parametrize("excerpt_words", [2, 6, 13])
def test_alignment_pruning_has_no_false_negatives(monkeypatch, excerpt_words):
    items = [generate_text(900 + size, size) for size in (5, 12, 30, 64, 65, 150)]
    variants = [paraphrase(seed, item) for seed in range(1, 4) for item in items]
    variants += [items[3].split()[start : start + excerpt_words] for start in range(64)]
    texts = [
        insert_into_random_text(seed, words) for seed, words in enumerate(variants)
    ]
    criteria = MatchCriteria(excerpt_words=excerpt_words)
    leaks = confirm_all_pairs(items, texts, criteria)
    monkeypatch.setattr(
        leak_checks, "_may_align", lambda masks, size, criteria: size > 0
    )
    assert leaks and leaks == confirm_all_pairs(items, texts, criteria)
