import math
from collections import Counter, defaultdict
from itertools import batched

import pytest

from stayfold.llm.ppm import (
    language_model_scores,
    compute_log_probabilities,
    score_adaptively,
    score_texts,
    train_model,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def context_symbol_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferencePpmModel:
    def __init__(self):
        self.counts = defaultdict(Counter)

    def learn(self, context: bytes, symbol: int) -> None:
        for start in range(len(context) + 1):
            self.counts[context[start:]][symbol] += 1

    def probability(self, context: bytes, symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for start in range(len(context) + 1):
            counts = {
                byte: n
                for byte, n in self.counts[context[start:]].items()
                if byte not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_probability * counts[symbol] / denominator
            escape_probability *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_probability / (256 - len(excluded))


def brute_force_scores(
    train_rows: list[tuple], rows: list[tuple], order: int
) -> list[tuple]:
    model = ReferencePpmModel()
    token_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    for pair in (
        pair for _, text in train_rows for pair in context_symbol_pairs(text, order)
    ):
        model.learn(*pair)
    probability = model.probability
    total_tokens = token_counts.total()
    smoothed_total = total_tokens + 0.1 * (len(token_counts) + 1)
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in token_counts for token in tokenize(text)),
            total_tokens,
            sum(
                math.log10((token_counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
            sum(
                n * math.log10(probability(*ngram))
                for ngram, n in Counter(context_symbol_pairs(text, order)).items()
            ),
        )
        for doc_id, text in rows
    ]


def assert_scores(actual_df, expected_rows: list[tuple]) -> None:
    for actual, expected in zip(
        collect_sorted_tuples(actual_df, *COLUMNS),
        sort_rows(expected_rows),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=1e-9, abs=1e-9)


def test_scores_match_brute_force(spark, small_data):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(small_data, "documents")]
    scores_df = language_model_scores(spark, small_data).cache()
    assert_scores(
        scores_df,
        brute_force_scores(
            [row for row in rows if not is_held_out(row[0], 10)], rows, 4
        ),
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, 10) for row in scores_df.collect()
    )


@pytest.mark.parametrize(("order", "shared"), [(0, 1000), (2, 50), (6, 0)])
def test_edge_case_scores_match_brute_force_with_low_broadcast_limits(
    spark, configure, order, shared
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    train_rows = [(n, generate_text(n % 15, 60)) for n in range(20)] + [
        (None, None),
        (1, "x" * 50),
    ]
    model = train_model(make_documents_df(spark, train_rows), order)
    rows = train_rows + make_edge_case_rows()
    scores_df = score_texts(
        make_documents_df(spark, rows), model, shared_grams=shared, shared_words=shared
    )
    assert_scores(scores_df, brute_force_scores(train_rows, rows, order))


@pytest.mark.parametrize(
    ("order", "restart_bytes"), [(0, 2**18), (4, 2**18), (6, 1000)]
)
def test_adaptive_scores_match_reference_model_updated_per_byte(
    spark, order, restart_bytes
):
    def reference_score(text: str | None) -> float:
        total = 0.0
        for segment in batched(context_symbol_pairs(text, order), restart_bytes):
            model = ReferencePpmModel()
            for pair in segment:
                total += math.log10(model.probability(*pair))
                model.learn(*pair)
        return total

    scores_df = score_adaptively(
        make_documents_df(spark, make_edge_case_rows()), order, restart_bytes
    )
    expected = sort_rows(
        (doc_id, reference_score(text)) for doc_id, text in make_edge_case_rows()
    )
    assert collect_sorted_tuples(scores_df, "doc_id", "score") == [
        (doc_id, pytest.approx(score)) for doc_id, score in expected
    ]


def test_conditional_probabilities_sum_to_one_per_context(spark):
    model = train_model(
        make_documents_df(spark, [(1, "abracadabra"), (2, "arbadacarba")]), order=2
    )
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"ra", b"za", b"zz", b"\xff\xff")
    ]
    ngrams_df = table(
        spark,
        [(256 * context + symbol,) for context in contexts for symbol in range(256)],
        "gram bigint",
    )
    probabilities_df = compute_log_probabilities(
        ngrams_df.select("gram"), model
    ).selectExpr("gram DIV 256 AS context", "pow(10, score) AS chance")
    sums = probabilities_df.groupBy("context").sum("chance").collect()
    assert [total for _, total in sums] == pytest.approx([1] * len(contexts))


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = make_documents_df(spark, [])
    rows = [(1, "ab c"), (2, None)]
    model = train_model(empty_df)
    assert_scores(
        score_texts(make_documents_df(spark, rows), model),
        brute_force_scores([], rows, 4),
    )
    assert (
        score_texts(empty_df, model).isEmpty() and score_adaptively(empty_df).isEmpty()
    )
