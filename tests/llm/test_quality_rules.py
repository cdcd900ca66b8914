import random
import re
from collections import Counter

import numpy as np
import pytest

from stayfold.llm import quantile_sketch
from stayfold.llm.corpus import BROADCAST_THRESHOLD_SETTING
from stayfold.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    measure,
    quality_verdicts,
    build_signal_sketches,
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
from tests.support import get_physical_plan


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_text_with_symbols(seed: int) -> str:
    return (
        generate_text(seed, 100)
        .replace("a ", "a* ")
        .replace("o ", "o# ")
        .replace("i ", "i& ")
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("ab", k=n))) for n in range(60)
    ] + make_edge_case_rows()
    rows += [(100 + n, " ".join(["la"] * n)) for n in (7, 8, 9, 20)] + [
        (200, generate_text_with_symbols(0))
    ]
    verdicts_df = evaluate_quality(make_documents_df(spark, rows))
    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        collect_sorted_tuples(verdicts_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert verdicts_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(60)]
    rows += [(100 + n, generate_text_with_symbols(n), "code", None) for n in range(40)]
    groups = [("en", "news"), ("code", None), ("en", "tiny"), ("code", "tiny")]
    rows += [
        (200 + n, generate_text_with_symbols(99), *group)
        for n, group in enumerate(groups)
    ]
    rejected_df = evaluate_quality(make_documents_df(spark, rows)).where("NOT kept")
    assert collect_sorted_tuples(rejected_df, "doc_id", "outliers") == [
        (n, ["symbols_per_word"]) for n in (200, 202)
    ]


def test_thresholds_include_sketches_from_previous_batches(spark):
    previous_sketches = build_signal_sketches(
        measure(
            make_documents_df(spark, [(n, generate_text(n, 100)) for n in range(40)])
        )
    )
    batch_df = make_documents_df(spark, [(0, generate_text_with_symbols(0))])
    assert evaluate_quality(batch_df).first().kept
    assert (
        not evaluate_quality(batch_df, earlier_sketches=[previous_sketches])
        .first()
        .kept
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 2000).tolist()
    df = table(
        spark, [(n % 3, x) for n, x in enumerate([*values, None])], "part int, x double"
    )
    merged_df = quantile_sketch.merge(
        [quantile_sketch.build_sketches(df, ["part"], "x")], []
    )
    n, *estimated = quantile_sketch.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert n == 2000 and estimated == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_filtering_with_salted_joins_preserves_clean_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.stayfold.skew.rowsPerTask", 32)
    configure(BROADCAST_THRESHOLD_SETTING, 0)
    rows = [(n, generate_text(n, 100)) for n in range(40)] + [
        (None, "too short"),
        (-7, "too short"),
    ]
    rows += make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        row for row in rows if not reference_counts(row[1])[-1]
    )


def test_empty_input_returns_no_verdicts_and_measure_uses_no_python_udfs(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
    plan = get_physical_plan(measure(make_documents_df(spark, [(1, "text")])))
    assert not re.search("Python|Arrow|Pandas", plan)


def test_verdicts_agree_with_quality_labels(spark, medium_data):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, medium_data).collect()
    }
    pairs = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in stored(medium_data, "labels")
    ]
    assert (
        np.mean(
            [
                verdict.kept == bool(quality)
                for quality, verdict in pairs
                if verdict.n_words >= 20
            ]
        )
        > 0.95
    )
