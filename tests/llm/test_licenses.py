import random
import re

import pytest

from stayfold.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    tokenize_expression,
    restriction,
    to_postfix,
)
from stayfold.llm.licenses import BASE_NOTICES, scan_licenses
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    stored,
    collect_sorted_tuples,
)


def reference_findings(text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in BASE_NOTICES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def evaluate_license_expression(expression: str) -> float:
    return evaluate(to_postfix(tokenize_expression(expression.lower().encode())))


def test_base_findings_match_brute_force(spark, small_data):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General_Public",
        "license",
        "licence",
        "all\nrights",
        "reserved",
    ]
    rows = [
        (doc["doc_id"], doc["text"]) for doc in stored(small_data, "documents")
    ] + make_edge_case_rows()
    rows += [
        (-n, " ".join(rng.choices([*fragments, "écc", "by2"], k=n)))
        for n in range(10, 80)
    ]
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    expected = sort_rows((doc_id, *reference_findings(text)) for doc_id, text in rows)
    assert (
        collect_sorted_tuples(scan_licenses(make_documents_df(spark, rows)), *columns)
        == expected
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_labels_and_scores_spdx_tags_and_notices(spark):
    cases = [
        (None, "", 0.0),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0.9),
        ("the GNU Lesser General Public License", "gpl,lgpl", 0.4),
        (
            "Under the MIT Licence or, at your option, the Mozilla Public License",
            "mit,mpl",
            0.1,
        ),
        ("Under the MIT License. Pictures: all rights reserved.", "mit,reserved", 1.0),
        (
            "/*SPDX-License-Identifier: (MIT OR GPL-2.0+) AND MPL-2.0*/",
            "gpl-2.0+,mit,mpl-2.0",
            0.4,
        ),
        (
            "é SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0\nOR MIT",
            "gpl-2.0",
            0.4,
        ),
        (
            "SPDX-License-Identifier: CC-BY-4.0 OR ISC Copyright",
            "cc-by,cc-by-4.0,isc",
            0.1,
        ),
        ("SPDX-License-Identifier: (MIT OR", "mit", 0.8),
        ("SPDX-License-Identifier", "", 0.8),
    ]
    actual = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _, _ in cases))
    )
    expected = sort_rows(
        (n, labels, score) for n, (_, labels, score) in enumerate(cases)
    )
    assert collect_sorted_tuples(actual, "doc_id", "labels", "score") == expected


def test_respects_operator_precedence():
    tokens = "a or b and c with e or d".split()
    assert to_postfix(tokens) == "a b c e with and or d or".split()
    assert evaluate_license_expression("(" * 5000 + "MIT" + ")" * 5000) == 0.1
    assert evaluate_license_expression("GPL-3.0-only WITH Unheard-of-exception") == 0.6


def test_random_expressions_match_tree_evaluation():
    rng = random.Random(0)

    def generate_expression(depth: int, parent_operator: str) -> tuple[str, float]:
        if depth == 0 or rng.random() < 0.2:
            license_id = rng.choice(
                ["cc0-1.0", "mit", "lgpl-2.1", "gpl-3.0", "other", "busl-1.1"]
            )
            return license_id, restriction(license_id)
        operator, combine = rng.choice([("and", max), ("or", min)])
        (left, left_score), (right, right_score) = generate_expression(
            depth - 1, operator
        ), generate_expression(depth - 1, operator)
        text = f"{left} {operator} {right}"
        return (
            f"({text})" if (parent_operator, operator) == ("and", "or") else text
        ), combine(left_score, right_score)

    for text, expected in (generate_expression(4, "or") for _ in range(300)):
        assert evaluate_license_expression(text) == expected, text


@pytest.mark.parametrize(
    "text", ["", "or mit", "mit and", "(mit", "mit)", "()", "a with (b or c)"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpressionError):
        evaluate_license_expression(text)
