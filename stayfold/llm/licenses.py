"""Detect licence statements in documents and score how much they restrict reuse.

A single Aho-Corasick automaton matches notice phrases and SPDX identifier tags. A licence
expression is parsed after each tag, or built from neighbouring notices. All of a document's
statements apply to it. The scan needs no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayfold.llm.corpus import map_records, read_table, select_texts
from stayfold.llm.kernels.phrases import PhraseFinder, join_and_pad_words
from stayfold.llm.license_expressions import (
    UNKNOWN_RESTRICTION,
    MalformedExpressionError,
    evaluate,
    extract_license_ids,
    tokenize_expression,
    restriction,
    to_postfix,
)

# Licence notice phrases mapped to their labels.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MORE_NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache license version 2.0": "apache-2.0",
    "boost software license": "bsl-1.0",
    "bsd license": "bsd",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted, free of charge": "mit",
    "proprietary and confidential": "proprietary",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "SPDX-License-Identifier"
# Two notices are alternatives if separated by at most this many words, one of which is "or".
MAX_CHOICE_GAP_WORDS = 6

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_TRANSLATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
)
_TAG_SEPARATOR = re.compile(rb"[ \t:=\"']*")
_SCHEMA = """
    doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,
    base_labels string, labels string, score double,
    statements array<struct<word bigint, expression string, restriction double, valid boolean>>"""


class _Match(NamedTuple):
    """A matched notice phrase or SPDX tag, with its word span. Tags have no label."""

    first: int
    last: int
    label: str | None
    is_base: bool


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence labels, statements and restriction score of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def scan_licenses(
    docs_df: DataFrame, extra_notices: Mapping[str, str] = MORE_NOTICES
) -> DataFrame:
    """Scan the full text of each document and return one row of findings per input row.

    Words are runs of digits, letters and non-ASCII characters; A to Z are lowercased. ``n_base``
    counts the ``BASE_NOTICES`` matches, the first and last of which start at ``first_word`` and
    ``last_word``. ``labels`` holds their ``base_labels`` plus all other findings. ``score`` is the
    maximum restriction of the ``statements``; a malformed one scores at least as high as an unknown
    licence. Texts without findings, including null and empty ones, get null positions, empty labels
    and score 0. Null and duplicate ids pass through, and empty input gives empty output.
    """
    patterns = {
        _words(phrase.encode()): (label, False)
        for phrase, label in extra_notices.items()
    }
    patterns |= {
        _words(phrase.encode()): (label, True) for phrase, label in BASE_NOTICES.items()
    }
    patterns[_words(TAG.encode())] = (None, False)
    british_patterns = {
        text.replace("license", "licence"): (payload[0], False)
        for text, payload in patterns.items()
    }

    def scan_partition(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        finder = PhraseFinder(british_patterns | patterns)
        for batch in batches:
            yield [doc | _scan_text(doc["text"], finder) for doc in batch]

    return map_records(
        select_texts(docs_df).selectExpr("doc_id", "binary(text) AS text"),
        scan_partition,
        _SCHEMA,
    )


def _words(text: bytes) -> str:
    return join_and_pad_words(text.lower().translate(_WORD_TRANSLATION_TABLE))


def _scan_text(text: bytes, finder: PhraseFinder) -> dict:
    words = _words(text)
    matches = [
        _Match(first, last, *payload) for first, last, payload in finder.find(words)
    ]
    base_matches = [match for match in matches if match.is_base]
    statements = _extract_statements(text.lower(), matches) if matches else []
    labels = {match.label for match in matches if match.label}
    labels.update(*(extract_license_ids(tokens) for _, tokens in statements))
    scored_statements = [
        _evaluate_statement(word_index, tokens) for word_index, tokens in statements
    ]
    return {
        "n_words": words.count(" ") - 1,
        "n_base": len(base_matches),
        "first_word": min((match.first for match in base_matches), default=None),
        "last_word": max((match.first for match in base_matches), default=None),
        "base_labels": ",".join(sorted({match.label for match in base_matches})),
        "labels": ",".join(sorted(labels)),
        "score": max(
            (statement["restriction"] for statement in scored_statements), default=0.0
        ),
        "statements": scored_statements,
    }


def _extract_statements(
    text: bytes, matches: list[_Match]
) -> list[tuple[int, list[str]]]:
    """Return the first word index and tokens of each licence expression built from ``matches``.

    Overlapping matches are resolved leftmost-longest.
    """
    spans = [word.span() for word in _WORD.finditer(text)]
    statements: list[tuple[int, list[str]]] = []
    last_consumed, after_notice = -1, False
    for match in sorted(matches, key=lambda match: (match.first, -match.last)):
        if match.first <= last_consumed:
            continue
        if match.label is None:
            tokens = list(
                tokenize_expression(
                    text, _TAG_SEPARATOR.match(text, spans[match.last][1]).end()
                )
            )
            statements.append((match.first, tokens))
            last_consumed = match.last + len(_WORD.findall(" ".join(tokens).encode()))
        else:
            within_gap = (
                after_notice and match.first - last_consumed - 1 <= MAX_CHOICE_GAP_WORDS
            )
            if within_gap and any(
                text[a:b] == b"or" for a, b in spans[last_consumed + 1 : match.first]
            ):
                statements[-1][1].extend(["or", match.label])
            else:
                statements.append((match.first, [match.label]))
            last_consumed = match.last
        after_notice = match.label is not None
    return statements


def _evaluate_statement(word_index: int, tokens: list[str]) -> dict:
    try:
        level, is_valid = evaluate(to_postfix(tokens)), True
    except MalformedExpressionError:
        level, is_valid = (
            max([UNKNOWN_RESTRICTION, *map(restriction, extract_license_ids(tokens))]),
            False,
        )
    return {
        "word": word_index,
        "expression": " ".join(tokens),
        "restriction": level,
        "valid": is_valid,
    }
