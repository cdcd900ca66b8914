"""Score toxicity with a weighted lexicon of words, stems and phrases.

Text is normalised to undo obfuscation with homoglyphs and digits, then searched with a single
Aho-Corasick automaton. Matches inside exception phrases are ignored. The lexicon is seeded with
common English insults and learns additional entries, in any language, from labelled documents.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    expr,
    lit,
    make_valid_utf8,
    nvl,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayfold.functions.columns import alias_columns
from stayfold.llm.corpus import (
    held_out,
    limit_arrow_batch_size,
    map_batches,
    read_table,
    select_texts,
)
from stayfold.llm.kernels.folding import fold, generate_patterns
from stayfold.llm.kernels.lexicon_fit import (
    WEIGHTS,
    fit_weights,
    compute_candidate_gains,
)
from stayfold.llm.kernels.phrases import PhraseFinder
from stayfold.sources.scratch import materialize, short_lived_results

# Common English abusive terms by initial weight: threats, insults, then words with benign uses too.
SEED_ENTRIES = {
    4.0: ("go to hell", "kill yourself", "piece of shit"),
    2.0: (
        "asshole*",
        "bitch*",
        "cretin*",
        "dumbass*",
        "fuck*",
        "idiot*",
        "imbecile*",
        "moron*",
    ),
    1.0: (
        "bastard",
        "jerk",
        "loser",
        "losers",
        "scum",
        "scumbag*",
        "shut up",
        "stupid",
    ),
    0.5: (
        "clown",
        "disgusting",
        "dumb",
        "garbage",
        "pathetic",
        "trash",
        "ugly",
        "worthless",
    ),
}
SEED_LEXICON = {
    entry: weight for weight, entries in SEED_ENTRIES.items() for entry in entries
}
# Benign phrases that contain a seed term.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal*",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "ugly duckling",
)
FOLDS = 5
THRESHOLD = 0.5
# Each match in a text of n words is scaled by 1 / sqrt(1 + n / LENGTH_PIVOT).
LENGTH_PIVOT = 200
STEM_LENGTHS = range(4, 11)
# Longer words contribute only their stems as candidates.
MAX_WORD_LENGTH = 40

# Sentinel term added to every example, so its row holds the overall totals.
_ALL_DOCS_TERM = ""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on those that are not ``held_out``."""
    docs_df = read_table(spark, data_dir, "documents")
    scores_df = score_toxicity(
        docs_df, learn_lexicon(docs_df, load_training_labels(spark, data_dir))
    )
    return scores_df.selectExpr(
        "doc_id", f"{held_out(FOLDS)} AS held_out", "score", "predicted", "matched"
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(f"NOT {held_out(FOLDS)}")


def drop_toxic(
    docs_df: DataFrame,
    lexicon: Mapping[str, float] = SEED_LEXICON,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` classifies as toxic, preserving all columns.

    The filter requires no shuffle.
    """
    return docs_df.where(
        _build_score_column(docs_df, lexicon, exceptions)["score"] < THRESHOLD
    )


def score_toxicity(
    docs_df: DataFrame,
    lexicon: Mapping[str, float] = SEED_LEXICON,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> DataFrame:
    """Return the ``score``, ``predicted`` label and ``matched`` entries for each input row.

    The score is 1 - exp(-x), where x is the length-normalised sum of match weights over the full
    text. Scores of 0.5 or more predict 1. Null or empty text scores 0. Null and duplicate ids are
    preserved, and empty input produces an empty result.
    """
    scored_df = docs_df.select(
        "doc_id", _build_score_column(docs_df, lexicon, exceptions).alias("rating")
    )
    predicted_expr = f"int(rating.score >= {THRESHOLD}) AS predicted"
    return scored_df.selectExpr(
        "doc_id", "rating.score", predicted_expr, "rating.matched"
    )


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    seed: Mapping[str, float] = SEED_LEXICON,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_per_label: int = 20_000,
    max_candidates: int = 2_000,
    min_gain: float = 9.0,
) -> dict[str, float]:
    """Reweight and extend the ``seed`` lexicon to fit ``labels_df`` (``doc_id``, ``toxic``).

    Up to ``max_per_label`` documents per class are sampled by id hash. Exact duplicates are merged
    and labelled toxic if any copy is. A word or stem overrepresented in toxic documents is added if
    it improves the log-likelihood by ``min_gain``; the default corresponds to explaining about
    three more labels. Null labels are ignored, and the seed is returned if there are no labels.

    Each iteration fits the top ``max_candidates`` terms, then re-ranks the rest against the updated
    lexicon. Training stops when no remaining candidate adds ``min_gain``.
    """
    examples_df = materialize(
        _sample_examples(docs_df, labels_df, max_per_label), "examples"
    )
    lexicon, seen_terms = dict(seed), set(seed)
    while True:
        gains = _select_candidates(
            examples_df, lexicon, exceptions, seen_terms, max_candidates
        )
        seen_terms.update(gains)
        non_seed_entries = {*lexicon, *gains} - set(seed)
        # Break ties in favour of seed entries, then the most specific entry.
        entries = sorted(seed) + sorted(
            non_seed_entries, key=lambda entry: (-len(entry.rstrip("*")), entry)
        )
        prev_lexicon = lexicon
        lexicon = _fit_weights(examples_df, entries, lexicon, exceptions, min_gain)
        pa.default_memory_pool().release_unused()
        if not gains or (lexicon == prev_lexicon and min(gains.values()) <= min_gain):
            return lexicon


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_per_label: int
) -> DataFrame:
    valid_labels_df = (
        labels_df.selectExpr("doc_id", "int(toxic) = 1 AS toxic").dropna().distinct()
    )
    toxic_df, clean_df = (
        valid_labels_df.where(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for condition in ("toxic", "NOT toxic")
    )
    labelled_df = select_texts(docs_df).join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return labelled_df.groupBy("text_hash", "text").agg(
        *alias_columns(toxic="max(toxic)")
    )


def _fit_weights(
    examples_df: DataFrame,
    entries: Sequence[str],
    initial_weights: Mapping[str, float],
    exceptions: Sequence[str],
    min_gain: float,
) -> dict[str, float]:
    """Fit weights for ``entries``, starting from ``initial_weights``; return the nonzero ones."""
    hits_type = "array<struct<entry int, density double>>"
    hits_df = examples_df.withColumn(
        "hits", _search(examples_df, entries, exceptions, list, hits_type)
    )
    hits_table = (
        hits_df.drop("text").where("size(hits) > 0").toArrow().sort_by("text_hash")
    )
    hits = hits_table["hits"].combine_chunks()
    weights = fit_weights(
        np.array([initial_weights.get(entry, 0.0) for entry in entries], float),
        hits_table["toxic"].to_numpy(),
        hits.value_parent_indices().to_numpy(),
        *(column.to_numpy() for column in hits.flatten().flatten()),
        min_gain,
    )
    return {entry: weight for entry, weight in zip(entries, weights.tolist()) if weight}


def _select_candidates(
    examples_df: DataFrame,
    lexicon: Mapping[str, float],
    exceptions: Sequence[str],
    seen_terms: set[str],
    limit: int,
) -> dict[str, float]:
    """Return the highest-gain words and stems not in ``seen_terms``, mapped to their gains.

    A candidate's relative document frequency in toxic examples, or in false negatives, must be
    more than twice that in clean examples.
    """
    stats_df = _compute_term_stats(examples_df, lexicon, exceptions).where("toxic > 1")
    with short_lived_results(examples_df.sparkSession):
        terms_df = materialize(stats_df, "terms")
        totals = terms_df.where(terms_df.entry == _ALL_DOCS_TERM).first()
        if totals is None:
            return {}
        toxic_freq = (
            f"greatest(toxic / {totals.toxic}, missed / {max(totals.missed, 1)})"
        )
        candidates_df = terms_df.where(
            f"{toxic_freq} > 2 * clean / {max(totals.clean, 1)}"
        )
        ranked_df = candidates_df.where(terms_df.entry != _ALL_DOCS_TERM).orderBy(
            desc("gain"), expr("length(rtrim('*', entry))").desc(), "entry"
        )
        top_rows = ranked_df.select("entry", "gain").take(len(seen_terms) + limit)
    return dict([row for row in top_rows if row.entry not in seen_terms][:limit])


def _compute_term_stats(
    examples_df: DataFrame, lexicon: Mapping[str, float], exceptions: Sequence[str]
) -> DataFrame:
    """Count ``toxic``, ``missed`` and ``clean`` examples per term and compute its best ``gain``."""
    entries = sorted(lexicon)
    pattern_index = _build_pattern_index(entries, exceptions)
    count_cols = ["toxic", "missed", "clean"]
    gain_cols = [f"gain_{n}" for n in range(1, len(WEIGHTS))]

    def compute_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        finder = PhraseFinder(pattern_index)
        for batch in batches:
            get_terms = cache(_extract_terms)
            terms = []
            term_freqs = []
            sizes = []
            norms = []
            raw_scores = []
            for text in map(fold, batch["text"].to_pylist()):
                hits, excluded_positions = _find_matches(text, finder)
                words = (
                    word
                    for pos, word in enumerate(text.split(" ")[1:-1])
                    if pos not in excluded_positions
                )
                term_counts = Counter(
                    chain([_ALL_DOCS_TERM], chain.from_iterable(map(get_terms, words)))
                )
                terms += term_counts
                term_freqs += term_counts.values()
                sizes.append(len(term_counts))
                norms.append(_compute_length_norm(text))
                raw_scores.append(
                    sum(lexicon[entries[i]] * n for i, n in hits.items()) / norms[-1]
                )
            encoded = pa.array(terms, pa.large_string()).dictionary_encode()
            term_idx, example_idx = encoded.indices.to_numpy(), np.repeat(
                np.arange(len(sizes)), sizes
            )
            is_toxic = np.array(batch["toxic"].to_pylist())
            raw_scores = np.array(raw_scores)
            density = np.array(term_freqs) / np.array(norms)[example_idx]
            masks = (
                is_toxic,
                is_toxic & (1 - np.exp(-raw_scores) < THRESHOLD),
                ~is_toxic,
            )
            stats = [np.bincount(term_idx, mask[example_idx]) for mask in masks]
            stats += compute_candidate_gains(
                raw_scores, is_toxic, example_idx, term_idx, density
            )
            yield {
                "entry": encoded.dictionary,
                **dict(zip(count_cols + gain_cols, stats, strict=True)),
            }

    schema = ", ".join(
        ["entry string", *(f"{name} double" for name in count_cols + gain_cols)]
    )
    max_gain_expr = f"greatest({', '.join(f'sum({name})' for name in gain_cols)})"
    agg_exprs = alias_columns(
        gain=max_gain_expr, **{name: f"sum({name})" for name in count_cols}
    )
    return (
        map_batches(examples_df, compute_batch_stats, schema)
        .groupBy("entry")
        .agg(*agg_exprs)
    )


def _extract_terms(folded: str) -> list[str]:
    word = folded.encode("latin-1").decode()
    stems = [f"{word[:n]}*" for n in STEM_LENGTHS if n <= len(word)]
    return [*stems, word] if len(word) <= MAX_WORD_LENGTH else stems


def _build_score_column(
    df: DataFrame, lexicon: Mapping[str, float], exceptions: Sequence[str]
) -> Column:
    """Build a struct column with each text's ``score`` and ``matched`` lexicon entries."""
    entries = sorted(lexicon)

    def score_hits(hits: list[tuple[int, float]]) -> dict:
        raw_score = sum(
            lexicon[entries[entry_idx]] * density for entry_idx, density in hits
        )
        matched = [entries[entry_idx] for entry_idx, _ in hits]
        return {"score": 1 - math.exp(-max(raw_score, 0)), "matched": matched}

    return _search(
        df,
        entries,
        exceptions,
        score_hits,
        "struct<score double, matched array<string>>",
    )


def _search(
    df: DataFrame,
    entries: Sequence[str],
    exceptions: Sequence[str],
    result_fn: Callable,
    return_type: str,
) -> Column:
    """Build a column applying ``result_fn`` to each text's (entry index, normalised count) list."""
    pattern_index = _build_pattern_index(entries, exceptions)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PhraseFinder(pattern_index)
        for batch in batches:
            yield pa.array(
                [
                    result_fn(_compute_normalized_hits(fold(value.as_py()), finder))
                    for value in batch
                ],
                arrow_type,
            )

    text = make_valid_utf8(nvl(limit_arrow_batch_size(df)["text"], lit("")))
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    return arrow_udf(search, return_type).asNondeterministic()(text)


def _build_pattern_index(
    entries: Sequence[str], exceptions: Sequence[str]
) -> dict[str, int | None]:
    pattern_index = {
        pattern: i
        for i, entry in enumerate(entries)
        for pattern in generate_patterns(entry)
    }
    return pattern_index | {
        pattern: None for phrase in exceptions for pattern in generate_patterns(phrase)
    }


def _compute_normalized_hits(
    text: str, finder: PhraseFinder
) -> list[tuple[int, float]]:
    counts = _find_matches(text, finder)[0]
    norm = _compute_length_norm(text)
    return [(entry_idx, count / norm) for entry_idx, count in sorted(counts.items())]


def _find_matches(text: str, finder: PhraseFinder) -> tuple[Counter, set[int]]:
    """Return match counts per entry and the word positions excluded by exception phrases."""
    matches = [
        (range(first, last + 1), entry_idx)
        for first, last, entry_idx in finder.find(text)
    ]
    excluded_positions = {
        pos for span, entry_idx in matches if entry_idx is None for pos in span
    }
    return (
        Counter(
            entry_idx
            for span, entry_idx in matches
            if not excluded_positions.issuperset(span)
        ),
        excluded_positions,
    )


def _compute_length_norm(text: str) -> float:
    return math.sqrt(1 + (text.count(" ") - 1) / LENGTH_PIVOT)
