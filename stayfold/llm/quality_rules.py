"""Filter out documents that are outliers within their language and source cohort.

Signal distributions vary by cohort: German has long words, and source code has many symbols.
Instead of fixed thresholds, each cohort uses interquartile range (IQR) fences estimated from
mergeable sketches and joined back to the documents. Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stayfold.functions.columns import derive, alias_columns
from stayfold.llm import quantile_sketch
from stayfold.llm.corpus import WORDS_SQL, read_table, select_texts, anti_join_docs
from stayfold.operators.skew import attach
from stayfold.sources.scratch import materialize

WINDOW_WORDS = 8
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_DOUBLING_OFFSETS = (1, 2, WINDOW_WORDS // 2)


@dataclass(frozen=True)
class Signal:
    """A text quality metric and the directions in which it can be an outlier.

    ``least_spread`` is a floor on the IQR, so that a cohort of duplicates, or of texts without
    symbols, does not flag tiny deviations as outliers.
    """

    name: str
    sql: str
    least_spread: float
    bad_if_low: bool = False
    bad_if_high: bool = True


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.5, bad_if_low=True),
    Signal("symbols_per_word", "try_divide(n_symbols, n_words)", 0.03),
    Signal("capital_share", "try_divide(n_capitals, word_chars)", 0.05),
    Signal("non_letter_share", "try_divide(n_non_letters, word_chars)", 0.08),
    Signal("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.1),
    Signal(
        "word_variety",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        0.04,
        True,
        False,
    ),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ``kept`` flag and outlier signals."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return anti_join_docs(docs, evaluate_quality(docs, **settings).filter("NOT kept"))


def evaluate_quality(
    docs: DataFrame,
    *,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = 4.0,
    min_group: int = 30,
    earlier_sketches: Sequence[DataFrame] = (),
) -> DataFrame:
    """Evaluate each row of ``docs``, which must have ``doc_id``, ``text``, ``lang`` and ``source``.

    ``base_failed`` flags texts with under 20 words, including null and empty ones, or with over
    30% of their words in repeated windows. Other texts are ``kept`` unless they have ``outliers``:
    signals more than ``fence`` IQRs beyond the quartiles. Limits are inclusive. A null language or
    source forms its own cohort, duplicate rows are all counted, and empty input returns no rows.
    Pass ``earlier_sketches`` from ``build_signal_sketches`` to include past batches in the limits.
    """
    metrics = materialize(measure(docs), "quality")
    sketches = [build_signal_sketches(metrics, signals), *earlier_sketches]
    limits = materialize(
        compute_cohort_limits(sketches, signals, fence, min_group), "limits"
    )
    with_cohort = derive(metrics, cohort=_cohort_key_sql("lang", "source"))
    outliers_sql = ", ".join(
        f"if(NOT base_failed AND ({signal.sql}) NOT BETWEEN limits['{signal.name}'].low"
        f" AND limits['{signal.name}'].high, '{signal.name}', NULL)"
        for signal in signals
    )
    return (
        attach(with_cohort, limits, "cohort", spread_by="doc_id, text_hash")
        .transform(derive, outliers=f"array_compact(array({outliers_sql}))")
        .transform(derive, kept="NOT base_failed AND size(outliers) = 0")
        .select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers", "text_hash"
        )
    )


def measure(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality signals in a single pass over whole texts.

    Each word window is identified by a 64-bit hash computed from the hashes of its two halves.
    """
    windowed = derive(
        select_texts(docs, "string(lang) AS lang", "string(source) AS source"),
        words=WORDS_SQL,
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    ).transform(derive, windows="words")
    for offset in _DOUBLING_OFFSETS:
        left = f"slice(windows, 1, greatest(size(windows) - {offset}, 0))"
        right = f"slice(windows, {offset + 1}, size(windows))"
        windowed = derive(
            windowed, windows=f"zip_with({left}, {right}, (a, b) -> xxhash64(a, b))"
        )
    # Skip the sort in the common case where a text has no repeated windows.
    with_sorted_windows = derive(
        windowed,
        ordered="""if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (it, at) -> named_struct('hash', it, 'start', at))))""",
    )
    count_exprs = alias_columns(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_repeated_word_count_sql("ordered"),
        n_lines="size(lines)",
        n_distinct_words="size(array_distinct(words))",
        n_capitals=r"regexp_count(text, r'\p{Lu}')",
        n_non_letters=r"regexp_count(text, r'[^\p{L}\p{M}\x20\x09-\x0D]')",
    )
    metrics = with_sorted_windows.select(
        "doc_id", "text_hash", "lang", "source", *count_exprs
    )
    return derive(metrics, base_failed=BASE_RULE)


def build_signal_sketches(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a sketch per language, source and signal from the texts that pass the base rule."""
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.sql})" for signal in signals
    )
    signal_values = metrics.filter("NOT base_failed").selectExpr(
        "lang", "source", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.build_sketches(
        signal_values, ["lang", "source", "signal"], "value"
    )


def compute_cohort_limits(
    sketches: Sequence[DataFrame],
    signals: Sequence[Signal],
    fence: float,
    min_group: int,
) -> DataFrame:
    """Compute each signal's outlier ``limits`` per language and source ``cohort``.

    A cohort with fewer than ``min_group`` texts falls back to the quartiles of its language's
    merged sketches, then to those of the whole corpus if the language also has too few.
    """
    merged = materialize(
        quantile_sketch.merge(sketches, ["lang", "source", "signal"]), "sketches"
    )
    fallback_keys_sql = (
        f"array({_cohort_key_sql('lang', 'source')}, {_cohort_key_sql('lang')}, '')"
    )
    pools_sql = f"posexplode({fallback_keys_sql}) AS (level, pool)"
    pooled = quantile_sketch.merge(
        [merged.selectExpr("*", pools_sql)], ["pool", "signal"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        pooled, ["pool", "signal"], q1=0.25, q3=0.75
    )
    when_clauses = " ".join(
        f"WHEN '{signal.name}' THEN {_outlier_bounds_sql(signal, fence)}"
        for signal in signals
    )
    pool_limits = quartiles.groupBy("pool").agg(
        F.max("n").alias("n"),
        expr(
            f"map_from_entries(collect_list((signal, CASE signal {when_clauses} END))) AS limits"
        ),
    )
    cohorts = merged.select("lang", "source").distinct()
    candidate_pools = cohorts.selectExpr(
        f"{_cohort_key_sql('lang', 'source')} AS cohort", pools_sql
    )
    return (
        attach(
            candidate_pools,
            materialize(pool_limits, "limits"),
            "pool",
            spread_by="cohort",
        )
        .filter(f"n >= {min_group} OR pool = ''")
        .groupBy("cohort")
        .agg(*alias_columns(limits="min_by(limits, level)"))
    )


def _cohort_key_sql(*columns: str) -> str:
    """Return SQL for a composite key that distinguishes null from every string."""
    return f"to_json(array({', '.join(columns)}))"


def _outlier_bounds_sql(signal: Signal, fence: float) -> str:
    margin = f"{fence} * greatest(q3 - q1, {signal.least_spread})"
    low = f"q1 - {margin}" if signal.bad_if_low else "double('-inf')"
    high = f"q3 + {margin}" if signal.bad_if_high else "double('inf')"
    return f"named_struct('low', {low}, 'high', {high})"


def _repeated_word_count_sql(sorted_windows: str) -> str:
    """Return SQL for the number of words covered by repeated windows, counting overlaps once.

    The array must be sorted by hash so that duplicate windows are adjacent.
    """
    repeated_sql = f"""filter({sorted_windows}, (it, at) ->
        it.hash <=> get({sorted_windows}, at - 1).hash OR it.hash <=> get({sorted_windows}, at + 1).hash)"""
    return f"""aggregate(
        sort_array({repeated_sql}.start),
        named_struct('covered', 0L, 'last', -{WINDOW_WORDS}),
        (sum, start) -> named_struct(
            'covered', sum.covered + least(start - sum.last, {WINDOW_WORDS}), 'last', start),
        sum -> sum.covered)"""
