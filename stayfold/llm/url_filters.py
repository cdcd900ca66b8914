"""Allow or block URLs using host rules, falling back to association rules mined from labels.

FP-growth finds frequent token itemsets in labelled URLs. Itemsets that imply "blocked" with enough
confidence become rules, which are matched to URLs through an inverted index. No Python runs on the
executors.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    split,
    struct,
    try_element_at,
    when,
)

from stayfold.functions.columns import derive, typed_literal, alias_columns
from stayfold.llm.corpus import read_table
from stayfold.operators.sets import union_all
from stayfold.operators.skew import attach
from stayfold.sources.inputs import create_literal_df
from stayfold.sources.scratch import materialize

# Each key is a host (including its subdomains) followed by a path prefix.
HOST_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_BLOCKED_LABEL = "label:blocked"
_LONG_BASKET = 14
_RULE_SCHEMA = (
    "antecedent array<string>, support double, confidence double, anchor string"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page. No URL labels are stored, so rules are mined from weak labels."""
    return classify_urls(read_table(spark, data_dir, "pages"))


def classify_urls(
    pages_df: DataFrame,
    labelled_df: DataFrame | None = None,
    *,
    host_rules: Mapping[str, str] = HOST_RULES,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    **mining_options,
) -> DataFrame:
    """Return the ``host``, ``path``, matching host ``rule`` and ``verdict`` for each input row.

    The longest matching host rule takes precedence, with ties broken by host length. If none
    matches, a URL is blocked when it matches a rule from ``mine_rules``; the highest-confidence
    match is returned as ``mined_rule``. Rules are mined from ``labelled_df`` or, if it is omitted,
    from weak labels: a page is labelled blocked if a host rule blocks it or its host contains one
    of ``suspect_words``. In that mode, a suspect word also blocks sites with too few URLs to
    support a mined rule, unless a host rule allows them.

    URLs that are null or lack ``://`` have an empty host and path and no tokens, and are allowed.
    Null and duplicate ids are preserved, and empty input produces an empty result.
    """
    parsed_df = _parse_urls(pages_df.select("page_id", "url")).drop("tokens")
    urls_df = derive(parsed_df, rule=_match_longest_host_rule(host_rules))
    verdict_map = typed_literal(dict(host_rules), "map<string, string>")
    urls_df = derive(urls_df, ruling=try_element_at(verdict_map, "rule"))
    urls_df = materialize(derive(urls_df, row="monotonically_increasing_id()"), "urls")
    is_suspect = lit(False)
    if labelled_df is None:
        keywords = typed_literal(list(suspect_words), "array<string>")
        is_suspect = arrays_overlap(split("host", r"\P{L}"), keywords)
        is_blocked = expr("ruling <=> 'block'") | is_suspect
        labelled_df = urls_df.select("url", is_blocked.alias("blocked"))
    fallback_df = match_rules(
        urls_df.filter("rule IS NULL"), mine_rules(labelled_df, **mining_options)
    )
    combined_df = union_all([urls_df.filter("rule IS NOT NULL"), fallback_df])
    fallback_verdict = when(is_suspect | isnotnull("mined_rule"), "block").otherwise(
        "allow"
    )
    verdict = coalesce("ruling", fallback_verdict).alias("verdict")
    return combined_df.select(
        "page_id", "host", "path", "rule", verdict, "mined_rule", "confidence"
    )


def mine_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.002,
    min_urls: int = 5,
    min_confidence: float = 0.95,
    max_rule_tokens: int | None = None,
) -> DataFrame:
    """Mine minimal token sets that imply ``blocked`` from (``url``, ``blocked``) rows.

    Rule length is unbounded unless ``max_rule_tokens`` is set. A rule must hold for at least
    ``min_urls`` distinct labelled URLs, and multi-token rules must also meet ``min_support``. Null
    labels are ignored. All tokens are used, regardless of URL length. Tokens that occur in exactly
    the same URLs are redundant, so multi-token rules use only the one that sorts first. A rule's
    ``anchor`` is its least frequent token.
    """
    parsed_df = _parse_urls(
        labelled_df.selectExpr("url", "boolean(blocked) AS blocked").dropna().distinct()
    )
    indexed_df = parsed_df.selectExpr(
        "monotonically_increasing_id() AS row", "blocked", "tokens"
    )
    examples_df = materialize(indexed_df, "examples")
    num_examples = examples_df.count()
    min_hits = max(min_urls, 1)
    min_support_count = max(math.ceil(min_support * num_examples), min_hits)
    if min_support_count > num_examples:
        return create_literal_df(labelled_df.sparkSession, [], _RULE_SCHEMA)
    url_tokens_df = examples_df.selectExpr(
        "row", "blocked", "explode_outer(tokens) AS token"
    )
    agg_exprs = alias_columns(
        urls="count(*)", hits="count_if(blocked)", url_set="bit_xor(xxhash64(row))"
    )
    token_stats_df = url_tokens_df.dropna().groupBy("token").agg(*agg_exprs)
    is_confident = f"hits >= {min_hits} AND hits >= {min_confidence} * urls"
    tokens_df = materialize(
        token_stats_df.filter(f"hits >= {min_support_count} OR ({is_confident})"),
        "tokens",
    )

    # A token that forms a rule by itself cannot be part of another minimal rule.
    equivalent_tokens = tokens_df.filter(f"NOT ({is_confident})").groupBy(
        "urls", "url_set"
    )
    baskets_df = _build_baskets(
        url_tokens_df, equivalent_tokens.agg(*alias_columns(token="min(token)"))
    )
    combinations_df = _mine_frequent_itemsets(
        baskets_df, min_support_count, num_examples, max_rule_tokens
    )
    itemsets_df = union_all(
        [
            tokens_df.selectExpr("array(token) AS tokens", "urls", "hits"),
            combinations_df,
        ]
    )
    rules_df = itemsets_df.filter(is_confident).selectExpr(
        "tokens AS antecedent",
        f"hits / {num_examples} AS support",
        "hits / urls AS confidence",
    )
    return (
        derive(
            _filter_minimal_rules(materialize(rules_df, "rules")),
            token="explode(antecedent)",
        )
        .join(tokens_df, "token")
        .groupBy("antecedent", "support", "confidence")
        .agg(*alias_columns(anchor="min_by(token, (urls, token))"))
    )


def match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each distinct row with its best matching ``mined_rule``, if any.

    A rule matches if ``url`` contains all its tokens. Rules are indexed only by their anchor, so
    common tokens produce few candidates.
    """
    postings = collect_list(struct("confidence", "support", "antecedent")).alias(
        "postings"
    )
    index_df = materialize(rules_df.groupBy("anchor").agg(postings), "index")
    probes_df = _parse_urls(urls_df.selectExpr("url", "struct(*) AS row"))
    probes_df = probes_df.selectExpr(
        "row", "tokens", "posexplode_outer(tokens) AS (place, anchor)"
    )
    matches_expr = (
        "filter(postings, rule -> size(array_except(rule.antecedent, tokens)) = 0)"
    )
    return (
        attach(probes_df, index_df, "anchor", spread_by="row")
        .filter("postings IS NOT NULL OR nvl(place, 0) = 0")
        .groupBy("row")
        .agg(*alias_columns(best=f"max(array_max({matches_expr}))"))
        .selectExpr(
            "row.*", "array_join(best.antecedent, ' ') AS mined_rule", "best.confidence"
        )
    )


def _build_baskets(url_tokens_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Build each example's ``items``: its tokens in ``tokens_df``, plus the label if blocked."""
    items_df = materialize(tokens_df.selectExpr("token", "token AS item"), "tokens")
    items_expr = (
        f"collect_list(item) || if(blocked, array('{_BLOCKED_LABEL}'), array())"
    )
    by_example = attach(url_tokens_df, items_df, "token", spread_by="row").groupBy(
        "row", "blocked"
    )
    return materialize(
        by_example.agg(*alias_columns(items=items_expr)).select("items"), "baskets"
    )


def _mine_frequent_itemsets(
    baskets_df: DataFrame,
    min_support_count: int,
    num_examples: int,
    max_length: int | None,
) -> DataFrame:
    """Find and count sets of 2 to ``max_length`` tokens that meet the support for blocked URLs.

    FP-growth has no length limit and enumerates all 2**n subsets of n frequent items. If there are
    enough long baskets for a large itemset to be frequent, PrefixSpan mines the same patterns
    instead, increasing the length one token at a time until no longer rule can be minimal.
    """
    min_support = (min_support_count - 0.5) / num_examples
    if baskets_df.filter(f"size(items) > {_LONG_BASKET}").count() < min_support_count:
        num_partitions = int(
            baskets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        itemsets_df = (
            FPGrowth(minSupport=min_support, numPartitions=num_partitions)
            .fit(baskets_df)
            .freqItemsets
        )
        return _extract_token_combinations(itemsets_df, min_support_count, max_length)
    for length in count(2) if max_length is None else [max_length]:
        itemsets_df = (
            PrefixSpan(minSupport=min_support, maxPatternLength=length + 1)
            .findFrequentSequentialPatterns(
                baskets_df.selectExpr("array(items) AS sequence")
            )
            .selectExpr("sequence[0] AS items", "freq")
        )
        combinations_df = materialize(
            _extract_token_combinations(itemsets_df, min_support_count, length),
            "combinations",
        )
        if length == max_length or not _may_have_longer_rules(combinations_df, length):
            break
    return combinations_df


def _extract_token_combinations(
    itemsets_df: DataFrame, min_support_count: int, max_length: int | None
) -> DataFrame:
    blocked_count_expr = f"max(if(array_contains(items, '{_BLOCKED_LABEL}'), freq, 0))"
    combinations_df = (
        itemsets_df.groupBy(
            array_sort(array_remove("items", _BLOCKED_LABEL)).alias("tokens")
        )
        .agg(*alias_columns(urls="max(freq)", hits=blocked_count_expr))
        .filter(f"hits >= {min_support_count} AND size(tokens) > 1")
    )
    return (
        combinations_df
        if max_length is None
        else combinations_df.filter(f"size(tokens) <= {max_length}")
    )


def _may_have_longer_rules(combinations_df: DataFrame, length: int) -> bool:
    """Return whether a minimal rule could have more than ``length`` tokens.

    Every token in such a rule narrows the set of matching URLs, and the same holds in each subset
    of size ``length``. Those subsets must also match an unblocked URL; otherwise any larger subset
    would already be a rule.
    """
    impure_df = combinations_df.filter(f"size(tokens) = {length} AND hits < urls")
    subsets_expr = (
        "explode(transform(tokens, token -> array_remove(tokens, token))) AS shorter"
    )
    redundant_df = impure_df.selectExpr("tokens", "urls", subsets_expr).join(
        combinations_df.selectExpr("tokens AS shorter", "urls"),
        ["shorter", "urls"],
        "left_semi",
    )
    return impure_df.join(redundant_df, "tokens", "left_anti").count() > length


def _filter_minimal_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules that extend another rule by one token."""
    subsets_expr = "explode(transform(antecedent, token -> array_remove(antecedent, token))) AS shorter"
    redundant_df = rules_df.selectExpr("antecedent", subsets_expr).join(
        rules_df.selectExpr("antecedent AS shorter"), "shorter", "left_semi"
    )
    return rules_df.join(redundant_df, "antecedent", "left_anti")


def _parse_urls(urls_df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``tokens`` (letter sequences from the host, path and query)."""
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), '{_URL_PARTS}', {group})"
        for group in (1, 2, 3)
    )
    parts = {"host": "host", "path": "path", "query": query}
    tokens_expr = " || ".join(
        rf"transform(regexp_extract_all(lower({part}), r'\p{{L}}+', 0), word -> '{name}:' || word)"
        for name, part in parts.items()
    )
    parsed_df = derive(
        urls_df,
        host=f"translate({host}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')",
        path=path,
    )
    return derive(parsed_df, tokens=f"array_distinct({tokens_expr})")


def _match_longest_host_rule(host_rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(host_rules, key=lambda rule: (-len(rule), -rule.index("/"))):
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        match_exprs.append(
            when(host_matches & col("path").startswith(slash + path), rule)
        )
    return coalesce(*match_exprs, lit(None).cast("string"))
