import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from stayfold.llm.url_filters import (
    classify_urls,
    match_rules,
    mine_rules,
    url_verdicts,
)
from tests.llm.support import (
    sort_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string"


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), PAGE_SCHEMA)


def test_longest_matching_host_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "://m.example.com/de/x://y.org/",
            "m.example.com",
            "/de/x://y.org/",
            "example.com/de/",
        ),
        ("ftp://É.org/fr/\nx#/de/", "É.org", "/fr/\nx", "org/fr/", "allow"),
        (
            "http://planet/" + "long/" * 20_000,
            "planet",
            "/" + "long/" * 20_000,
            None,
            "allow",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(make_pages_df(spark, [case[0] for case in cases]))
    expected = sort_rows((n, *case[1:], "block")[:5] for n, case in enumerate(cases))
    assert (
        collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
        == expected
    )


@pytest.fixture(scope="module")
def labelled():
    """Map synthetic URLs to (tokens, blocked), where one token or a token pair triggers blocking."""
    rng, examples = random.Random(0), {}
    for n in range(400):
        site = rng.choice(["free", "news", "casino", "shop"])
        page = rng.choice(["pills", "books", "sport"])
        query_key = rng.choice(["ref", "page"])
        tokens = {f"host:{site}", "host:test", f"path:{page}", f"query:{query_key}"}
        blocked = site == "casino" or (site, page) == ("free", "pills")
        examples[f"http://{site}.test/{page}/{n}?{query_key}=1"] = tokens, blocked
    return examples


def make_labels_df(spark, examples):
    rows = [(url, blocked) for url, (_, blocked) in examples.items()]
    dirty_rows = [(None, True), ("http://news.test/", None), *rows[:50]]
    return table(spark, rows + dirty_rows, "url string, blocked boolean")


def brute_force_rules(examples, needed: int, confidence: float, longest: int) -> dict:
    url_counts, blocked_counts = Counter(), Counter()
    for tokens, is_blocked in examples.values():
        itemsets = [
            frozenset(items)
            for n in range(longest)
            for items in combinations(tokens, n + 1)
        ]
        url_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = {
        itemset
        for itemset in url_counts
        if blocked_counts[itemset] >= max(needed, confidence * url_counts[itemset])
    }
    minimal_itemsets = (
        itemset
        for itemset in candidates
        if not any(itemset - {token} in candidates for token in itemset)
    )
    return {
        itemset: blocked_counts[itemset] / url_counts[itemset]
        for itemset in minimal_itemsets
    }


def test_mined_rules_and_their_matches_equal_brute_force(spark, labelled):
    expected = brute_force_rules(labelled, needed=12, confidence=0.6, longest=4)
    labels_df = make_labels_df(spark, labelled)
    rules_df = mine_rules(labels_df, min_support=0.03, min_confidence=0.6)
    actual = {
        frozenset(rule.antecedent): rule.confidence for rule in rules_df.collect()
    }
    assert actual == pytest.approx(expected)
    expected_matches = [
        (url,)
        for url, (tokens, _) in labelled.items()
        if any(antecedent <= tokens for antecedent in expected)
    ]
    matched_df = match_rules(labels_df, rules_df).filter("mined_rule IS NOT NULL")
    assert collect_sorted_tuples(matched_df, "url") == sort_rows(expected_matches)


@pytest.mark.parametrize("long_urls", [9, 200])
def test_rules_from_urls_with_many_frequent_tokens_equal_brute_force(spark, long_urls):
    rng, examples = random.Random(0), {}
    for n in range(200):
        words = rng.sample(ascii_lowercase, 20 if n < long_urls else 9)
        blocked = {"a", "b"} <= set(words) or {"x", "y", "z"} <= set(words)
        examples[f"http:///{'/'.join(words)}"] = {
            f"path:{word}" for word in words
        }, blocked
    expected = brute_force_rules(examples, needed=10, confidence=31 / 32, longest=3)
    settings = dict(min_urls=10, min_confidence=31 / 32, max_rule_tokens=3)
    rules = mine_rules(make_labels_df(spark, examples), **settings).collect()
    assert frozenset({"path:a", "path:b"}) in expected
    assert {
        frozenset(rule.antecedent): rule.confidence for rule in rules
    } == pytest.approx(expected)


@pytest.mark.parametrize("long_basket", [14, 3], ids=["fp_growth", "prefix_span"])
def test_mines_long_antecedent_when_all_tokens_are_required(
    spark, monkeypatch, long_basket
):
    monkeypatch.setattr("stayfold.llm.url_filters._LONG_BASKET", long_basket)
    paths = ["abcde", *combinations("abcde", 4)]
    rows = [
        (f"http:///{'/'.join(segments)}/{n}", len(segments) == 5)
        for segments in paths
        for n in range(5)
    ]
    rules_df = mine_rules(table(spark, rows, "url string, blocked boolean"))
    assert collect_sorted_tuples(rules_df, "antecedent") == [
        ([f"path:{word}" for word in "abcde"],)
    ]


@pytest.mark.parametrize("blocked", [False, True])
def test_single_class_labels_produce_no_multi_token_rules(spark, blocked):
    rows = [(f"http://site/{n}", blocked) for n in range(10)]
    rules_df = mine_rules(table(spark, rows, "url string, blocked boolean"))
    assert collect_sorted_tuples(rules_df, "antecedent") == [(["host:site"],)] * blocked


def test_mined_rules_classify_new_urls_but_host_rules_take_precedence(
    spark, labelled, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    urls = [
        "http://free.io/a/pills",
        "http://free.io/books",
        "http://casino.org/fr/",
        None,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, "http://CASINO.io/")]
    classified_df = classify_urls(
        table(spark, rows, PAGE_SCHEMA), make_labels_df(spark, labelled)
    )
    assert collect_sorted_tuples(
        classified_df.filter("verdict = 'block'"), "page_id", "mined_rule"
    ) == [
        (0, "host:free path:pills"),
        (0, "host:free path:pills"),
        (None, "host:casino"),
    ]
    assert classified_df.count() == len(rows)


def test_finds_discriminative_token_after_many_common_tokens(spark):
    common_path = "/".join(generate_text(0, 3000).split())
    rows = [
        (f"http://a.io/{n}/{common_path}/{'scam' * (n % 2)}", n % 2 == 1)
        for n in range(20)
    ]
    labels_df = table(spark, rows, "url string, blocked boolean")
    matched_df = match_rules(labels_df, mine_rules(labels_df))
    assert set(collect_sorted_tuples(matched_df, "blocked", "mined_rule")) == {
        (False, None),
        (True, "path:scam"),
    }


def test_weak_labels_generalize_to_urls_without_host_rule_or_suspect_word(spark):
    hosts = (
        ["lucky-casino.io"] * 40
        + ["example.com/de"] * 40
        + ["example.com/en", "a.org/de"] * 20
    )
    urls = ["http://lucky.org/", "http://example.com/a/de/", "http://other.com/"]
    classified_df = classify_urls(
        make_pages_df(
            spark, urls + [f"http://{host}/{n}" for n, host in enumerate(hosts)]
        )
    )
    assert collect_sorted_tuples(
        classified_df.filter("page_id < 3"), "page_id", "verdict", "rule"
    ) == [
        (0, "block", None),
        (1, "block", None),
        (2, "allow", None),
    ]


def test_custom_suspect_words_replace_defaults(spark):
    urls = [f"http://{site}/{n}" for site in ("warez", "casino") for n in range(5)]
    classified_df = classify_urls(make_pages_df(spark, urls), suspect_words=["warez"])
    assert set(collect_sorted_tuples(classified_df, "host", "verdict")) == {
        ("warez", "block"),
        ("casino", "allow"),
    }


def test_blocks_low_frequency_suspect_sites_in_large_input(spark):
    urls = [
        "http://casino.io/",
        *(f"http://poker.io/{n}" for n in range(5)),
        "http://xxx.org/fr/",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, urls + [f"http://news.io/{n}" for n in range(5000)])
    )
    expected = [(0, None), *((n, "host:poker") for n in range(1, 6))]
    assert (
        collect_sorted_tuples(
            classified_df.filter("verdict = 'block'"), "page_id", "mined_rule"
        )
        == expected
    )


def test_returns_one_verdict_per_page_and_none_for_empty_input(spark, small_data):
    classified_df = url_verdicts(spark, small_data).filter(
        "verdict IN ('allow', 'block')"
    )
    expected = sort_rows((page["page_id"],) for page in stored(small_data, "pages"))
    assert collect_sorted_tuples(classified_df, "page_id") == expected
    assert classify_urls(make_pages_df(spark, [])).isEmpty()
