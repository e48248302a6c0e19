"""Tests for URL rule mining and filtering. All URLs and labels are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strongroom.llm.queries import SITE_RULES
from strongroom.llm.urls import (
    RuleMiningConfig,
    filter_urls,
    mine_url_rules,
    tokenize_url,
)
from tests.builders import make_df


def examples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        site = rng.choice(["news", "shop", "casino", "wiki"])
        section = rng.choice(["pills", "books", "help"])
        blocked = site == "casino" or (site, section) == ("shop", "pills")
        yield f"https://{site}.example.org/{section}/{rng.randrange(999)}", blocked != (
            rng.random() < 0.03
        )


def make_labelled_urls(spark, rows):
    return make_df(spark, "url string, blocked boolean", rows)


def casino_rule(spark):
    schema = "tokens array<string>, verdict string, support long, confidence double"
    return make_df(spark, schema, [(["host:casino"], "block", 9, 1.0)])


def brute_force_rules(labelled_df, min_count):
    counts = defaultdict(Counter)
    for tokens, blocked in (
        labelled_df.dropna().select(tokenize_url("url"), "blocked").collect()
    ):
        for subset in (
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ):
            counts[subset]["block" if blocked else "allow"] += 1
    candidates = {
        tokens: (*freq.most_common()[0], max(freq.values()) / freq.total())
        for tokens, freq in counts.items()
    }
    strong_rules = {
        tokens: rule
        for tokens, rule in candidates.items()
        if rule[1] >= min_count and rule[2] >= 0.6
    }
    return {
        t: r
        for t, r in strong_rules.items()
        if not any(set(u) < set(t) and s[2] >= r[2] for u, s in strong_rules.items())
    }


def index_rules_by_tokens(rules_df):
    return {tuple(row.tokens): tuple(row)[1:] for row in rules_df.collect()}


def test_rules_match_brute_force_and_classify_unseen_urls(any_spark):
    labelled_df = make_labelled_urls(
        any_spark, [*examples(0, 400), (None, True), ("http://no.label/", None)]
    )
    rules_df = mine_url_rules(labelled_df, RuleMiningConfig(min_count=8))
    assert index_rules_by_tokens(rules_df) == brute_force_rules(labelled_df, 8)

    predictions = filter_urls(
        make_labelled_urls(any_spark, examples(1, 300)), rules_df
    ).collect()
    assert len(predictions) == 300
    assert sum((row.verdict == "block") == row.blocked for row in predictions) > 280


def test_token_limit_preserves_rules_for_rare_tokens_in_long_urls(spark):
    rng, rows = random.Random(3), []
    for _ in range(200):
        parts = rng.sample("abcdefghij", rng.randint(1, 8))
        rows.append(
            (
                f"http://site.test/{'/'.join(parts)}",
                ({"a", "b", "c"} <= set(parts)) != (rng.random() < 0.1),
            )
        )
    labelled_df = make_labelled_urls(spark, rows)
    assert index_rules_by_tokens(
        mine_url_rules(labelled_df, RuleMiningConfig(min_count=8, mined_tokens=4))
    ) == brute_force_rules(labelled_df, 8)


def test_always_cooccurring_tokens_yield_only_single_token_rules(spark):
    long_url = "http://spam.test/" + "/".join(f"part{i}" for i in range(150))
    rules_df = mine_url_rules(
        make_labelled_urls(spark, [(long_url, True)] * 70 + [(long_url, False)] * 30)
    )
    assert Counter((len(row.tokens), row.confidence) for row in rules_df.collect()) == {
        (1, 0.7): 152
    }


def test_rule_mining_handles_frequent_long_url(spark):
    long_url = "http://spam.test/" + "/".join(f"part{i}" for i in range(300))
    rules_df = mine_url_rules(
        make_labelled_urls(spark, [(long_url, True)] * 100 + list(examples(0, 200)))
    )
    assert (
        filter_urls(make_labelled_urls(spark, [("http://other/part0", None)]), rules_df)
        .first()
        .verdict
        == "block"
    )


def test_parses_host_and_path_and_applies_longest_matching_site_rule(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "://É.NET:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_labelled_urls(spark, [(url, None) for url in cases]).withColumns(
        {"host": F.lit(1), "key": F.lit("mine")}
    )
    rows = filter_urls(
        pages_df.union(pages_df), mine_url_rules(pages_df), SITE_RULES
    ).collect()
    assert [row.key for row in rows] == ["mine"] * 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


@pytest.mark.parametrize(
    "url, verdict", [("http://casino.com/", "allow"), ("http://casino.org/", "block")]
)
def test_site_rule_overrides_mined_rule(spark, url, verdict):
    assert (
        filter_urls(
            make_labelled_urls(spark, [(url, None)]), casino_rule(spark), SITE_RULES
        )
        .first()
        .verdict
        == verdict
    )


def test_duplicate_urls_preserve_map_column_with_dotted_name(strained_spark):
    pages_df = make_labelled_urls(strained_spark, [("http://casino.org/", None)] * 60)
    with_headers_df = pages_df.select(
        "url", F.create_map(F.lit("age"), F.lit(3)).alias("http.headers")
    )
    rows = filter_urls(with_headers_df, casino_rule(strained_spark)).collect()
    assert [(row["http.headers"], row.verdict) for row in rows] == [
        ({"age": 3}, "block")
    ] * 60
