"""URL filtering using a short list of explicit rules, falling back to association rules mined from labelled URLs.

The mined classifier follows Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining" (1998): among
the rules whose tokens all occur in a URL, the one with the highest confidence, then support, determines the verdict.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.columns import let, columns_except, text_or_empty, replicate_rows
from strongroom.operators.lookup import lookup
from strongroom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\??[^#]*)"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_RULES_DDL = "tokens array<string>, verdict string, support long, confidence double"
_OUTPUT_COLUMNS = ("host", "path", "rule", "mined_rule", "confidence", "verdict")


class SiteRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class RuleMiningConfig(NamedTuple):
    """Rule mining settings. A rule has up to `rule_tokens` tokens and must correctly classify at least `min_count`
    URLs, a `min_support` fraction of all labelled URLs, and a `min_confidence` fraction of those it matches.

    FP-growth enumerates every frequent subset of a URL's tokens, so one long, frequent URL would take exponential
    time. It is therefore limited to each URL's `mined_tokens` most frequent tokens, and the resulting itemsets are
    extended with the remaining ones. `mined_tokens` only affects performance: the rules are the same for any value.
    """

    min_support: float = 0.001
    min_count: int = 5
    min_confidence: float = 0.6
    rule_tokens: int = 3
    mined_tokens: int = 12


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first :// up to /, ? or #, lowercasing ASCII letters. Empty if there is no ://."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path_of(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct lowercase host, path and query tokens, prefixed by URL part. Numeric tokens become 0."""

    def tokenize_part(part: str, group: int) -> Column:
        words = F.array_remove(
            F.split(F.lower(_extract_url_part(url, group)), _SEPARATOR_PATTERN), ""
        )
        return F.transform(
            words,
            lambda word: F.concat(
                F.lit(f"{part}:"), F.regexp_replace(word, r"^\d+$", "0")
            ),
        )

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    config: RuleMiningConfig = RuleMiningConfig(),
    url_column: str = "url",
    blocked_column: str = "blocked",
) -> DataFrame:
    """Mine association rules `tokens` => `verdict`, with their `support` (a row count) and `confidence`.

    A rule is pruned if a subset of its tokens forms a rule with equal or higher confidence, since it could never
    determine the verdict. Rows with a null label are ignored, null URLs have no tokens, and duplicate rows are each
    counted. Returns no rules if there are no labelled rows.
    """
    verdict = F.when(F.col(blocked_column), BLOCK).when(~F.col(blocked_column), ALLOW)
    examples = labelled_urls.select(
        tokenize_url(url_column).alias("found"), verdict.alias("label")
    ).dropna()
    examples = materialize(
        examples.groupBy("found", "label").agg(F.count("*").alias("rows")), "examples"
    )
    total_rows = examples.agg(F.sum("rows")).first()[0] or 0
    min_support_count = max(config.min_count, config.min_support * total_rows, 1)
    if total_rows < min_support_count:
        return labelled_urls.sparkSession.createDataFrame([], _RULES_DDL)

    token_occurrences = examples.withColumn("token", F.explode("found"))
    frequent_tokens = (
        token_occurrences.groupBy("token", "label")
        .agg(F.sum("rows").alias("uses"))
        .filter(F.col("uses") >= min_support_count)
    )
    frequent_tokens = materialize(frequent_tokens, "tokens")
    ranked_tokens = F.sort_array(F.collect_list(F.struct("uses", "token")), asc=False)[
        "token"
    ].alias("ranked")
    baskets = (
        lookup(token_occurrences, frequent_tokens, ["token", "label"], "inner")
        .groupBy("found", "label", "rows")
        .agg(ranked_tokens)
    )
    baskets = materialize(baskets.drop("found"), "baskets")

    candidates = (
        _mine_frequent_itemsets(baskets, min_support_count, config)
        .union(frequent_tokens.select(F.array("token")))
        .distinct()
    )
    scored_rules = _extend_frequent_itemsets(
        _count_rule_support(examples, candidates, min_support_count),
        examples,
        baskets,
        min_support_count,
        config,
    )
    rules = scored_rules.filter(F.col("confidence") >= config.min_confidence).drop(
        "fitted"
    )
    return materialize(
        _prune_subsumed_rules(rules, rules, "confidence >= own.confidence"), "rules"
    )


def filter_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the best-matching site `rule` and `mined_rule`, its `confidence`, and the `verdict`.

    The longest site rule takes precedence, with ties broken by input order. Otherwise the best mined rule applies,
    with ties going to the rule whose tokens sort last. URLs that match no rule are allowed. A URL that is null or has
    no :// has an empty host and path and matches no mined rule.

    All rows are preserved, including duplicates, and empty input stays empty. Other columns are preserved unless
    their name matches an added column. URLs with the same tokens are matched once.
    """
    passthrough_columns = columns_except(pages, _OUTPUT_COLUMNS)
    # Nest the passthrough columns in a struct to avoid collisions with internal column names.
    page_urls = pages.select(
        F.struct(*passthrough_columns).alias("page"), F.col(url_column).alias("url")
    )
    page_urls = page_urls.withColumn("found", tokenize_url("url"))
    join_key = F.sha2(F.array_join("found", " "), 256).alias("key")
    rank = F.struct(
        "confidence", "support", F.array_join("tokens", " ").alias("name"), "verdict"
    )
    best_rules = (
        _join_matching_rules(page_urls.select("found").distinct(), mined_rules)
        .groupBy(join_key)
        .agg(F.max(rank).alias("mined"))
    )
    matched = lookup(
        page_urls.select("page", "url", join_key),
        materialize(best_rules, "verdicts"),
        "key",
    )

    parsed = matched.withColumns({"host": extract_host("url"), "path": path_of("url")})
    return parsed.withColumn("site", _match_site_rule(site_rules)).select(
        "page.*",
        "host",
        "path",
        F.col("site.name").alias("rule"),
        F.col("mined.name").alias("mined_rule"),
        "mined.confidence",
        F.coalesce("site.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PATTERN, group)


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    def find_longest_match(dotted_host: Column) -> Column:
        matches = [
            F.when(
                dotted_host.endswith(f".{rule.host}")
                & F.col("path").startswith(rule.path),
                F.struct(
                    F.lit(rule.host + rule.path).alias("name"),
                    F.lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        return F.coalesce(
            *matches, F.lit(None).cast("struct<name: string, verdict: string>")
        )

    return let(F.concat(F.lit("."), "host"), find_longest_match)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support_count: float, config: RuleMiningConfig
) -> DataFrame:
    """Run FP-growth to find multi-token itemsets occurring at least `min_support_count` times with the same label."""
    items = F.array_append(
        F.slice("ranked", 1, config.mined_tokens), F.col("label")
    ).alias("items")
    # FP-growth doesn't support weights, so replicate each basket once per occurrence.
    weighted_baskets = baskets.groupBy(items).agg(F.sum("rows").alias("rows"))
    transactions = materialize(
        replicate_rows(weighted_baskets, "rows").select("items"), "copies"
    )

    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_support_count - 0.5) / max(transactions.count(), 1))
    )
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK]))).alias(
        "tokens"
    )
    labelled_itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        F.arrays_overlap("items", F.lit([ALLOW, BLOCK]))
    )
    return labelled_itemsets.select(tokens).filter(
        F.size("tokens").between(2, config.rule_tokens)
    )


def _extend_frequent_itemsets(
    scored_rules: DataFrame,
    examples: DataFrame,
    baskets: DataFrame,
    min_support_count: float,
    config: RuleMiningConfig,
) -> DataFrame:
    """Add the frequent itemsets FP-growth missed by extending shorter ones with tokens truncated from long baskets.

    Itemsets with 100% confidence, or matching the same rows as a subset, are skipped: their extensions would be pruned.
    """
    remaining_tokens = F.slice(
        "ranked", config.mined_tokens + 1, F.size("ranked")
    ).alias("remaining")
    long_baskets = baskets.select(
        F.col("ranked").alias("found"), remaining_tokens
    ).filter("size(remaining) > 0")
    if long_baskets.isEmpty():
        return scored_rules
    for size in range(1, config.rule_tokens):
        imperfect_rules = scored_rules.filter(
            (F.size("tokens") == size) & (F.col("support") < F.col("fitted"))
        )
        base_itemsets = materialize(
            _prune_subsumed_rules(
                imperfect_rules, scored_rules, "fitted = own.fitted"
            ).select("tokens"),
            "stems",
        )
        extensions = _join_matching_rules(long_baskets, base_itemsets).select(
            "tokens", F.explode(F.array_except("remaining", "tokens")).alias("token")
        )
        candidates = extensions.select(
            F.sort_array(F.array_append("tokens", F.col("token"))).alias("tokens")
        ).distinct()
        scored_rules = scored_rules.union(
            _count_rule_support(
                examples,
                candidates.join(scored_rules, "tokens", "left_anti"),
                min_support_count,
            )
        )
    return scored_rules


def _count_rule_support(
    examples: DataFrame, candidates: DataFrame, min_support_count: float
) -> DataFrame:
    """Return majority-label rules for the candidates that meet `min_support_count`. `fitted` counts matching rows."""
    counts = (
        _join_matching_rules(examples, materialize(candidates, "candidates"))
        .groupBy("tokens")
        .agg(
            F.sum("rows").alias("fitted"),
            F.sum(F.when(F.col("label") == BLOCK, F.col("rows")).otherwise(0)).alias(
                BLOCK
            ),
        )
    )
    blocked_count = F.col(BLOCK)
    allowed_count = F.col("fitted") - F.col(BLOCK)
    rules = counts.select(
        "tokens",
        F.when(blocked_count > allowed_count, BLOCK).otherwise(ALLOW).alias("verdict"),
        F.greatest(blocked_count, allowed_count).alias("support"),
        (F.greatest(blocked_count, allowed_count) / F.col("fitted")).alias(
            "confidence"
        ),
        "fitted",
    )
    return materialize(rules.filter(F.col("support") >= min_support_count), "counted")


def _prune_subsumed_rules(
    rules: DataFrame, other_rules: DataFrame, condition: str
) -> DataFrame:
    """Drop `rules` with a proper subset in `other_rules` satisfying `condition`, where `own` is the rule under test."""
    masks = F.explode(F.expr("sequence(1, shiftleft(1, size(tokens)) - 2)")).alias(
        "mask"
    )
    rules_with_masks = rules.filter("size(tokens) > 1").select(
        F.struct("*").alias("own"), masks
    )
    subsets = rules_with_masks.select(
        "own",
        F.filter("own.tokens", lambda _, i: F.bit_get("mask", i) == 1).alias("tokens"),
    )
    subsumed_rules = (
        lookup(subsets, other_rules, "tokens", "inner")
        .filter(condition)
        .select("own.tokens")
    )
    return rules.join(subsumed_rules, "tokens", "left_anti")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of the row's `found` tokens.

    The inverted index stores each rule once, keyed by whichever of its tokens appears in the fewest rules.
    """
    entries = rules.withColumn("token", F.explode("tokens"))
    entries_with_counts = entries.join(entries.groupBy("token").count(), "token")
    index = entries_with_counts.groupBy(*rules.columns).agg(
        F.min(F.struct("count", "token"))["token"].alias("token")
    )
    probes = df.withColumn("token", F.explode("found"))
    candidates = lookup(probes, index, "token", "inner", table_rows=rules.count())
    return candidates.filter(F.size(F.array_except("tokens", "found")) == 0).drop(
        "token"
    )
