"""Compare each operator with a brute-force reference on both the small-data and the large, skewed-data code paths."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strongroom.operators.bloom import build_filter, probe_filter
from strongroom.operators.graph import connected_components
from strongroom.operators.keys import (
    first_per_key,
    prefilter_existing_keys,
    last_per_key,
)
from strongroom.operators.lookup import MAX_BROADCAST_ROWS_SETTING, lookup
from strongroom.operators.ordering import (
    SkewAwareWindow,
    following,
    previous_value,
    running_max,
    running_sum,
    total,
    reverse_running_min,
)
from strongroom.operators.pairs import count_cooccurrences
from strongroom.operators.ranks import exact_median, first_available_ranks
from strongroom.operators.skew import MIN_SLICE_ROWS_SETTING
from strongroom.operators.temporal import as_of_join, count_following_events
from tests.builders import at, to_multiset, make_df

SKEWED_KEYS = ("hot", "hot", "hot", "hot", "a", "b", "c", None)


def largest_group_fraction(df, *group_cols):
    return (
        df.groupBy(*group_cols).count().agg(F.max("count") / F.sum("count")).first()[0]
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark,
        "key string, turn int, value string",
        [("a", 2, "x"), ("a", None, "y"), ("a", 3, None)],
    )
    assert to_multiset(first_per_key(df, ["key"], ["turn"])) == to_multiset(
        [("a", None, "y")]
    )
    assert to_multiset(last_per_key(df, ["key"], ["turn"])) == to_multiset(
        [("a", 3, None)]
    )


@pytest.mark.parametrize(
    ("max_broadcast_rows", "most_kept"), [(2_000, 1_000), (200, 1_400), (20, 100_000)]
)
def test_existing_keys_are_prefiltered_within_broadcast_limit(
    spark, max_broadcast_rows, most_kept
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, max_broadcast_rows)
    filtered_df = prefilter_existing_keys(
        session.range(100_000), session.range(99_000, 101_000), ["id"], at_most=2_000
    )
    assert filtered_df.filter("id >= 99000").count() == 1_000
    assert filtered_df.count() <= most_kept


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how):
    facts_df = make_df(
        any_spark,
        "key string, number int",
        [(SKEWED_KEYS[n % 8], n) for n in range(200)],
    )
    lookup_df = make_df(
        any_spark,
        "key string, name string",
        [("hot", "H"), ("a", None), ("unused", "U")],
    )
    assert to_multiset(lookup(facts_df, lookup_df, "key", how)) == to_multiset(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_supports_complex_types_and_dotted_column_names(any_spark):
    facts_df = any_spark.range(60).selectExpr(
        "0L AS key", "map('n', id) AS `a.b`", "array(parse_json('[1]')) AS raw"
    )
    joined_df = lookup(facts_df, any_spark.range(1).toDF("key"), "key", "inner")
    assert sorted(row["a.b"]["n"] for row in joined_df.collect()) == list(range(60))


def test_lookup_spreads_hot_key_across_partitions(strained_spark):
    facts_df = strained_spark.range(400_000).selectExpr(
        "if(id < 320000, 0, id) AS key", "md5(string(id)) AS filler"
    )
    joined_df = lookup(facts_df, strained_spark.range(400_000).toDF("key"), "key")
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("filler"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < 0.5 * 400_000


@pytest.mark.parametrize("key", [["key"], []])
def test_window_scans_match_brute_force_per_key(any_spark, key):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            rng.randrange(3),
            number,
            rng.choice((None, None, rng.randrange(99))),
        )
        for number in range(300)
    ]
    df = make_df(any_spark, "key string, tick int, number int, value int", rows)
    scans = {
        "before": previous_value("value"),
        "after": following("value"),
        "sum": running_sum("number"),
        "max": running_max("value"),
        "min": reverse_running_min("value"),
        "all": total("number"),
    }
    result_df = SkewAwareWindow.of(df, key, ["tick", "number"]).scan(df, **scans)

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0] if key else None].append(row)
    expected = []
    for group in groups.values():
        _, _, numbers, values = zip(*group, strict=True)
        for i, number in enumerate(numbers):
            prefix_max = max(
                (value for value in values[: i + 1] if value is not None), default=None
            )
            suffix_min = min(
                (value for value in values[i:] if value is not None), default=None
            )
            lag_and_lead = (None, *values)[i], (*values, None)[i + 1]
            expected.append(
                (
                    number,
                    *lag_and_lead,
                    sum(numbers[: i + 1]),
                    prefix_max,
                    suffix_min,
                    sum(numbers),
                )
            )
    assert to_multiset(result_df, "number", *scans) == to_multiset(expected)


def test_window_scan_handles_many_slice_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 250)
    session.conf.set(MIN_SLICE_ROWS_SETTING, 50)
    window = SkewAwareWindow.of(session.range(100_000), [], ["id"])
    assert window.cuts.count > 900
    numbered_df = window.scan(session.range(100_000), number=running_sum(F.lit(1)))
    assert numbered_df.filter("number = id + 1").count() == 100_000


def test_hot_key_is_sliced_when_all_timestamps_tie(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id) AS key", "0 AS time", "id"
    )
    sliced_df = SkewAwareWindow.of(df, ["key"], ["time", "id"]).scan(
        df, before=previous_value("id")
    )
    assert largest_group_fraction(sliced_df, "key", "_slice") < 0.12
    assert sliced_df.filter("before = id - 1").count() == 99_999


@pytest.mark.parametrize("version_count", [20, 400])
def test_as_of_join_matches_latest_effective_version(any_spark, version_count):
    rng = random.Random(3)

    def make_timestamped_rows(count):
        return [
            (rng.choice(SKEWED_KEYS), rng.choice((None, *map(at, range(30)))), n)
            for n in range(count)
        ]

    facts = make_timestamped_rows(300)
    versions = make_timestamped_rows(version_count)
    joined_df = as_of_join(
        make_df(any_spark, "key string, time timestamp_ntz, fact int", facts),
        make_df(any_spark, "key string, since timestamp_ntz, number int", versions),
        "key",
        time="time",
        fact_id="fact",
        since=("since", "number"),
    )
    expected = [
        (
            fact,
            max(
                (
                    v[1:]
                    for v in versions
                    if key and time and v[0] == key and v[1] and v[1] <= time
                ),
                default=None,
            ),
        )
        for key, time, fact in facts
    ]
    assert to_multiset(joined_df, "fact", "version") == to_multiset(expected)


def test_count_following_events_uses_inclusive_bounds(any_spark):
    rng = random.Random(4)
    anchors = [
        (n, rng.choice(SKEWED_KEYS[:-1]), at(10 * rng.randrange(40)))
        for n in range(150)
    ]
    events = [
        (rng.choice(SKEWED_KEYS[:-2]), at(10 * rng.randrange(40))) for _ in range(80)
    ]
    counts_df = count_following_events(
        make_df(any_spark, "anchor int, key string, time timestamp_ntz", anchors),
        make_df(any_spark, "key string, time timestamp_ntz", events),
        "key",
        time="time",
        anchor_id="anchor",
        within=timedelta(minutes=30),
    )
    expected = []
    for anchor, key, start in anchors:
        times = [
            time
            for event_key, time in events
            if event_key == key and start <= time <= start + timedelta(minutes=30)
        ]
        expected.append((anchor, key, start, len(times), min(times, default=None)))
    assert to_multiset(counts_df) == to_multiset(expected)


def test_exact_median(any_spark):
    groups = {
        "one": [5],
        "even": [1, 2, 4, 8],
        "tied": [1, 3, 3, 3, 9, 9],
        None: [*range(101), *[7] * 40],
    }
    df = make_df(
        any_spark,
        "key string, value double",
        [(key, v) for key, values in groups.items() for v in values],
    )
    assert dict(exact_median(df, "key", "value").collect()) == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_first_available_ranks(any_spark):
    used_ranks = {
        "late": [50],
        "first": [1],
        "dense": [n for n in range(1, 80) if n != 30],
        "gaps": [2, 3, 6, 7, 9],
    }
    df = make_df(
        any_spark,
        "key string, place long",
        [(key, n) for key, ranks in used_ranks.items() for n in ranks],
    )
    expected = [
        (key, n)
        for key, ranks in used_ranks.items()
        for n in sorted(set(range(1, 99)) - set(ranks))[:4]
    ]
    assert to_multiset(first_available_ranks(df, ["key"], 4)) == to_multiset(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("key")
    )
    probed_df = probe_filter(
        keys_df, ["key"], build_filter(keys_df.filter("id < 50000"), ["key"])
    )
    assert probed_df.filter("id < 50000 AND NOT maybe_stored").isEmpty()
    assert probed_df.filter("id >= 50000 AND maybe_stored").count() < 0.004 * 50_000


def test_cooccurrence_counts_match_pairwise_intersections(any_spark):
    rng = random.Random(5)
    basket_sizes = [40, 30, 30, 12, *[3] * 25, 1]
    owner_items = [
        (f"u{owner}", f"i{item}")
        for owner, size in enumerate(basket_sizes)
        for item in rng.sample(range(60), size)
    ]
    owners_by_item = defaultdict(set)
    for owner, item in owner_items:
        owners_by_item[item].add(owner)
    expected = [
        (
            a,
            b,
            len(owners_by_item[a] & owners_by_item[b]),
            len(owners_by_item[a]),
            len(owners_by_item[b]),
        )
        for a, b in combinations(sorted(owners_by_item), 2)
        if len(owners_by_item[a] & owners_by_item[b]) > 1
    ]
    assert to_multiset(
        count_cooccurrences(
            make_df(any_spark, "owner string, item string", owner_items), block_items=4
        )
    ) == to_multiset(expected)


def test_owner_of_all_items_does_not_cause_pair_explosion(spark):
    items_df = spark.range(200_000)
    owner_items_df = items_df.selectExpr("-1L AS owner", "id AS item").union(
        items_df.selectExpr("id DIV 2", "id")
    )
    assert count_cooccurrences(owner_items_df).filter("common = 2").count() == 100_000


def test_connected_components_handles_long_chains_and_star_graphs(any_spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(150, 200)),
        (301, 300),
        (300, 301),
    ]
    components_df = connected_components(
        make_df(any_spark, "source int, target int", edges)
    )
    sizes = Counter(component for _, component in components_df.collect())
    assert sizes == {0: 100, 150: 51, 300: 2}
