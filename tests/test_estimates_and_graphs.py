"""Validate marts with no single-statement SQL equivalent against exact counts and brute-force implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from strongroom.marts import queries
from strongroom.marts.estimates import find_heavy_hitters
from strongroom.plans.model import LINK_ACTION, LINKS
from strongroom.plans.sql import PENDING
from strongroom.sources.inputs import read_table
from tests.builders import to_multiset, connect_duckdb


@pytest.fixture(
    params=[
        ("spark", "sample_dir"),
        ("strained_spark", "tangled_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def source(request):
    """Return a (SparkSession, data directory) pair."""
    return tuple(map(request.getfixturevalue, request.param))


def start_of_week(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def test_active_user_estimates_are_within_five_percent(source):
    users_by_period = defaultdict(list)
    for link in LINKS:
        for user, ts in (
            read_table(*source, link).select("user_hk", "event_dts").dropna().collect()
        ):
            for period in (
                ("day", ts.date()),
                ("week", start_of_week(ts)),
                ("month", ts.date().replace(day=1)),
            ):
                users_by_period[period].append(user)

    estimates = queries.approx_active_users(*source).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*period, len(users)) for period, users in users_by_period.items()
    )
    for row in estimates:
        assert row.users_estimate == pytest.approx(
            len(set(users_by_period[row[:2]])), rel=0.05, abs=2
        )


def test_delay_quantile_rank_error_is_within_half_a_percent(source):
    delays = defaultdict(list)
    for link in LINKS:
        for event_time, load_time in (
            read_table(*source, link).select("event_dts", "load_dts").dropna().collect()
        ):
            delays[link.name, start_of_week(load_time)].append(
                (load_time - event_time).total_seconds()
            )

    estimates = queries.approx_delay_quantiles(*source).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, len(values)) for group, values in delays.items()
    )
    for row in estimates:
        sorted_delays = sorted(delays[row[:2]])
        n = row.row_count
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_hot_keys_are_found_and_counted(source):
    hot_keys = queries.approx_hot_keys(*source).collect()
    for column in ("user_hk", "content_hk"):
        counts = Counter(
            key
            for (key,) in read_table(*source, LINK_ACTION)
            .select(column)
            .dropna()
            .collect()
        )
        rows_by_key = {
            row.hash_key: row for row in hot_keys if row.key_column == column
        }
        assert rows_by_key.keys() >= {
            key for key, count in counts.items() if count >= 0.01 * counts.total()
        }
        for key, row in rows_by_key.items():
            assert (
                row.total_rows == counts.total()
                and counts[key] >= 0.005 * row.total_rows
            )
            assert row.rows_estimate == pytest.approx(
                counts[key], abs=max(1, 0.002 * row.total_rows)
            )


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END AS key"
    [row] = find_heavy_hitters(
        spark.range(1_000_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert row.hash_key == "hot" and row.rows_estimate == pytest.approx(
        10_000, abs=2_000
    )


def test_known_action_filter_has_no_false_negatives(source):
    reference_sql = f"""
        WITH {PENDING} SELECT event_hk, count(*) FROM pending
        WHERE event_type = 'ACTION' AND event_hk IS NOT NULL GROUP BY ALL"""
    results = queries.approx_known_action_filter(*source).collect()
    with connect_duckdb(source[1]) as connection:
        assert to_multiset(row[:2] for row in results) == to_multiset(
            connection.sql(reference_sql).fetchall()
        )

    stored_keys = {
        row.action_hk
        for row in read_table(*source, LINK_ACTION).select("action_hk").collect()
    }
    assert all(row.maybe_stored for row in results if row.action_hk in stored_keys)
    false_positive_flags = [
        row.maybe_stored for row in results if row.action_hk not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_content_rank_matches_twenty_pagerank_iterations(source):
    columns = ("user_hk", "event_dts", "action_hk", "content_hk")
    actions = sorted(
        read_table(*source, LINK_ACTION).select(*columns).dropna().collect()
    )
    edges = Counter(
        (prev.content_hk, curr.content_hk)
        for prev, curr in pairwise(actions)
        if prev.user_hk == curr.user_hk and prev.content_hk != curr.content_hk
        if curr.event_dts - prev.event_dts <= timedelta(minutes=30)
    )
    out_degree = Counter(src for src, _ in edges.elements())
    in_degree = Counter(dst for _, dst in edges.elements())
    nodes = {row.content_hk for row in actions}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    ranked = queries.content_rank(*source).collect()
    assert to_multiset(row[:2] for row in ranked) == to_multiset(
        (node, in_degree[node]) for node in nodes
    )
    assert {row.content_hk: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-10
    )


def test_purchase_components_match_brute_force_connected_components(source):
    purchases_df = (
        read_table(*source, LINK_ACTION)
        .filter("action_type = 'purchase'")
        .select("user_hk", "content_hk")
    )
    component_by_node = {}
    for user, content in purchases_df.dropna().collect():
        endpoints = ("user", user), ("content", content)
        merged = set().union(
            *(component_by_node.get(endpoint, {endpoint}) for endpoint in endpoints)
        )
        component_by_node |= dict.fromkeys(merged, merged)

    expected = []
    for node, component in component_by_node.items():
        users = [key for node_type, key in component if node_type == "user"]
        expected.append((*node, min(users), len(users), len(component) - len(users)))
    assert to_multiset(queries.purchase_components(*source)) == to_multiset(expected)
