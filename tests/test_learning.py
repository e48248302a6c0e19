import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal
from strongroom.learning import queries
from strongroom.learning.anomalies import flag_anomalies, count_hourly_arrivals
from strongroom.learning.churn import score_churn
from strongroom.learning.queries import CUTOFF
from strongroom.learning.segments import segment_users
from strongroom.marts.content import filter_complete_actions
from strongroom.plans.events import ACTION_TYPES
from strongroom.plans.model import LINK_ACTION, LINK_LOGIN, SAT_USER_PROFILE
from strongroom.sources.inputs import read_table, read_tables
from tests.builders import at, to_multiset, event, make_df, login, md5, make_stage_df

SHARE_COLUMNS = [f"{action_type}_share" for action_type in ACTION_TYPES]


def items_by_user(rows):
    items = defaultdict(set)
    for row in rows:
        items[row.user_hk].add(row.content_hk)
    return items


def validate_and_collect_recommendations(spark, data_dir):
    """Validate the recommendation lists and return the seen, recommended and holdout items for each user."""
    actions = filter_complete_actions(
        read_table(spark, data_dir, LINK_ACTION)
    ).collect()
    seen = items_by_user(row for row in actions if row.event_dts < CUTOFF)
    catalogue = set().union(*seen.values())
    recommendations_by_user = defaultdict(list)
    for row in sorted(queries.content_recommendations(spark, data_dir).collect()):
        recommendations_by_user[row.user_hk].append(row)

    assert recommendations_by_user.keys() <= seen.keys()
    for user, items in seen.items():
        rows = recommendations_by_user[user]
        assert [row.rank_no for row in rows] == list(
            range(1, min(10, len(catalogue - items)) + 1)
        )
        assert len({row.content_hk for row in rows} & (catalogue - items)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    recommended = items_by_user(
        row for rows in recommendations_by_user.values() for row in rows
    )
    return (
        seen,
        recommended,
        items_by_user(row for row in actions if row.event_dts >= CUTOFF),
    )


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, sample_dir):
    seen, recommended, holdout = validate_and_collect_recommendations(spark, sample_dir)
    user_counts = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))
    hits = sum(bool(recommended[user] & holdout[user]) for user in seen)
    baseline = {
        user: [item for item in popular_items if item not in items][:10]
        for user, items in seen.items()
    }
    baseline_hits = sum(
        bool(holdout[user].intersection(items)) for user, items in baseline.items()
    )
    assert hits > 1.3 * baseline_hits


def test_recommendations_are_complete_for_users_with_few_unseen_items(
    strained_spark, tangled_dir
):
    seen, recommended, _ = validate_and_collect_recommendations(
        strained_spark, tangled_dir
    )
    assert len(recommended[md5(7)]) < 10 < len(seen[md5(7)])


def test_churn_scores_rank_churned_users_above_retained_users(spark, sample_dir):
    recent_action_counts = Counter()
    retained_users = set()
    for user, event_time in (
        read_table(spark, sample_dir, LINK_ACTION)
        .select("user_hk", "event_dts")
        .dropna()
        .collect()
    ):
        if CUTOFF - timedelta(days=28) <= event_time < CUTOFF:
            recent_action_counts[user] += 1
        elif CUTOFF <= event_time < CUTOFF + timedelta(days=14):
            retained_users.add(user)

    scored = queries.churn_scores(spark, sample_dir).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        (user, n, user not in retained_users)
        for user, n in recent_action_counts.items()
    )
    churned_scores, retained_scores = (
        np.array([row.churn_score for row in scored if row.churned == label])
        for label in (True, False)
    )
    assert (churned_scores[:, None] > retained_scores).mean() > 0.72


def test_churn_scores_do_not_leak_data_at_or_after_cutoff(spark, sample_dir):
    tables = read_tables(spark, sample_dir, LINK_ACTION, LINK_LOGIN, SAT_USER_PROFILE)
    time_columns = ("event_dts", "event_dts", "valid_from")
    pre_cutoff_tables = [
        df.where(F.col(column) < timestamp_literal(CUTOFF))
        for df, column in zip(tables, time_columns, strict=True)
    ]
    full_data_scores, pre_cutoff_scores = (
        dict(score_churn(*inputs, CUTOFF).select("user_hk", "churn_score").collect())
        for inputs in (tables, pre_cutoff_tables)
    )
    assert full_data_scores == pytest.approx(pre_cutoff_scores, abs=1e-9)


def test_churn_windows_are_start_inclusive_and_require_no_prior_history(
    spark, empty_dir
):
    day = timedelta(days=1)
    rows = [
        ("a", CUTOFF - day),
        ("a", CUTOFF),
        ("b", CUTOFF - 28 * day),
        ("b", CUTOFF + 14 * day),
        ("c", CUTOFF),
    ]
    actions_df = make_df(
        spark,
        "user_hk string, event_dts timestamp_ntz",
        [*rows, (None, CUTOFF - day), ("d", None)],
    )
    scored = score_churn(
        actions_df, *read_tables(spark, empty_dir, LINK_LOGIN, SAT_USER_PROFILE), CUTOFF
    ).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        [("a", 1, False), ("b", 1, True)]
    )
    assert all(0 < row.churn_score < 1 for row in scored)


def test_segments_have_lower_inertia_than_view_share_quartiles(spark, sample_dir):
    users_pdf = (
        queries.user_segments(spark, sample_dir)
        .orderBy("view_share", "user_hk")
        .toPandas()
    )
    users_pdf["quartile"] = np.arange(len(users_pdf)) * 4 // len(users_pdf)

    def compute_inertia(group_column):
        return (
            (
                (
                    users_pdf[SHARE_COLUMNS]
                    - users_pdf.groupby(group_column)[SHARE_COLUMNS].transform("mean")
                )
                ** 2
            )
            .to_numpy()
            .sum()
        )

    assert set(users_pdf.segment_no) == {0, 1, 2, 3}
    assert compute_inertia("segment_no") < 0.7 * compute_inertia("quartile")
    assert users_pdf.groupby(SHARE_COLUMNS).segment_no.nunique().max() == 1


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(spark):
    rows = [
        ("a", "view"),
        ("b", "view"),
        ("b", "view"),
        ("b", "View"),
        ("c", "like"),
        ("c", "click"),
        (None, "view"),
    ]
    actions_df = make_df(spark, "user_hk string, action_type string", rows)
    users = {row.user_hk: row for row in segment_users(actions_df).collect()}
    assert {user: row[1:6] for user, row in users.items()} == {
        "a": (1, 1, 0, 0, 0),
        "b": (2, 1, 0, 0, 0),
        "c": (2, 0, 0.5, 0.5, 0),
    }
    assert users["a"].segment_no == users["b"].segment_no != users["c"].segment_no


def test_hourly_arrivals_count_events_once_and_duplicates_as_replays(spark):
    stage_df = make_stage_df(
        spark,
        [
            login("old"),
            login("new"),
            login("new"),
            event(None, "typo"),
            event(None, "typo"),
        ],
    )
    link_rows = [
        (md5(event_id), None, md5("Slate"), None, at(minutes), None)
        for event_id, minutes in (("old", -60), ("new", 5))
    ]
    logins_df = make_df(spark, LINK_LOGIN.layout.schema, link_rows)
    actions_df = make_df(spark, LINK_ACTION.layout.schema, [])
    arrivals_df = count_hourly_arrivals(stage_df, logins_df, actions_df)
    assert to_multiset(arrivals_df) == to_multiset(
        [
            ("LOGIN", md5("Slate"), at(-60), 1, 0, False),
            ("LOGIN", md5("Slate"), at(0), 1, 2, True),
            ("OTHER", None, at(0), 2, 0, True),
        ]
    )


def test_flags_injected_anomalies_and_ignores_daily_seasonality(spark):
    rng = np.random.default_rng(8)
    hours = [datetime(2024, 3, 1) + timedelta(hours=n) for n in range(28 * 24)]
    counts = {
        hour: (
            int(rng.poisson(200 if 8 <= hour.hour < 20 else 30)),
            int(rng.poisson(2)),
        )
        for hour in hours
    }
    outage_hour, flood_hour, replay_storm_hour = random.Random(8).sample(hours[1:-1], 3)
    del counts[outage_hour]
    counts[flood_hour] = (5 * counts[flood_hour][0], 2)
    counts[replay_storm_hour] = (counts[replay_storm_hour][0], 90)
    series_key_schema = "event_type string, platform_hk string"
    schema = f"{series_key_schema}, hour_start timestamp_ntz, events long, replays long, in_stage boolean"
    rows = [
        ("ACTION", None, hour, *hourly_counts, True)
        for hour, hourly_counts in counts.items()
    ]
    result_df = flag_anomalies(make_df(spark, schema, rows))

    assert to_multiset(result_df, "hour_start") == to_multiset(zip(hours))
    anomalies = to_multiset(
        result_df.where("verdict != 'normal'"), "hour_start", "verdict"
    )
    assert anomalies == to_multiset(
        [
            (outage_hour, "outage"),
            (flood_hour, "flood"),
            (replay_storm_hour, "replay_storm"),
        ]
    )


@pytest.mark.parametrize(
    ("rate", "first", "length"),
    [(200, 900, 1), (200, 900, 168), (200, 1008, 1008), (2, 400, 168)],
)
def test_flags_every_outage_hour_regardless_of_duration(spark, rate, first, length):
    counts = np.random.default_rng(3).poisson(rate, 12 * 168)
    counts[first : first + length] = 0
    traffic_df = make_df(
        spark,
        "load_dts timestamp_ntz, n long",
        [(at(60 * h), int(n)) for h, n in enumerate(counts) if n],
    )
    actions_df = traffic_df.selectExpr(
        "load_dts", "explode(sequence(1, n)) AS n"
    ).selectExpr("*", "load_dts || n AS action_hk")
    stage_df = make_stage_df(
        spark, [login("the last hour")], first_id=60 * (len(counts) - 1)
    )
    result_df = flag_anomalies(
        count_hourly_arrivals(
            stage_df, make_df(spark, LINK_LOGIN.layout.schema, []), actions_df
        )
    )

    verdicts = dict(
        result_df.where("event_type = 'ACTION'")
        .select("hour_start", "verdict")
        .collect()
    )
    assert verdicts.keys() == {
        at(60 * hour) for hour in range(np.flatnonzero(counts)[0], len(counts))
    }
    assert {verdicts.pop(at(60 * hour)) for hour in range(first, first + length)} == {
        "outage"
    }
    assert sum(verdict != "normal" for verdict in verdicts.values()) <= 5


def test_normal_traffic_has_low_false_positive_rate(spark, sample_dir):
    verdict_counts = to_multiset(
        queries.traffic_anomalies(spark, sample_dir).where("event_type = 'ACTION'"),
        "verdict",
    )
    assert verdict_counts["normal",] > 0.99 * verdict_counts.total() > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.content_recommendations,
        queries.churn_scores,
        queries.user_segments,
        queries.traffic_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
