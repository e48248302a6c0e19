"""Test audits, marts and offset reports on small synthetic inputs against hand-computed results."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from strongroom.catalog import all_queries
from tests.builders import INPUT_TABLE_SPECS, at, to_multiset, login, md5, profile

MINUTES_PER_DAY = 24 * 60
MINUTES_TO_MIDNIGHT = 14 * 60
MICROSECOND_IN_MINUTES = 1 / 60_000_000


def day(day_of_month):
    return date(2024, 1, day_of_month)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def staged(*events, is_processed=True):
    rows = (
        (row_id, payload["event_type"], json.dumps(payload), is_processed)
        for row_id, payload in enumerate(events, 1)
    )
    return table("id event_type payload is_processed", *rows)


# Two profiles of user u tie on valid_from, so the higher hash_diff is used. A null valid_from is never effective.
PROFILES = table(
    "user_hk hash_diff subscription_level valid_from",
    ("u", "a", "free", at(10)),
    ("u", "b", "basic", at(10)),
    ("u", "z", "undated", None),
    ("v", "a", None, at(MINUTES_TO_MIDNIGHT)),
)
USERS = table("user_hk user_id", ("u", 7), ("w", 7))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, columns, where="true", **tables):
        for spec in INPUT_TABLE_SPECS:
            arrow_table = pa.Table.from_pylist(
                tables.get(spec.name, []), to_arrow_schema(spec.schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{spec.name}.parquet")
        return to_multiset(
            all_queries()[name](spark, str(tmp_path)).where(where), *columns.split()
        )

    return run_report


def test_orphan_counts_exclude_null_foreign_keys(report):
    logins = table(
        "user_hk event_dts",
        ("u", at(0)),
        ("U", at(2)),
        ("U", at(1)),
        ("U", None),
        (None, at(0)),
    )
    actual = report(
        "vault_orphans",
        "*",
        hub_user=USERS,
        t_link_user_login=logins,
        sat_user_profile=PROFILES,
    )
    assert actual == to_multiset(
        [
            ("t_link_user_login", "user_hk", "U", 3, at(1)),
            ("sat_user_profile", "user_hk", "v", 1, at(MINUTES_TO_MIDNIGHT)),
        ]
    )


def test_reconciliation_checks_only_processed_loadable_events(report):
    stage = staged(login("a"), login("a"), login("bad", user_id="x")) + staged(
        login("b"), is_processed=None
    )
    hubs = {
        "hub_user": table("user_hk", (md5(7),)),
        "hub_platform": table("platform_hk", (md5("Slate"),)),
    }
    assert report(
        "stage_vault_reconciliation", "*", stg_events=stage, **hubs
    ) == to_multiset([("t_link_user_login", md5("a"), 2, 1)])


def test_repeated_event_ids_treats_null_field_as_redelivery_and_empty_string_as_conflict(
    report,
):
    stage = staged(
        login("a"),
        login("a", user_id="7", city=None),
        login("b"),
        login("b", city=""),
        *[login(None)] * 2,
    )
    assert report("repeated_event_ids", "*", stg_events=stage) == to_multiset(
        [("a", 2, 1, 1, 2, "redelivery"), ("b", 2, 2, 3, 4, "conflict")]
    )


def test_same_as_links_select_master_by_earliest_load_then_lowest_key(report):
    rows = [
        ("a", "WEB", None),
        ("c", " web ", at(0)),
        ("b", "Web", at(0)),
        ("d", "É", at(0)),
        ("e", "é", at(0)),
    ]
    platforms = table(
        "platform_hk platform_name load_dts",
        *rows,
        ("f", None, None),
        ("g", None, None),
    )
    assert report("hub_same_as_links", "*", hub_platform=platforms) == to_multiset(
        ("hub_platform", duplicate, "b", "web", 3) for duplicate in "ac"
    )


def test_identical_concatenated_attributes_cause_hash_diff_collision(report):
    stored = table(
        "user_hk hash_diff subscription_level city", (md5(7), "stale", "ab", "c")
    )
    stage = staged(
        *[profile("p", 0, None, city="abc")] * 2,
        profile("q", 0, "a", city="bc", user_id=8),
    )
    assert report(
        "hash_diff_collisions", "*", sat_user_profile=stored, stg_events=stage
    ) == to_multiset(
        [
            (md5(7), "ab", "c", md5("abc"), 2, True, 0),
            (md5(7), None, "abc", md5("abc"), 2, False, 2),
        ]
    )


def test_hash_audit_flags_zero_padded_and_null_ids(report):
    users = table("user_hk user_id", (md5(7), 7), (md5("007"), 7), ("x", None))
    releases = table(
        "platform_hk hash_diff is_stable",
        ("p", md5("true"), True),
        ("p", md5(""), None),
    )
    assert report(
        "vault_hash_audit",
        "stored_hash expected_hash",
        hub_user=users,
        sat_platform=releases,
    ) == to_multiset([(md5("007"), md5(7)), ("x", None)])


def test_growth_running_total_orders_null_dates_first(report):
    users = table(
        "load_dts rec_src",
        (None, "a"),
        (at(0), "a"),
        (at(0), "a"),
        (at(1), "a"),
        (at(MINUTES_TO_MIDNIGHT), None),
    )
    assert report(
        "vault_growth_daily",
        "rec_src load_date rows_added runs rows_so_far",
        hub_user=users,
    ) == to_multiset(
        [("a", None, 1, 0, 1), ("a", day(1), 3, 2, 4), (None, day(2), 1, 1, 1)]
    )


def test_five_minute_delay_is_not_late_and_ties_are_not_out_of_order(report):
    rows = [
        (1, at(1), at(6)),
        (2, at(1), at(0)),
        (3, at(0), at(5.5)),
        (4, at(2), at(2)),
        (0, at(9), None),
    ]
    assert report(
        "stage_lateness_daily", "*", stg_events=table("id event_dts load_dts", *rows)
    ) == to_multiset([(day(1), None, 4, 1, 1, 1, 150.0, 330.0)])


def test_current_profile_breaks_ties_by_hash_diff(report):
    actual = report(
        "current_user_dimension",
        "user_hk subscription_level profile_count",
        hub_user=USERS,
        sat_user_profile=PROFILES,
    )
    assert actual == to_multiset([("u", "basic", 3), ("w", None, 0)])


def test_snapshot_includes_profile_effective_exactly_at_midnight(report):
    profiles = PROFILES + table(
        "user_hk hash_diff valid_from",
        ("w", "m", at(MINUTES_TO_MIDNIGHT + 6 * MINUTES_PER_DAY)),
    )
    tables = {"hub_user": USERS, "sat_user_profile": profiles}
    assert report(
        "profile_point_in_time",
        "user_hk snapshot_date hash_diff",
        "snapshot_date < '2024-01-09'",
        **tables,
    ) == to_multiset(
        [
            ("u", day(1), None),
            ("u", day(8), "b"),
            ("w", day(1), None),
            ("w", day(8), "m"),
        ]
    )


def test_subscription_starting_at_midnight_counts_from_that_day(report):
    assert report(
        "subscribers_daily",
        "*",
        "snapshot_date < '2024-01-03'",
        sat_user_profile=PROFILES,
    ) == to_multiset(
        [(day(1), "basic", 1, 1.0), (day(2), "basic", 1, 0.5), (day(2), None, 1, 0.5)]
    )


def test_actions_join_profile_effective_at_event_time(report):
    rows = [
        ("early", "u", at(10 - MICROSECOND_IN_MINUTES), "1"),
        ("on time", "u", at(10), "0.5"),
        ("undated", "u", None, "NaN"),
    ]
    actions = table(
        "action_hk user_hk event_dts action_value",
        *rows,
        ("nobody's", None, at(20), None),
    )
    tables = {
        "t_link_user_action": actions,
        "sat_user_profile": PROFILES,
        "hub_user": USERS,
    }
    assert report(
        "actions_with_profile", "action_hk user_id subscription_level", **tables
    ) == to_multiset(
        [
            ("early", 7, None),
            ("on time", 7, "basic"),
            ("undated", 7, None),
            ("nobody's", None, None),
        ]
    )
    assert report(
        "action_cube",
        "rolled_up subscription_level actions users value_sum",
        "rolled_up IN (5, 7)",
        **tables,
    ) == to_multiset(
        [(5, "basic", 1, 1, 0.5), (5, None, 3, 1, 1.0), (7, None, 4, 1, 1.5)]
    )


def test_logins_before_first_release_count_under_null_version(report):
    logins = table(
        "platform_hk user_hk event_dts",
        ("p", "u", at(0)),
        ("p", "u", at(5)),
        ("p", None, at(6)),
        (None, "u", at(6)),
    )
    releases = table(
        "platform_hk hash_diff current_version valid_from",
        ("p", "a", "2", at(5)),
        ("p", "b", "1", at(5)),
    )
    actual = report(
        "logins_by_platform_version",
        "current_version logins users",
        t_link_user_login=logins,
        sat_platform=releases,
    )
    assert actual == to_multiset([(None, 1, 1), ("1", 2, 1)])


def test_actions_join_latest_login_even_with_null_platform(report):
    tables = {
        "t_link_user_login": table(
            "login_hk user_hk platform_hk event_dts",
            ("a", "u", "p", at(0)),
            ("b", "u", "p", at(5)),
            ("c", "u", None, at(5)),
        ),
        "t_link_user_action": table(
            "action_hk user_hk event_dts",
            ("x", "u", at(-1)),
            ("y", "u", at(0)),
            ("z", "u", at(MINUTES_PER_DAY)),
        ),
        "hub_platform": table("platform_hk platform_name", ("p", "Web")),
    }
    assert report(
        "actions_with_login_platform", "action_hk login_hk platform_name", **tables
    ) == to_multiset([("x", None, None), ("y", "a", "Web"), ("z", "c", None)])


def test_transitions_include_level_reversions_but_not_city_changes_or_redeliveries(
    report,
):
    updates = [
        profile("a", 0, "free"),
        profile("b", 0, "basic"),
        profile("c", 1, "basic", city="Rome"),
        profile("d", 2, None),
    ]
    stage = staged(
        *updates,
        profile("a", 3, "premium"),
        profile("e", MINUTES_TO_MIDNIGHT + 6 * MINUTES_PER_DAY, "free"),
    )
    assert report("subscription_transitions", "*", stg_events=stage) == to_multiset(
        [(day(1), "free", "basic", 1, 1), (day(8), "basic", "free", 1, 1)]
    )


def test_summaries_break_ties_by_key_and_ignore_nulls(report):
    rows = [
        ("z", "c", "purchase", "2.5", None),
        ("a", "c", "purchase", "0,5", at(1)),
        ("b", "c", None, "9", at(1)),
    ]
    tables = {
        "t_link_user_action": table(
            "user_hk action_hk content_hk action_type action_value event_dts",
            *(("u", *row) for row in rows),
        ),
        "t_link_user_login": table(
            "user_hk platform_hk event_dts",
            *(("u", key, at(MINUTES_PER_DAY)) for key in ("q", "p", None, None)),
        ),
        "hub_platform": table(
            "platform_hk platform_name", ("p", "Web"), ("q", "Kiosk")
        ),
        "hub_user": USERS,
    }
    assert report("user_content_bridge", "*", **tables) == to_multiset(
        [("u", "c", 7, None, 3, 2, at(1), at(1), None)]
    )
    assert report("user_activity_summary", "*", **tables) == to_multiset(
        [
            ("u", 7, 4, 3, 1, 2, 2.5, 2, at(MINUTES_PER_DAY), "Web"),
            ("w", 7, 0, 0, 0, 0, 0.0, 0, None, None),
        ]
    )


def test_rolling_and_weekly_window_boundaries(report):
    login_days = [("u", 0), ("u", 0), ("v", 6), ("w", 7), ("u", 14), (None, 20)]
    logins = table(
        "user_hk event_dts",
        *((user, at(day_offset * MINUTES_PER_DAY)) for user, day_offset in login_days),
        ("x", None),
    )
    assert report("active_users_rolling", "*", t_link_user_login=logins) == to_multiset(
        [
            (day(1), 1, 1, 1, 1),
            (day(7), 1, 2, 2, 1),
            (day(8), 1, 2, 3, 1),
            (day(15), 1, 1, 3, 0),
        ]
    )
    assert report("weekly_retention", "*", t_link_user_login=logins) == to_multiset(
        [(day(1), 0, 2, 2, 1.0), (day(1), 2, 2, 1, 0.5), (day(8), 0, 1, 1, 1.0)]
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(report):
    logins = table(
        "user_hk event_dts",
        ("u", at(0)),
        ("u", at(30)),
        ("u", at(60 + MICROSECOND_IN_MINUTES)),
        ("u", None),
    )
    actions = table("user_hk event_dts action_type", ("u", at(30), "purchase"))
    assert report(
        "user_sessions",
        "session_no session_end logins purchases",
        t_link_user_login=logins,
        t_link_user_action=actions,
    ) == to_multiset([(1, at(30), 2, 1), (2, at(60 + MICROSECOND_IN_MINUTES), 1, 0)])


def test_funnel_allows_tied_timestamps_but_not_skipped_or_reversed_steps(report):
    step_minutes = {
        "u": (0, 0, 0),
        "v": (1, 0, 2),
        "w": (0, 2, 1),
        "x": (0, None, 1),
        None: (0, 0, 0),
    }
    rows = [
        (user, "c", action_type, None if minute is None else at(minute))
        for user, minutes in step_minutes.items()
        for action_type, minute in zip(("view", "click", "purchase"), minutes)
    ]
    actions = table("user_hk content_hk action_type event_dts", *rows)
    assert report("purchase_funnel", "*", t_link_user_action=actions) == to_multiset(
        [("c", 4, 2, 1, 0.25)]
    )


def test_top_content_ranks_by_users_then_actions_then_key(report):
    views = [
        *(("u", item) for item in "abcdefghijk"),
        ("v", "k"),
        (None, "j"),
        (None, "j"),
    ]
    actions = table(
        "user_hk content_hk action_type event_dts",
        *((*view, "view", at(0)) for view in views),
    )
    assert report(
        "top_content_daily", "rank_no content_hk", t_link_user_action=actions
    ) == to_multiset(enumerate("kjabcdefgh", 1))


def test_bought_together_requires_two_distinct_buyers(report):
    baskets = {"u": "abcc", "v": "ab", "w": "a", None: "ac"}
    actions = table(
        "user_hk content_hk action_type",
        *((user, item, "purchase") for user in baskets for item in baskets[user]),
    )
    assert report(
        "content_bought_together", "*", t_link_user_action=actions
    ) == to_multiset([("a", "b", 2, 3, 2, 2 / 3)])
