"""Test the physical plan properties that determine job performance on large tables."""

import re

import pytest

from strongroom.catalog import all_queries
from strongroom.ingest.messages import filter_loadable_messages
from strongroom.plans.layouts import STG_EVENTS, TOPIC_MESSAGES
from strongroom.plans.model import SAT_USER_PROFILE
from strongroom.plans.rules import filter_events_for_table
from strongroom.sources.inputs import read_table
from tests.builders import login, make_stage_df


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_json_is_parsed_once_for_all_rules_without_shuffle(spark, sample_dir, capsys):
    stage_plan = capture_plan(
        filter_events_for_table(
            read_table(spark, sample_dir, STG_EVENTS), SAT_USER_PROFILE
        ),
        capsys,
    )
    topic_plan = capture_plan(
        filter_loadable_messages(read_table(spark, sample_dir, TOPIC_MESSAGES)), capsys
    )
    for plan in (stage_plan, topic_plan):
        # The other from_json calls are in branches evaluated only for unusual numbers and deeply nested objects.
        assert (
            plan.count("StructField(_seal"),
            plan.count("from_json(StructField"),
        ) == (1, 4)
        assert "Exchange" not in extract_operators(plan)
    assert "EqualTo(event_type,PROFILE_UPDATE)" in stage_plan


def test_pending_scan_skips_processed_parts_and_pushes_down_filter(
    spark, warehouse, capsys
):
    stage = warehouse.stage
    stage.append(make_stage_df(spark, [login("done")]))
    stage.mark_processed(stage.claim())
    pending_part = stage.append(make_stage_df(spark, [login("waiting")], 2))
    assert all(pending_part.folder in path for path in stage.pending().inputFiles())
    assert re.search(
        r"PushedFilters: .*EqualTo\(is_processed", capture_plan(stage.pending(), capsys)
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("pending_gate", "payload"),
        ("stage_lateness_daily", "payload"),
        ("vault_orphans", "action_hk"),
        ("actions_with_profile", "action_value"),
        ("actions_with_login_platform", "content_hk"),
        ("user_sessions", "action_hk"),
        ("active_users_rolling", "action_type"),
        ("subscribers_daily", "city"),
        ("top_content_daily", "action_hk"),
    ],
)
def test_reports_prune_columns_and_use_only_equi_joins(
    strained_spark, sample_dir, capsys, name, unread
):
    plan = capture_plan(all_queries()[name](strained_spark, sample_dir), capsys)
    assert not re.search(rf"ReadSchema: .*\b{unread}:", plan)
    assert not re.search(
        "Cartesian|NestedLoop|Python", " ".join(extract_operators(plan))
    )
