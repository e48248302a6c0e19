"""Tests for dead-letter replay, compaction and user erasure."""

import json

import pytest
from strongroom.plans.layouts import STG_EVENTS
from strongroom.plans.model import HUB_USER, LINK_LOGIN
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import load_pending
from strongroom.vault.upkeep import TABLES_WITH_USERS, compact_tables, erase_users
from tests.builders import (
    action,
    to_multiset,
    make_df,
    login,
    md5,
    profile,
    platform_update,
    make_stage_df,
)


def run_until_table_call(monkeypatch, method_name, table_name, job):
    """Run `job` and interrupt it when it calls `method_name` on the named table."""
    original = getattr(Table, method_name)

    def interrupt_on_target(table, *args):
        if table.layout.name == table_name:
            raise InterruptedError
        return original(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, method_name, interrupt_on_target)
        job()


def test_compaction_preserves_rows_and_is_idempotent(spark, warehouse, monkeypatch):
    tables = (STG_EVENTS, LINK_LOGIN)
    for row_id in range(4):
        warehouse.stage.append(make_stage_df(spark, [login(f"e{row_id}")], row_id))
        if row_id < 2:
            load_pending(warehouse, tables=[LINK_LOGIN])
    rows_before = [to_multiset(warehouse.table(table).read()) for table in tables]

    run_until_table_call(
        monkeypatch,
        "_write",
        LINK_LOGIN.name,
        lambda: compact_tables(warehouse, tables),
    )
    assert [compact_tables(warehouse, tables) for _ in range(2)] == [[LINK_LOGIN], []]

    stored_tables = [warehouse.table(table) for table in tables]
    assert [to_multiset(table.read()) for table in stored_tables] == rows_before
    assert [table.file_count(table.parts()) for table in stored_tables] == [1, 1]
    assert to_multiset(warehouse.stage.pending(), "id") == to_multiset([(2,), (3,)])


def test_compaction_skips_files_near_target_size(spark, warehouse):
    table = warehouse.table(HUB_USER)
    users_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS user_hk"
    )
    parts = [
        table.append(users_df.limit(row_count)) for row_count in (1, 1, 20_000, 1, 1)
    ]
    assert table.compact(file_bytes=500_000)
    assert len(table.parts()) == 3 and table.parts()[1] == parts[2]


def test_resumed_erasure_removes_all_user_id_variants(spark, monkeypatch):
    warehouse = Warehouse.temporary(spark)
    user_events = [
        login("a"),
        login("b", user_id="007"),
        action("c", user_id=" 7"),
        profile("d", 0, "x" * 21),
    ]
    other_events = [
        login("e", user_id=8),
        login("f", user_id="7.0"),
        platform_update("g", 0, "1"),
    ]
    warehouse.stage.append(make_stage_df(spark, user_events + other_events[:1]))
    unaffected_part = warehouse.stage.append(
        make_stage_df(spark, other_events[1:], first_id=6)
    )
    load_pending(warehouse)
    requests_df = make_df(spark, "user_id long", [(7,), (7,), (None,)])

    run_until_table_call(
        monkeypatch,
        "_write",
        LINK_LOGIN.name,
        lambda: erase_users(warehouse, requests_df),
    )
    assert [erase_users(warehouse, requests_df) for _ in range(2)] == [2, 0]
    warehouse.remove_replaced(TABLES_WITH_USERS)

    def read_raw_column(table, column):
        return to_multiset(spark.read.parquet(warehouse.path_of(table.name)), column)

    assert read_raw_column(STG_EVENTS, "id") == to_multiset([(5,), (6,), (7,)])
    assert (
        read_raw_column(HUB_USER, "user_hk")
        == read_raw_column(LINK_LOGIN, "user_hk")
        == to_multiset([(md5(8),)])
    )
    assert to_multiset(warehouse.quarantine.read(), "id") == to_multiset([(6,)])
    assert (
        unaffected_part in warehouse.stage.parts()
        and warehouse.stage.pending().isEmpty()
    )
