import pytest

from strongroom.audit.staged import find_missing_keys
from strongroom.audit.stored import find_orphan_keys
from strongroom.functions.times import OPEN_END
from strongroom.plans.feeds import Hub, Link, Stamp
from strongroom.plans.layouts import Field, number_field
from strongroom.plans.model import (
    ALL_TABLES,
    HUB_PLATFORM,
    HUB_USER,
    LINK_ACTION,
    LINK_LOGIN,
    REGULAR_TABLES,
    SAT_PLATFORM,
    SAT_USER_PROFILE,
)
from strongroom.sources.stage import Stage
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import (
    Batch,
    LoadReport,
    MissingHubRowError,
    UnloadableRowsError,
    load_pending,
    load_rows,
    quarantine_unloadable_rows,
)
from tests.builders import (
    action,
    at,
    to_multiset,
    event,
    login,
    md5,
    profile,
    platform_update,
    make_stage_df,
    without_key,
)

STAMP = Stamp(at(1000), "test")
BATCHES = (
    [
        login("e01", 0),
        action("e02", 1),
        profile("e03", 2, "free"),
        platform_update("e04", 3, "17.0"),
        login("e01", 0),
        profile("e05", 4, "premium"),
    ],
    [
        profile("e06", 6, "premium"),
        profile("e07", 7, "free"),
        action("e02", -8, action_value="0.99"),
        login("e08", 9, user_id=8),
        platform_update("e09", 10, "17.1", is_stable=False),
        event("e10", "SEARCH", 11, user_id=9, content_id=2000),
        login("bad", 12, user_id=None, platform="Never seen"),
    ],
    [profile("e11", 5, "basic", city="Lima")],
)
EVENTS = [fields for batch in BATCHES for fields in batch]


def contents(warehouse):
    tables = {table.name: df for table, df in warehouse.read_vault().items()}
    return {
        name: to_multiset(df)
        for name, df in {**tables, "quarantine": warehouse.quarantine.read()}.items()
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    warehouse.stage.append(make_stage_df(spark, EVENTS))
    assert load_pending(warehouse, STAMP, ALL_TABLES) == LoadReport(14, 1, 13)
    return warehouse


def test_load_deduplicates_keys_keeping_first_arrival(loaded):
    stored = contents(loaded)
    assert [stored[table.name].total() for table in ALL_TABLES] == [3, 2, 2, 2, 1, 3, 2]
    assert stored[LINK_ACTION.name] == to_multiset(
        [(md5("e02"), md5(7), md5(1000), "click", "0.25", at(1), at(1000), "test")]
    )
    assert stored[SAT_USER_PROFILE.name] == to_multiset(
        (md5(7), md5(level + city), level, city, at(minutes), OPEN_END, True)
        for level, city, minutes in (
            ("free", "Oslo", 2),
            ("premium", "Oslo", 4),
            ("basic", "Lima", 5),
        )
    )
    assert to_multiset(loaded.stage.read(), "is_processed") == {(True,): 14}


def test_loaded_vault_has_no_orphan_or_missing_keys(loaded):
    assert find_orphan_keys(loaded.read_vault()).isEmpty()
    assert find_missing_keys(
        loaded.stage.read(), loaded.read_vault(REGULAR_TABLES)
    ).isEmpty()


def test_incremental_load_matches_full_load_and_is_idempotent(
    strained_spark, tmp_path, loaded
):
    warehouse = Warehouse(strained_spark, str(tmp_path))
    for batch in BATCHES:
        warehouse.stage.append(
            make_stage_df(strained_spark, batch, warehouse.stage.next_id())
        )
        load_pending(warehouse, STAMP, ALL_TABLES)
    load_rows(warehouse, warehouse.stage.read(), Stamp(), ALL_TABLES)
    assert contents(warehouse) == contents(loaded)


def test_load_without_pending_rows_writes_nothing(loaded):
    parts_before = [loaded.table(table).parts() for table in ALL_TABLES]
    assert load_pending(loaded) == LoadReport()
    assert [loaded.table(table).parts() for table in ALL_TABLES] == parts_before


def test_load_recovers_from_failure_at_each_step(spark, warehouse, loaded, monkeypatch):
    warehouse.stage.append(make_stage_df(spark, EVENTS))
    failure_points = [
        "quarantine",
        HUB_USER.name,
        LINK_ACTION.name,
        SAT_USER_PROFILE.name,
        "stg_events",
    ]

    def inject_failure(method):
        def wrapper(table, *args, **kwargs):
            if failure_points and table.layout.name == failure_points[0]:
                raise InterruptedError
            return method(table, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(Table, "append", inject_failure(Table.append))
    monkeypatch.setattr(Stage, "mark_processed", inject_failure(Stage.mark_processed))
    while failure_points:
        with pytest.raises(InterruptedError):
            load_pending(warehouse, STAMP, ALL_TABLES)
        assert warehouse.stage.pending().count() == len(EVENTS)
        failure_points.pop(0)
    load_pending(warehouse, STAMP, ALL_TABLES)
    assert contents(warehouse) == contents(loaded)


def test_rows_staged_during_load_stay_pending(spark, warehouse, monkeypatch):
    warehouse.stage.append(make_stage_df(spark, [login("early")]))
    monkeypatch.setattr(
        Batch,
        "insert",
        lambda *_: warehouse.stage.append(make_stage_df(spark, [login("late")], 2)),
    )
    load_pending(warehouse)
    assert to_multiset(warehouse.stage.read(), "id", "is_processed") == to_multiset(
        [(1, True), (2, False)]
    )


def test_load_hashes_raw_keys_and_allows_missing_optional_keys(spark, warehouse):
    events = [
        *(login(f"e{n}", user_id=raw_id) for n, raw_id in enumerate((7, "7", "007"))),
        without_key(login("anonymous", platform="slate", timestamp=None), "user_id"),
        profile("p1", 1, "ab", city="c"),
        profile("p2", 0, "a", city="bc"),
        without_key(profile(None, 2, "free"), "city"),
    ]
    assert load_rows(warehouse, make_stage_df(spark, events)).bad_rows == 0
    vault = warehouse.read_vault()
    assert to_multiset(vault[HUB_USER], "user_hk", "user_id") == to_multiset(
        [(md5(7), 7), (md5("007"), 7)]
    )
    assert to_multiset(vault[HUB_PLATFORM], "platform_name") == to_multiset(
        [("Slate",), ("slate",)]
    )
    assert (md5("anonymous"), None, None) in to_multiset(
        vault[LINK_LOGIN], "login_hk", "user_hk", "event_dts"
    )
    assert to_multiset(vault[SAT_USER_PROFILE], "hash_diff", "city") == to_multiset(
        [(md5("abc"), "c"), (md5("free"), None)]
    )


def test_invalid_rows_are_quarantined_with_all_reasons_and_not_loaded(spark, warehouse):
    cases = [
        (login("e", user_id=None), "user_id: null_value"),
        (login("e", user_id=7.0), "user_id: not_integer"),
        (
            action("e", content_id=2**31, timestamp="n/a"),
            "content_id: not_integer; timestamp: bad_timestamp",
        ),
        (without_key(action("e"), "event_id"), "event_id: missing"),
        (without_key(profile("e", 0, "free"), "user_id"), "user_id: missing"),
        (profile("e", 0, "free", city="x" * 51), "city: too_long"),
        (event("e", "SEARCH", user_id=7, platform=None), "platform: null_value"),
    ]
    load_rows(warehouse, make_stage_df(spark, [fields for fields, _ in cases]))
    assert to_multiset(warehouse.quarantine.read(), "id", "reason") == to_multiset(
        enumerate((reason for _, reason in cases), 1)
    )
    assert all(df.isEmpty() for df in warehouse.read_vault().values())


def test_fail_mode_reports_invalid_row_and_writes_nothing_until_quarantined(
    spark, warehouse, loaded
):
    warehouse.stage.append(make_stage_df(spark, EVENTS))
    with pytest.raises(UnloadableRowsError, match=r"id 13 \(user_id: null_value\)"):
        load_pending(warehouse, STAMP, ALL_TABLES, on_error="fail")
    assert not any(contents(warehouse).values())
    assert warehouse.stage.pending().count() == len(EVENTS)

    quarantine_unloadable_rows(warehouse, STAMP, ALL_TABLES)
    load_pending(warehouse, STAMP, ALL_TABLES, on_error="fail")
    assert contents(warehouse) == contents(loaded)


def test_platform_update_rejected_by_satellite_still_loads_hub(spark, warehouse):
    releases = [
        platform_update("r1", 0, "1", is_stable="yes"),
        platform_update("r2", 0, "1" * 21),
        platform_update("r3", 0, "1", timestamp=None),
    ]
    load_rows(
        warehouse, make_stage_df(spark, releases), tables=(HUB_PLATFORM, SAT_PLATFORM)
    )
    reasons = ["is_stable: not_boolean", "version: too_long", "timestamp: missing"]
    assert to_multiset(warehouse.quarantine.read(), "id", "reason") == to_multiset(
        enumerate(reasons, 1)
    )
    assert warehouse.table(HUB_PLATFORM).read().count() == 1
    assert warehouse.table(SAT_PLATFORM).read().isEmpty()


def test_platform_satellite_requires_parent_hub_rows(spark, warehouse):
    with pytest.raises(MissingHubRowError, match=md5("Kiosk")):
        load_rows(
            warehouse,
            make_stage_df(spark, [platform_update("r1", 0, "1")]),
            tables=[SAT_PLATFORM],
        )
    assert warehouse.table(SAT_PLATFORM).read().isEmpty()


def test_new_table_loads_from_declaration_alone(spark, warehouse):
    term_hub = Hub("hub_term", "term_hk", Field("term", max_length=5))
    search_link = Link(
        "t_link_search",
        "search_hk",
        "SEARCH",
        (HUB_USER, term_hub),
        (number_field("hits"),),
    )
    events = [
        event(f"s{n}", "SEARCH", user_id=7, term=text, hits="3")
        for n, text in enumerate(("tea", "teapot"))
    ]
    load_rows(warehouse, make_stage_df(spark, events), tables=(term_hub, search_link))
    assert to_multiset(
        warehouse.table(search_link).read(), "term_hk", "hits"
    ) == to_multiset([(md5("tea"), 3)])
    assert to_multiset(warehouse.quarantine.read(), "reason") == to_multiset(
        [("term: too_long",)]
    )
