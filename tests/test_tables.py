import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strongroom.operators import keys
from strongroom.operators.lookup import MAX_BROADCAST_ROWS_SETTING
from strongroom.plans.layouts import STG_EVENTS, Field, Layout, number_field
from strongroom.plans.model import ALL_TABLES, HUB_USER
from strongroom.sources.files import Folder
from strongroom.sources.inputs import read_table
from strongroom.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from strongroom.sources.state import UpsertTable
from strongroom.sources.tables import Table
from strongroom.vault.queries import vault_init
from tests.builders import at, to_multiset, make_df, login, make_stage_df

TABLE_SPEC = Layout("things", (number_field("id"), Field("value")), ("id",))


def things(spark, *rows):
    return make_df(spark, TABLE_SPEC.schema, rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"), TABLE_SPEC)


def test_labelled_append_is_idempotent(spark, table):
    for value in "ab":
        table.append(things(spark, (1, value)), "batch-0")
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    with pytest.raises(ValueError, match="folder"):
        table.append(things(spark), "../elsewhere")


def test_read_ignores_failed_and_partially_committed_writes(spark, table):
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).withColumn("value", F.raise_error("made to fail")), "batch-0"
        )
    partial_writer = things(spark, (1, "lost")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    partial_writer.parquet(
        f"{table.folder.path}/part=0000000001_0_1_0123456789ab_batch-0"
    )
    assert table.read().isEmpty()

    table.append(things(spark, (1, "kept")), "batch-0")
    assert to_multiset(table.read()) == to_multiset([(1, "kept")])


def test_concurrent_appends_are_both_visible(spark, table):
    for attempt in "ab":
        things(spark, (1, attempt)).write.parquet(
            f"{table.folder.path}/part=0000000001_0_1_{attempt}_"
        )
    assert table.read().count() == 2


def test_rewrite_replaces_only_selected_parts_without_deleting_files(spark, table):
    parts = [table.append(things(spark, (n, "old"))) for n in range(4)]
    snapshot_df = table.read()
    table.rewrite(parts[1:3], things(spark, (9, "new")))

    assert to_multiset(table.read(), "id") == to_multiset([(0,), (9,), (3,)])
    assert snapshot_df.count() == 4
    assert [Path(folder).name for folder in table.replaced_folders()] == [
        part.folder for part in parts[1:3]
    ]
    with pytest.raises(ValueError, match="neighbouring"):
        table.rewrite([parts[0], parts[3]], things(spark))

    table.compact()
    table.append(things(spark, (4, "later")))
    assert len(table.parts()) == 2
    assert to_multiset(table.read(), "id") == to_multiset([(0,), (9,), (3,), (4,)])


@pytest.mark.parametrize("max_broadcast_rows", [0, 1, 5, 1_000_000])
def test_append_absent_keeps_existing_rows_and_inserts_first_row_per_new_key(
    spark, tmp_path, max_broadcast_rows
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, max_broadcast_rows)
    table = Table(session, str(tmp_path), TABLE_SPEC)
    table.append(things(session, (1, "stored")))
    table.append_absent(
        things(session, (1, "a"), (2, "c"), (2, "b"), (3, None)), ["value"]
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "stored"), (2, "b"), (3, None)]
    )


@pytest.mark.parametrize("max_parts", [2, 64])
def test_upsert_keeps_latest_record_per_key(spark, tmp_path, max_parts):
    table = UpsertTable(spark, str(tmp_path), TABLE_SPEC, max_parts)
    table.upsert(things(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(things(spark, (1, None)))
    table.upsert(
        things(spark, (2, "b"), (3, "c")).withColumn("is_deleted", F.lit(True))
    )
    table.upsert(things(spark, (3, "back")))
    assert to_multiset(table.read()) == to_multiset([(1, None), (3, "back")])
    assert len(table.changes.parts()) <= max_parts


def test_compaction_skips_large_old_part_and_preserves_tombstones(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), TABLE_SPEC, max_parts=3)
    table.upsert(
        spark.range(5000).withColumn("value", F.md5(F.col("id").cast("string")))
    )
    base_part = table.changes.parts()[0]
    for row_id in range(4):
        table.upsert(
            things(spark, (row_id, None)).withColumn("is_deleted", F.lit(True))
        )
    assert table.changes.parts()[0] == base_part and len(table.changes.parts()) <= 3
    assert table.read().count() == 4996


def test_existing_keys_are_not_shuffled_when_batch_far_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    session, plans = spark.newSession(), []
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, 50)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.range(100_000).write.parquet(f"{tmp_path}/stored")

    def capture_plan(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(keys, "materialize", capture_plan)
    incoming_df = session.range(99_000, 103_000)
    candidates_df = keys.prefilter_existing_keys(
        session.read.parquet(f"{tmp_path}/stored"), incoming_df, ["id"], 4000
    )
    ids = [row.id for row in candidates_df.collect()]
    assert set(ids) >= set(range(99_000, 100_000)) and len(ids) < 1500
    assert len(plans) == 3 and not any(
        re.search("(?s)Exchange.*FileScan", plan) for plan in plans
    )


def test_claim_filesystem_calls_do_not_grow_with_processed_parts(
    spark, warehouse, monkeypatch
):
    stage = warehouse.stage
    part_path = Path(
        stage.folder.path, stage.append(make_stage_df(spark, [login("e")])).folder
    )

    def copy_part(number, attempt="copy"):
        shutil.copytree(
            part_path,
            part_path.with_name(f"part={number:010d}_0_{number}_{attempt}_"),
            ignore=skip_flags,
        )

    def count_next_run_fs_calls():
        stage.next_id()
        stage.mark_processed(stage.claim())
        new_part = stage.append(make_stage_df(spark, [login("e")], first_id=5))
        fs_calls = []
        with monkeypatch.context() as patch:
            for name, method in (("find", Folder.find), ("exists", Folder.exists)):
                patch.setattr(
                    Folder,
                    name,
                    lambda *args, method=method: fs_calls.append(args) or method(*args),
                )
            assert (stage.claim().parts, stage.next_id()) == ((new_part,), 6)
        return len(fs_calls)

    skip_flags = shutil.ignore_patterns("*PROCESSED*", "*IDS*")
    baseline_call_count = count_next_run_fs_calls()
    for number in range(3, 30):
        copy_part(number)
    assert count_next_run_fs_calls() == baseline_call_count

    stage.mark_processed(stage.claim())
    copy_part(7, "slow")
    assert [part.attempt for part in stage.claim().parts] == ["slow"]


def test_follow_processes_each_log_row_once(spark, table, tmp_path):
    follower = UpsertTable(spark, str(tmp_path / "follower"), TABLE_SPEC, max_parts=1)
    seen_batches = []

    def record_batch(batch_df):
        seen_batches.append(sorted(row.id for row in batch_df.collect()))
        return batch_df

    for row_ids in ([1, 2], [], [3], [4]):
        for row_id in row_ids:
            table.append(things(spark, (row_id, "x")))
        follower.follow(table, record_batch)
    assert seen_batches == [[1, 2], [3], [4]]


def test_mark_processed_updates_only_claimed_rows(spark, warehouse):
    stage = warehouse.stage
    rows = [
        (row_id, None, None, None, None, is_processed)
        for row_id, is_processed in enumerate((False, True, None))
    ]
    stage.append(make_df(spark, STG_EVENTS.schema, rows))
    claim = stage.claim()
    stage.append(make_stage_df(spark, [login("late")], first_id=-1))
    for _ in range(2):
        stage.mark_processed(claim)

    statuses = to_multiset(
        stage.read_with_marks_of(claim), "id", "is_processed", "marked_now"
    )
    assert statuses == to_multiset(
        [(0, True, True), (1, True, False), (2, None, False), (-1, False, False)]
    )
    assert to_multiset(stage.pending(), "id") == to_multiset([(-1,)])


def test_vault_init_describes_all_tables_and_preserves_existing_rows(
    spark, tangled_dir
):
    column_info = {
        (row.table_name, row.column_name): row[2:]
        for row in vault_init(spark, tangled_dir).collect()
    }
    user_count = read_table(spark, tangled_dir, HUB_USER).count()
    assert len(column_info) == 46
    assert {name for name, _ in column_info} == {
        STG_EVENTS.name,
        *(table.name for table in ALL_TABLES),
    }
    assert column_info["hub_user", "user_hk"] == (1, "string", True, 32, user_count)
    assert column_info["hub_user", "user_id"] == (2, "bigint", False, None, user_count)
    assert column_info["stg_events", "event_type"] == (2, "string", False, 50, 0)
    assert column_info["t_link_user_action", "action_value"] == (
        5,
        "string",
        False,
        None,
        0,
    )
    assert column_info["sat_platform", "hash_diff"] == (2, "string", True, 32, 0)
    assert column_info["sat_user_profile", "valid_to"] == (
        6,
        "timestamp_ntz",
        False,
        None,
        0,
    )


def test_import_skips_non_empty_table(spark, warehouse):
    warehouse.initialise()
    for source in ("first", "second"):
        warehouse.import_tables(
            {
                HUB_USER: make_df(
                    spark, HUB_USER.layout.schema, [("hk", 7, at(0), source)]
                )
            }
        )
    assert to_multiset(warehouse.table(HUB_USER).read(), "rec_src") == to_multiset(
        [("first",)]
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_path = create_scratch_path(spark, "outer")
    with scratch_scope():
        inner_path = create_scratch_path(spark, "inner")
    assert outer_path.startswith(get_shared_folder(spark))
    assert Path(outer_path).exists() and not Path(inner_path).exists()


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
