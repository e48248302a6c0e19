import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from strongroom.plans.model import HUB_CONTENT, HUB_USER, SAT_USER_PROFILE
from strongroom.plans.sql import offers
from strongroom.sources.files import TemporaryFolder
from strongroom.sources.state import DayPartitionedTable
from strongroom.sources.topics import FolderTopic
from strongroom.streaming.journeys import LoginConversions, UserSessions
from strongroom.streaming.profiles import (
    CurrentProfiles,
    EnrichedActions,
    ProfileHistory,
)
from strongroom.streaming.traffic import EventCounts
from strongroom.streaming.vault import StageLoader
from tests.builders import (
    action,
    at,
    to_multiset,
    login,
    md5,
    make_messages_df,
    profile,
)

FIRST_BATCH = [
    login("l1", 0),
    action("a1", 60, action_type="purchase"),
    profile("p1", 0, "free"),
    profile("p3", 60, "free"),
]
LATE_BATCH = [
    login("l2", 30),
    login("l1", 0),
    action("a2", 30, action_type="purchase"),
    profile("p2", 30, "basic"),
    b"made-up junk",
]


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def enrichment(warehouse):
    return EnrichedActions(
        warehouse,
        *warehouse.read_vault((HUB_USER, HUB_CONTENT, SAT_USER_PROFILE)).values(),
    )


@pytest.mark.parametrize(
    ("make_job", "columns", "expected"),
    [
        (StageLoader, ["src_offset"], [(offset,) for offset in range(8)]),
        (
            ProfileHistory,
            ["version_no", "subscription_level"],
            [(1, "free"), (2, "basic"), (3, "free")],
        ),
        (
            CurrentProfiles,
            ["subscription_level", "updated_at", "updates"],
            [("free", at(60), 3)],
        ),
        (enrichment, ["src_offset", "known_user"], [(1, False), (6, False)]),
        (EventCounts, ["messages", "event_ids"], [(2, 1), *[(1, 1)] * 6]),
        (
            UserSessions,
            ["session_start", "session_end", "logins", "actions"],
            [(at(0), at(60), 2, 2)],
        ),
        (
            LoginConversions,
            ["login_dts", "purchases", "first_purchase_dts"],
            [(at(0), 1, at(30)), (at(30), 2, at(30))],
        ),
    ],
)
def test_late_events_count_exactly_once_after_crash_between_write_and_checkpoint(
    spark, warehouse, topic, make_job, columns, expected
):
    job = make_job(warehouse)
    topic.restore(make_messages_df(spark, FIRST_BATCH))
    job.catch_up(topic)

    def store_then_crash(batch, label):
        type(job).store(job, batch, label)
        raise InterruptedError("made-up crash")

    job.store = store_then_crash
    topic.restore(make_messages_df(spark, LATE_BATCH, len(FIRST_BATCH)))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(topic)

    restarted_job = make_job(warehouse)
    restarted_job.catch_up(topic)
    assert to_multiset(restarted_job.read(), *columns) == to_multiset(expected)


def test_stream_respects_files_per_batch_limit(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
    for offset in range(3):
        topic.restore(make_messages_df(spark, [login("e")], offset))
    StageLoader(warehouse).catch_up(topic)
    assert (
        len(warehouse.stage.parts())
        == len(to_multiset(warehouse.stage.read(), "id"))
        == 3
    )


def test_batch_deduplication_is_scoped_to_checkpoint(spark, warehouse, topic):
    class SecondLoader(StageLoader):
        name = "second_loader"

    topic.restore(make_messages_df(spark, [login("e")]))
    for loader_cls in (StageLoader, SecondLoader, StageLoader):
        loader_cls(warehouse).catch_up(topic)
    assert warehouse.stage.read().count() == 2


def test_uncommitted_messages_are_never_staged(
    spark, warehouse, topic, monkeypatch, tmp_path
):
    messages_df = make_messages_df(spark, [login("a"), login("b")]).select("message")
    with monkeypatch.context() as patch:
        for method_name in ("hand_over", "remove"):
            patch.setattr(TemporaryFolder, method_name, lambda *_: None)
        topic.publish(messages_df)
    assert list(Path(tmp_path, "topic").rglob("*.parquet"))
    StageLoader(warehouse).catch_up(topic)
    assert topic.read().isEmpty() and warehouse.stage.read().isEmpty()

    topic.publish(messages_df)
    StageLoader(warehouse).catch_up(topic)
    assert topic.read().count() == warehouse.stage.read().count() == 2


@pytest.mark.parametrize("batches", [2, 6])
def test_replay_source_scans_and_restarts_are_independent_of_batch_count(
    spark, warehouse, batches
):
    rows_scanned = spark.sparkContext.accumulator(0)
    start_calls = []

    def count_scanned_rows(record_batches):
        for record_batch in record_batches:
            rows_scanned.add(len(record_batch))
            yield record_batch

    class SpyLoader(StageLoader):
        def start(self, *args):
            start_calls.append(args)
            return super().start(*args)

    messages_df = make_messages_df(spark, [login("e")] * 30)
    SpyLoader(warehouse).replay(
        messages_df.mapInArrow(count_scanned_rows, messages_df.schema), batches
    )
    assert (rows_scanned.value, len(start_calls), len(warehouse.stage.parts())) == (
        3 * 30,
        2,
        batches,
    )
    assert [
        row.src_offset for row in warehouse.stage.read().orderBy("id").collect()
    ] == list(range(30))


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (EventCounts, {3, 9}),
        (UserSessions, {3, 9}),
        (LoginConversions, {3, 9}),
        (ProfileHistory, {9, "open"}),
    ],
)
def test_batch_reads_only_affected_state_partitions(
    spark, warehouse, topic, monkeypatch, make_job, expected
):
    minutes_per_day = 24 * 60
    partitions_read = set()
    original_read_days = DayPartitionedTable.read_days
    history = [
        event
        for n in range(10)
        for event in (
            login(f"l{n}", n * minutes_per_day),
            profile(f"p{n}", n * minutes_per_day, str(n)),
        )
    ]
    topic.restore(make_messages_df(spark, history))
    make_job(warehouse).catch_up(topic)

    def spy_read_days(*args):
        df = original_read_days(*args)
        partition_dates = (
            date(1970, 1, 1)
            + timedelta(int(Path(path).parent.name.removeprefix("day=")))
            for path in df.inputFiles()
        )
        partitions_read.update(
            "open" if day.year == 9999 else (day - at(0).date()).days
            for day in partition_dates
        )
        return df

    monkeypatch.setattr(DayPartitionedTable, "read_days", spy_read_days)
    new_events = [
        login("late", 3 * minutes_per_day + 1),
        login("new", 9 * minutes_per_day + 1),
        profile("new", 9 * minutes_per_day + 1, "free"),
    ]
    topic.restore(make_messages_df(spark, new_events, len(history)))
    make_job(warehouse).catch_up(topic)
    assert partitions_read == expected
