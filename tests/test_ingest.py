import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strongroom.ingest.archive import archive_stage, read_archive
from strongroom.ingest.queries import publish_events
from strongroom.plans.layouts import APP_EVENTS, TOPIC_MESSAGES
from strongroom.sources.inputs import read_table
from strongroom.sources.stage import Stage
from strongroom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.builders import at, to_multiset, login, make_stage_df, without_key

# Synthetic messages keyed by rejection reason, each with one deliberate defect.
REJECTED_MESSAGES = {
    "empty": b"",
    "not_utf8": b'{"event_type": "\xe9", "timestamp": null}',
    "not_json": b'{"event_type": null, "timestamp": null} trailing',
    "not_object": b'"text"',
    "no_event_type": without_key(login("e"), "event_type"),
    "no_timestamp": without_key(login("e"), "timestamp"),
    "long_event_type": login("e", event_type="x" * 51),
    "bad_timestamp": login("e", timestamp="yesterday"),
}


def test_published_messages_round_trip_to_source_rows(spark, tangled_dir):
    def parse_message(message):
        fields = json.loads(message)
        assert None not in fields.values()
        if "timestamp" in fields:
            timestamp = datetime.fromisoformat(fields["timestamp"])
            assert timestamp.isoformat() == fields["timestamp"]
            fields["timestamp"] = timestamp.replace(tzinfo=None)
        return [fields.get(field.source) for field in APP_EVENTS.fields]

    messages = publish_events(spark, tangled_dir).collect()
    assert to_multiset(parse_message(row.message) for row in messages) == to_multiset(
        read_table(spark, tangled_dir, APP_EVENTS)
    )


def test_repeated_publishes_assign_unique_partition_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            spark.range(0, 10, numPartitions=3).select(F.lit(b"{}").alias("message"))
        )
    assert len(to_multiset(topic.read(), "src_partition", "src_offset")) == 20


def test_kafka_options_set_starting_offsets_and_batch_limit(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/events").stream_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000000",
    }
    resumed_topic = KafkaTopic(spark, "one:9092", "events", start_offsets={0: 5})
    assert json.loads(resumed_topic.read_options()["startingOffsets"]) == {
        "events": {"0": 5}
    }


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = spark.sql(
        "SELECT 3 partition, 9L offset, TIMESTAMP '2024-03-10 02:30:00.001Z' timestamp, X'7B7D' value"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == TOPIC_MESSAGES.schema.simpleString()
    assert messages_df.first() == (3, 9, datetime(2024, 3, 10, 2, 30, 0, 1000), b"{}")


def test_archiving_recovers_from_interruption_without_reusing_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    stage = warehouse.stage
    archive_dir = str(tmp_path / "archive")
    pending_part = stage.append(make_stage_df(spark, [login("waiting")]))
    stage.append(
        make_stage_df(spark, [login("a"), login("b")], first_id=839, processed=True)
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Stage, "rewrite", raise_interrupted)
        archive_stage(stage, archive_dir, at(5000))
    assert stage.read().count() == 3

    assert [archive_stage(stage, archive_dir, at(5000)) for _ in range(2)] == [2, 0]
    assert to_multiset(read_archive(stage, archive_dir), "id") == to_multiset(
        [(839,), (840,)]
    )
    assert sorted(path.name for path in Path(archive_dir).glob("load*")) == [
        "load_date=2024-01-01",
        "load_date=2024-01-02",
    ]
    assert (
        to_multiset(stage.read(), "id")
        == to_multiset(stage.pending(), "id")
        == to_multiset([(1,)])
    )
    assert pending_part in stage.parts()
    assert stage.next_id() == 841
