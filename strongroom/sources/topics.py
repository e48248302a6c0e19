"""The event topic, backed by Kafka or emulated with a folder of Parquet files. Both yield `TOPIC_MESSAGES`."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Protocol, Self
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal, utc_now
from strongroom.plans.layouts import POSITION_COLUMNS, TOPIC_MESSAGES
from strongroom.sources.files import Folder, TemporaryFolder

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
# Kafka's sentinel value for the earliest offset of a partition.
_EARLIEST_OFFSET = -2
_MAX_PUSHDOWN_RANGES = 32


class Topic(Protocol):
    spark: SparkSession

    def publish(self, messages: DataFrame) -> None:
        """Publish the `message` column without a message key."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Stream the messages in micro-batches of bounded size."""

    def starting_at(self, offsets: Mapping[int, int]) -> Self:
        """Return a copy that reads from `offsets` without fetching earlier messages.

        Partitions not in `offsets` are read in full.
        """


def row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def filter_from_offsets(messages: DataFrame, offsets: Mapping[int, int]) -> DataFrame:
    """Keep messages at or after their partition's start offset. Partitions not in `offsets` are kept in full.

    The first predicate can be pushed down to Parquet. Partitions with similar offsets share one of its ranges.
    """
    if not offsets:
        return messages
    groups = batched(
        sorted(offsets, key=offsets.get), len(offsets) // _MAX_PUSHDOWN_RANGES + 1
    )
    ranges = [
        f"src_partition IN ({', '.join(map(str, ids))}) AND src_offset >= {offsets[ids[0]]}"
        for ids in groups
    ]
    pushdown = " OR ".join(
        [*ranges, f"src_partition NOT IN ({', '.join(map(str, offsets))})"]
    )
    entries = ", ".join(
        f"{partition}L, {offset}L" for partition, offset in offsets.items()
    )
    return messages.filter(pushdown).filter(
        f"(src_offset < try_element_at(map({entries}), src_partition)) IS NOT TRUE"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka` connector, which receives `options` unchanged.

    The connector requires explicit start offsets to list every partition. Set `partitions` to the partition count
    if the highest-numbered partitions may have no offset.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = 50_000_000
    start_offsets: Mapping[int, int] | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 0

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(F.col("message").alias("value"))
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options())
            .load()
        )

    def starting_at(self, offsets: Mapping[int, int]) -> Self:
        partition_ids = range(max(self.partitions, max(offsets, default=-1) + 1))
        return replace(
            self,
            start_offsets={p: offsets.get(p, _EARLIEST_OFFSET) for p in partition_ids}
            or None,
        )

    def read_options(self) -> dict[str, str]:
        """Build options to read from the earliest offsets, or from `start_offsets`, which must list every partition."""
        start = (
            "earliest"
            if self.start_offsets is None
            else json.dumps({self.name: dict(self.start_offsets)})
        )
        return {**self._connection(), "subscribe": self.name, "startingOffsets": start}

    def stream_options(self) -> dict[str, str]:
        return {
            **self.read_options(),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `TOPIC_MESSAGES` schema, with the broker timestamp in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    return records.select(
        F.col("partition").cast("bigint").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
            "broker_ts"
        ),
        F.col("value").alias("message"),
    )


class FolderTopic:
    """A topic backed by a folder. A stream reads at most `files_per_batch` files per micro-batch.

    Messages are written to a temporary folder and committed by renaming it, so readers never see a partial write.
    This requires a file system with atomic directory renames, such as HDFS.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ):
        self.spark = spark
        self.files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
        self._folder = Folder(spark, path)
        self._start_offsets = start_offsets or {}

    def starting_at(self, offsets: Mapping[int, int]) -> Self:
        return type(self)(self.spark, self._folder.path, self.files_per_batch, offsets)

    def publish(self, messages: DataFrame) -> None:
        """Publish each Spark partition to its own topic partition, at offsets above those published earlier."""
        base_offset = len(self._folder.find("committed-*")) << _ROW_BITS
        metadata_cols = {
            "src_partition": F.spark_partition_id().cast("bigint"),
            "src_offset": row_index_in_partition() + base_offset,
            "broker_ts": timestamp_literal(utc_now()),
        }
        self._append(messages.withColumns(metadata_cols))

    def restore(self, messages: DataFrame) -> None:
        """Append archived messages at their original offsets, in few enough files to fit one micro-batch."""
        self._append(messages.repartition(self.files_per_batch, *POSITION_COLUMNS))

    def restore_in_batches(
        self, messages: DataFrame, batch_col: Column, num_batches: int
    ) -> Iterator[int]:
        """Write all messages in one pass, then commit one non-empty batch per iteration and yield its number."""
        n_files = self.files_per_batch
        df = messages.select(*TOPIC_MESSAGES.columns, batch_col.alias("batch"))
        out_df = df.repartitionById(
            num_batches * n_files,
            F.col("batch") * n_files + F.pmod(F.hash(*POSITION_COLUMNS), n_files),
        )
        with self._out_of_sight() as temp_folder:
            out_df.write.partitionBy("batch").parquet(f"{temp_folder.path}/messages")
            for batch_number in sorted(
                int(name.split("=")[1]) for name in temp_folder.find("messages/batch=*")
            ):
                self._commit(temp_folder, f"messages/batch={batch_number}")
                yield batch_number

    def read(self) -> DataFrame:
        paths = [
            f"{self._folder.path}/{name}" for name in self._folder.find("committed-*")
        ]
        return filter_from_offsets(
            self.spark.read.schema(TOPIC_MESSAGES.schema).parquet(*paths),
            self._start_offsets,
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(TOPIC_MESSAGES.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        messages = reader.option("recursiveFileLookup", True).parquet(
            f"{self._folder.path}/committed-*"
        )
        return filter_from_offsets(messages, self._start_offsets)

    def _append(self, messages: DataFrame) -> None:
        with self._out_of_sight() as temp_folder:
            messages.select(TOPIC_MESSAGES.columns).write.parquet(
                f"{temp_folder.path}/messages"
            )
            self._commit(temp_folder, "messages")

    @contextmanager
    def _out_of_sight(self) -> Iterator[TemporaryFolder]:
        temp_folder = TemporaryFolder(self.spark, self._folder.path, "writing")
        try:
            yield temp_folder
        finally:
            temp_folder.remove()

    def _commit(self, temp_folder: TemporaryFolder, name: str) -> None:
        temp_folder.hand_over(name, f"{self._folder.path}/committed-{uuid.uuid4().hex}")


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at `kafka://HOST:PORT/NAME[?partitions=N]`. Any other location is treated as a folder path."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        num_partitions = int(parse_qs(url.query).get("partitions", [0])[0])
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), partitions=num_partitions
        )
    return FolderTopic(spark, location)
