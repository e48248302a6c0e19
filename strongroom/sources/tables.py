"""Parquet tables that stay consistent when a job fails or is retried.

Each write goes to a new sub-folder, a *part*, and is committed once Spark writes its `_SUCCESS` marker there.
Parts are never renamed, overwritten or deleted, so this is as safe on an object store as on HDFS, and a
reader that has listed the parts sees a consistent snapshot. Only one job may append to a table at a time.
"""

import hashlib
import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from itertools import groupby
from typing import NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strongroom.operators.keys import first_per_key, prefilter_existing_keys
from strongroom.operators.lookup import ROW_BYTES, fits_broadcast
from strongroom.plans.layouts import Layout
from strongroom.session import cached
from strongroom.sources.files import Folder
from strongroom.sources.scratch import scratch_scope

TARGET_FILE_BYTES = 128 << 20

_COMPACTED = "COMPACTED"


class Part(NamedTuple):
    """The output of one write. An append has one sequence number; a rewrite covers those from `first` to `last`."""

    last: int
    revision: int
    first: int
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return (
            f"{self.last:010d}_{self.revision}_{self.first}_{self.attempt}_{self.label}"
        )

    @property
    def folder(self) -> str:
        return f"part={self.name}"

    @classmethod
    def parse(cls, folder: str) -> Self:
        last, revision, first, attempt, label = folder.removeprefix("part=").split(
            "_", 4
        )
        return cls(int(last), int(revision), int(first), attempt, label)


def part_number() -> Column:
    """Extract the part's sequence number from the `part` column."""
    return F.substring_index("part", "_", 1).cast("bigint")


class Bookmark(NamedTuple):
    """A checkpoint of a scan for unflagged parts.

    Of the first `count` part folders, identified by `digest`, only those in `lacking` may be missing the flag.
    """

    count: int = 0
    digest: str = ""
    lacking: Sequence[str] = ()
    note: str | None = None


class Table:
    """A Parquet table stored as a sequence of immutable parts."""

    folder_columns = {"part": "string"}

    def __init__(self, spark: SparkSession, path: str, spec: Layout):
        self.spark = spark
        self.layout = spec
        self.folder = Folder(spark, path)

    def parts(self) -> list[Part]:
        """List the active parts (committed and not replaced), oldest first."""
        active_parts = []
        replaced_from = math.inf
        for part in reversed(self.flagged("SUCCESS")):
            if part.last < replaced_from:
                active_parts.append(part)
                if part.revision:
                    replaced_from = part.first
        return active_parts[::-1]

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read `parts`, or the whole table by default. A table that was never written reads as empty."""
        return self.read_with_part(parts).drop(*self.folder_columns)

    def read_with_part(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Like `read`, but include each row's part name in the `part` column. Later parts sort higher."""
        return self._read_folders(
            [part.folder for part in (self.parts() if parts is None else parts)]
        )

    def stored_schema(self) -> StructType:
        """Read the schema from the Parquet files of the latest part."""
        return self.spark.read.parquet(self._path(self.parts()[-1])).schema

    def append(self, df: DataFrame, label: str = "") -> Part:
        """Append `df` as one part. Idempotent when `label` is given."""
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"A label becomes part of a folder's name, which {label!r} can't"
            )
        all_parts = self._begun()
        for part in all_parts:
            if (
                label
                and part.label == label
                and not part.revision
                and self._is_complete(part)
            ):
                return part
        next_number = (
            next(
                (part.last for part in reversed(all_parts) if self._is_complete(part)),
                0,
            )
            + 1
        )
        return self._write(
            df, Part(next_number, 0, next_number, _new_attempt_id(), label)
        )

    def append_absent(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        label: str = "",
        at_most: int | None = None,
        among: DataFrame | None = None,
    ) -> Part:
        """Append the rows whose key is not in the table. If `order` is given, keep only the first row per key.

        The join strategy for a large table depends on the size of `df`, which is counted unless `at_most` gives
        an upper bound. If given, `among` is checked instead of the whole table and must include every existing
        row that could match.
        """
        is_small = not self.folder.exists() or fits_broadcast(
            self.spark, self.folder.size() // ROW_BYTES
        )
        if at_most is None and not is_small:
            with cached(df):
                return self.append_absent(df, order, label, df.count(), among)
        key_cols = list(self.layout.key)
        existing_df = self.read() if among is None else among
        with scratch_scope():
            existing_keys_df = (
                existing_df
                if is_small
                else prefilter_existing_keys(existing_df, df, key_cols, at_most)
            )
            incoming_df = first_per_key(df, key_cols, order) if order else df
            return self.append(
                incoming_df.join(existing_keys_df, key_cols, "left_anti"), label
            )

    def rewrite(self, parts: Sequence[Part], df: DataFrame) -> Part:
        """Atomically replace consecutive active parts with `df`, then copy over the flags they all share."""
        first, last = parts[0], parts[-1]
        if list(parts) != self.parts_between(first, last):
            raise ValueError(
                "Only a run of neighbouring, current parts can be rewritten"
            )
        revision = max(part.revision for part in parts) + 1
        folders = {part.folder for part in parts}
        marker_paths = (name.split("/") for name in self.folder.find("part=*/_[A-Z]*"))
        marker_counts = Counter(
            marker for folder, marker in marker_paths if folder in folders
        )
        new_part = self._write(
            df, Part(last.last, revision, first.first, _new_attempt_id(), last.label)
        )
        for marker in marker_counts:
            if marker_counts[marker] == len(parts):
                self.folder.write_once(f"{new_part.folder}/{marker}")
        return new_part

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> bool:
        """Compact consecutive parts with small files into files of about `file_bytes`.

        Returns whether any parts were rewritten.
        """
        part_stats = [
            (part, self.folder.size(part.folder), self.file_count([part]))
            for part in self.parts()
        ]
        groups = groupby(part_stats, lambda stats: stats[1] < stats[2] * file_bytes / 2)
        rewritten = False
        for parts, sizes, file_counts in (
            zip(*group) for is_small, group in groups if is_small
        ):
            # Data may shrink during compaction, so an already compacted part can still appear to have small files.
            is_compacted = len(parts) == 1 and parts[0] in self.flagged(_COMPACTED)
            if (
                sum(file_counts) > (target_files := sum(sizes) // file_bytes + 1)
                and not is_compacted
            ):
                self.flag(
                    [self.rewrite(parts, self.read(parts).repartition(target_files))],
                    _COMPACTED,
                )
                rewritten = True
        return rewritten

    def file_count(self, parts: Sequence[Part]) -> int:
        return sum(len(self.folder.find(f"{part.folder}/*.parquet")) for part in parts)

    def parts_between(self, first: Part, last: Part) -> list[Part]:
        return [part for part in self.parts() if first <= part <= last]

    def replaced_parts(self) -> list[Part]:
        active_parts = set(self.parts())
        return [part for part in self.flagged("SUCCESS") if part not in active_parts]

    def replaced_folders(self) -> list[str]:
        """List the folders replaced by rewrites. Their owner can delete them once no reader is using them."""
        return list(map(self._path, self.replaced_parts()))

    def flag(self, parts: Sequence[Part], flag: str, note: str = "") -> None:
        """Persist a flag on each of `parts` as an empty marker file next to `_SUCCESS`.

        Also saves a bookmark so that later calls to `unflagged` can skip the parts already flagged.
        """
        for part in parts:
            self.folder.write_once(f"{part.folder}/_{flag}{note}")
        all_parts = self._begun()
        pending = [part.folder for part in self._lacking(flag, all_parts)]
        self.folder.write_text(
            f"_{flag}.json",
            json.dumps(Bookmark(len(all_parts), _hash_parts(all_parts), pending, note)),
        )

    def flagged(self, flag: str) -> list[Part]:
        """List all parts ever marked with `flag` (including any note suffix), oldest first."""
        return sorted(
            {
                Part.parse(name.split("/")[0])
                for name in self.folder.find(f"part=*/_{flag}")
            }
        )

    def unflagged(self, flag: str) -> list[Part]:
        """List the active parts that are missing `flag`."""
        return list(filter(self._is_complete, self._lacking(flag, self._begun())))

    def _begun(self) -> list[Part]:
        """List all parts, including uncommitted and replaced ones, with a single directory listing."""
        return sorted(map(Part.parse, self.folder.find("part=*")))

    def _is_complete(self, part: Part) -> bool:
        return self.folder.exists(f"{part.folder}/_SUCCESS")

    def _bookmark(self, flag: str, all_parts: list[Part]) -> Bookmark:
        """Load the bookmark for `flag`. It is only an optimisation, so a corrupt or mismatched one is ignored."""
        if self.folder.exists(f"_{flag}.json"):
            with suppress(ValueError, Py4JJavaError):
                bookmark = Bookmark(*json.loads(self.folder.read_text(f"_{flag}.json")))
                if bookmark.digest == _hash_parts(all_parts[: bookmark.count]):
                    return bookmark
        return Bookmark()

    def _lacking(self, flag: str, all_parts: list[Part]) -> list[Part]:
        """List the parts that are neither flagged nor replaced, including uncommitted ones."""
        bookmark = self._bookmark(flag, all_parts)
        rewrites = [part for part in all_parts if part.revision]
        return [
            part
            for part in (
                *map(Part.parse, bookmark.lacking),
                *all_parts[bookmark.count :],
            )
            if not self.folder.find(f"{part.folder}/_{flag}*")
            and not any(
                new > part and new.first <= part.last and self._is_complete(new)
                for new in rewrites
            )
        ]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        schema = self.layout.schema
        for name, data_type in self.folder_columns.items():
            schema.add(name, data_type)
        if not names:
            columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return self.spark.range(0).selectExpr(*columns).limit(0)
        paths = (f"{self.folder.path}/{name}" for name in names)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, part: Part) -> Part:
        input_cols = set(df.columns)
        columns = (
            f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.data_type}) AS {field.name}"
            for field in self.layout.fields
        )
        writer = self._writer(df.selectExpr(*columns))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(part)
        )
        return part

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _path(self, part: Part) -> str:
        return f"{self.folder.path}/{part.folder}"


def _new_attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def _hash_parts(parts: Sequence[Part]) -> str:
    return hashlib.sha256(" ".join(part.attempt for part in parts).encode()).hexdigest()
