"""Suffix-array deduplication: find and remove every long substring that occurs more than once in a corpus.

A *window* is a substring of `length` bytes. A global suffix array would have to fit on one machine, so windows are
partitioned into small shards that co-locate equal windows, and a suffix array is built per shard:

1. A window's *anchor* is its minimizer: the half-length substring with the minimum hash. Equal windows have equal
   anchors. Consecutive windows with the same anchor form a *segment*. Only its location and hashes are shuffled.
2. A segment with a unique anchor has no repeats. Identical segments are deduplicated and marked as fully repeated.
3. When distinct segments share an anchor, their bytes are fetched and suffix-sorted, which makes equal windows
   adjacent in the array.
4. An anchor with too many segments for one shard is split across several. Each shard reports its distinct
   windows once, and windows reported by multiple shards are also marked as repeated.

Duplicate segments in step 2 and windows in step 4 are identified by two 64-bit hashes. Step 3 compares bytes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from strongroom.llm.batches import (
    to_record_batches,
    blocks,
    flatten_to_bytes,
    find_run_starts,
    iter_rows,
    with_computed_columns,
)
from strongroom.llm.hashing import RollingHasher
from strongroom.llm.suffix_array import build_suffix_array
from strongroom.operators.lookup import lookup
from strongroom.operators.skew import task_count
from strongroom.sources.scratch import materialize

MIN_REPEAT_BYTES = 200
SEGMENTS_PER_SHARD = 500

_WINDOWS_PER_SCAN = 1 << 16
_SAMPLED_TEXTS_PER_TASK = 20
# Texts are keyed by id and content hash, so ids may be null or duplicated.
_TEXT_KEY = ["doc", "text_hash"]
_LOCATION_FIELDS = [
    ("doc", pa.int64()),
    ("text_hash", pa.int32()),
    ("start", pa.int32()),
    ("windows", pa.int32()),
]
_SEGMENT_SCHEMA = pa.schema(
    [
        ("anchor", pa.int64()),
        ("digest", pa.int64()),
        *_LOCATION_FIELDS,
        ("lead", pa.int32()),
    ]
)
_LOCATION_SCHEMA = pa.schema(_LOCATION_FIELDS)
# Each result row holds either the location of repeated windows or a shard's window `reports` for one digest bucket.
_SHARD_RESULT_SCHEMA = pa.schema(
    [("reports", pa.binary()), ("bucket", pa.int64()), *_LOCATION_FIELDS]
)
_WINDOW_REPORT_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("digest", "u8"),
        ("doc", "i8"),
        ("text_hash", "i4"),
        ("start", "i4"),
    ]
)
_WINDOWS_PER_BUCKET = 500_000
_REMOVAL_DDL = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


class _Segment(NamedTuple):
    """A run of `windows` windows from byte `start` of text `doc`. `lead` is the anchor's byte offset in `content`."""

    content: bytes
    anchor: int
    shard: int | None
    doc: int
    text_hash: int
    start: int
    windows: int
    lead: int


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    *,
    whole_characters: bool = False,
    shard_segments: int = SEGMENTS_PER_SHARD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `removed_spans` (maximal UTF-8 byte ranges covered by repeated windows) and `kept_bytes` (the remainder).

    A window is repeated if it also occurs at any other position, in the same text or another. Overlapping matches
    count and every occurrence is removed. Windows never cross text boundaries. With `whole_characters`, spans are
    expanded to character boundaries so the remaining bytes are valid UTF-8. `shard_segments` only bounds memory use.

    Null text is treated as empty, and text shorter than `length` is kept. Each row is a separate text, even if its
    integer id is null or duplicated, so duplicate rows count as repeats of each other. Other columns are preserved
    unless their name matches an added column. Empty input returns an empty result.
    """
    if length < 1:
        raise ValueError("A repeat is at least one byte long")
    # Alias the input columns by position to avoid collisions with internal column names.
    docs = docs.drop("removed_spans")
    column_aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    text = F.col(column_aliases[text_column]).cast("binary").alias("text")
    doc_id = F.coalesce(F.col(column_aliases[id_column]).cast("long"), F.xxhash64(text))
    aliased_docs = docs.toDF(*column_aliases.values())
    # Both joins below partition the documents identically, so Spark reuses the shuffle if they need the same columns.
    join_condition = (doc_id == F.col("doc")) & (F.hash(text) == F.col("text_hash"))

    texts = aliased_docs.select(doc_id, F.hash(text), text).toDF(*_TEXT_KEY, "text")
    segments = materialize(_find_shared_segments(texts, length), "segments")
    sharded_segments, num_buckets = _assign_shards(
        segments.where("contested"), shard_segments
    )
    segments_by_text = _collect_by_text(
        sharded_segments, F.struct(*_Segment._fields[1:])
    )
    repeated_windows = _find_repeated_windows(
        _with_segment_content(
            aliased_docs.join(segments_by_text, join_condition).select(text, "listed"),
            length,
        ),
        length,
        num_buckets,
    )
    repeat_locations = (
        segments.where("repeated")
        .select(_LOCATION_SCHEMA.names)
        .union(repeated_windows)
    )
    spans = _collect_by_text(repeat_locations, F.array("start", _end_offset(length)))

    docs_with_spans = (
        aliased_docs.join(spans, join_condition, "left")
        .drop(*_TEXT_KEY)
        .toDF(*docs.columns, "removed_spans")
    )
    inputs = [F.col(text_column).cast("binary"), F.col("removed_spans")]
    return with_computed_columns(
        docs_with_spans,
        inputs,
        _REMOVAL_DDL,
        lambda: partial(_remove_spans, whole_characters=whole_characters),
    )


def _anchor_length(length: int) -> int:
    return (length + 1) // 2


def _end_offset(length: int) -> Column:
    return F.col("start") + F.col("windows") + (length - 1)


def _extract_segments(texts: DataFrame, length: int) -> DataFrame:
    return texts.mapInArrow(
        partial(_segment_batches, length=length), from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract segments in chunks that fit the CPU cache. Chunks overlap, so their boundaries don't affect segments."""
    hasher = RollingHasher()
    anchor_length = _anchor_length(length)
    for block in blocks(batches, 2):
        data, offsets = flatten_to_bytes(block["text"])
        for scan_start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
            chunk_start = max(scan_start - 1, 0)
            chunk = data[chunk_start : scan_start + _WINDOWS_PER_SCAN + 2 * length]
            hashes = hasher(
                chunk, slice(None, -anchor_length), slice(anchor_length, None)
            )
            anchor_positions = _sliding_argmin(hashes, length - anchor_length + 1)
            for boundary in (
                offsets[
                    slice(
                        *np.searchsorted(
                            offsets, [chunk_start + 1, chunk_start + len(chunk)]
                        )
                    )
                ]
                - chunk_start
            ):
                anchor_positions[max(boundary - length + 1, 0) : boundary] = -1
            starts = find_run_starts(anchor_positions)
            window_counts = np.diff(starts, append=len(anchor_positions))
            keep_mask = (
                (anchor_positions[starts] >= 0)
                & (chunk_start + starts >= scan_start)
                & (chunk_start + starts < scan_start + _WINDOWS_PER_SCAN)
            )
            starts, window_counts = starts[keep_mask], window_counts[keep_mask]

            content, ends = chunk.tobytes(), starts + window_counts + length - 1
            digests = [
                xxh3_64_intdigest(content[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            row_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            keys = [
                hashes[anchor_positions[starts]].view(np.int64),
                np.array(digests, np.uint64).view(np.int64),
            ]
            location_arrays = [
                *(block[name].take(row_indices) for name in _TEXT_KEY),
                chunk_start + starts - offsets[row_indices],
                window_counts,
            ]
            yield pa.record_batch(
                [*keys, *location_arrays, anchor_positions[starts] - starts],
                schema=_SEGMENT_SCHEMA,
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.int32)


def _find_hot_keys(texts: DataFrame, length: int) -> list[int]:
    """Return the anchors and digests frequent enough to fill a quarter of a task (at most four of each per task).

    Keys are estimated from a sample, which only affects partitioning. Each key was seen at least twice, so a hot
    digest is always a true duplicate.
    """
    num_tasks = task_count(texts.sparkSession)
    sample = texts.sample(
        min(1.0, _SAMPLED_TEXTS_PER_TASK * num_tasks / max(texts.count(), 1)), seed=0
    )
    sampled_keys = _extract_segments(sample, length).select(
        F.explode(F.array("anchor", "digest")).alias("value")
    )
    sampled_keys = materialize(sampled_keys, "sample")
    min_count = max(2, sampled_keys.count() / (8 * num_tasks))
    return [
        row.value
        for row in sampled_keys.groupBy("value")
        .count()
        .where(F.col("count") >= min_count)
        .collect()
    ]


def _find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return duplicated segments (`repeated`) and one copy of each distinct segment sharing an anchor (`contested`).

    To reduce skew, segments with a hot anchor are salted by digest, and copies of a hot segment by location.
    """
    hot_keys = _find_hot_keys(texts, length)
    num_tasks = task_count(texts.sparkSession)
    is_hot_anchor = F.col("anchor").isin(hot_keys)
    is_hot_digest = F.col("digest").isin(hot_keys)
    salt_source = F.when(is_hot_digest, F.xxhash64("doc", "start")).otherwise(
        F.col("digest")
    )
    segments = _extract_segments(texts, length).withColumn(
        "salt", F.when(is_hot_anchor, F.pmod(salt_source, F.lit(num_tasks)))
    )

    digest_window = Window.partitionBy("anchor", "salt").orderBy("digest")
    adjacent_digests = {
        "before": F.lag("digest").over(digest_window),
        "after": F.lead("digest").over(digest_window),
    }
    shared_segments = segments.withColumns(adjacent_digests).where(
        "coalesce(before, after, salt) IS NOT NULL"
    )
    is_first_copy = ~F.col("digest").eqNullSafe(F.col("before"))
    unbounded_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_repeated = (
        is_hot_digest | ~is_first_copy | F.col("digest").eqNullSafe(F.col("after"))
    )
    needs_comparison = (
        F.count_if(is_first_copy).over(unbounded_window) > 1
    ) & ~F.bool_and(is_repeated).over(unbounded_window)
    flagged_segments = shared_segments.withColumns(
        {
            "repeated": is_repeated,
            "contested": is_first_copy & (is_hot_anchor | needs_comparison),
        }
    )
    return flagged_segments.where("repeated OR contested").select(
        "anchor", *_LOCATION_SCHEMA.names, "lead", "repeated", "contested"
    )


def _assign_shards(segments: DataFrame, shard_segments: int) -> tuple[DataFrame, int]:
    """Add `shard` (null if all of an anchor's segments fit in one) and also return the number of report buckets."""
    anchor_stats = segments.groupBy("anchor").agg(
        F.ceil(F.count("*") / shard_segments).alias("shards"), F.sum("windows")
    )
    oversized_anchors = materialize(
        anchor_stats.toDF("anchor", "shards", "reported").where("shards > 1"), "crowded"
    )
    num_anchors, num_windows = oversized_anchors.agg(
        F.count("*"), F.sum("reported")
    ).first()
    segments_with_stats = lookup(
        segments, oversized_anchors, "anchor", table_rows=num_anchors
    )
    num_buckets = max(
        task_count(segments.sparkSession), (num_windows or 0) // _WINDOWS_PER_BUCKET
    )
    return (
        segments_with_stats.withColumn(
            "shard", F.pmod(F.xxhash64("doc", "start"), "shards")
        ),
        num_buckets,
    )


def _collect_by_text(df: DataFrame, value: Column) -> DataFrame:
    """Collect the distinct values for each text into `listed`. The array size is bounded by the text length."""
    return df.groupBy(_TEXT_KEY).agg(F.collect_set(value).alias("listed"))


def _with_segment_content(texts: DataFrame, length: int) -> DataFrame:
    """Explode the `listed` segments and extract each one's bytes from `text`."""
    content = F.substring("text", F.col("start") + 1, F.col("windows") + (length - 1))
    return texts.select("text", F.inline("listed")).select(
        content.alias("content"), *_Segment._fields[1:]
    )


def _find_repeated_windows(
    segments: DataFrame, length: int, num_buckets: int
) -> DataFrame:
    """Return the locations of windows that occur in more than one segment."""

    def scan_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = _batch_shards(map(_Segment._make, iter_rows(batches, 0)))
        return to_record_batches(
            (
                result
                for shard_batch in shard_batches
                for result in _scan_shard_batch(shard_batch, length, num_buckets)
            ),
            _SHARD_RESULT_SCHEMA,
        )

    def compare_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _resolve_repeat_locations(iter_rows(batches, 0)), _LOCATION_SCHEMA
        )

    partitioned_segments = segments.repartition(
        task_count(segments.sparkSession), "anchor", "shard"
    )
    shard_results = partitioned_segments.sortWithinPartitions(
        "anchor", "shard"
    ).mapInArrow(scan_shards, from_arrow_schema(_SHARD_RESULT_SCHEMA))
    by_bucket = shard_results.repartition(
        "bucket", "doc", "start"
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(compare_reports, from_arrow_schema(_LOCATION_SCHEMA))


def _batch_shards(
    segments: Iterable[_Segment], batch_size: int = 30
) -> Iterator[list[_Segment]]:
    """Batch whole shards to about `batch_size` segments, as most are too small to justify their own suffix array."""
    shard_batch: list[_Segment] = []
    for _, shard in groupby(segments, attrgetter("anchor", "shard")):
        shard_batch += sorted(set(shard))
        if len(shard_batch) >= batch_size:
            yield shard_batch
            shard_batch = []
    if shard_batch:
        yield shard_batch


def _scan_shard_batch(
    segments: Sequence[_Segment], length: int, num_buckets: int
) -> Iterator[tuple]:
    """Yield runs of windows repeated within the batch, and reports of the distinct windows of multi-shard anchors."""
    repeat_flags = [bytearray(segment.windows + 1) for segment in segments]
    reports_by_bucket = defaultdict(list)
    for occurrences in _group_equal_windows(segments, length):
        if len(occurrences) > 1:
            for segment_index, offset in occurrences:
                repeat_flags[segment_index][offset] = 1
        segment_index, offset = occurrences[0]
        segment = segments[segment_index]
        if segment.shard is not None:
            digest = xxh3_64_intdigest(segment.content[offset : offset + length])
            location = (segment.doc, segment.text_hash, segment.start + offset)
            reports_by_bucket[digest % num_buckets].append(
                (segment.anchor, digest, *location)
            )
    for bucket, reports in reports_by_bucket.items():
        yield np.array(reports, _WINDOW_REPORT_DTYPE).tobytes(), bucket, *[None] * len(
            _LOCATION_FIELDS
        )
    for segment, flags in zip(segments, repeat_flags):
        run_end = 0
        while (run_start := flags.find(1, run_end)) >= 0:
            run_end = flags.find(0, run_start)
            yield None, None, segment.doc, segment.text_hash, segment.start + run_start, run_end - run_start


def _resolve_repeat_locations(shard_results: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the locations of repeats found within a shard and of windows reported by multiple shards."""
    for bucket, rows in groupby(shard_results, itemgetter(1)):
        if bucket is None:
            yield from (row[2:] for row in rows)
        else:
            reports = np.frombuffer(
                b"".join(row[0] for row in rows), _WINDOW_REPORT_DTYPE
            )
            reports = reports[np.lexsort((reports["anchor"], reports["digest"]))]
            matches_next = (np.diff(reports["anchor"]) == 0) & (
                np.diff(reports["digest"]) == 0
            )
            duplicates = reports[
                np.append(matches_next, False) | np.append(False, matches_next)
            ]
            yield from ((*report[2:], 1) for report in duplicates.tolist())


def _group_equal_windows(
    segments: Sequence[_Segment], length: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield the (segment index, offset) occurrences of each distinct window, using a suffix array over the segments.

    Every window fully contains its segment's anchor, so the anchor is encoded as a single symbol.
    """
    anchor_length = _anchor_length(length)
    anchor_symbols: dict[bytes, str] = {}
    encoded_segments, window_locations = [], []
    for segment_index, segment in enumerate(segments):
        content = segment.content
        anchor_offset = segment.lead
        anchor_symbol = anchor_symbols.setdefault(
            content[anchor_offset : anchor_offset + anchor_length],
            chr(256 + len(anchor_symbols)),
        )
        encoded_segments.append(
            content[:anchor_offset].decode("latin-1")
            + anchor_symbol
            + content[anchor_offset + anchor_length :].decode("latin-1")
        )
        window_locations += [
            (segment_index, offset) for offset in range(segment.windows)
        ] + [None] * (length - anchor_length)
    text = "".join(encoded_segments)
    width = length - anchor_length + 1
    sorted_starts = filter(window_locations.__getitem__, build_suffix_array(text))
    for _, starts in groupby(sorted_starts, lambda start: text[start : start + width]):
        yield [window_locations[start] for start in starts]


def _remove_spans(
    texts: pa.Array, spans_per_text: pa.Array, whole_characters: bool
) -> list[pa.Array]:
    removed_spans, kept_bytes = [], []
    for text, spans in zip(
        texts.fill_null(b"").to_pylist(), spans_per_text.to_pylist()
    ):
        spans = spans or []
        merged = _merged(
            [_expand_to_char_boundaries(text, *span) for span in spans]
            if whole_characters
            else spans
        )
        boundaries = [0, *(boundary for span in merged for boundary in span), len(text)]
        removed_spans.append([{"start": start, "end": end} for start, end in merged])
        kept_bytes.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return [
        pa.array(removed_spans, pa.list_(span_type)),
        pa.array(kept_bytes, pa.binary()),
    ]


def _expand_to_char_boundaries(text: bytes, start: int, end: int) -> list[int]:
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return [start, end]


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for span in sorted(spans):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(span)
    return merged
