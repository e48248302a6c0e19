"""Best-fit packing of documents into training sequences of several permitted lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strongroom.llm.batches import to_record_batches
from strongroom.llm.columns import replicate_rows
from strongroom.sources.scratch import materialize

# Cost of each sequence length, in tokens: a fixed overhead, the length itself, and a quadratic attention term.
# A length of 2,048 has the lowest cost per token.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
PIECES_PER_SHARD = 2048

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("id", "token_start", "n_tokens", "sequence_id", "capacity", "offset"),
        pa.int64(),
    )
)


class Placement(NamedTuple):
    sequence: int
    capacity: int
    offset: int


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    shard_pieces: int = PIECES_PER_SHARD,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Pack all tokens of every document into sequences whose lengths are keys of `costs`.

    A document is split only if it exceeds the maximum sequence length. The result has one row per chunk: the integer
    id, the chunk's `token_start` and `n_tokens`, its `sequence_id`, that sequence's `capacity` and its `offset` there.
    Chunks are hash-partitioned into shards of about `shard_pieces`, and each shard is packed by `pack_best_fit`. The
    result is independent of input order and partitioning; ties in length are broken by id.

    A document with a null or non-positive length gets one row with 0 tokens and no sequence. Duplicate rows are packed
    separately and null ids are kept. Other columns are ignored, and empty input gives empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    length = F.greatest(F.col(length_column).cast("long"), F.lit(0))
    doc_lengths = docs.select(
        F.col(id_column).cast("long").alias("id"), length.alias("length")
    )
    # Number duplicate rows so that they can hash to different shards.
    numbered_docs = replicate_rows(doc_lengths.groupBy("id", "length").count(), "count")
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    chunk_size = F.least(F.col("length") - F.col("start"), F.lit(max_length))
    exploded = numbered_docs.withColumn("start", F.explode(chunk_starts)).select(
        "id", "start", chunk_size.alias("size"), "copy"
    )
    chunks = materialize(exploded, "pieces")

    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            shard_rows = [row[1:] for row in shard_rows]
            placements = pack_best_fit(
                [num_tokens for _, _, num_tokens in shard_rows if num_tokens], costs
            )
            assignments = [
                (
                    shard_id << 32 | placement.sequence,
                    placement.capacity,
                    placement.offset,
                )
                for placement in placements
            ]
            assignments += [(None, None, None)] * (len(shard_rows) - len(placements))
            yield from (
                row + assignment for row, assignment in zip(shard_rows, assignments)
            )

    shard_id = F.pmod(
        F.xxhash64("id", "start", "size", "copy"),
        F.lit(chunks.count() // shard_pieces + 1),
    )
    partitioned = chunks.select(
        shard_id.alias("shard"), "id", "start", "size"
    ).repartition("shard")
    sorted_chunks = partitioned.sortWithinPartitions(
        "shard", F.desc("size"), "id", "start"
    )
    packed = sorted_chunks.mapInArrow(
        lambda batches: to_record_batches(pack_shards(batches), _PLACEMENT_SCHEMA),
        from_arrow_schema(_PLACEMENT_SCHEMA),
    )
    return packed.withColumnRenamed("id", id_column)


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Placement]:
    """Assign each chunk to the open sequence it fits most tightly. `sizes` must be in descending order.

    If none fits, open a sequence of the length with the lowest cost per token, given the tokens left to pack.
    Finally, shrink every sequence to the cheapest length that holds its contents.
    """

    def choose_capacity(min_length: int, available_tokens: int) -> int:
        lengths = (length for length in sorted(costs) if length >= min_length)
        return min(
            lengths, key=lambda length: costs[length] / min(length, available_tokens)
        )

    open_sequences: list[tuple[int, int]] = []
    used_tokens = []
    placements = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_index = bisect_left(open_sequences, (size, 0))
        if best_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_index)
        else:
            free_space, sequence_id = choose_capacity(size, remaining_tokens), len(
                used_tokens
            )
            used_tokens.append(0)
        placements.append((sequence_id, used_tokens[sequence_id]))
        used_tokens[sequence_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    capacities = [choose_capacity(num_tokens, num_tokens) for num_tokens in used_tokens]
    return [
        Placement(sequence_id, capacities[sequence_id], offset)
        for sequence_id, offset in placements
    ]
