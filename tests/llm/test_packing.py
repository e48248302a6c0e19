import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from strongroom.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.builders import make_df


def lengths(spark, rows):
    return make_df(spark, "doc_id long, n_tokens long", rows)


def total_cost(sizes, costs):
    return sum(
        costs[capacity]
        for _, capacity in {placement[:2] for placement in pack_best_fit(sizes, costs)}
    )


def test_assigns_chunks_by_best_fit_and_downsizes_sequences():
    placements = pack_best_fit([8, 6, 3, 3, 1], {4: 5, 10: 10})
    assert placements == [(0, 10, 0), (1, 10, 0), (1, 10, 6), (2, 4, 0), (1, 10, 9)]
    assert pack_best_fit([7, 4, 3, 3], {7: 9, 10: 10}) == [
        (0, 10, 0),
        (1, 7, 0),
        (0, 10, 7),
        (1, 7, 4),
    ]


def test_multiple_sequence_lengths_cost_less_than_max_length_only():
    rng = random.Random(0)
    sizes = sorted(
        (min(8192, int(rng.lognormvariate(6, 1)) + 1) for _ in range(2000)),
        reverse=True,
    )
    assert total_cost(sizes, SEQUENCE_COSTS) < 0.93 * total_cost(
        sizes, {8192: SEQUENCE_COSTS[8192]}
    )


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(1)
    sizes = (
        [int(rng.lognormvariate(5.5, 1.2)) + 1 for _ in range(2000)]
        + [300] * 1000
        + [8192, 8193, 100_000]
    )
    docs = lengths(spark, enumerate(sizes))
    rows = sorted(pack_sequences(docs, shard_pieces=500).collect())
    assert rows == sorted(
        pack_sequences(docs.repartition(7), shard_pieces=500).collect()
    )

    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append((row.token_start, row.n_tokens))
        by_sequence[row.sequence_id, row.capacity].append((row.offset, row.n_tokens))
    for chunks in [*by_doc.values(), *by_sequence.values()]:
        starts, token_counts = zip(*sorted(chunks))
        assert list(starts) == [0, *accumulate(token_counts)][:-1]
    assert [
        sum(n_tokens for _, n_tokens in by_doc[doc_id]) for doc_id in range(len(sizes))
    ] == sizes
    assert [len(by_doc[doc_id]) for doc_id in range(len(sizes))] == [
        -(-size // 8192) for size in sizes
    ]
    for (_, capacity), chunks in by_sequence.items():
        assert capacity == min(
            length
            for length in SEQUENCE_COSTS
            if length >= sum(n_tokens for _, n_tokens in chunks)
        )
    assert sum(capacity for _, capacity in by_sequence) < 1.02 * sum(sizes)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    docs = lengths(spark, [(1, None), (2, 0), (3, -4), (4, 10), (4, 10), (None, 5)])
    rows = pack_sequences(
        docs.withColumns(
            dict.fromkeys(["id", "size", "offset", "shard"], F.lit("mine"))
        )
    ).collect()
    unassigned = {(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)}
    assert set(map(tuple, rows)) == {
        (4, 0, 10, 0, 512, 0),
        (4, 0, 10, 0, 512, 10),
        (None, 0, 5, 0, 512, 20),
        *unassigned,
    }
