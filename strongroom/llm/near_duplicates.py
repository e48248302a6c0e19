"""Near-duplicate clustering with ProbMinHash LSH and exact verification, without enumerating a bucket's pairs.

1. Compute a sketch of every text. Deduplicate texts with identical shingles, keeping the minimum id.
2. Texts that match in a band share a bucket. Its *leader* is the member with the largest total bucket size, which
   among near duplicates is the original. Buckets with the same leader form one *neighbourhood*, regardless of how
   many bands match.
3. Each task verifies a *cell*, a bounded group of texts, and returns only edges that span its similar pairs.
   A small neighbourhood is fully resolved in one cell. A large one is split, with its leader replicated to each cell.
4. In a large neighbourhood, texts left in different clusters still need comparing. Those outside the largest cluster
   are pruned if they have too little weight on shingles shared with other clusters to match. The rest are compared
   block-wise with each other and with the largest cluster. No candidate pair is lost.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from strongroom.llm.batches import to_record_batches, blocks, iter_rows
from strongroom.llm.columns import columns_except
from strongroom.llm.hashing import RollingHasher, mix
from strongroom.llm.probminhash import (
    build_shingle_bags,
    signatures,
    similarity_upper_bound,
    find_spanning_edges,
)
from strongroom.operators.graph import connected_components
from strongroom.operators.lookup import lookup
from strongroom.sources.scratch import materialize, create_scratch_path, scratch_scope

# Cell size is measured in texts of up to this many bytes. A longer text counts as several.
_TEXT_BYTES = 8192
# The first pass splits a large neighbourhood this many times finer than memory requires, because most members only
# need to be compared with the leader.
_FIRST_CUT = 8
_SKETCHES = pa.schema(
    {
        "id": pa.int64(),
        "digest": pa.binary(),
        "load": pa.int64(),
        "buckets": pa.list_(pa.int64()),
    }
)
_WEIGHTS = pa.schema(
    {
        "id": pa.int64(),
        "class_id": pa.int64(),
        "shingle": pa.int64(),
        "weight": pa.float64(),
    }
)
_LINKS = pa.schema({"source": pa.int64(), "target": pa.int64()})


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With the defaults, that
    is 6 in 100,000 at the threshold and 3 in 10 million at 0.85. `cell_texts` only limits memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    cell_texts: int = 256


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and `class_id`, the minimum id in its connected component of near duplicates.

    Near duplicates have a probability Jaccard similarity of at least `likeness.threshold` over their weighted shingles.
    Null, empty and blank texts are duplicates of each other. Texts shorter than a shingle match only the same words.
    Ids are integers that identify texts: duplicate rows count once, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    texts = texts.where("id IS NOT NULL")
    result_path = create_scratch_path(docs.sparkSession, "classes")
    with scratch_scope():
        raw_sketches = texts.mapInArrow(
            partial(_compute_sketches, likeness=likeness), from_arrow_schema(_SKETCHES)
        )
        sketches = materialize(raw_sketches, "sketches")
        with_node = lookup(
            sketches, _find_shared_keys(sketches, "digest"), "digest"
        ).withColumn("node", F.coalesce("least", "id"))
        components = _find_duplicate_components(
            with_node.where("id = node"), texts, likeness
        )
        clusters = lookup(with_node.select("id", "node"), components, "node")
        result = clusters.groupBy(F.col("id").alias(id_column)).agg(
            F.min(F.coalesce("component", "node"))
        )
        return materialize(result.toDF(id_column, "class_id"), "classes", result_path)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from `cluster_near_duplicates`, preserving all columns."""
    clusters = cluster_near_duplicates(docs, likeness, id_column, text_column)
    canonical_ids = clusters.where(F.col(id_column) == F.col("class_id")).select(
        id_column
    )
    deduplicated = docs.join(canonical_ids, id_column, "left_semi").dropDuplicates(
        [id_column]
    )
    return deduplicated.select(columns_except(docs, ()))


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    hasher = RollingHasher()
    for block in blocks(batches, 1):
        ids, texts = block.columns
        bags = build_shingle_bags(texts, likeness.shingle_words, hasher)
        banded = signatures(bags, likeness.bands * likeness.band_rows).reshape(
            len(bags), likeness.band_rows, -1
        )
        buckets = np.arange(likeness.bands, dtype=np.uint64)
        for row in range(likeness.band_rows):
            buckets = mix(buckets ^ banded[:, row])
        digests = [
            xxh3_128_digest(
                bag.shingles.tobytes() + bag.weights.astype(np.float32).tobytes()
            )
            for bag in bags
        ]
        loads = pc.binary_length(texts).fill_null(0).to_numpy() // _TEXT_BYTES + 1
        yield pa.record_batch(
            [ids, digests, loads, list(buckets.view(np.int64))], schema=_SKETCHES
        )


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each `key` shared by multiple ids, with its minimum id (`least`) and row count (`size`)."""
    groups = rows.groupBy(key).agg(
        F.min("id").alias("least"),
        F.max("id").alias("last"),
        F.count("*").alias("size"),
    )
    return materialize(groups.where("least < last").drop("last"), "shared")


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has a near duplicate."""
    members = materialize(_build_neighbourhoods(sketches), "members")
    texts = materialize(
        lookup(texts, members.select("id"), "id", "left_semi"), "candidates"
    )

    sizes = (
        members.groupBy("leader")
        .agg(F.sum("load").alias("load"))
        .where(F.col("load") > likeness.cell_texts)
    )
    oversized = materialize(
        sizes.select(
            "leader", _count_blocks(_FIRST_CUT * sizes.load, likeness).alias("cells")
        ),
        "large",
    )
    edges = _verify_candidates(
        _assign_initial_cells(members, oversized), texts, likeness
    )
    components = materialize(connected_components(edges), "components")
    if oversized.isEmpty():
        return components

    clustered = lookup(
        lookup(members, oversized, "leader", "left_semi"),
        components.toDF("id", "class_id"),
        "id",
    )
    unresolved = materialize(
        _find_unresolved_members(
            clustered.withColumn("class_id", F.coalesce("class_id", "id"))
        ),
        "unsettled",
    )
    if (
        unresolved.isEmpty()
        or (
            candidates := materialize(
                _prune_by_similarity_bound(unresolved, texts, likeness), "hopeful"
            )
        ).isEmpty()
    ):
        return components
    cells = _remaining_cells(candidates, unresolved.where("in_largest"), likeness)
    new_edges = materialize(_verify_candidates(cells, texts, likeness), "links")
    return (
        components
        if new_edges.isEmpty()
        else _merged(components, connected_components(new_edges))
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per text and bucket `leader`, for texts that share a bucket."""
    entries = sketches.select("id", "load", F.explode("buckets").alias("bucket"))
    entries = lookup(
        entries, _find_shared_keys(entries, "bucket"), "bucket", "inner"
    ).distinct()
    entries = materialize(
        entries.withColumn("reach", F.sum("size").over(Window.partitionBy("id"))),
        "entries",
    )
    leaders = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "id"))["id"].alias("leader")
    )
    return (
        lookup(entries, leaders, "bucket", table_rows=entries.count() // 2)
        .select("id", "load", "leader")
        .distinct()
    )


def _count_blocks(load: Column, likeness: SimilarityConfig) -> Column:
    return F.ceil(load / likeness.cell_texts)


def _assign_initial_cells(members: DataFrame, oversized: DataFrame) -> DataFrame:
    num_cells = F.coalesce("cells", F.lit(1))
    hashed_cell = F.array(F.pmod(F.xxhash64("leader", "id"), num_cells))
    cell_ids = F.when(
        F.col("id") == F.col("leader"), F.sequence(F.lit(0), num_cells - 1)
    ).otherwise(hashed_cell)
    with_cell_count = lookup(members, oversized, "leader")
    return with_cell_count.select(
        "id", F.col("id").alias("class_id"), "leader", F.explode(cell_ids).alias("cell")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster neighbourhoods, with `in_largest` and `largest_load` for the largest cluster."""
    cluster_loads = members.groupBy("leader", "class_id").agg(
        F.sum("load").alias("load")
    )
    stats = cluster_loads.groupBy("leader").agg(
        F.max(F.struct("load", "class_id")).alias("largest"), F.count("*").alias("n")
    )
    return lookup(
        members, materialize(stats.where("n > 1"), "largest"), "leader", "inner"
    ).selectExpr(
        *members.columns,
        "class_id = largest.class_id AS in_largest",
        "largest.load AS largest_load",
    )


def _prune_by_similarity_bound(
    unresolved: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members of smaller clusters that could still match a text in another cluster.

    The upper bound assumes one text has every shingle a member shares with other clusters, each at its maximum weight.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHasher()
        for block in blocks(batches, 2):
            bags = build_shingle_bags(block.column(2), likeness.shingle_words, hasher)
            row_indices = np.repeat(
                np.arange(len(bags)), [len(bag.shingles) for bag in bags]
            )
            shingles, weights = (np.concatenate(parts) for parts in zip(*bags))
            id_columns = [
                block.column(0).take(row_indices),
                block.column(1).take(row_indices),
            ]
            yield pa.record_batch(
                [*id_columns, shingles.view(np.int64), weights], schema=_WEIGHTS
            )

    def compute_weights(members: DataFrame) -> DataFrame:
        with_text = members.select("id", "class_id").distinct().join(texts, "id")
        return with_text.mapInArrow(explode_shingles, from_arrow_schema(_WEIGHTS))

    is_shared = (F.min("class_id") < F.max("class_id")).alias("in_several")
    shingle_stats = (
        compute_weights(unresolved)
        .groupBy("shingle")
        .agg(is_shared, F.max("weight").alias("heaviest"))
    )
    candidates = unresolved.where("NOT in_largest")
    shared_weights = lookup(
        compute_weights(candidates),
        materialize(shingle_stats.where("in_several"), "shingles"),
        "shingle",
        "inner",
    )
    upper_bound = similarity_upper_bound(
        F.sum("weight"), F.least(F.sum("heaviest"), F.lit(1.0))
    )
    bounds = shared_weights.groupBy("id").agg(upper_bound.alias("bound"))
    return candidates.join(
        bounds.where(F.col("bound") >= likeness.threshold), "id", "left_semi"
    )


def _remaining_cells(
    candidates: DataFrame, largest_cluster: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign cells that compare a neighbourhood's `candidates` with each other and with its `largest_cluster`.

    Candidates are hashed into the first blocks and the largest cluster into the rest. Each cell is a pair of blocks.
    """
    block_counts = candidates.groupBy("leader").agg(
        _count_blocks(F.sum("load"), likeness).alias("minor")
    )
    members = lookup(
        candidates.unionByName(largest_cluster),
        materialize(block_counts, "plans"),
        "leader",
        "inner",
    )
    in_largest = F.col("in_largest")
    candidate_blocks = F.col("minor")
    cluster_blocks = _count_blocks(F.col("largest_load"), likeness)
    block_id = F.when(
        in_largest, candidate_blocks + F.pmod(F.xxhash64("id"), cluster_blocks)
    ).otherwise(F.pmod(F.xxhash64("id"), candidate_blocks))
    partner_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, candidate_blocks).otherwise(
            candidate_blocks + cluster_blocks
        )
        - 1,
    )
    paired = members.select(
        "*", block_id.alias("own"), F.explode(partner_ids).alias("partner")
    )
    cell_id = F.least("own", "partner") * (
        candidate_blocks + cluster_blocks
    ) + F.greatest("own", "partner")
    return paired.select("id", "class_id", "leader", cell_id.alias("cell"))


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`source`, `target`) between clusters, at most one per text in each cell."""

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        hasher = RollingHasher()
        for _, cell_rows in groupby(iter_rows(batches, 3), itemgetter(0, 1)):
            _, _, cluster_ids, member_texts = zip(*set(cell_rows))
            bags = build_shingle_bags(
                pa.array(member_texts, pa.string()), likeness.shingle_words, hasher
            )
            yield from find_spanning_edges(bags, cluster_ids, likeness.threshold)

    with_text = cells.join(texts, "id").select("leader", "cell", "class_id", "text")
    partitioned = with_text.repartition("leader", "cell").sortWithinPartitions(
        "leader", "cell"
    )
    return partitioned.mapInArrow(
        lambda batches: to_record_batches(generate_edges(batches), _LINKS),
        from_arrow_schema(_LINKS),
    )


def _merged(components: DataFrame, cluster_merges: DataFrame) -> DataFrame:
    """Return `components` relabelled after applying `cluster_merges`."""
    cluster_merges = materialize(cluster_merges, "merges")
    remapped = lookup(
        components.where("node != component"),
        cluster_merges.toDF("component", "merged"),
        "component",
    )
    return materialize(
        cluster_merges.union(
            remapped.select("node", F.coalesce("merged", "component"))
        ),
        "components",
    )
