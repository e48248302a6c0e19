"""Document fingerprints based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008), using only DataFrame functions.

Stop words are frequent in prose and rare in menus, tables and advertising. A *spot signature* is a stop word (the
*anchor*) plus the chain of content words that follows it, so a text's signature set characterises its prose.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.columns import STOP_WORDS, let, text_or_empty
from strongroom.operators.graph import connected_components
from strongroom.operators.lookup import lookup, salted_join
from strongroom.operators.skew import find_hot_keys
from strongroom.sources.scratch import materialize

THRESHOLD = 0.8

_ROUNDING = 1e-9
_FIRST_PIVOTS, _PIVOT_GROWTH = 4, 8
_AS_OTHER = {
    "id": "other",
    "class_id": "other_class",
    "size": "other_size",
    "reach": "other_reach",
}


class SpotSigsConfig(NamedTuple):
    """Signature settings: take every `distance`-th content word after a lowercase anchor, up to `chain` words."""

    anchors: Sequence[str] = STOP_WORDS
    distance: int = 1
    chain: int = 3


class Matches(NamedTuple):
    """`members` maps each id to `class_id`, the minimum id with the same signatures; `links` pairs similar classes."""

    members: DataFrame
    links: DataFrame


def spot_signatures(
    text: Column | str, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the distinct signatures of the full text as sorted 64-bit hashes, ignoring case and punctuation.

    Chains are truncated at the end of the text. If a text has no anchors, e.g. because they don't cover its
    language, a chain starts at every word. Null text and text without words have no signatures.
    """

    def build_chain(content_words: Column, start: Column) -> list[Column]:
        return [
            F.get(content_words, start + (step * config.distance - 1))
            for step in range(1, config.chain + 1)
        ]

    def hash_chains(words: Column, anchor_positions: Column) -> Column:
        # An anchor at `position` is preceded by `anchor_index` anchors and `position - anchor_index` content words.
        anchor_signatures = let(
            F.filter(words, lambda word: ~word.isin(*config.anchors)),
            lambda content_words: F.transform(
                anchor_positions,
                lambda position, anchor_index: F.xxhash64(
                    words[position],
                    *build_chain(content_words, position - anchor_index),
                ),
            ),
        )
        fallback_signatures = F.transform(
            words, lambda word, i: F.xxhash64(word, *build_chain(words, i + 1))
        )
        return F.when(F.size(anchor_positions) > 0, anchor_signatures).otherwise(
            fallback_signatures
        )

    def extract_signatures(words: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(*config.anchors), i))
        )
        return let(anchor_positions, lambda positions: hash_chains(words, positions))

    tokens = F.array_remove(
        F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    return F.sort_array(F.array_distinct(let(tokens, extract_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Encode a signature set as a string, with 16 hex digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(size: Column, threshold: float = THRESHOLD) -> Column:
    """Partition set sizes into ranges growing by 1 / `threshold`, so similar sets fall in the same or adjacent ones."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a similarity above 0 and up to 1")
    return F.floor(
        F.log(F.greatest(size, F.lit(1))) / (_ROUNDING - math.log(threshold))
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, total_size - overlap), F.lit(1.0)
        ),
    )


def pruned_jaccard(left: Column, right: Column, threshold: float = THRESHOLD) -> Column:
    """Return the `jaccard` similarity, or null if below `threshold`. Pairs whose sizes differ too much are skipped."""
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    is_adjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )
    similarity = F.when(
        is_adjacent & (min_size >= threshold * max_size - _ROUNDING),
        jaccard(left, right),
    )
    return let(similarity, lambda score: F.when(score >= threshold, score))


def with_fingerprints(
    docs: DataFrame,
    config: SpotSigsConfig = SpotSigsConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the `signatures` and `fingerprint` columns without a shuffle.

    Identical texts get identical fingerprints. Null and empty texts get an empty one. Empty input stays empty.
    """
    docs_with_signatures = docs.withColumn(
        "signatures", spot_signatures(text_column, config)
    )
    return docs_with_signatures.withColumn("fingerprint", fingerprint("signatures"))


def match_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    config: SpotSigsConfig = SpotSigsConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Matches:
    """Find all fingerprint pairs (`left_id` < `right_id`) with a `similarity` of at least `threshold`.

    Texts with identical signature sets, including empty sets, form one class and are matched once. Duplicate rows
    count once and rows with a null id are dropped. Empty input returns empty results. Every pair of near-duplicates
    is linked, so use `cluster_by_fingerprint` if only the clusters are needed.
    """
    members, signature_sets = _deduplicate_signature_sets(
        docs, config, id_column, text_column
    )
    index = _build_prefix_index(signature_sets, threshold)
    join_keys = ["signature", "partition"]
    probes = _replicate_to_next_partition(index).withColumnsRenamed(_AS_OTHER)
    candidates = salted_join(
        index, probes, join_keys, "inner", find_hot_keys(index, join_keys)
    ).filter("id != other")
    return Matches(
        members.toDF(id_column, "class_id"),
        _filter_similar_pairs(candidates, signature_sets, threshold),
    )


def cluster_by_fingerprint(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    config: SpotSigsConfig = SpotSigsConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Map each id to `class_id`, the minimum id in its connected component of the `match_documents` links.

    Avoids enumerating every link. In each index bucket, a few *pivots* are compared with the sets of other classes
    and then removed. This repeats with increasingly many pivots until one class remains, so no link between classes
    is missed. A cluster of near-duplicates is resolved by its first pivots. Sets just below the threshold must still
    be compared with their entire bucket.

    Null and empty texts form one class. Duplicate rows count once, rows with a null id are dropped and other columns
    are ignored. Empty input returns an empty result.
    """
    members, signature_sets = _deduplicate_signature_sets(
        docs, config, id_column, text_column
    )
    entries = _replicate_to_next_partition(
        _build_prefix_index(signature_sets, threshold)
    ).select(
        "id",
        F.col("id").alias("class_id"),
        "size",
        "reach",
        F.xxhash64("signature", "partition").alias("bucket"),
    )
    num_pivots = _FIRST_PIVOTS
    while not (
        entries := materialize(_with_pivots(entries, num_pivots), "entries")
    ).isEmpty():
        pivots = (
            entries.filter("is_pivot").drop("is_pivot").withColumnsRenamed(_AS_OTHER)
        )
        candidates = salted_join(
            entries, pivots, ["bucket"], "inner", find_hot_keys(entries, ["bucket"])
        )
        class_pair = (
            F.least("class_id", "other_class"),
            F.greatest("class_id", "other_class"),
        )
        links = _filter_similar_pairs(
            candidates.filter("class_id != other_class"),
            signature_sets,
            threshold,
            source=class_pair[0],
            target=class_pair[1],
        )
        merges = materialize(
            connected_components(links).toDF("class_id", "merged"), "merges"
        )
        members = materialize(_apply_class_merges(members, merges), "members")
        entries = _apply_class_merges(
            entries.filter("NOT is_pivot").drop("is_pivot"), merges
        )
        num_pivots *= _PIVOT_GROWTH
    return members.toDF(id_column, "class_id")


def _deduplicate_signature_sets(
    docs: DataFrame, config: SpotSigsConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each `id` with its `class_id` (the minimum id with the same signatures), and each class's `signatures`."""
    doc_signatures = docs.select(
        F.col(id_column).alias("id"),
        spot_signatures(text_column, config).alias("signatures"),
    )
    doc_signatures = doc_signatures.filter("id IS NOT NULL").withColumn(
        "digest", F.sha2(fingerprint("signatures"), 256)
    )
    doc_signatures = materialize(doc_signatures, "signatures")
    classes = materialize(
        doc_signatures.groupBy("digest").agg(F.min("id").alias("class_id")), "classes"
    )
    members = lookup(
        doc_signatures.select("id", "digest").distinct(), classes, "digest"
    )
    representatives = classes.select("digest", F.col("class_id").alias("id"))
    signature_sets = (
        doc_signatures.join(representatives, ["id", "digest"], "left_semi")
        .select("id", "signatures")
        .dropDuplicates(["id"])
    )
    return members.select("id", "class_id"), materialize(signature_sets, "sets")


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set's `id` and length `partition` by its rarest signatures, skipping those unique to one set.

    Prefix filtering: a match must share one of the set's rarest `1 - threshold` fraction of signatures. Indexing only
    those keeps common boilerplate out of the join. A pair only needs to join on its rarest shared signature, and all
    rarer ones count as mismatches: `reach` is the maximum `size` that can still match at that position.
    """
    entries = signature_sets.select("id", F.explode("signatures").alias("signature"))
    entries_with_counts = lookup(
        entries,
        materialize(entries.groupBy("signature").count(), "frequencies"),
        "signature",
    )
    by_frequency = entries_with_counts.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("all")
    )
    size = F.size("all")
    prefix = F.slice(
        "all", 1, (size - F.ceil(threshold * size - _ROUNDING) + 1).cast("int")
    )
    prefix_entries = by_frequency.select(
        "id", size.alias("size"), F.posexplode(prefix).alias("rarer", "entry")
    )
    max_match_size = (
        F.floor(
            (prefix_entries.size - prefix_entries.rarer)
            * (1 + 1 / threshold + _ROUNDING)
        )
        - prefix_entries.size
    )
    partition = length_partition(prefix_entries.size, threshold).alias("partition")
    index = prefix_entries.filter("entry.count > 1").select(
        "id", "size", max_match_size.alias("reach"), "entry.signature", partition
    )
    return materialize(index, "index")


def _replicate_to_next_partition(index: DataFrame) -> DataFrame:
    return index.withColumn(
        "partition", F.explode(F.array("partition", F.col("partition") + 1))
    )


def _filter_similar_pairs(
    candidates: DataFrame,
    signature_sets: DataFrame,
    threshold: float,
    **extra_columns: Column,
) -> DataFrame:
    """Return the distinct (`id`, `other`) pairs with `similarity` >= `threshold`, as `left_id` < `right_id`."""
    pair_columns = {
        "left_id": F.least("id", "other"),
        "right_id": F.greatest("id", "other"),
        **extra_columns,
    }
    candidates = candidates.filter("size <= other_reach AND other_size <= reach")
    joined_pairs = pairs = materialize(
        candidates.withColumns(pair_columns).select(*pair_columns).distinct(),
        "candidates",
    )
    for side in ("left", "right"):
        join_keys = [f"{side}_id"]
        joined_pairs = salted_join(
            joined_pairs,
            signature_sets.toDF(*join_keys, side),
            join_keys,
            "inner",
            find_hot_keys(pairs, join_keys),
        )
    similarity = F.explode(
        F.array(pruned_jaccard(F.col("left"), F.col("right"), threshold))
    ).alias("similarity")
    return joined_pairs.select(*pair_columns, similarity).dropna()


def _with_pivots(entries: DataFrame, num_pivots: int) -> DataFrame:
    """Keep multi-class buckets and set `is_pivot` on about `num_pivots` entries outside each one's largest class.

    Sampling hashes the set's id, so different buckets mostly generate the same candidate pairs. Entries whose size
    bounds rule out any match in their bucket are dropped.
    """
    bound_aggs = (
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    )
    bounds = entries.withColumnsRenamed({"size": "smallest", "reach": "furthest"})
    class_stats = bounds.groupBy("bucket", "class_id").agg(
        F.count("*").alias("count"), *bound_aggs
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        *bound_aggs,
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    multi_class_entries = lookup(
        entries,
        materialize(bucket_stats.filter("outsiders > 0"), "buckets"),
        "bucket",
        "inner",
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id"), 32) / 2**32
    is_pivot = (F.col("class_id") != F.col("largest")) & (
        uniform_hash * F.col("outsiders") < num_pivots
    )
    return multi_class_entries.filter("size <= furthest AND smallest <= reach").select(
        *entries.columns, is_pivot.alias("is_pivot")
    )


def _apply_class_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    merged = lookup(rows, merges, "class_id").withColumn(
        "class_id", F.coalesce("merged", "class_id")
    )
    return merged.select(rows.columns)
