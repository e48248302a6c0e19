from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from strongroom.llm import spotsigs
from strongroom.llm.spotsigs import (
    SpotSigsConfig,
    cluster_by_fingerprint,
    jaccard,
    match_documents,
    pruned_jaccard,
    with_fingerprints,
)
from strongroom.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    get_executed_plan,
    generate_prose,
)


def spots(text, rule=SpotSigsConfig()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = [i for i, word in enumerate(words) if word in rule.anchors] or range(
        len(words)
    )
    content = [
        [word for word in words[i + 1 : i + 200] if word not in rule.anchors]
        for i in anchors
    ]
    return frozenset(
        (words[i], *following[rule.distance - 1 :: rule.distance][: rule.chain])
        for i, following in zip(anchors, content)
    )


@pytest.mark.parametrize(
    "rule", [SpotSigsConfig(), SpotSigsConfig(("the", "of"), distance=2, chain=2)]
)
def test_signature_overlap_matches_reference_chains(spark, rule):
    original = generate_prose(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        apply_random_edits(original, 1, 9),
        "the the of",
        "no|menu|here",
        generate_prose(2, 40_000),
    ]
    rows = collect_sorted(
        with_fingerprints(
            documents(spark, texts).withColumn("signatures", F.lit(0)), rule
        )
    )
    expected = [spots(text, rule) for text in texts]
    assert [len(row.signatures) for row in rows] == list(map(len, expected))
    for (left, left_chains), (right, right_chains) in combinations(
        zip(rows, expected), 2
    ):
        assert len(set(left.signatures) & set(right.signatures)) == len(
            left_chains & right_chains
        )
        assert (left.fingerprint == right.fingerprint) == (left_chains == right_chains)


def test_pruning_drops_exactly_the_pairs_below_the_threshold(spark):
    pairs = [
        (list(range(small)), list(range(large)))
        for large in range(41)
        for small in range(large + 1)
    ]
    pairs_df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    actual = pairs_df.select(
        jaccard(pairs_df.a, pairs_df.b), pruned_jaccard(pairs_df.a, pairs_df.b)
    ).collect()
    expected = [len(small) / len(large) if large else 1.0 for small, large in pairs]
    assert list(map(tuple, actual)) == [
        (value, value if value >= 0.8 else None) for value in expected
    ]


def test_matching_finds_all_similar_pairs(any_spark):
    texts = [None, "", "?!"]
    for seed in range(8):
        original = f"{generate_prose(99, 30)} {generate_prose(seed, 60 + 25 * seed)}"
        texts += [
            original,
            original,
            original[: len(original) * 9 // 10],
            *(apply_random_edits(original, n, n) for n in (2, 6, 12)),
        ]
    docs = documents(any_spark, texts).withColumn("id", F.lit("mine"))
    matches = match_documents(docs.union(docs.limit(5)))

    chains = [spots(text) for text in texts]
    class_ids = [chains.index(doc_chains) for doc_chains in chains]
    similarities = {
        (a, b): len(chains[a] & chains[b]) / len(chains[a] | chains[b])
        for a, b in combinations(sorted(set(class_ids)), 2)
    }
    assert [row.class_id for row in collect_sorted(matches.members)] == class_ids
    assert sorted(map(tuple, matches.links.collect())) == [
        (*pair, s) for pair, s in similarities.items() if s >= 0.8
    ]


def test_clusters_match_brute_force_connected_components(spark):
    texts = [None, "", generate_prose(7, 150)]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], step, 2))
    texts += [
        apply_random_edits(generate_prose(8, 150), seed, 1 + seed % 9)
        for seed in range(25)
    ]
    docs = documents(spark, texts).withColumn("class_id", F.lit("mine"))
    null_id_docs = docs.limit(4).withColumn("doc_id", F.lit(None))
    actual = collect_sorted(
        cluster_by_fingerprint(docs.union(docs.limit(5)).union(null_id_docs))
    )

    class_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(map(spots, texts)), 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    assert list(map(tuple, actual)) == list(enumerate(class_ids))
    assert 3 < len(set(class_ids)) < 25


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []

    def materialize_spy(df, name):
        materialized_df = materialize(df, name)
        candidate_counts.extend(
            [materialized_df.count()] if name == "candidates" else []
        )
        return materialized_df

    monkeypatch.setattr(spotsigs, "materialize", materialize_spy)
    original = generate_prose(1, 300)
    clusters_df = cluster_by_fingerprint(
        documents(
            spark, [apply_random_edits(original, seed, 2) for seed in range(2000)]
        )
    )
    assert [row.class_id for row in clusters_df.collect()] == [0] * 2000
    assert 0 < sum(candidate_counts) < 40 * 2000


def test_empty_table_has_no_matches(spark):
    empty_df = documents(spark, [])
    assert all(
        df.isEmpty()
        for df in (*match_documents(empty_df), cluster_by_fingerprint(empty_df))
    )


def test_fingerprint_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_executed_plan(
        with_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not regex.search("Python|Arrow|Pandas|Exchange", plan)
