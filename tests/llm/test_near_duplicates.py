import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strongroom.llm import near_duplicates
from strongroom.llm.hashing import RollingHasher
from strongroom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from strongroom.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    signatures,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    generate_prose,
)


def make_shingle_bags(texts, shingle_size=5):
    return build_shingle_bags(
        pa.array(texts, pa.string()), shingle_size, RollingHasher()
    )


def expected_shingle_weights(text, shingle_size=5):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    if {*x.values(), *y.values()} == {1}:
        return len(x.keys() & y) / len(x.keys() | y)
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y)
        for i in x.keys() & y
    )


def brute_force(texts):
    weights, class_ids = [expected_shingle_weights(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((class_ids[left], class_ids[right]))
        if min_id != max_id and similarity(weights[left], weights[right]) >= 0.8 - 1e-9:
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def collect_class_ids(spark, texts, **options):
    return [
        row.class_id
        for row in collect_sorted(
            cluster_near_duplicates(
                documents(spark, texts), SimilarityConfig(**options)
            )
        )
    ]


@pytest.mark.parametrize("seed", range(6))
def test_signatures_approximate_exact_weighted_similarity(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(rng.choices("abcdefgh", [rng.random() ** 4 for _ in range(8)], k=150))
        for _ in range(2)
    ]
    bags = make_shingle_bags(texts, 1)
    expected = similarity(*(expected_shingle_weights(text, 1) for text in texts))
    assert probability_jaccard(*bags) == pytest.approx(expected)
    assert np.equal(*signatures(bags, 8192)).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    bags = make_shingle_bags(
        [generate_prose(1, 7), generate_prose(2, 3000), "", generate_prose(3, 100)]
    )
    assert np.array_equal(
        signatures(bags, 192), np.concatenate([signatures([bag], 192) for bag in bags])
    )


def test_clusters_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "X", "four words are here", "Four  words are\nhere"]
    for seed in range(12):
        original = generate_prose(seed, 150) + " again and again it goes" * (
            seed % 3 * 4
        )
        texts += [
            original,
            original,
            *(
                apply_random_edits(original, seed * 10 + edits, edits)
                for edits in (1, 3, 4, 9)
            ),
        ]
    assert collect_class_ids(spark, texts) == brute_force(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:84], other_words, other_words[:83])
    ]
    assert collect_class_ids(spark, texts) == [0, 0, 2, 3]


def test_skewed_buckets_do_not_lose_matches(strained_spark):
    original = generate_prose(1, 120)
    boilerplate = generate_prose(2, 100)
    texts = [apply_random_edits(original, seed, 2 + seed % 2) for seed in range(70)] + [
        original
    ]
    texts += [
        f"{boilerplate} {generate_prose(seed, 10 + seed % 12)}"
        for seed in range(100, 160)
    ]
    expected = brute_force(texts)
    assert 5 < len(set(expected)) < 100
    assert collect_class_ids(strained_spark, texts, cell_texts=4) == expected


def test_blockwise_comparison_finds_duplicates_dissimilar_to_bucket_leader(
    spark, monkeypatch
):
    original = generate_prose(1, 200)
    merge_calls = []
    real_merge = near_duplicates._merged
    outliers = [apply_random_edits(original, seed, 6) for seed in range(100, 112)]
    texts = [
        original,
        *(apply_random_edits(original, seed, 1) for seed in range(40)),
        *outliers,
    ]
    texts += [f"{outlier} twin" for outlier in outliers]
    monkeypatch.setattr(
        near_duplicates,
        "_merged",
        lambda *args: merge_calls.append(args) or real_merge(*args),
    )
    assert collect_class_ids(
        spark, texts, bands=4, band_rows=1, cell_texts=4
    ) == brute_force(texts)
    assert merge_calls


def test_texts_sharing_only_boilerplate_skip_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_remaining_cells")
    texts = [
        generate_prose(1, 100) + "".join(f" own{doc_id}x{i}" for i in range(15))
        for doc_id in range(600)
    ]
    assert collect_class_ids(spark, texts) == list(range(600))


def test_very_long_texts_are_compared_without_truncation(spark):
    long_text = generate_prose(1, 200_000)
    assert collect_class_ids(
        spark,
        [
            long_text,
            apply_random_edits(long_text, 2, 500),
            long_text[:600_000] + generate_prose(3, 100_000),
        ],
    ) == [0, 0, 2]


def test_keeps_one_row_per_cluster_and_preserves_conflicting_columns(spark):
    text = generate_prose(1, 100)
    rows = [
        (7, text),
        (7, text),
        (9, apply_random_edits(text, 1, 1)),
        (-3, "own"),
        (None, "no id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select(
        *(F.lit("mine").alias(name) for name in ("class_id", "id", "leader")), "*"
    )
    deduplicated = collect_sorted(drop_near_duplicates(docs))
    assert list(map(tuple, deduplicated)) == [
        ("mine", "mine", "mine", -3, "own"),
        ("mine", "mine", "mine", 7, text),
    ]
