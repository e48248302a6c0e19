import random
from collections import Counter
from itertools import groupby

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strongroom.llm import queries, sql
from strongroom.llm.repeats import remove_repeats
from strongroom.llm.suffix_array import compute_lyndon_groups, build_suffix_array
from tests.builders import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    get_executed_plan,
    generate_prose,
)


def brute_force(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\x01" * length
        runs = [
            list(run)
            for flag, run in groupby(range(len(text)), removal_mask.__getitem__)
            if flag
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, flag in zip(text, removal_mask) if not flag
        )


def assert_matches_brute_force(spark, texts, length, **options):
    rows = collect_sorted(remove_repeats(documents(spark, texts), length, **options))
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows
    ] == list(brute_force(texts, length))


@given(st.text("ab", max_size=60) | st.text(max_size=40) | st.binary(max_size=40))
def test_suffix_array_is_sorted_lexicographically(text):
    assert build_suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@given(st.text("abc", max_size=40))
def test_groups_suffixes_by_lyndon_prefix(text):
    prev_smaller, group_starts = compute_lyndon_groups(text)
    positions = range(len(text))
    assert prev_smaller == [
        max((j for j in range(i) if text[j:] < text[i:]), default=-1) for i in positions
    ]
    prefixes = [
        text[i : min(end for end in range(i, len(text) + 1) if text[end:] < text[i:])]
        for i in positions
    ]
    assert group_starts == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    original = generate_prose(1, 300, "fr")
    passage = generate_prose(2, 60)
    texts = [
        original,
        original,
        apply_random_edits(original, 3, 4),
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "xyz" * 400,
    ]
    texts += [
        f"{generate_prose(seed, 50)} {passage} {generate_prose(-seed - 99, 20)}"
        for seed in range(10, 16)
    ]
    exact = generate_prose(4, 80)[:200]
    short = generate_prose(5, 80)[:199]
    texts += [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        short,
        short,
        f"{generate_prose(6, 70)} | {generate_prose(6, 70)}",
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_windows_do_not_cross_document_boundaries(spark):
    text = generate_prose(1, 80)[:300]
    assert_matches_brute_force(spark, [text[:150], text[150:], text], 200)


@pytest.mark.parametrize("length", [1, 2, 9, 16])
def test_short_windows_with_small_alphabet_and_shards(strained_spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)] + ["q"]
    assert_matches_brute_force(strained_spark, texts, length, shard_segments=3)


def test_handles_skew_from_frequent_passage_and_document(strained_spark):
    passage = generate_prose(1, 45)
    duplicate = generate_prose(2, 50)
    texts = [
        text
        for seed in range(3, 203)
        for text in (
            duplicate,
            generate_prose(seed, 40),
            generate_prose(seed + 500, 9) + passage + str(seed),
        )
    ]
    assert_matches_brute_force(strained_spark, texts, 200, shard_segments=16)


def test_very_long_text_matches_brute_force(spark):
    long_text = generate_prose(1, 200_000)
    assert_matches_brute_force(
        spark,
        [
            long_text + long_text[500_000:500_300],
            "-" + long_text[65_400:66_000],
            long_text[1_000_000:1_070_000],
        ],
        200,
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = generate_prose(1, 60)
    rows = collect_sorted(
        remove_repeats(
            documents(spark, [f"aé{passage}èb", f"cĩ{passage}êd"]),
            whole_characters=True,
        )
    )
    assert [row.kept_bytes.decode() for row in rows] == ["ab", "cd"]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_prose(1, 60)
    docs = spark.createDataFrame(
        [(1, text), (1, text), (1, "own"), (None, f"no id:{text}")],
        "doc_id long, text string",
    )
    conflicting_columns = [
        "doc",
        "spans",
        "segments",
        "start",
        "anchor",
        "removed_spans",
        "kept_bytes",
    ]
    result_df = remove_repeats(
        docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    )
    expected = [(1, b""), (1, b""), (1, b"own"), (None, b"no id:")]
    assert to_multiset(
        result_df, "doc_id", "kept_bytes", "doc", "spans"
    ) == to_multiset((*row, "mine", "mine") for row in expected)


def test_texts_are_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = queries.repeated_passages(session, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in get_executed_plan(result_df)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(sql.REPEATED_PASSAGES_SQL).fetchall())
    assert (
        list(map(tuple, collect_sorted(queries.repeated_passages(spark, sample_dir))))
        == expected
    )
