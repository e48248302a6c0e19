import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from strongroom.llm import queries
from strongroom.llm.bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    read_vocabulary,
    build_vocabulary,
)
from strongroom.llm.corpus import read_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    generate_prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def make_tiktoken_encoder(vocabulary):
    ranks = dict(
        zip(
            vocabulary.tokens["bytes"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, vocabulary, texts):
    rows = collect_sorted(
        decode(encode(documents(spark, texts), vocabulary), vocabulary)
    )
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert [
        text
        for text, row in zip(texts, rows)
        if row.ids != reference_encode(text or "")
    ] == []
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_edge_case_and_long_texts_match_tiktoken(spark, vocabulary):
    spaces = [
        f"a{space}{space}b {space} '{space}"
        for space in "\x0b\x0c\x1c\x1f\x85\u2003\u180e\u200b\ufeff"
    ]
    long_words = [
        "a" * 256,
        "a" * 257,
        " " * 5000 + "x",
        generate_prose(1, 9000).replace(" ", ""),
        "漢" * 500,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *spaces,
        *long_words,
        "it's I'LL <|endoftext|> aaaaa",
        generate_prose(2, 250_000),
        "same",
        "same",
    ]
    assert_matches_tiktoken(spark, vocabulary, texts)


def test_ties_merge_leftmost_first_even_when_merge_creates_lower_rank_pair(spark):
    rng = random.Random(0)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    texts = [
        "".join(rng.choices("abc", k=rng.choice([5, 12, 40, 400]))) for _ in range(200)
    ]
    assert_matches_tiktoken(
        spark,
        build_vocabulary({token: rank for rank, token in enumerate(tokens)}),
        texts,
    )


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        list(enumerate([None, [], [64], [64, None], [99_999]])),
        "doc_id long, ids array<int>",
    )
    assert [row.decoded for row in collect_sorted(decode(df, vocabulary))] == [
        b"",
        b"",
        b"a",
        None,
        None,
    ]


def test_encode_replaces_conflicting_columns_without_shuffle(spark, vocabulary):
    encoded_df = encode(
        documents(spark, ["a"]).withColumns({"IDS": F.lit(1), "odd.name": F.lit(2)}),
        vocabulary,
    )
    assert encoded_df.first().asDict() == {
        "doc_id": 0,
        "text": "a",
        "odd.name": 2,
        "ids": [64],
    }
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, vocabulary, sample_dir
):
    reference_encode = make_tiktoken_encoder(vocabulary)
    pairs = zip(
        collect_sorted(read_documents(spark, sample_dir)),
        collect_sorted(queries.token_round_trip(spark, sample_dir)),
        strict=True,
    )
    for doc, row in pairs:
        ids = reference_encode(doc.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        ]
        assert tuple(row) == (doc.doc_id, len(ids), *digests)
