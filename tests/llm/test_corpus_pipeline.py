import inspect
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strongroom.llm import queries
from strongroom.llm.corpus import read_corpus
from strongroom.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.texts import (
    documents,
    apply_random_edits,
    collect_sorted,
    generate_prose,
)

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table in ("documents", "pages", "labels"):
        read_corpus(spark, sample_dir, table).limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_documents(spark):
    clean = {
        seed: generate_prose(seed, 120, ("en", "fr")[seed % 2]) for seed in range(40)
    }
    passage = generate_prose(99, 60)
    # The credential is fake test data.
    dirty = {
        50: None,
        51: "12345",
        52: clean[0],
        53: apply_random_edits(clean[1], 1, 1),
        56: f"{generate_prose(56, 60)} pwd=k9#Vq2!xLp7",
    }
    dirty |= {
        54: f"{generate_prose(54, 90)}<{passage}",
        55: f"{passage}>{generate_prose(55, 90)}",
    }
    rows = [
        (doc_id, text, ("en", "fr")[doc_id % 2] if doc_id in clean else None, None, -1)
        for doc_id, text in (clean | dirty).items()
    ]
    docs = spark.createDataFrame(
        [*rows, rows[5]],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    extra_columns = (
        "score",
        "lang_pred",
        "class_id",
        "kept_bytes",
        "secrets",
        "row",
        "n_tokens",
    )
    docs = docs.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))

    stage_texts, expected_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == expected_dtypes
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))
    assert stage_texts[0].keys() == {*clean, 52, 53, 54, 55, 56}
    assert stage_texts[1] == clean | {doc_id: dirty[doc_id] for doc_id in (54, 55, 56)}
    assert stage_texts[2] == stage_texts[1] | {
        54: f"{generate_prose(54, 90)}<",
        55: f">{generate_prose(55, 90)}",
    }
    assert stage_texts[3] == stage_texts[2] | {
        56: f"{generate_prose(56, 60)} pwd=[REDACTED]"
    }
    for row in docs.collect():
        assert row.n_chars == (-1 if row.doc_id in clean else len(row.text))
        assert {row[name] for name in extra_columns} == {"mine"}

    packed = (
        corpus_pipeline.pack_into_sequences(spark, docs, "")
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert sorted(map(tuple, packed)) == sorted(
        (doc_id, len(text.split())) for doc_id, text in stage_texts[3].items()
    )


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark):
    docs = documents(
        spark, [generate_prose(1, 80), None, "", "12 345", "漢字"]
    ).withColumn("lang", F.lit(None).cast("string"))
    assert [
        row.doc_id
        for row in collect_sorted(
            corpus_pipeline.keep_identified_languages(spark, docs, "")
        )
    ] == [0, 4]


EDGE_CASE_ROWS = [
    (None, generate_prose(1, 30)),
    (1, None),
    (2, ""),
    (3, generate_prose(3, 150_000)),
    (4, "twice"),
    (4, "twice"),
]
RETAINED_EDGE_CASE_ROWS = {
    "language_id": [0, 3, 4, 5],
    "near_dedup": [1, 3, 4],
    "suffix_array_dedup": range(6),
    "secret_scan": range(6),
}


def edge_case_documents(spark):
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, `a.b` int"
    )
    return make_df(
        spark,
        schema,
        [
            (doc_id, text, "en" if doc_id == 3 else None, None, None, 7)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


@pytest.mark.parametrize("name", RETAINED_EDGE_CASE_ROWS)
def test_stage_leaves_retained_edge_case_rows_unchanged(spark, name):
    docs = edge_case_documents(spark)
    rows = docs.collect()
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert Counter(result_df.collect()) == Counter(
        rows[i] for i in RETAINED_EDGE_CASE_ROWS[name]
    )


def test_packing_stage_preserves_token_counts_of_edge_case_rows(spark):
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, edge_case_documents(spark), ""
    )
    assert dict(packed_df.groupBy("doc_id").sum("n_tokens").collect()) == {
        None: 30,
        1: 0,
        2: 0,
        3: 150_000,
        4: 2,
    }


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
