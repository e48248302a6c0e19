import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.llm import queries
from strongroom.llm.chain_field import forward_backward
from strongroom.llm.corpus import read_documents
from strongroom.llm.language import fit_language_model, identify_language
from tests.llm.texts import documents, collect_sorted, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 80, lang), lang)
        for seed in range(60)
        for lang in ("en", "fr", "de")
    ]
    rows += [(None, "en"), ("123", "xx"), ("no label", None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


@pytest.mark.parametrize("lengths", [[1], [7], [1, 1, 6, 2, 5, 1, 7, 3], [4] * 12])
def test_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    starts = np.cumsum([0, *lengths])
    label_marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(starts):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[np.arange(start, end), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(
        scores, transitions, np.isin(np.arange(len(scores)), starts)
    )
    assert actual.labels == pytest.approx(label_marginals, abs=1e-4)
    assert actual.transitions == pytest.approx(transition_counts, abs=1e-3)


def test_detects_language_spans_in_code_switched_text(spark, model):
    parts = [
        generate_prose(100, 30, "en"),
        generate_prose(101, 60, "de"),
        generate_prose(102, 10, "fr"),
    ]
    row = identify_language(documents(spark, [" ".join(parts)]), model).first()
    assert [span.lang for span in row.lang_spans] == ["en", "de", "fr"]
    assert [row.text[span.start : span.end] + "." for span in row.lang_spans] == parts
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.6, abs=0.02))


def test_self_transitions_have_highest_learned_weight(model):
    assert model.languages == ("de", "en", "fr")
    assert list(model.transitions.argmax(axis=1)) == [0, 1, 2]


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark, model):
    long_text = f"{generate_prose(1, 100_000, 'en')} {generate_prose(2, 150_000, 'fr')}"
    docs = documents(
        spark, [None, "", "12 ?! 🙂", "漢字", "漢字", "th" * 100_000, long_text]
    )
    rows = collect_sorted(
        identify_language(
            docs.withColumns({"score": F.lit("old"), "lang": F.lit("xx")}), model
        )
    )
    assert [(row.lang_pred, row.score, row.lang_spans) for row in rows[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert all(
        row.lang_pred in model.languages and 0 < row.score <= 1 for row in rows[3:]
    )
    assert rows[3][1:] == rows[4][1:]
    assert (rows[-1].lang_pred, rows[-1].score) == ("fr", pytest.approx(0.6, abs=0.01))


@pytest.mark.parametrize("label, expected", [(None, "und"), ("en", "en")])
def test_model_trained_on_zero_or_one_language(spark, label, expected):
    docs = documents(spark, ["some words"]).withColumn("lang", F.lit(label))
    assert (
        identify_language(docs, fit_language_model(docs)).first().lang_pred == expected
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    true_labels = {
        row.doc_id: row.lang
        for row in docs.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    masked_df = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(*true_labels), "leak").otherwise(F.col("lang")),
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.document_languages(spark, str(tmp_path)))
    assert rows == collect_sorted(queries.document_languages(spark, sample_dir))
    assert {row.doc_id for row in rows if row.held_out} == true_labels.keys()
    assert sum(
        row.lang_pred == true_labels.get(row.doc_id) for row in rows
    ) >= 0.97 * len(true_labels)
