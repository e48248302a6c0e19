import re
from collections import Counter

from pyspark.sql import functions as F

from strongroom.llm import queries
from strongroom.llm.corpus import read_corpus
from strongroom.llm.quality import Threshold, evaluate_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    generate_prose,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c <#>",
        "ab c d a bc d",
        "l\n l\nl\n\n\n",
        generate_prose(1, 100_000),
    ]
    rows = collect_sorted(evaluate_quality(documents(spark, texts + texts[:3])))
    assert [
        tuple(row.quality.counts[name] for name in COUNT_COLUMNS) for row in rows
    ] == list(map(brute_force, texts + texts[:3]))


def test_low_quality_texts_fail_expected_rule(spark):
    # Synthetic test data, deliberately corrupted.
    clean = generate_prose(1, 200)
    cases = {
        "n_words": generate_prose(2, 49),
        "symbol_ratio": clean.replace(" of ", "### of "),
        "capital_ratio": clean.upper(),
        "stop_word_ratio": " ".join(
            f"word{first}{second}" for first in "abcdefghij" for second in "klmnopq"
        )
        + ".",
        "repeat_word_ratio": f"{clean} {clean}",
        "dup_line_ratio": "\n".join(
            f"Menu.\n{generate_prose(seed, 40)}\nMenu." for seed in range(5)
        ),
        "sentence_line_ratio": clean[:-1],
        "bullet_line_ratio": "\n".join(
            f"- {generate_prose(seed, 40)}" for seed in range(5)
        ),
    }
    rows = collect_sorted(evaluate_quality(documents(spark, [clean, *cases.values()])))
    assert [(row.quality.kept, row.quality.failed) for row in rows] == [
        (True, []),
        *((False, [rule]) for rule in cases),
    ]


def test_custom_thresholds_are_inclusive_and_other_columns_are_preserved(spark):
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"]).withColumns(
        {"n_words": F.lit(-1), "quality": F.lit(1)}
    )
    rows = collect_sorted(evaluate_quality(docs, [Threshold("n_words", 2, 3)]))
    assert [(row.quality.kept, row.n_words) for row in rows] == [
        (False, -1),
        (True, -1),
        (True, -1),
        (False, -1),
    ]


def test_query_is_projection_only_and_agrees_with_labels(spark, sample_dir):
    quality_df = queries.document_quality(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Generate", get_executed_plan(quality_df)
    )
    rows = quality_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.93 * len(label_matches)
