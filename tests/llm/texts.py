"""Synthetic text data and DataFrame helpers for tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 !?",
    "naïve café 漢字 🙂 \x00 \u00a0 end",
    "a\n\na\r\na\n",
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ble wh".split(),
    "fr": "eau eux oi ai é è ç que ment elle ier ou".split(),
    "de": "sch ung keit ver ge ö ü ä ß tz pf lich".split(),
}
_STOP_WORDS = {
    "en": "the of and to".split(),
    "fr": "de la le et".split(),
    "de": "der die und von".split(),
}


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS[lang])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]
    return " ".join(words) + "."


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
