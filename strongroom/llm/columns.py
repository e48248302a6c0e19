"""Column expressions and word lists shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"

# The most common stop words in English, French, German and Spanish.
STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from had has have in is it not of on or that the this to was were with",
    "fr": "au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sur un une",
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich und von zu",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
}
STOP_WORDS = tuple(
    sorted(
        {word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)

_COPIES_PER_RUN = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a higher-order array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(text_or_empty(text), f"[{WHITESPACE}]+"), "")


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in excluded
    ]


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, numbering the copies in `copy`. Large counts are split across tasks."""
    chunks_df = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), count_column, F.lit(_COPIES_PER_RUN)))
    )
    last_copy = F.least(F.col("copy") + (_COPIES_PER_RUN - 1), count_column)
    return chunks_df.repartition(*chunks_df.columns).withColumn(
        "copy", F.explode(F.sequence("copy", last_copy))
    )
