"""Text quality rules, defined as thresholds and compiled into a single projection of built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.columns import (
    STOP_WORDS,
    WHITESPACE,
    let,
    text_or_empty,
    split_words,
)


class Threshold(NamedTuple):
    """A text passes if its `measure` is between `least` and `most`, inclusive. None means unbounded."""

    measure: str
    least: float | None
    most: float | None


# Maps each ratio to its (numerator, denominator) counts. A zero denominator gives a ratio of 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "sentence_line_ratio": ("n_sentence_lines", "n_lines"),
}

PROSE_THRESHOLDS = (
    Threshold("n_words", 50, None),
    Threshold("repeat_word_ratio", None, 0.5),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbol_ratio", None, 0.1),
    Threshold("stop_word_ratio", 0.06, None),
    Threshold("non_letter_ratio", None, 0.4),
    Threshold("capital_ratio", None, 0.5),
    Threshold("dup_line_ratio", None, 0.4),
    Threshold("bullet_line_ratio", None, 0.9),
    Threshold("sentence_line_ratio", 0.12, None),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add a `quality` struct with the text's `counts`, the measures that `failed` their threshold, and a `kept` flag.

    Each threshold names a field of `compute_text_counts` or a key of `RATIOS`. Null text is treated as empty, with all
    counts and ratios 0. Each row is evaluated independently, including duplicates, and empty input gives empty output.
    Other columns are preserved, but an existing `quality` column is overwritten. No shuffle is required.
    """

    def apply_thresholds(counts: Column) -> Column:
        violations = [
            F.when(~_meets_threshold(rule, counts), F.lit(rule.measure))
            for rule in thresholds
        ]
        return let(
            F.array_compact(F.array(*violations).cast("array<string>")),
            lambda failed: _record(
                counts=counts, failed=failed, kept=F.size(failed) == 0
            ),
        )

    return docs.withColumn(
        "quality", let(compute_text_counts(text_column, stop_words), apply_thresholds)
    )


def compute_text_counts(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of counts for the whole text. Words are split on ASCII whitespace and blank lines are ignored."""
    text = text_or_empty(text)
    stop_word_variants = {
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    }

    def build_counts(words: Column, lines: Column, special_chars: Column) -> Column:
        return _record(
            n_words=F.size(words),
            word_chars=F.length(F.array_join(words, "")),
            n_symbols=F.regexp_count(special_chars, F.lit("[#*$%&|<>]")),
            n_non_letters=F.regexp_count(special_chars, F.lit(r"\P{L}")),
            n_capitals=F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
            n_stop_words=F.size(
                F.filter(words, lambda word: word.isin(*sorted(stop_word_variants)))
            ),
            n_repeat_words=_count_repeated_trigram_words(words),
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
            n_bullet_lines=F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]"))
            ),
            n_sentence_lines=F.size(
                F.filter(lines, lambda line: line.rlike(r"""[.!?"'»”。]\s*+\z"""))
            ),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    # Strip a-z and whitespace first. Few characters remain, so counting each character class is cheap.
    special_chars = F.array_join(
        F.regexp_extract_all(text, F.lit(rf"[^a-z{WHITESPACE}]+"), 0), ""
    )
    parsed_text = _record(
        words=split_words(text), lines=non_blank_lines, unusual=special_chars
    )
    return let(
        parsed_text,
        lambda parsed: build_counts(
            parsed["words"], parsed["lines"], parsed["unusual"]
        ),
    )


def _meets_threshold(rule: Threshold, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = F.coalesce(
            F.try_divide(*(counts[name] for name in RATIOS[rule.measure])), F.lit(0.0)
        )
    else:
        value = counts[rule.measure]
    meets_minimum = F.lit(True) if rule.least is None else value >= rule.least
    return meets_minimum if rule.most is None else meets_minimum & (value <= rule.most)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. All are first sorted as integers, with a hash in the high bits and the start
    index in the low bits. Only those that share a hash are then sorted by their words.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def decode_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return _record(words=F.concat_ws(" ", *get_trigram(start)), start=start)

    all_starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.transform(
        all_starts,
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 31) + start,
    )
    candidates = F.transform(
        _keep_duplicates(packed_keys, lambda packed_key: F.shiftright(packed_key, 31)),
        decode_trigram,
    )
    repeat_starts = _keep_duplicates(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    covered_indices = F.array_distinct(
        F.flatten(
            F.transform(repeat_starts, lambda start: F.sequence(start, start + 2))
        )
    )
    return F.when(F.size(words) >= 3, F.size(covered_indices)).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. `key` must be the items' primary sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
