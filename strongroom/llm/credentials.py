"""Secret scanning: detect well-known secret formats and hard-to-guess values in credential contexts."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import with_computed_columns
from strongroom.llm.guesses import COMMON_WORDS, GuessModel

# A value in a credential context is a secret if it takes at least 10^6 guesses. Placeholders and plain words cost less.
MIN_GUESS_COST = 6.0
REDACTION = "[REDACTED]"

# Formats reported regardless of guess cost, as (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
COST_BASED_KIND = "credential"
SECRET_KINDS = (*SECRET_PATTERNS, COST_BASED_KIND)

_KEY_NAME_PATTERN = r"(?:api|access|auth|private|secret)[-_]?key"
_SECRET_NAME_PATTERN = rf"(?:pass(?:word|wd|phrase|code)|\bpass|pwd|secret|token|credentials?|{_KEY_NAME_PATTERN})"
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
# Credential contexts: key-value assignments, prose, command-line flags, authorization headers and URLs.
_CONTEXT_PATTERNS = (
    rf"""(?i){_SECRET_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_SECRET_VALUE_PATTERN}""",
    rf"(?i)(?:pass(?:word|phrase|code) (?:is|was):?|--{_SECRET_NAME_PATTERN}|authorization: *(?:bearer|basic)) +{_SECRET_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
)
# Placeholders that only reference a secret: variables, template fields and earlier redactions.
_PLACEHOLDER_PATTERN = re.compile(r"\$[A-Z_]+|\$?\{.*\}|<.*>|\[[A-Z_ ]+\]")

_Secret = tuple[str, int, int, float, int]
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "cost": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SECRETS_DDL = "secrets array<struct<kind: string, start: long, end: long, cost: double, match_start: long>>"


def find_secrets(
    docs: DataFrame,
    min_cost: float = MIN_GUESS_COST,
    words: Sequence[str] = COMMON_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the `secrets` found in each full text: `kind`, `start` and exclusive `end` in code points, and guess `cost`.

    Secrets are sorted by start, then in `SECRET_KINDS` order. Every `SECRET_PATTERNS` match is reported. A value in
    a credential context is also reported if `GuessModel(words)` scores it at `min_cost` or more and those matches do
    not already cover it. `start`, `end` and `cost` describe the secret value. `match_start` is the offset of the key
    name for an `assign` match; for other kinds it equals `start`.

    Null or empty text has no secrets. Rows are scanned independently, including duplicates, and empty input yields
    empty output. Other columns are preserved unless an output column has the same name. Does not shuffle.
    """

    def scan_batch(scanner: _SecretScanner, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(scanner.scan(texts), pa.list_(_SPAN_TYPE))]

    return with_computed_columns(
        docs,
        [F.col(text_column)],
        _SECRETS_DDL,
        lambda: partial(scan_batch, _SecretScanner(min_cost, words)),
    )


def redact_secrets(
    docs: DataFrame,
    min_cost: float = MIN_GUESS_COST,
    words: Sequence[str] = COMMON_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Like `find_secrets`, but also replace each group of overlapping secrets with `REDACTION`. Nulls are preserved."""

    def redact_batch(scanner: _SecretScanner, texts: pa.Array) -> list[pa.Array]:
        spans_by_row = scanner.scan(texts)
        redacted_texts = [
            _redact_spans(text, spans) if spans else text
            for text, spans in zip(texts.to_pylist(), spans_by_row)
        ]
        return [
            pa.array(redacted_texts, pa.string()),
            pa.array(spans_by_row, pa.list_(_SPAN_TYPE)),
        ]

    output_ddl = f"`{text_column}` string, {_SECRETS_DDL}"
    return with_computed_columns(
        docs,
        [F.col(text_column)],
        output_ddl,
        lambda: partial(redact_batch, _SecretScanner(min_cost, words)),
    )


class _SecretScanner:
    def __init__(self, min_cost: float, words: Sequence[str]):
        self._least_cost = min_cost
        self._model = GuessModel(words)
        patterns = [
            *(pattern for pattern, _, _ in SECRET_PATTERNS.values()),
            *_CONTEXT_PATTERNS,
        ]
        self._anything = "|".join(f"(?:{pattern})" for pattern in patterns)

    def scan(self, texts: pa.Array) -> list[list[_Secret]]:
        """Return each text's secret spans. A single-pass Arrow regex prefilter lets most texts skip span extraction."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._anything)
        ).to_pylist():
            spans = self._spans(texts[row_index].as_py())
            spans_by_row[row_index] = sorted(
                spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
            )
        return spans_by_row

    def _spans(self, text: str) -> Iterator[_Secret]:
        coverage_mask = bytearray(len(text))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(group)
                if end - start >= min_length:
                    coverage_mask[start:end] = b"\x01" * (end - start)
                    yield kind, start, end, self._model.cost(
                        match[group]
                    ), match.start()
        matches = (
            match
            for context_pattern in _CONTEXT_PATTERNS
            for match in re.finditer(context_pattern, text, re.ASCII)
        )
        for start, end in {match.span(match.lastindex) for match in matches}:
            if coverage_mask.find(
                0, start, end
            ) >= 0 and not _PLACEHOLDER_PATTERN.fullmatch(text, start, end):
                if (cost := self._model.cost(text[start:end])) >= self._least_cost:
                    yield COST_BASED_KIND, start, end, cost, start


def _redact_spans(text: str, spans: list[_Secret]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTION]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
