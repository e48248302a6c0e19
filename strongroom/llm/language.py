"""Word-level language identification with a linear-chain conditional random field (CRF).

Corpora only have document-level labels, so code-switched training sequences are built by concatenating excerpts
of labelled documents. The model has a fixed size, 1 MB per language, and is broadcast for inference.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.batches import with_computed_columns
from strongroom.llm.chain_field import forward_backward
from strongroom.llm.hashing import RollingHasher
from strongroom.llm.word_features import (
    FEATURE_BITS,
    WordFeatures,
    extract_word_features,
)
from strongroom.operators.lookup import lookup

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 20_000
DOCUMENTS_PER_LANGUAGE = 1000
EXCERPT_CHARACTERS = 400

_OVERSAMPLING_FACTOR = 3
_EPOCHS, _LEAST_STEPS = 2, 60
_EXCERPTS_PER_STEP = 128
_EXCERPTS_PER_SEQUENCE = 4
_WEIGHT_RATE, _TRANSITION_RATE = 0.1, 0.4
_PREDICTION_DDL = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """CRF parameters: `weights` has shape (languages, features) and `transitions` has shape (languages, languages)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    excerpt_characters: int = EXCERPT_CHARACTERS,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that have a label and a text containing a letter.

    The sample takes one excerpt of `excerpt_characters` per document, from at most `documents_per_language` documents
    per language and `sample_documents` in total. Sampling uses a hash of the text, so it is independent of row order,
    and duplicate texts count once. If no row qualifies, the model has no languages.
    """
    docs = labelled_df.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    # Downsample each language to a few times its quota during the scan to bound the ranking window's partitions.
    lang_counts = docs.groupBy("lang").count()
    is_sampled = (
        F.pmod(F.xxhash64("text", F.lit("draw")), F.col("count"))
        < _OVERSAMPLING_FACTOR * documents_per_language
    )
    docs = lookup(docs, lang_counts, "lang", "inner").filter(
        is_sampled & F.col("text").rlike(r"\p{L}")
    )
    num_starts = F.greatest(F.length("text") - excerpt_characters + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text"), num_starts).cast("int") + 1
    excerpts = docs.select(
        "lang", F.substring("text", start, excerpt_characters).alias("excerpt")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"))
    )
    sample_df = excerpts.withColumn("rank", rank).filter(
        F.col("rank") <= documents_per_language
    )
    sample_rows = sample_df.orderBy("rank", "lang").limit(sample_documents).collect()
    return train(
        [row.excerpt for row in sample_rows], [row.lang for row in sample_rows]
    )


def train(excerpts: Sequence[str], labels: Sequence[str]) -> LanguageModel:
    """Train the CRF with AdaGrad, maximising the conditional likelihood of randomly concatenated excerpts."""
    languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    num_langs = len(languages)
    weights = np.zeros((num_langs, 1 << FEATURE_BITS), np.float32)
    transitions = np.zeros((num_langs, num_langs), np.float32)
    optimizers = [
        _AdaGrad(weights, _WEIGHT_RATE),
        _AdaGrad(transitions, _TRANSITION_RATE),
    ]
    rng = np.random.default_rng(0)
    hasher = RollingHasher()
    num_steps = (
        max(_LEAST_STEPS, _EPOCHS * len(excerpts) // _EXCERPTS_PER_STEP)
        if num_langs > 1
        else 0
    )
    for _ in range(num_steps):
        batch = rng.choice(
            len(excerpts), min(_EXCERPTS_PER_STEP, len(excerpts)), replace=False
        )
        words = extract_word_features([excerpts[index] for index in batch], hasher)
        if len(words.form):
            word_labels = np.repeat(label_ids[batch], np.diff(words.offsets))
            for optimizer, gradient in zip(
                optimizers, _compute_gradients(words, word_labels, weights, transitions)
            ):
                optimizer.climb(gradient)
    return LanguageModel(tuple(languages), weights, transitions)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` by running forward-backward over all words of each text.

    `lang_pred` is the language with the highest expected fraction of the words, with ties broken by model order, and
    `score` is that fraction. `lang_spans` are runs of words with the same most likely language, as code point offsets.
    A text that is null or has no letters is `UNDETERMINED` with score 0, as is any text if the model has no languages.

    Each row is labelled independently, including duplicates, and empty input gives empty output. Other columns are
    preserved unless an added column has the same name. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_computed_columns(
        docs,
        [F.col(text_column)],
        _PREDICTION_DDL,
        lambda: partial(
            _predict_languages, LanguageModel(*broadcast_model.value), RollingHasher()
        ),
    )


class _AdaGrad:
    """AdaGrad optimizer that updates `params` in place, taking smaller steps where past gradients were large."""

    def __init__(self, params: np.ndarray, rate: float):
        self._values = params.reshape(-1)
        self._rate = rate
        self._squares = np.ones_like(self._values)

    def climb(self, gradient: np.ndarray) -> None:
        indices = np.flatnonzero(gradient != 0)
        nonzero_gradient = gradient.reshape(-1)[indices]
        self._squares[indices] += nonzero_gradient**2
        self._values[indices] += (
            self._rate * nonzero_gradient / np.sqrt(self._squares[indices])
        )


def _compute_gradients(
    words: WordFeatures,
    word_labels: np.ndarray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients, each as observed minus expected counts."""
    is_start = _positions_to_mask(
        words.offsets[::_EXCERPTS_PER_SEQUENCE], len(word_labels)
    )
    expected = forward_backward(words.scores(weights), transitions, is_start)
    observed = np.eye(len(weights))[word_labels]
    observed_transitions = (observed[:-1] * ~is_start[1:, None]).T @ observed[1:]
    return (
        words.feature_totals(observed - expected.labels),
        observed_transitions - expected.transitions,
    )


def _positions_to_mask(positions: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(positions, minlength=size)[:size] > 0


def _predict_languages(
    model: LanguageModel, hasher: RollingHasher, texts: pa.Array
) -> list[pa.Array]:
    words = extract_word_features(
        [text if text and model.languages else "" for text in texts.to_pylist()], hasher
    )
    word_counts = np.diff(words.offsets)
    is_start = _positions_to_mask(words.offsets, len(words.form))
    # The last column represents UNDETERMINED. It is the argmax only for texts with no words.
    lang_scores = np.full((len(texts), len(model.languages) + 1), -1.0)
    lang_scores[:, -1] = 0
    word_labels = np.empty(0, np.int64)
    if word_counts.any():
        marginals = forward_backward(
            words.scores(model.weights), model.transitions, is_start
        ).labels
        totals = np.add.reduceat(marginals, np.flatnonzero(is_start), dtype=np.float64)
        lang_scores[word_counts > 0, :-1] = totals / totals.sum(axis=1, keepdims=True)
        word_labels = marginals.argmax(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_starts = np.flatnonzero(is_start | (np.diff(word_labels, prepend=-1) != 0))
    span_ends = np.append(span_starts, len(word_labels))[1:] - 1
    fields = [
        words.start[span_starts],
        words.end[span_ends],
        lang_names.take(word_labels[span_starts]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.offsets).astype(np.int32), spans
    )
    return [
        lang_names.take(lang_scores.argmax(axis=1)),
        pa.array(lang_scores.max(axis=1).round(4)),
        spans_by_text,
    ]
