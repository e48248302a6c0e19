"""Tokenize a batch of texts and extract hashed affix, n-gram and lexicon features for each word."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from strongroom.llm.batches import sizes_to_offsets, concat_ranges
from strongroom.llm.hashing import GOLDEN_GAMMA, RollingHasher

FEATURE_BITS = 18

_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)


class WordFeatures(NamedTuple):
    """Sparse features of words (runs of letters). Text t contains words `offsets[t]` to `offsets[t + 1]`.

    Each word has `start` and `end` offsets in its text and the index of its lowercase `form`. Features are
    computed once per distinct form: `features[i]` belongs to form `owners[i]`.
    """

    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights per label. `weights` has one row per label."""
        form_scores = [
            np.bincount(self.owners, row.take(self.features)) for row in weights
        ]
        return np.array(form_scores, np.float32).take(self.form, axis=1).T

    def feature_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per label and feature over the words with that feature (the transpose of `scores`)."""
        form_totals = [np.bincount(self.form, column) for column in values.T]
        return np.array(
            [
                np.bincount(self.features, row.take(self.owners), 1 << FEATURE_BITS)
                for row in form_totals
            ]
        )


def extract_word_features(texts: Sequence[str], hasher: RollingHasher) -> WordFeatures:
    code_points = _lowercase_code_points(" ".join(texts) + " ")
    boundaries = np.flatnonzero(np.diff(code_points > 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    unique_hashes, form_ids = np.unique(
        hasher(code_points, starts, ends), return_inverse=True
    )
    form_to_word = np.empty(len(unique_hashes), np.int64)
    form_to_word[form_ids] = np.arange(len(form_ids))

    form_lengths = (ends - starts)[form_to_word]
    form_chars = code_points[concat_ranges(starts[form_to_word], form_lengths)]
    feature_form_ids, features = [], []
    for template_id, (span_form_ids, start, end) in enumerate(
        _iter_feature_spans(form_lengths)
    ):
        feature_form_ids.append(span_form_ids)
        features.append(
            (hasher(form_chars, start, end) + np.uint64(template_id)) * GOLDEN_GAMMA
            >> np.uint64(64 - FEATURE_BITS)
        )

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    features = np.concatenate(features).view(np.int64)
    return WordFeatures(
        offsets,
        starts - base_offsets,
        ends - base_offsets,
        form_ids,
        np.concatenate(feature_form_ids),
        features,
    )


def _lowercase_code_points(text: str) -> np.ndarray:
    """Return the lowercase code point of each letter, and 0 for every other character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    unique_codes = np.flatnonzero(lookup_table)
    lookup_table[unique_codes] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_codes.tolist())
    ]
    return lookup_table[code_points]


def _iter_feature_spans(
    form_lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (form IDs, starts, ends) for each feature template. Offsets index into the concatenated forms."""
    form_ids = np.arange(len(form_lengths))
    offsets = sizes_to_offsets(form_lengths)
    starts, ends = offsets[:-1], offsets[1:]
    # Whole-word feature, whose weights act as the model's lexicon.
    yield form_ids, starts, ends
    for length in _AFFIX_LENGTHS:
        eligible_ids = form_ids[form_lengths > length]
        yield eligible_ids, starts[eligible_ids], starts[eligible_ids] + length
        yield eligible_ids, ends[eligible_ids] - length, ends[eligible_ids]
    for length in _NGRAM_LENGTHS:
        ngram_counts = np.maximum(form_lengths - length + 1, 0)
        ngram_starts = concat_ranges(starts, ngram_counts)
        yield np.repeat(form_ids, ngram_counts), ngram_starts, ngram_starts + length
