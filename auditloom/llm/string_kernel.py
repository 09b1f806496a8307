"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between many words and a small set of landmark words.

Two words are similar if they share character subsequences, which need not be contiguous. Each skipped character
multiplies an occurrence's weight by ``DECAY``, which makes the kernel robust to inserted characters. Following
standard practice, low-weight occurrences with many gaps are pruned, which keeps the cost linear in word length.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from auditloom.llm.batches import split_by_bytes
from auditloom.llm.words import code_points

SUBSEQUENCE_LENGTH = 3
MAX_GAPS = 2
DECAY = 0.7

# Subsequences are hashed to feature IDs of _FEATURE_BITS bits.
_FEATURE_BITS = 22
_GAP_BITS = MAX_GAPS.bit_length()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 8192


class Landmarks:
    """Inverted index from subsequence features to landmark words."""

    def __init__(self, words: pa.Array):
        self.words = words
        rows, features, weights = _subsequence_features(words)
        order = np.argsort(features, kind="stable")
        self._owners = rows[order]
        self._weights = weights[order]
        unique_features, self._counts = np.unique(features, return_counts=True)
        self._starts = lengths_to_offsets(self._counts)
        self._entries = np.full(2**_FEATURE_BITS, -1, np.int32)
        self._entries[unique_features] = np.arange(len(unique_features))

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the normalised word-by-landmark kernel matrix (values in [0, 1]) in batches of a few hundred words."""
        n_landmarks = len(self.words)
        for chunk in split_by_bytes(words, _BATCH_BYTES) or [slice(0, 0)]:
            rows, features, weights = _subsequence_features(words[chunk])
            entries = self._entries.take(features)
            matched = np.flatnonzero(entries >= 0)
            entries = entries[matched]
            counts = self._counts.take(entries)
            postings = concat_ranges(self._starts.take(entries), counts)
            flat_idx = np.repeat(
                rows[matched] * n_landmarks, counts
            ) + self._owners.take(postings)
            products = np.repeat(weights[matched], counts) * self._weights.take(
                postings
            )
            n_words = chunk.stop - chunk.start
            yield np.bincount(flat_idx, products, n_words * n_landmarks).astype(
                np.float32
            ).reshape(n_words, n_landmarks)


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors as arrays of word indices, feature IDs and weights.

    Each word is padded with a space on both sides to mark its boundaries.
    """
    characters, offsets = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    rows = offsets_to_row_indices(offsets)
    remaining_chars = offsets[1:][rows] - np.arange(len(rows))
    characters = np.append(
        characters, np.zeros(SUBSEQUENCE_LENGTH + MAX_GAPS, np.uint32)
    )
    occurrences = []
    for steps in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_GAPS), SUBSEQUENCE_LENGTH - 1
    ):
        hashes = characters[: len(rows)] * _HASH_MULTIPLIER
        for step in steps:
            hashes = (
                hashes ^ (hashes >> 15) ^ characters[step : step + len(rows)]
            ) * _HASH_MULTIPLIER
        gaps = steps[-1] + 1 - SUBSEQUENCE_LENGTH
        packed = rows << _FEATURE_BITS + _GAP_BITS | (
            hashes >> 32 - _FEATURE_BITS << _GAP_BITS | gaps
        )
        occurrences.append(packed[remaining_chars > steps[-1]])
    packed = np.sort(np.concatenate(occurrences))
    flat_idx = packed >> _GAP_BITS
    is_first = differs_from_previous(flat_idx)
    weights = np.bincount(
        np.cumsum(is_first) - 1,
        (DECAY ** np.arange(MAX_GAPS + 1)).take(packed & 2**_GAP_BITS - 1),
    )
    flat_idx = flat_idx[is_first]
    rows = flat_idx >> _FEATURE_BITS
    return (
        rows,
        flat_idx & 2**_FEATURE_BITS - 1,
        weights / np.sqrt(np.bincount(rows, weights * weights)).take(rows),
    )
