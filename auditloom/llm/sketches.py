"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Each round hashes every shingle to one of ``t`` bins, and a bin keeps the minimum value from the first round that hits
it. After ``t`` rounds, each further round assigns all shingles to one bin, which guarantees that every bin is filled.
Two sketches match in a bin with probability equal to the Jaccard similarity of their sets, and the match count obeys
the same Chernoff bounds as ``t`` independent MinHashes, but sketching ``n`` shingles takes ``O(n + t log t)`` time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm.arrays import (
    GOLDEN,
    differs_from_previous,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from auditloom.llm.words import split_words

_VALUE_BITS = 44
_EMPTY = np.iinfo(np.uint64).max


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return ASCII-lowercased shingles of ``width`` words. A shorter text with at least one word yields one shingle."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's ``shingles``, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_stops = np.repeat(words.offsets[1:], counts)
    word_hashes = words.hashes()[words.tokens]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes *= np.uint64(GOLDEN)
        hashes += word_hashes.take(starts + step, mode="clip") * (
            starts + step < text_stops
        )
    hashes = mix64(hashes)
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = differs_from_previous(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute one sketch row of ``n_bins`` values per set. Sets skip the remaining rounds once all bins are filled."""
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY)
    row_indices = offsets_to_row_indices(offsets)
    active_rows = np.flatnonzero(np.diff(offsets))
    is_active = np.ones(len(sketches), bool)
    for round_number in range(2 * n_bins):
        round_hashes = mix64(hashes, round_number)
        if round_number < n_bins:
            bin_indices = (
                (round_hashes >> _VALUE_BITS) * n_bins >> 64 - _VALUE_BITS
            ).astype(np.int64)
        else:
            bin_indices = round_number - n_bins
        values = round_hashes & 2**_VALUE_BITS - 1 | round_number << _VALUE_BITS
        np.minimum.at(sketches.ravel(), row_indices * n_bins + bin_indices, values)
        is_active[active_rows] = (sketches[active_rows] == _EMPTY).any(axis=1)
        active_rows = active_rows[is_active[active_rows]]
        is_active_hash = is_active[row_indices]
        if not len(active_rows):
            break
        hashes = hashes[is_active_hash]
        row_indices = row_indices[is_active_hash]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch to a signed 64-bit key, seeded by band index so keys differ across bands."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys) ^ coordinates
    return mix64(keys).view(np.int64)
