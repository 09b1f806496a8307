"""Dictionary-encoded tokenization of text batches, so string operations run once per distinct word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.llm.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    offsets_to_row_indices,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where ``tokens[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text ``i``."""

    vocabulary: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry. Hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def distinct(self) -> "Words":
        """Deduplicate the words within each text and return them in vocabulary order."""
        packed_keys = np.sort(offsets_to_row_indices(self.offsets) << 32 | self.tokens)
        is_first = differs_from_previous(packed_keys)
        return Words(
            self.vocabulary,
            packed_keys[is_first].astype(np.int32),
            lengths_to_offsets(is_first)[self.offsets],
        )

    def respelled(self, replacements: pa.Array) -> "Words":
        """Re-encode the texts with a replacement for each vocabulary entry, dropping words that become empty."""
        encoded = pc.if_else(
            pc.equal(replacements, ""), None, replacements
        ).dictionary_encode()
        tokens = encoded.indices.fill_null(-1).to_numpy()[self.tokens]
        is_valid = tokens >= 0
        return Words(
            encoded.dictionary,
            tokens[is_valid],
            lengths_to_offsets(is_valid)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_words = word_lists.flatten()
    return Words(
        flat_words,
        np.arange(len(flat_words), dtype=np.int32),
        word_lists.offsets.to_numpy(),
    ).respelled(flat_words)


def concat_word_batches(batches: Sequence[Words]) -> Words:
    """Concatenate one or more batches, merging their vocabularies."""
    encoded = pa.concat_arrays(
        [batch.vocabulary for batch in batches]
    ).dictionary_encode()
    id_maps = np.split(
        encoded.indices.to_numpy(),
        lengths_to_offsets([len(batch.vocabulary) for batch in batches])[1:-1],
    )
    tokens = np.concatenate(
        [id_map[batch.tokens] for id_map, batch in zip(id_maps, batches)]
    )
    return Words(
        encoded.dictionary,
        tokens,
        lengths_to_offsets(np.concatenate([batch.lengths for batch in batches])),
    )


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' concatenated Unicode code points and the word offsets."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
