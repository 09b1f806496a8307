"""Remove passages that occur more than once in a corpus, using Aho-Corasick matching.

1. *Generate candidates.* Count the hashes of all word windows. Consecutive repeated windows with the same count most
   likely repeat together, so they are merged into one candidate passage.
2. *Verify.* Accept a candidate if the count of its exact text equals the count of its window hashes. The few that
   fail, by chance or through a hash collision, are split and verified window by window.
3. *Match.* The automata are partitioned like the documents: each block builds automata from the verified passages that
   can occur in it and streams its documents through them. Positions are never shuffled, automaton size is independent
   of corpus size, and a very frequent passage is processed only once per block.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditloom.llm.arrays import (
    GOLDEN,
    differs_from_previous,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
)
from auditloom.llm.batches import MEGABYTE, split_by_bytes, list_array, struct_array
from auditloom.llm.blocks import (
    Inbox,
    map_blocks,
    make_blocks,
    rows_from_bytes,
    rows_to_bytes,
    total_by_key,
)
from auditloom.llm.sieve import bloom_semi_join, without
from auditloom.llm.staging import staging
from auditloom.llm.words import WHITE_SPACE, Words, split_words
from auditloom.sources.workspace import Scratch, materialize

BLOCK_BYTES = 4 * MEGABYTE

# An automaton for this much text uses about 80 MB. Blocks with more passages build several automata sequentially.
AUTOMATON_BYTES = 2 * MEGABYTE

# The automaton scans a node's edges linearly, so each token is encoded as a few characters from a small alphabet.
_CHARS_PER_TOKEN = 3

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
)
_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first, both within and across documents. Duplicates are detected on the
    original input, and a duplicate row counts as another occurrence of its text. Texts with nothing to remove are
    returned unchanged, whether null, empty or of any length. In other texts, each remaining word except the last keeps
    its trailing whitespace. IDs are ignored and may be null. Empty input produces empty output.

    Args:
        block_bytes: Bytes of text to process at a time. Does not affect the result.

    Returns: The input with the cleaned ``text`` and these columns added or replaced: ``n_words`` (the original word
    count), ``n_removed``, and ``removed_spans`` (zero-based ``start`` and ``stop`` word offsets).
    """
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    with staging(docs.sparkSession, "passages") as scratch:
        blocks = scratch.materialize(
            make_blocks(docs, lambda rows: {"rows": rows_to_bytes(rows)}, block_bytes)
        )
        counts = scratch.materialize(
            total_by_key(partial(_count_windows, window), blocks)
        )
        schema = "address long, passage binary, found long, expected long"
        candidates = scratch.materialize(
            map_blocks(
                partial(_find_candidate_passages, window), schema, blocks, counts=counts
            )
        )
        passages = _verify_candidates(candidates, window, scratch)
        passages = passages.select(
            "address",
            F.col("address").alias("sender"),
            F.col("passage").alias("payload"),
        )
        cleaned = map_blocks(
            _remove_block_passages,
            StructType([*docs.schema, *added_schema]),
            blocks,
            passages=passages,
        )
        return materialize(cleaned, "without-passages")


def window_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start token index and hash of each window. Windows never cross text boundaries."""
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - window + 1, 0)
    )
    hashes, width = words.hashes()[words.tokens], 1
    while width < window:
        step = min(width, window - width)
        hashes = hashes[:-step] * np.uint64(GOLDEN) + hashes[step:]
        hashes ^= hashes >> 29
        width += step
    return starts, mix64(hashes[starts])


def _tokenize_block(inbox: Inbox) -> Words:
    return split_words(rows_from_bytes(inbox.block()["rows"])["text"].chunk(0))


def _count_windows(window: int, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        window_hashes(_tokenize_block(inbox), window)[1], return_counts=True
    )


def _find_candidate_passages(window: int, inbox: Inbox) -> pa.Table:
    """Return a block's distinct candidates with their counts ``found`` in the block and ``expected`` in the corpus."""
    words = _tokenize_block(inbox)
    starts, hashes = window_hashes(words, window)
    occurrences = np.zeros(len(words.tokens), np.int64)
    occurrences[starts] = inbox.totals("counts")[0][
        np.unique(hashes, return_inverse=True)[1]
    ]
    runs = _run_offsets(occurrences, words)
    is_repeated = occurrences[runs[:-1]] > 1
    run_starts = runs[:-1][is_repeated]
    lengths = np.diff(runs)[is_repeated] + window - 1
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    passages = [
        b" ".join(vocab_bytes[words.tokens[start : start + length]])
        for start, length in zip(run_starts, lengths)
    ]
    candidates = pa.table(
        {
            "passage": pa.array(passages, pa.binary()),
            "expected": occurrences[run_starts],
        }
    )
    candidates = candidates.group_by(
        ["passage", "expected"], use_threads=False
    ).aggregate([([], "count_all")])
    candidates = candidates.rename_columns({"count_all": "found"})
    return candidates.append_column(
        "address", pa.array(np.full(len(candidates), inbox.address))
    )


def _verify_candidates(
    candidates: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return each ``passage`` whose exact bytes occur at least twice in the corpus, with its block ``address``.

    A candidate whose found and expected counts match accounts for all occurrences of its windows, so the windows of
    the unverified candidates only need to be compared with each other.
    """
    is_verified = (F.sum("found") == F.max("expected")).alias("is_whole")
    unverified = scratch.materialize(
        candidates.groupBy("passage")
        .agg(is_verified)
        .filter("not is_whole")
        .select("passage")
    )
    if unverified.isEmpty():
        return candidates
    to_split = bloom_semi_join(candidates, unverified, "passage").join(
        unverified, "passage", "left_semi"
    )
    windows = to_split.mapInArrow(
        partial(_split_into_windows, window), "address long, passage binary, found long"
    )
    windows = scratch.materialize(
        windows.groupBy("address", "passage").agg(F.sum("found").alias("found"))
    )
    repeated = (
        windows.groupBy("passage")
        .agg(F.sum("found").alias("found"))
        .filter(F.col("found") > 1)
    )
    verified = without(candidates, unverified, "passage").drop("expected")
    return verified.unionByName(windows.join(repeated, "passage", "left_semi"))


def _split_into_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["passage"], max(1, BLOCK_BYTES // window)):
            passages = [
                passage.split(b" ") for passage in batch["passage"][chunk].to_pylist()
            ]
            counts = [len(words) - window + 1 for words in passages]
            windows = [
                b" ".join(words[i : i + window])
                for words, n in zip(passages, counts)
                for i in range(n)
            ]
            source_rows = batch.select(["address", "found"])[chunk].take(
                np.repeat(np.arange(len(counts)), counts)
            )
            yield source_rows.add_column(1, "passage", pa.array(windows, pa.binary()))


def _remove_block_passages(inbox: Inbox) -> pa.Table:
    serialized_rows = inbox.block()["rows"]
    texts = rows_from_bytes(serialized_rows)["text"].chunk(0)
    words = split_words(texts)
    is_matched = _match_passages(inbox.payloads("passages"), words)
    runs = _run_offsets(is_matched, words)
    starts, stops = runs[:-1][is_matched[runs[:-1]]], runs[1:][is_matched[runs[:-1]]]
    span_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    starts, stops = starts - text_starts, stops - text_starts
    cleaned_texts = [
        (
            _remove_spans(text, starts[first:last], stops[first:last])
            if first < last
            else text
        )
        for text, (first, last) in zip(
            texts.cast(pa.binary()).to_pylist(), pairwise(span_offsets)
        )
    ]
    return rows_from_bytes(
        serialized_rows,
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words=words.lengths,
        n_removed=row_sums(stops - starts, span_offsets, np.int64),
        removed_spans=list_array(struct_array(start=starts, stop=stops), span_offsets),
    )


def _match_passages(passages: pa.ChunkedArray, words: Words) -> np.ndarray:
    """Return a boolean mask of the tokens covered by any passage match."""
    encoded = _encode_tokens(words.tokens, len(words.vocabulary))
    coverage_deltas = np.zeros(len(words.tokens) + 1, np.int64)
    for shard in split_by_bytes(passages, AUTOMATON_BYTES):
        matches = _build_automaton(
            passages[shard].combine_chunks(), words.vocabulary
        ).iter(encoded)
        end_indices, lengths = np.fromiter(matches, (np.int64, 2)).T
        stops = (end_indices + 1) // _CHARS_PER_TOKEN
        starts = stops - lengths
        within_one_text = (
            stops <= words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        )
        np.add.at(coverage_deltas, starts[within_one_text], 1)
        np.add.at(coverage_deltas, stops[within_one_text], -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _build_automaton(passages: pa.Array, vocabulary: pa.Array) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that reports the word count of each matched passage."""
    words = split_words(passages.view(pa.string()))
    encoded = _encode_tokens(
        pc.index_in(words.vocabulary, vocabulary).to_numpy()[words.tokens],
        len(vocabulary),
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for start, stop in pairwise(words.offsets.tolist()):
        automaton.add_word(
            encoded[start * _CHARS_PER_TOKEN : stop * _CHARS_PER_TOKEN], stop - start
        )
    automaton.make_automaton()
    return automaton


def _encode_tokens(tokens: np.ndarray, vocabulary_size: int) -> str:
    """Encode tokens as fixed-width digits, with a separate alphabet per position so matches are word-aligned."""
    base = math.ceil(vocabulary_size ** (1 / _CHARS_PER_TOKEN)) + 1
    positions = np.arange(_CHARS_PER_TOKEN)
    char_codes = (
        np.arange(vocabulary_size)[:, None] // base**positions % base
        + base * positions
        + 1
    )
    return char_codes.astype("<u4").take(tokens, axis=0).tobytes().decode("utf-32-le")


def _run_offsets(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the token offsets of runs of equal values, split at text boundaries."""
    is_run_start = differs_from_previous(values)
    is_run_start[words.offsets[:-1][words.lengths > 0]] = True
    return run_offsets(is_run_start)


def _remove_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove the given word spans and their trailing whitespace from a text."""
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    word_starts = run_offsets(in_word & differs_from_previous(in_word))
    retained_ranges = zip([0, *word_starts[stops]], [*word_starts[starts], len(text)])
    return b"".join(text[start:stop] for start, stop in retained_ranges).rstrip()
