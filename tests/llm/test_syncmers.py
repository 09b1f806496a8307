import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from auditloom.llm.syncmers import (
    CHARACTERS,
    Syncmers,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.support import make_documents, random_words
from tests.support import get_physical_plan, values


def brute_force_syncmer_positions(symbols: list[str], k: int, s: int) -> list[int]:
    def hash_smer(smer: list[str]) -> int:
        value = 0
        for symbol in smer:
            value = (value * 1_540_483_477 ^ zlib.crc32(symbol.encode())) % 2**32
        return value

    def is_closed_syncmer(kmer: list[str]) -> bool:
        hashes = [hash_smer(kmer[i : i + s]) for i in range(k - s + 1)]
        return min(hashes) in (hashes[0], hashes[-1])

    return [
        i for i in range(len(symbols) - k + 1) if is_closed_syncmer(symbols[i : i + k])
    ] or [0] * bool(symbols)


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [
        (Syncmers(), str.split),
        (Syncmers(3, 1), str.split),
        (Syncmers(12, 4, CHARACTERS), list),
    ],
)
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, syncmers, split):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, length, vocab_size))
        for length in (*range(12), 300)
        for vocab_size in (2, 500)
    ]
    fingerprinted_df = fingerprint_documents(make_documents(spark, texts), syncmers)
    actual = [
        positions
        for _, positions in values(fingerprinted_df, "doc_id", "anchors.position")
    ]
    assert actual == [
        brute_force_syncmer_positions(split(text), syncmers.k, syncmers.s)
        for text in texts
    ]
    assert (
        max(curr - prev for prev, curr in zip(actual[-1], actual[-1][1:]))
        <= syncmers.k - syncmers.s
    )


def test_copied_passage_matches_at_new_offset_regardless_of_context(spark):
    rng = random.Random(2)
    passage = random_words(rng, 200)
    word_lists = (
        passage + random_words(rng, 200),
        random_words(rng, 200) + passage,
        random_words(rng, 400),
    )
    original, shifted, unrelated = (
        Syncmers().anchors(F.lit(" ".join(words))) for words in word_lists
    )
    similarity_cols = [
        jaccard_similarity(original, other) for other in (original, shifted, unrelated)
    ]
    matches, *similarities = (
        spark.range(1)
        .select(matching_positions(original, shifted), *similarity_cols)
        .toDF(*"abcd")
        .first()
    )
    assert len(matches) > 50 and {
        match.other_position - match.position for match in matches
    } == {200}
    assert similarities == [1, pytest.approx(1 / 3, abs=0.06), 0]


def test_text_without_spaces_has_anchors(spark):
    docs_df = make_documents(spark, ["".join(chr(0x4E00 + 7 * i) for i in range(100))])
    assert len(fingerprint_documents(docs_df).first().anchors) > 20


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    fingerprinted_df = fingerprint_documents(odd_docs)
    fingerprints = [
        fingerprint
        for _, fingerprint in values(fingerprinted_df, "doc_id", "fingerprint")
    ]
    assert (
        fingerprints[2:5] == [""] * 3
        and fingerprints[5] == fingerprints[6]
        and len(set(fingerprints)) == 7
    )
    assert int(fingerprints[-1].split()[-1].split(":")[0]) >= 60_000 - 9
    assert set(
        values(
            fingerprinted_df.select(
                jaccard_similarity(F.col("anchors"), F.col("anchors"))
            )
        )
    ) == {1}
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(fingerprinted_df)
    )
    assert fingerprint_documents(no_docs).isEmpty()
