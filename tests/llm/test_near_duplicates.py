import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm import near_duplicates
from auditloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from auditloom.llm.sketches import shingle_hashes, similarity_sketches
from tests.llm.support import make_documents, random_words
from tests.support import values


def brute_force_duplicate_groups(texts: list[str]) -> list[tuple]:
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(labels, 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 75 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate mutated copies of a few texts, many near the similarity threshold, plus texts that share boilerplate."""
    rng = random.Random(seed)
    texts = [random_words(rng, length) for length in (3, 8, 40, 80, 120)]
    for _ in range(200):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(2)
            )
        texts.append(variant)
    boilerplate = random_words(rng, 60)
    texts += [boilerplate + random_words(rng, rng.randrange(5, 40)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicate_texts(1)
    assert values(
        find_near_duplicates(make_documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_finds_cross_component_edges_missed_by_pivots_and_centres(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "pairs_with_centres",
        lambda df: df.selectExpr("node", "node as partner"),
    )
    texts = generate_near_duplicate_texts(2)
    assert values(
        find_near_duplicates(make_documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    a_words, b_words = ([f"{letter}{i}" for i in range(104)] for letter in "ab")
    texts = [
        " ".join(words) for words in (a_words, a_words[:79], b_words, b_words[:78])
    ] + ["A b", "a\nB", "É", "é"]
    assert values(drop_near_duplicates(make_documents(spark, texts)), "doc_id") == [
        0,
        2,
        3,
        4,
        6,
        7,
    ]


@pytest.mark.parametrize("size", [4, 40, 2_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        similarity_sketches(hashes[:, :count].ravel(), np.arange(201) * count, 128)
        for count in (size, size * 3 // 4)
    )
    assert full_sketches.max() < 2**64 - 1
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5


def test_sketch_is_independent_of_batching():
    texts = ["a", "", "a b c d e f g", " ".join(map(str, range(900)))]
    batched = similarity_sketches(*shingle_hashes(pa.array(texts), 5), 64)
    unbatched = [
        similarity_sketches(*shingle_hashes(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_handles_edge_cases(odd_docs, no_docs):
    groups = values(find_near_duplicates(odd_docs))
    assert [row[1] for row in groups] == [1, 1, 0, 0, 0, 1, 1, 1, 1, 59_996]
    assert all(
        doc_id == component and is_kept for doc_id, _, component, is_kept in groups
    )
    assert values(drop_near_duplicates(odd_docs)) == values(odd_docs)
    assert find_near_duplicates(no_docs).isEmpty()
