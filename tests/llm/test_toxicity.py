import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm.string_kernel import DECAY, MAX_GAPS, SUBSEQUENCE_LENGTH, Landmarks
from auditloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import LONG_TEXT, random_syllable_words, make_documents
from tests.support import make_df, values

INSULTS = ["dimwit", "blockhead", "nincompoop", "scoundrel", "buffoon"]


def generate_sentence(rng: random.Random, *extra_words: str) -> str:
    words = random_syllable_words(rng, "ta ri mon el ko sun der it lo he", 8)
    words[4:4] = extra_words
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    toxic_texts = [generate_sentence(rng, rng.choice(INSULTS)) for _ in range(150)]
    return ToxicityModel.fit(toxic_texts, [generate_sentence(rng) for _ in range(600)])


def test_kernel_matches_brute_force():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            gaps = indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            weights[tuple(padded[i] for i in indices)] += DECAY**gaps * (
                gaps <= MAX_GAPS
            )
        return weights

    words = ["dimwit", "dixmwit", "aaaaaaa", "aa", "größe", "timid", "日本語"]
    gram = np.array(
        [
            [
                sum(w * extract_features(b)[u] for u, w in extract_features(a).items())
                for b in words
            ]
            for a in words
        ]
    )
    expected = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert np.concatenate(
        list(Landmarks(pa.array(words)).similarities(pa.array(words)))
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda word: word[:3] + "x" + word[3:],
        lambda word: word[:2] + word[1:],
    ],
    ids=[
        "plain",
        "upper case",
        "dotted",
        "spaced",
        "inserted letter",
        "doubled letter",
    ],
)
def test_detects_plain_and_obfuscated_insults_in_unseen_sentences(model, disguise):
    rng = random.Random(2)
    scores = model.score(
        pa.array([generate_sentence(rng, disguise(insult)) for insult in INSULTS * 10])
    ).to_numpy()
    assert (scores >= 0.5).mean() >= 0.95


def test_passes_clean_text_of_any_length_and_flags_trailing_insult(model):
    rng = random.Random(3)
    clean_texts = [
        " ".join(generate_sentence(rng) for _ in range(length))
        for length in (*[1] * 200, 50, 5_000)
    ]
    scores = model.score(
        pa.array([*clean_texts, f"{clean_texts[-1]} Dimwit", f"{LONG_TEXT} buffoon"])
    ).to_numpy()
    assert scores[:-2].max() < 0.5 <= scores[-2:].min()


def test_learns_toxic_sentences_from_document_level_labels(spark):
    rng = random.Random(4)
    insults = [
        [
            rng.choice(INSULTS) if doc_id % 5 == 0 and n % 6 == 0 else ""
            for n in range(12)
        ]
        for doc_id in range(400)
    ]
    docs_df = make_documents(
        spark,
        [
            " ".join(generate_sentence(rng, insult) for insult in doc_insults)
            for doc_insults in insults
        ],
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(250)
    ]
    labels += [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 251},
        {"toxic": 1},
        {"doc_id": 10**6, "toxic": 1},
    ]
    model = train_toxicity_model(
        docs_df, make_df(spark, "doc_id long, toxic int", labels)
    )
    assert values(drop_toxic(docs_df, model), "doc_id") == [
        doc_id for doc_id in range(400) if doc_id % 5
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scores = [
        score
        for _, score in values(score_toxicity(odd_docs, model), "doc_id", "toxicity")
    ]
    assert (
        len(scores) == 10
        and scores[2:5] == [0] * 3
        and all(0 <= score < 0.5 for score in scores)
    )
    assert values(drop_toxic(odd_docs, model)) == values(odd_docs)
    assert score_toxicity(no_docs, model).isEmpty()
    assert model.score(pa.array(["", "?!"])).to_pylist() == [0, 0]
    for docs_df in (odd_docs, no_docs):
        degenerate_model = train_toxicity_model(
            docs_df, odd_docs.selectExpr("doc_id", "1 as toxic")
        )
        assert set(values(score_toxicity(odd_docs, degenerate_model), "toxicity")) == {
            0
        }
