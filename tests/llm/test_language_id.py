import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm.chain_crf import ChainPosterior
from auditloom.llm.language_id import (
    LanguageTagger,
    identify_languages,
    train_language_tagger,
)
from tests.llm.support import random_syllable_words
from tests.support import values

# Syllables of each synthetic language. The word "la" is shared by all of them.
LANGUAGE_SYLLABLES = {
    "aa": "la ka ri to mu sen",
    "bb": "la sch ung ber ein öt",
    "cc": "la ой ни да ст ко",
}


def generate_language_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(random_syllable_words(rng, LANGUAGE_SYLLABLES[language], num_words))


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    return LanguageTagger.fit(
        {
            language: [generate_language_text(rng, language, 400)]
            for language in LANGUAGE_SYLLABLES
        }
        | {"dd": ["1 2"]}
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        paths = list(product(range(3), repeat=stop - start))
        totals = [
            scores[range(start, stop), path].sum()
            + sum(map(transitions.item, pairwise(path)))
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(totals) / np.exp(totals).sum()):
            marginals[range(start, stop), path] += probability
            for transition in pairwise(path):
                counts[transition] += probability
    posterior = ChainPosterior(np.exp(scores), offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(counts)


def test_labels_words_in_unseen_code_switched_texts(tagger):
    rng, correct = random.Random(2), []
    for _ in range(40):
        runs = list(zip(rng.sample(list(LANGUAGE_SYLLABLES), 3), (8, 30, 12)))
        (tagged,) = tagger.tag(
            pa.array([" ".join(generate_language_text(rng, *run) for run in runs)])
        ).to_pylist()
        labels = [
            span["lang"]
            for span in tagged["spans"]
            for _ in range(span["start"], span["stop"])
        ]
        correct += [
            a == b
            for a, b in zip(
                labels,
                (language for language, n in runs for _ in range(n)),
                strict=True,
            )
        ]
        assert (tagged["lang_pred"], tagged["score"]) == (
            runs[1][0],
            pytest.approx(0.6, abs=0.06),
        )
    assert np.mean(correct) > 0.98


def test_ambiguous_word_is_labelled_from_context_and_span_offsets_count_all_words(
    tagger,
):
    (tagged,) = tagger.tag(
        pa.array(["12 kari la Tomu, -- schung la beröt"])
    ).to_pylist()
    assert tagged["spans"] == [
        {"start": 1, "stop": 4, "lang": "aa"},
        {"start": 5, "stop": 8, "lang": "bb"},
    ]
    assert (
        tagger.transitions.argmax(axis=1) == range(3)
    ).all() and tagger.languages == list(LANGUAGE_SYLLABLES)


def test_handles_edge_cases(odd_docs, no_docs, tagger):
    rows = values(identify_languages(odd_docs, tagger), "doc_id", "lang_pred", "score")
    assert [row for row in rows if row[1] not in LANGUAGE_SYLLABLES] == [
        (doc_id, "und", 0) for doc_id in (1, 2, 3)
    ]
    assert len(rows) == 10 and all(0 <= score <= 1 for *_, score in rows)
    assert tagger.tag(pa.array(["12 \u0301 !"])).to_pylist() == [
        {"lang_pred": "und", "score": 0, "spans": []}
    ]
    assert identify_languages(no_docs, tagger).isEmpty()
    for lang_expr, expected in (("string(null)", {"und"}), ("'xx'", {"und", "xx"})):
        trained_tagger = train_language_tagger(
            odd_docs.selectExpr("*", f"{lang_expr} as lang")
        )
        assert (
            set(values(identify_languages(odd_docs, trained_tagger), "lang_pred"))
            == expected
        )
