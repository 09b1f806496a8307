import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditloom.llm.arrays import mix64
from auditloom.llm.language_model import PitmanYor, score_documents
from auditloom.llm.seating import sample_table_counts, sample_gamma
from tests.llm.support import make_documents
from tests.support import values

KEYS = mix64(np.arange(40_000, dtype=np.uint64))
FAST_PRIOR = PitmanYor(burn_in=0, samples=1)


def generate_markov_text(rng: random.Random, length: int = 30) -> str:
    """Generate text from a Markov chain in which each word has two likely successors."""
    words = [rng.randrange(25)]
    while len(words) < length:
        words.append(
            (3 * words[-1] + rng.randrange(2)) % 25
            if rng.random() < 0.8
            else rng.randrange(25)
        )
    return " ".join(f"w{word}" for word in words)


def score_with_reference_sampler(
    train_texts: list[str], texts: list[str], prior: PitmanYor, sweeps: int = 40
) -> list[float]:
    """Score texts with the standard Chinese restaurant process Gibbs sampler, which reseats each customer per sweep."""

    def get_bigrams(text):
        return list(zip(["", *text.split()], [*text.split(), ""]))

    rng = random.Random(0)
    tables = {}
    customer_counts = Counter()
    table_counts = Counter()
    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    uniform = 1 / (len({word for _, word in train_bigrams}) + 1)

    def get_weights(context, word):
        is_parent = context is None
        discount = prior.parent_discount if is_parent else prior.discount
        strength = prior.parent_strength if is_parent else prior.strength
        new_table_mass = (strength + discount * table_counts[context]) * (
            uniform if is_parent else sum(get_weights(None, word))
        )
        masses = [
            *(size - discount for size in tables.setdefault((context, word), [])),
            new_table_mass,
        ]
        return [mass / (strength + customer_counts[context]) for mass in masses]

    def update_seating(context, word, delta):
        weights = get_weights(context, word) if delta > 0 else tables[context, word]
        sizes = [*tables[context, word], 0]
        table = rng.choices(range(len(weights)), weights)[0]
        sizes[table] += delta
        customer_counts[context] += delta
        prev_num_tables, tables[context, word] = len(sizes) - 1, [
            size for size in sizes if size
        ]
        if len(tables[context, word]) != prev_num_tables:
            table_counts[context] += delta
            if context is not None:
                update_seating(None, word, delta)

    mean_probs = dict.fromkeys(
        (bigram for text in texts for bigram in get_bigrams(text)), 0.0
    )
    for sweep in range(sweeps):
        for bigram in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
        for bigram in mean_probs if sweep >= sweeps // 2 else ():
            mean_probs[bigram] += sum(get_weights(*bigram)) / (sweeps // 2)
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.1), (7, 1.5), (64, 6.0), (65, 3.0), (900, 2.0), (900, 300.0)],
)
def test_table_counts_follow_chinese_restaurant_process(customers, rate):
    pmf = np.zeros(customers + 1)
    tables = np.arange(customers + 1)
    pmf[1] = 1
    for num_seated in range(1, customers):
        pmf = pmf * (num_seated - 0.8 * tables) + rate * np.roll(pmf, 1)
        pmf /= pmf.sum()
    samples = sample_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), rate), 0.8, KEYS
    )
    assert samples.mean() == pytest.approx(pmf @ tables, rel=0.05)
    assert samples.std() == pytest.approx(
        np.sqrt(pmf @ tables**2 - (pmf @ tables) ** 2), rel=0.1
    )
    if customers <= 64:
        assert np.bincount(samples, minlength=customers + 1) / len(
            KEYS
        ) == pytest.approx(pmf, abs=0.01)


@pytest.mark.parametrize("shape", [0.3, 2.0, 1e9])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_held_out_scores_match_reference_sampler_and_outperform_unigram_baseline(spark):
    rng = random.Random(1)
    prior = PitmanYor(discount=0.5, strength=2, parent_strength=2)
    train_texts = [generate_markov_text(rng) for _ in range(40)]
    test_texts = [generate_markov_text(rng) for _ in range(10)]
    held_out = test_texts + [" ".join(reversed(text.split())) for text in test_texts]
    scores_df = score_documents(
        make_documents(spark, train_texts + held_out), F.col("doc_id") < 40, prior
    )
    _, scores, baseline, perplexity = map(
        np.array,
        zip(*values(scores_df, "doc_id", "score", "base_score", "perplexity")[40:]),
    )
    assert scores == pytest.approx(
        score_with_reference_sampler(train_texts, held_out, prior), rel=0.03
    )
    assert (scores[:10] > baseline[:10]).all() and perplexity[:10].max() < perplexity[
        10:
    ].min()


def test_text_probabilities_sum_to_one(spark):
    """Two known tokens and the unknown word form a three-state Markov chain whose paths can be summed analytically."""
    probes = ["", "a", "?", "a a", "? ?", "a ?", "? a"]
    docs = make_documents(spark, probes + ["a a a", "a", "", "A a"] * 30)
    scores_df = score_documents(
        docs, F.col("doc_id") >= len(probes), PitmanYor(burn_in=0, samples=2)
    )
    empty, a, u, aa, uu, au, ua = (
        10**score for _, score in values(scores_df, "doc_id", "score")[: len(probes)]
    )
    exit_a, exit_u = 1 - aa / a, 1 - uu / u
    assert empty + (a * exit_u + u * exit_a + au + ua) / (
        exit_a * exit_u - au * ua / (a * u)
    ) == pytest.approx(1)


def test_handles_edge_cases(odd_docs, no_docs):
    rows = values(score_documents(odd_docs, F.col("doc_id").between(2, 4), FAST_PRIOR))
    assert [row[1:3] for row in rows] == [
        (6, 1),
        (5, 1),
        *[(1, 1)] * 3,
        *[(5, 5)] * 2,
        *[(3, 1)] * 2,
        (60_001, 1),
    ]
    assert rows[2][3:5] == (12, pytest.approx(math.log10((4 + 1) / (12 + 5 + 1))))
    assert all(-math.inf < row[5] < 0 for row in rows)
    assert set(
        values(
            score_documents(odd_docs, F.lit(False), FAST_PRIOR), "base_score", "score"
        )
    ) == {(0, 0)}
    assert score_documents(no_docs, prior=FAST_PRIOR).isEmpty()
