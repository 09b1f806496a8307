import random
from collections import Counter

import pytest

from auditloom.llm import repeated_passages
from auditloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import LONG_TEXT, make_documents, random_words
from tests.support import values


def brute_force_remove_passages(texts: list[str], window_size: int) -> list[tuple]:
    word_lists = [text.split() for text in texts]
    ngrams = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    rows = []
    for doc_id, words in enumerate(word_lists):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams[doc_id])
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return rows


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts mixing overlapping excerpts of one source, random words, periodic runs and a tiny vocabulary."""
    rng = random.Random(seed)
    source = random_words(rng, 300)

    def generate_segment() -> list[str]:
        start = rng.randrange(300)
        length = rng.randrange(14)
        candidates = [
            source[start : start + length],
            random_words(rng, length),
            ["a", "aa"] * length,
        ]
        return rng.choice([*candidates, random_words(rng, length, vocabulary=3)])

    return [
        " ".join(word for _ in range(rng.randrange(5)) for word in generate_segment())
        for _ in range(120)
    ]


def run_passage_removal(spark, texts, window_size, **options):
    cleaned_df = remove_repeated_passages(
        make_documents(spark, texts), window_size, **options
    )
    return values(cleaned_df, "doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize("window", [1, 6])
def test_removal_matches_brute_force_over_many_blocks_and_automata(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_BYTES", 200)
    texts = generate_overlapping_texts(window)
    assert run_passage_removal(
        spark, texts, window, block_bytes=1_500
    ) == brute_force_remove_passages(texts, window)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    # Force collisions: with a zero multiplier, a window's hash depends only on its last word.
    monkeypatch.setattr(repeated_passages, "GOLDEN", 0)
    texts = generate_overlapping_texts(3)
    assert run_passage_removal(
        spark, texts, 5, block_bytes=3_000
    ) == brute_force_remove_passages(texts, 5)


def test_preserves_whitespace_and_does_not_match_across_documents(spark):
    texts = [
        " first\n\nx  y\tz second\nx y z\n",
        "x y z",
        "ends with x",
        "y z starts\n",
    ]
    cleaned = (
        remove_repeated_passages(make_documents(spark, texts).coalesce(1), 3)
        .orderBy("doc_id")
        .toArrow()
        .to_pydict()
    )
    assert cleaned["text"] == [" first\n\nsecond", "", *texts[2:]]
    assert cleaned["removed_spans"][0] == [
        {"start": 1, "stop": 4},
        {"start": 5, "stop": 8},
    ]


def test_default_window_requires_35_words_and_matches_at_end_of_long_text(spark):
    words = LONG_TEXT.split()
    docs_df = make_documents(
        spark, [LONG_TEXT, " ".join(words[-35:]), " ".join(words[:34])]
    )
    assert values(remove_repeated_passages(docs_df), "doc_id", "n_removed") == [
        (0, 35),
        (1, 35),
        (2, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    cleaned_df = remove_repeated_passages(odd_docs, 4)
    assert (
        values(cleaned_df.filter("n_removed > 0"), "doc_id", "text", "n_words")
        == [(4, "", 4)] * 2
    )
    unchanged_df = odd_docs.filter("doc_id is distinct from 4").drop("n_words")
    assert values(cleaned_df.filter("n_removed = 0"), *unchanged_df.columns) == values(
        unchanged_df
    )
    assert remove_repeated_passages(no_docs).isEmpty()
    assert values(
        remove_repeated_passages(odd_docs.filter("text is null")), "n_words"
    ) == [0]
