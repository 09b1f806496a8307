import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from auditloom.llm import blocks, sieve
from auditloom.llm.batches import split_by_bytes
from auditloom.llm.language_model import PitmanYor, score_documents
from auditloom.llm.sampling import learn_from_sample
from auditloom.llm.words import split_words
from tests.llm.support import make_documents, random_words
from tests.support import values

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\x85\u00a0é", max_size=12), max_size=8
)


@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    word_bytes = [
        word.encode() for word in words.vocabulary.take(words.tokens).to_pylist()
    ]
    words_per_text = [
        word_bytes[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert words_per_text == [(text or "").encode().split() for text in texts]


@given(TEXTS, st.integers(1, 30))
def test_split_by_bytes_covers_each_text_exactly_once(texts, max_bytes):
    batches = [
        texts[batch_slice]
        for batch_slice in split_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(batches) and sum(batches, []) == texts


def test_scores_are_independent_of_block_size_partitioning_and_fan_out(
    spark, monkeypatch
):
    rng = random.Random(1)
    prior = PitmanYor(burn_in=0, samples=1)
    docs = make_documents(
        spark, [" ".join(random_words(rng, 30, vocabulary=40)) for _ in range(40)]
    )
    expected = values(score_documents(docs.coalesce(1), prior=prior))
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    assert (
        values(score_documents(docs.repartition(3), prior=prior, block_bytes=300))
        == expected
    )


@pytest.mark.parametrize(
    "words", [1, sieve.BITMAP_WORDS], ids=["full bitmap", "sparse bitmap"]
)
def test_bloom_filter_joins_lose_no_rows_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(600)
    keys_df = df.filter("id % 3 = 0")
    assert set(values(sieve.bloom_semi_join(df, keys_df, "id"))) >= set(
        range(0, 600, 3)
    )
    assert values(sieve.without(df, keys_df, "id")) == [i for i in range(600) if i % 3]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_documents(
        spark, [f"text {i:05d}" for i in range(3_000)] + ["x" * 5_000]
    )
    labels = docs.selectExpr(
        "doc_id", "if(doc_id % 100 = 0, 'rare', 'common') as label"
    )
    sample_by_label = partial(learn_from_sample, dict)
    sample = sample_by_label(docs, labels, max_texts=100, max_bytes=8_000)
    assert Counter(label for label in sample for _ in sample[label]) == {
        "common": 50,
        "rare": 30,
    }
    assert (
        sample_by_label(docs.repartition(3), labels.repartition(2), 100, 8_000)
        == sample
    )
    assert [
        len(texts)
        for texts in sample_by_label(docs, labels, 100, max_bytes=200).values()
    ] == [10, 10]
