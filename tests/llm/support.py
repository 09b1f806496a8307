"""Helpers for building small test corpora. All texts, insults and addresses in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

LONG_TEXT = " ".join(f"w{i}" for i in range(60_000))

# Nulls, empty and blank texts, a duplicate row, an id with two texts, unusual characters and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "twice the same row"),
    (4, "twice the same row"),
    (None, "a text without an id"),
    (5, "one id"),
    (5, "two texts"),
    (-6, "Größe\u00a0日本語 \x00 🙂\x0b<|endoftext|>"),
    (2**62 + 1, LONG_TEXT),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "address anchors band bands bits content decoded digest fingerprint hash host kept kind label lang_pred learn "
    "length match n_tokens n_words node page path piece precedence row rule score shard site size spans token_ids "
    "toxicity verdict word"
).split()


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(
        spark,
        "doc_id long, text string",
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_syllable_words(rng: random.Random, syllables: str, count: int) -> list[str]:
    """Generate words of one to three syllables, sampled from the space-separated ``syllables``."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]
