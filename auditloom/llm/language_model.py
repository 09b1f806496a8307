"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006) trained on the corpus itself.

The model uses the Chinese restaurant process representation: each context word has a restaurant, with one customer per
token that follows it. Each table adds a customer to a shared parent (unigram) restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. Table counts are inferred by blocked Gibbs sampling. Given the
parent's word probabilities and one gamma variable per context, the bigram table counts are independent, so each sweep
resamples them in parallel and shuffles only per-word totals. Predictive probabilities are averaged over the last sweeps.

The vocabulary and counts are never capped or collected on one node. Words and bigrams are keyed by 64-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditloom.llm.arrays import distinct_hashes, mix64, row_sums
from auditloom.llm.batches import MEGABYTE
from auditloom.llm.blocks import (
    Payload,
    Inbox,
    derive_blocks,
    map_blocks,
    make_blocks,
    rows_from_bytes,
    rows_to_bytes,
    sum_tallies,
    total_by_key,
)
from auditloom.llm.seating import sample_table_counts, sample_gamma
from auditloom.llm.staging import staging
from auditloom.llm.words import split_words
from auditloom.sources.workspace import Scratch, materialize

BLOCK_BYTES = 8 * MEGABYTE

# Key of the end-of-document token, which is also the context of the first word.
_END_TOKEN = np.uint64(0)

# Columns of the per-word totals: table count as context, table count as target, and occurrences (sweep 0 only).
_OWN_TABLES, _SERVING_TABLES, _OCCURRENCES = range(3)

# Ids of the independent random streams in a sweep, followed by the number of streams.
_PAIR_TABLES, _PARENT_TABLES, _RESTAURANT_MASS, _DISH_MASS, _DRAWS = range(5)

_SCORES_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters of the context and parent processes, and the numbers of burn-in and averaged Gibbs sweeps."""

    discount: float = 0.8
    strength: float = 100.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )

    def keys(self, hashes: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        """Derive deterministic RNG keys for the given sweep and random stream."""
        return mix64(hashes, (self.seed << 32) + sweep * _DRAWS + stream_id)


@dataclass(frozen=True)
class _ParentState:
    """State of the parent process after a sweep: the rate used to sample its table counts, and totals over all words."""

    prior: PitmanYor
    sweep: int
    rate: float
    customers: int = 0
    tables: int = 0
    dishes: int = 0

    def seat(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        keys = self.prior.keys(words, self.sweep, _PARENT_TABLES)
        return sample_table_counts(
            counts, np.full(len(words), self.rate), self.prior.parent_discount, keys
        )

    def tally(self, words: np.ndarray, totals: np.ndarray) -> Sequence[int]:
        counts = totals[:, _SERVING_TABLES]
        table_counts = self.seat(words, counts)
        return (
            counts.sum(),
            table_counts.sum(),
            np.count_nonzero(counts),
            totals[:, _OCCURRENCES:].sum(),
        )

    def probabilities(
        self, words: np.ndarray, counts: np.ndarray, sampled: bool = False
    ) -> np.ndarray:
        """Return each word's predictive probability. If ``sampled``, use a gamma draw in place of its discounted count."""
        prior = self.prior
        mass = counts - prior.parent_discount * self.seat(words, counts)
        if sampled:
            mass = sample_gamma(mass, prior.keys(words, self.sweep, _DISH_MASS))
        base_mass = (prior.parent_strength + prior.parent_discount * self.tables) / (
            self.dishes + 1
        )
        return (mass + base_mass) / (prior.parent_strength + self.customers)

    def next_rate(self) -> float:
        shape = self.prior.parent_strength / self.prior.parent_discount + self.tables
        mass = np.random.default_rng([self.prior.seed, self.sweep]).gamma(shape)
        return self.prior.parent_discount * mass / (self.dishes + 1)


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    prior: PitmanYor = PitmanYor(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train the model on the selected documents and score all documents.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text has only the end token.
    Texts are not truncated. Duplicate rows are counted each time, and null ids pass through. With no training data,
    every token maps to the unknown word and scores are 0. Other columns are ignored, and empty input produces empty
    output. The result does not depend on input partitioning.

    Args:
        learn_from: boolean column selecting the training documents, with null treated as false. Defaults to all.
        block_bytes: bytes of text processed per block. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (training
        corpus size), ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability
        under the Pitman-Yor model) and ``perplexity`` (per token, under the Pitman-Yor model).
    """
    is_train = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    rows = docs.select("doc_id", "text", is_train.alias("learn"))
    with staging(docs.sparkSession, "language-model") as scratch:
        blocks = scratch.materialize(make_blocks(rows, _tokenize, block_bytes))
        pair_counts = scratch.materialize(total_by_key(_count_bigrams, blocks))
        bigram_blocks = derive_blocks(
            _build_block_bigrams, blocks, pair_counts=pair_counts
        )
        parents, sweep_totals, train_tokens = _run_gibbs_sweeps(
            bigram_blocks, prior, scratch
        )
        schema = StructType(
            [rows.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)]
        )
        score_fn = partial(_score_block, parents[prior.burn_in :], train_tokens)
        return materialize(
            map_blocks(
                score_fn, schema, blocks, pair_counts=pair_counts, **sweep_totals
            ),
            "scores",
        )


def _run_gibbs_sweeps(
    bigram_blocks: DataFrame, prior: PitmanYor, scratch: Scratch
) -> tuple[list[_ParentState], dict[str, DataFrame], int]:
    """Return each sweep's parent state, the named per-word totals needed for scoring, and the training token count."""
    parents, sweep_totals, train_tokens = [], {}, 0
    with Scratch(bigram_blocks.sparkSession, "sweeps") as sweep_scratch:
        bigram_blocks, totals = sweep_scratch.materialize(bigram_blocks), None
        for sweep in range(prior.burn_in + prior.samples + 1):
            if sweep == 0:
                parent = _ParentState(prior, sweep, prior.parent_discount)
                totals = total_by_key(
                    partial(_init_table_counts, prior), bigram_blocks, parent.tally
                )
            else:
                parent = _ParentState(prior, sweep, parents[-1].next_rate())
                totals = total_by_key(
                    partial(_resample_block, parents[-1]),
                    bigram_blocks,
                    parent.tally,
                    seating=totals,
                )
            if 0 < sweep < prior.burn_in:
                totals = sweep_scratch.materialize(totals)
            else:
                totals = sweep_totals[f"seating_{sweep}"] = scratch.materialize(totals)
            *parent_totals, n_tokens = sum_tallies(totals, 4)
            parents.append(_ParentState(prior, sweep, parent.rate, *parent_totals))
            train_tokens += n_tokens
    return parents, sweep_totals, train_tokens


def _tokenize(rows: pa.RecordBatch) -> Payload:
    """Tokenize a block into ``words`` (sorted distinct hashes) and ``tokens`` (indices into ``words``)."""
    words = split_words(pc.ascii_lower(rows["text"]))
    hashes, word_ids = np.unique(
        np.append(words.hashes(), _END_TOKEN), return_inverse=True
    )
    return {
        "ids": rows_to_bytes(rows.select(["doc_id"])),
        "learn": rows["learn"].to_numpy(zero_copy_only=False),
        "words": hashes,
        "tokens": np.insert(
            word_ids.astype(np.int32)[words.tokens], words.offsets[1:], word_ids[-1]
        ),
        "offsets": words.offsets + np.arange(len(words.offsets)),
    }


def _bigram_keys(
    words: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return mix64(mix64(words)[contexts] + words[targets])


def _distinct_bigrams(block: Payload) -> tuple[np.ndarray, ...]:
    """Return the ordered keys, contexts and targets of a block's distinct bigrams, and each token's bigram index."""
    targets = block["tokens"]
    contexts = np.roll(targets, 1)
    keys, bigram_ids = distinct_hashes(_bigram_keys(block["words"], contexts, targets))
    positions = np.empty(len(keys), np.int32)
    positions[bigram_ids] = np.arange(len(targets), dtype=np.int32)
    return keys, contexts[positions], targets[positions], bigram_ids


def _count_bigrams(inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    block = inbox.block()
    keys, _, _, bigram_ids = _distinct_bigrams(block)
    train_bigram_ids = bigram_ids[np.repeat(block["learn"], np.diff(block["offsets"]))]
    return keys, np.bincount(train_bigram_ids, minlength=len(keys))


def _build_block_bigrams(inbox: Inbox) -> Payload:
    """Select the bigrams owned by a block. Singletons always have one table, so they are pre-aggregated."""
    block = inbox.block()
    _, contexts, targets, _ = _distinct_bigrams(block)
    counts, is_owned = inbox.totals("pair_counts")
    is_single = is_owned & (counts == 1)
    is_repeated = is_owned & (counts > 1)
    return {
        "words": block["words"],
        "lone_tables": _sum_tables_by_word(
            len(block["words"]),
            contexts[is_single],
            targets[is_single],
            counts[is_single],
        ),
        "contexts": contexts[is_repeated],
        "dishes": targets[is_repeated],
        "customers": counts[is_repeated],
    }


def _sum_tables_by_word(
    n_words: int, contexts: np.ndarray, targets: np.ndarray, table_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(ids, table_counts, n_words) for ids in (contexts, targets)]
    ).astype(np.int64)


def _block_table_counts(bigrams: Payload, table_counts: np.ndarray) -> np.ndarray:
    return bigrams["lone_tables"] + _sum_tables_by_word(
        len(bigrams["words"]), bigrams["contexts"], bigrams["dishes"], table_counts
    )


def _init_table_counts(prior: PitmanYor, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Initialize table counts near equilibrium, where they grow as ``count ** discount``."""
    bigrams = inbox.block()
    occurrences = _block_table_counts(bigrams, bigrams["customers"])[:, _SERVING_TABLES]
    return bigrams["words"], np.column_stack(
        [
            _block_table_counts(
                bigrams, np.floor(bigrams["customers"] ** prior.discount)
            ),
            occurrences,
        ]
    )


def _resample_block(
    parent: _ParentState, inbox: Inbox
) -> tuple[np.ndarray, np.ndarray]:
    bigrams = inbox.block()
    keys = _bigram_keys(bigrams["words"], bigrams["contexts"], bigrams["dishes"])
    return bigrams["words"], _block_table_counts(
        bigrams,
        _resample_table_counts(parent, inbox.totals("seating")[0], bigrams, keys),
    )


def _resample_table_counts(
    parent: _ParentState, totals: np.ndarray, bigrams: Payload, bigram_keys: np.ndarray
) -> np.ndarray:
    """Run one Gibbs step: resample bigram table counts given the per-word totals from ``parent.sweep``."""
    prior = parent.prior
    words = bigrams["words"]
    contexts = bigrams["contexts"]
    targets = bigrams["dishes"]
    context_mass, target_probability = np.zeros((2, len(words)))
    word_ids = np.flatnonzero(np.bincount(contexts))
    shapes = prior.strength / prior.discount + totals[word_ids, _OWN_TABLES]
    context_mass[word_ids] = sample_gamma(
        shapes, prior.keys(words[word_ids], parent.sweep, _RESTAURANT_MASS)
    )
    word_ids = np.flatnonzero(np.bincount(targets))
    target_probability[word_ids] = parent.probabilities(
        words[word_ids], totals[word_ids, _SERVING_TABLES], sampled=True
    )
    rates = prior.discount * context_mass[contexts] * target_probability[targets]
    return sample_table_counts(
        bigrams["customers"],
        rates,
        prior.discount,
        prior.keys(bigram_keys, parent.sweep, _PAIR_TABLES),
    )


def _score_block(
    parents: Sequence[_ParentState], train_tokens: int, inbox: Inbox
) -> pa.Table:
    """Score a block by averaging predictions over ``parents[1:]``, recomputing table counts from their RNG keys."""
    prior, block = parents[0].prior, inbox.block()
    words = block["words"]
    tokens = block["tokens"]
    offsets = block["offsets"]
    keys, contexts, targets, bigram_ids = _distinct_bigrams(block)
    counts = inbox.totals("pair_counts")[0]
    occurrences = inbox.totals("seating_0")[0][:, _OCCURRENCES]
    repeated = np.flatnonzero(counts > 1)
    bigrams = {
        "words": words,
        "contexts": contexts[repeated],
        "dishes": targets[repeated],
        "customers": counts[repeated],
    }

    table_counts = np.minimum(counts, 1)
    mass = np.zeros(len(counts))
    totals = inbox.totals(f"seating_{parents[0].sweep}")[0]
    for prev_parent, parent in zip(parents, parents[1:]):
        table_counts[repeated] = _resample_table_counts(
            prev_parent, totals, bigrams, keys[repeated]
        )
        totals = inbox.totals(f"seating_{parent.sweep}")[0]
        backoff = prior.strength + prior.discount * totals[:, _OWN_TABLES]
        mass += counts - prior.discount * table_counts
        mass += (
            backoff[contexts]
            * parent.probabilities(words, totals[:, _SERVING_TABLES])[targets]
        )
    # Every occurrence of a word has a successor, so its count as a context equals its occurrence count.
    probabilities = mass / (prior.samples * (prior.strength + occurrences))[contexts]

    scores = row_sums(np.log10(probabilities)[bigram_ids], offsets)
    return rows_from_bytes(
        block["ids"],
        n_tokens=np.diff(offsets),
        n_known=row_sums((occurrences > 0)[tokens], offsets, np.int64),
        train_tokens=np.full(len(scores), train_tokens),
        base_score=row_sums(
            np.log10((occurrences + 1) / (train_tokens + parents[0].dishes + 1))[
                tokens
            ],
            offsets,
        ),
        score=scores,
        perplexity=10 ** (-scores / np.diff(offsets)),
    )
