"""Word-level language identification in code-switched text with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, character n-grams and per-language lexicon membership. Learned
transitions disambiguate words shared by several languages using their neighbours. Corpora only have document-level
labels, so the CRF is trained on synthetic code-switched sequences spliced together from labelled documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import (
    differs_from_previous,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from auditloom.llm.batches import (
    MEGABYTE,
    split_by_bytes,
    list_array,
    apply_text_udf,
    struct_array,
)
from auditloom.llm.chain_crf import ChainPosterior
from auditloom.llm.sampling import learn_from_sample
from auditloom.llm.words import Words, code_points, split_words

UNDETERMINED = "und"

MAX_NGRAM, MAX_AFFIX = 3, 4
FEATURE_BITS = 17
LEXICON_WORDS, MIN_LEXICON_COUNT = 10_000, 3

# Sequences per training batch, words per sequence, and the per-word probability of starting a new segment.
BATCH_SEQUENCES = 64
SEQUENCE_WORDS = 24
SWITCH_RATE = 0.1
LEARNING_RATE = 0.1

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF language tagger. Model size depends only on the number of languages.

    Attributes:
        lexicon: frequent words. ``listed_in`` has a language membership row for each, plus a final row for
            out-of-vocabulary words.
        spelling_weights, lexicon_weights, transitions: per-language weights for hashed subword features, lexicon
            membership and the previous word's language, respectively.
    """

    languages: Sequence[str]
    lexicon: pa.Array
    listed_in: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts_by_language: Mapping[str, Sequence[str]],
        steps: int = 200,
        seed: int = 0,
    ) -> "LanguageTagger":
        """Maximise the conditional likelihood with AdaGrad. Languages whose texts contain no letters are skipped."""
        words = split_words(
            pa.array(
                ["\n".join(texts) for texts in texts_by_language.values()], pa.string()
            )
        )
        words = words.respelled(_normalize_words(words.vocabulary))
        languages = [
            language
            for language, length in zip(texts_by_language, words.lengths)
            if length
        ]
        words = Words(words.vocabulary, words.tokens, np.unique(words.offsets))
        shapes = [
            (n_rows, len(languages))
            for n_rows in (2**FEATURE_BITS, len(languages), len(languages))
        ]
        weights = [np.zeros(shape, np.float32) for shape in shapes]
        tagger = cls(languages, *_build_lexicon(words), *weights)
        accumulators = [np.ones(shape, np.float32) for shape in shapes]
        rng = np.random.default_rng(seed)
        for _ in range(steps if len(languages) > 1 else 0):
            for weight, accumulator, gradient in zip(
                weights, accumulators, tagger._gradients(words, rng)
            ):
                accumulator += gradient * gradient
                weight += LEARNING_RATE * gradient / np.sqrt(accumulator)
        return tagger

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text. See ``identify_languages`` for details."""
        raw_words = split_words(texts)
        normalized = (
            _normalize_words(raw_words.vocabulary)
            if self.languages
            else pa.repeat("", len(raw_words.vocabulary))
        )
        words = raw_words.respelled(normalized)
        marginals = self._marginals(words) if len(words.tokens) else np.zeros((0, 1))
        lang_shares = (
            row_sums(marginals, words.offsets) / np.maximum(words.lengths, 1)[:, None]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        row_indices = offsets_to_row_indices(words.offsets)
        span_offsets = run_offsets(
            differs_from_previous(labels) | differs_from_previous(row_indices)
        )
        first_idx = span_offsets[:-1]
        last_idx = span_offsets[1:] - 1
        positions = (
            np.flatnonzero(pc.binary_length(normalized).to_numpy()[raw_words.tokens])
            - raw_words.offsets[row_indices]
        )
        spans = struct_array(
            start=positions[first_idx],
            stop=positions[last_idx] + 1,
            lang=lang_codes.take(labels[first_idx]),
        )
        return struct_array(
            lang_pred=lang_codes.take(
                np.where(
                    words.lengths > 0, lang_shares.argmax(axis=1), len(self.languages)
                )
            ),
            score=np.minimum(lang_shares.max(axis=1), 1.0),
            spans=list_array(spans, np.searchsorted(first_idx, words.offsets)),
        )

    def _marginals(self, words: Words) -> np.ndarray:
        chunks = (
            words.vocabulary[chunk_slice]
            for chunk_slice in split_by_bytes(words.vocabulary, MEGABYTE // 8)
        )
        scores = np.concatenate(
            [_SubwordFeatures(chunk).scores(self.spelling_weights) for chunk in chunks]
        )
        scores += self._listings(words.vocabulary) @ self.lexicon_weights
        potentials = _potentials(scores).take(words.tokens, axis=0)
        return ChainPosterior(potentials, words.offsets, self.transitions).marginals()

    def _listings(self, words: pa.Array) -> np.ndarray:
        return self.listed_in[
            pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        ].astype(np.float32)

    def _gradients(self, corpus: Words, rng: np.random.Generator) -> list[np.ndarray]:
        """Return observed minus expected feature counts on a random batch. ``corpus`` has one text per language."""
        offsets = np.arange(BATCH_SEQUENCES + 1) * SEQUENCE_WORDS
        segments = np.cumsum(rng.random(offsets[-1]) < SWITCH_RATE)
        labels = rng.integers(len(self.languages), size=segments[-1] + 1)[segments]
        positions = (
            rng.integers(2**40, size=segments[-1] + 1)[segments]
            + np.arange(len(segments))
        ) % corpus.lengths[labels]
        words = corpus.vocabulary.take(
            corpus.tokens[corpus.offsets[labels] + positions]
        )

        # Apply 50% dropout to lexicon features, as lexicon coverage is higher on training data than on unseen text.
        lexicon_features = self._listings(words) * (rng.random((len(words), 1)) < 0.5)
        subwords = _SubwordFeatures(words)
        scores = (
            subwords.scores(self.spelling_weights)
            + lexicon_features @ self.lexicon_weights
        )
        posterior = ChainPosterior(_potentials(scores), offsets, self.transitions)
        one_hot_labels = np.eye(len(self.languages), dtype=np.float32)[labels]
        errors = one_hot_labels - posterior.marginals()
        sequence_labels = one_hot_labels.reshape(BATCH_SEQUENCES, SEQUENCE_WORDS, -1)
        observed = np.einsum(
            "sta,stb->ab", sequence_labels[:, :-1], sequence_labels[:, 1:]
        )
        return [
            subwords.gradient(errors),
            lexicon_features.T @ errors,
            observed - posterior.expected_transitions(),
        ]


class _SubwordFeatures:
    """Hashed features for an array of words: the n-grams ending at each character and the affixes of each word."""

    def __init__(self, words: pa.Array):
        characters, self._offsets = code_points(words)
        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets)
        self._ngrams, self._affixes = [], []
        state = np.zeros(len(characters), np.uint32)
        for size in range(1, MAX_NGRAM + 1):
            state = np.roll(state, 1)
            state[starts] = size - 1
            state = self._extend(state, characters, self._ngrams)
        for affix_type, (boundary, direction) in enumerate(
            [(starts, 1), (starts + lengths - 1, -1)], 1
        ):
            state = np.full(len(words), affix_type << 24, np.uint32)
            for step in range(MAX_AFFIX):
                next_chars = characters.take(
                    boundary + direction * step, mode="clip"
                ) * (step < lengths)
                state = self._extend(state, next_chars, self._affixes)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        ngram_scores = sum(weights.take(features, axis=0) for features in self._ngrams)
        affix_scores = sum(weights.take(features, axis=0) for features in self._affixes)
        return affix_scores + row_sums(ngram_scores, self._offsets, np.float32)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        word_ids = [offsets_to_row_indices(self._offsets)] * len(self._ngrams) + [
            np.arange(len(errors))
        ] * len(self._affixes)
        features, word_ids = np.concatenate(
            self._ngrams + self._affixes
        ), np.concatenate(word_ids)
        return np.column_stack(
            [
                np.bincount(features, err[word_ids], 2**FEATURE_BITS).astype(err.dtype)
                for err in errors.T
            ]
        )

    @staticmethod
    def _extend(
        state: np.ndarray, characters: np.ndarray, features: list[np.ndarray]
    ) -> np.ndarray:
        state = (
            (state ^ (state >> 15)) * _HASH_MULTIPLIER + characters + 1
        ) * _HASH_MULTIPLIER
        features.append((state >> 32 - FEATURE_BITS).astype(np.intp))
        return state


def train_language_tagger(
    docs: DataFrame, max_texts: int = 4000, max_bytes: int = 8 * MEGABYTE
) -> LanguageTagger:
    """Fit a tagger on a sample of the documents with a ``lang``, limited to ``max_texts`` and ``max_bytes``.

    Both limits are split evenly across languages. Documents with a null id or no text are excluded.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    fields = learn_from_sample(
        lambda sample: vars(LanguageTagger.fit(sample)),
        docs,
        labels,
        max_texts,
        max_bytes,
    )
    return LanguageTagger(**fields)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Tag every word that contains a letter and predict each text's main language. Texts are not truncated.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the tagger has no
    languages. Ties are broken by the tagger's language order. Rows are processed independently: null ids and duplicate
    rows pass through, and empty input produces empty output.

    Returns:
        The input with these columns added or replaced: ``lang_pred``, ``score`` (the expected fraction of words in that
        language) and ``spans`` (runs of one ``lang`` from ``start`` to ``stop``, as zero-based word offsets).
    """
    prediction = apply_text_udf(tagger.tag, _PREDICTION_SCHEMA, 4 * MEGABYTE)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip leading non-letters, and keep only letters and combining marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|[^\pL\pM]+", "")


def _build_lexicon(corpus: Words) -> tuple[pa.Array, np.ndarray]:
    membership = np.zeros((len(corpus.vocabulary) + 1, len(corpus.lengths)), bool)
    for language, (start, stop) in enumerate(zip(corpus.offsets, corpus.offsets[1:])):
        counts = np.bincount(corpus.tokens[start:stop])
        top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        membership[
            top_word_ids[counts[top_word_ids] >= MIN_LEXICON_COUNT], language
        ] = True
    word_ids = np.flatnonzero(membership.any(axis=1))
    return corpus.vocabulary.take(word_ids), membership[np.append(word_ids, -1)]


def _potentials(scores: np.ndarray) -> np.ndarray:
    # Clamp the exponent so that products avoid denormal floats, which are slow.
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
