"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nyström approximation.

The kernel between two sentences is the sum, over pairs of their distinct words, of a power of the subsequence kernel.
It is approximated in the span of a few hundred landmark words. A sentence's margin then decomposes into a sum over its
words, so each distinct word in a batch is compared with the landmarks only once.

Training uses multiple-instance learning, as a labelled text may contain many sentences. Every sentence in a clean text
is clean, while a toxic text has at least one toxic sentence. These are identified by alternating between training and
relabelling (Andrews, Tsochantaridis and Hofmann, 2002). For robustness to obfuscation, the training data is augmented
with copies of individually toxic words that have an extra character inserted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.llm.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from auditloom.llm.batches import MEGABYTE, split_by_bytes, list_array, apply_text_udf
from auditloom.llm.sampling import learn_from_sample
from auditloom.llm.string_kernel import Landmarks
from auditloom.llm.words import Words, concat_word_batches, split_words

KERNEL_POWER = 3
TOXIC_LANDMARKS, CLEAN_LANDMARKS = 256, 128
MAX_SENTENCE_WORDS = 32

# Thresholds: the kernel value for two words to be similar, and the log odds and margin for a confidently toxic word.
LOOK_ALIKE = 0.15
SURE_LEANING = 8.0
SURE_MARGIN = 0.8

# The SVM penalty for margin violations, and the number of training rounds on an expanded or relabelled training set.
PENALTY, TRAININGS = 1.0, 4
MAX_TOXIC_SENTENCES_PER_TEXT = 4
CLEAN_SENTENCES_PER_TRAINING = 3000
MAX_DISGUISES = 2000

# The bias is fixed at the margin of a clean sentence. A learned bias would let harmless words outweigh a toxic one.
BIAS = -1.0

# The number of highest-margin sentences that contribute to a text's score.
WORST_SENTENCES = 3


@dataclass(frozen=True)
class _Sentences:
    """Sentences stored as rows of ``words``. Text ``i`` spans rows ``text_offsets[i]:text_offsets[i + 1]``."""

    words: Words
    text_offsets: np.ndarray

    def margins(self, word_margins: np.ndarray) -> np.ndarray:
        return row_sums(word_margins[self.words.tokens], self.words.offsets) + BIAS

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Return each sentence's zero-based rank within its text, by descending value."""
        ranks = np.empty(len(values), np.int64)
        ranks[np.lexsort((-values, offsets_to_row_indices(self.text_offsets)))] = (
            concat_ranges(0, np.diff(self.text_offsets))
        )
        return ranks

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's raw score: the total by which its top margins exceed the clean target margin of -1."""
        return row_sums(
            np.maximum(margins + 1, 0) * (self.ranks(margins) < WORST_SENTENCES),
            self.text_offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM with one coefficient per landmark and a decision threshold on the raw score."""

    landmarks: pa.Array
    coefficients: np.ndarray
    threshold: float = 1.0

    @classmethod
    def fit(cls, toxic: Sequence[str], clean: Sequence[str]) -> "ToxicityModel":
        """Train on labelled sentences or longer texts. If either class has no words, the model flags nothing."""
        sentences = _split_sentences(pa.array([*toxic, *clean], pa.string()))
        vocabulary = sentences.words.vocabulary
        num_toxic_sentences = sentences.text_offsets[len(toxic)]
        in_toxic_text = np.arange(sentences.text_offsets[-1]) < num_toxic_sentences
        if in_toxic_text.all() or not in_toxic_text.any():
            return cls(pa.array([], pa.string()), np.zeros(0, np.float32))
        landmarks, initial_word_margins = _choose_landmarks(sentences, len(toxic))
        basis = _nystrom_basis(landmarks)

        margins = sentences.margins(initial_word_margins)
        in_training_set = np.zeros(len(in_toxic_text), bool)
        toxic_words = vocabulary[:0]
        for _ in range(TRAININGS):
            ranks = sentences.ranks(margins)[:num_toxic_sentences]
            is_likely_toxic = (margins[:num_toxic_sentences] > 0) & (
                ranks < MAX_TOXIC_SENTENCES_PER_TEXT
            )
            in_training_set[:num_toxic_sentences] = (ranks == 0) | is_likely_toxic
            unused_negatives = np.flatnonzero(~in_toxic_text & ~in_training_set)
            in_training_set[
                unused_negatives[
                    np.argsort(-margins[unused_negatives], kind="stable")[
                        :CLEAN_SENTENCES_PER_TRAINING
                    ]
                ]
            ] = True
            training_kernels = _sentence_kernels(
                landmarks, sentences.words, np.flatnonzero(in_training_set)
            )
            features = [
                block @ basis
                for block in chain(
                    _kernel_blocks(landmarks, _obfuscate_words(toxic_words)),
                    training_kernels,
                )
            ]
            labels = np.where(
                np.arange(sum(map(len, features)), 0, -1)
                > in_training_set[num_toxic_sentences:].sum(),
                1,
                -1,
            )
            coefficients = (basis @ _fit_linear_svm(features, labels)).astype(
                np.float32
            )
            word_margins = _word_margins(landmarks, coefficients, vocabulary)
            margins = sentences.margins(word_margins)
            tokens = sentences.words.tokens
            toxic_words = vocabulary.take(
                tokens[(word_margins + BIAS > SURE_MARGIN)[tokens]][:MAX_DISGUISES]
            )
        raw_scores = sentences.evidence(margins)
        return cls(
            landmarks.words,
            coefficients,
            _select_threshold(raw_scores[: len(toxic)], raw_scores[len(toxic) :]),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 (no evidence of toxicity) towards 1, with 0.5 at the decision threshold."""
        sentences = _split_sentences(texts)
        word_margins = _word_margins(
            Landmarks(self.landmarks), self.coefficients, sentences.words.vocabulary
        )
        odds = (
            sentences.evidence(sentences.margins(word_margins)) / self.threshold
        ) ** 3
        return pa.array(odds / (1 + odds))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 12 * MEGABYTE,
) -> ToxicityModel:
    """Fit a model on at most ``max_texts`` and ``max_bytes`` of labelled documents, up to half of them toxic.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and a document with both labels counts as toxic.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )

    def fit_sample(sample: dict[bool, list[str]]) -> dict:
        return vars(ToxicityModel.fit(sample.get(True, []), sample.get(False, [])))

    return ToxicityModel(
        **learn_from_sample(fit_sample, docs, labels, max_texts, max_bytes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with a document-level score from 0 to 1.

    Null or empty text scores 0. Only the most toxic sentences count, so a long text does not dilute the score. Rows
    are scored independently: null IDs and duplicates are preserved, and empty input produces empty output.
    """
    return docs.withColumn("toxicity", _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, leaving their columns unchanged."""
    return docs.filter(_toxicity_column(model) < threshold)


def _toxicity_column(model: ToxicityModel) -> Column:
    return apply_text_udf(model.score, "double", 16 * MEGABYTE)


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts into sentences, each represented as a set of lowercase words without punctuation.

    A sentence ends at a line break, terminal punctuation or the length limit.
    """
    batches = [
        _split_sentence_batch(texts[batch])
        for batch in split_by_bytes(texts, MEGABYTE) or [slice(0, 0)]
    ]
    sentence_counts = np.concatenate([np.diff(batch.text_offsets) for batch in batches])
    return _Sentences(
        concat_word_batches([batch.words for batch in batches]),
        lengths_to_offsets(sentence_counts),
    )


def _split_sentence_batch(texts: pa.Array) -> _Sentences:
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    line_offsets = lines.offsets.to_numpy()
    is_sentence_end = pc.match_substring_regex(
        words.vocabulary, r"\pL\pL.*[.!?]\PL*$"
    ).to_numpy(zero_copy_only=False)
    is_sentence_start = np.append(True, is_sentence_end[words.tokens])
    is_sentence_start[words.offsets] = True
    starts = np.flatnonzero(is_sentence_start)
    text_offsets = np.searchsorted(starts, words.offsets[line_offsets])
    normalized_vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    words = _join_spaced_letters(
        Words(words.vocabulary, words.tokens, starts).respelled(normalized_vocabulary)
    )

    chunk_counts = -(-words.lengths // MAX_SENTENCE_WORDS)
    starts = (
        np.repeat(words.offsets[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * MAX_SENTENCE_WORDS
    )
    words = Words(
        words.vocabulary, words.tokens, np.append(starts, len(words.tokens))
    ).distinct()
    return _Sentences(words, lengths_to_offsets(chunk_counts)[text_offsets])


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of three or more single-character tokens into one word."""
    is_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.tokens]
    is_run_start = differs_from_previous(is_letter)
    is_run_start[words.offsets[:-1][words.lengths > 0]] = True
    runs = run_offsets(is_run_start)
    letter_runs = np.flatnonzero(is_letter[runs[:-1]] & (np.diff(runs) >= 3))
    starts = runs[letter_runs]
    lengths = np.diff(runs)[letter_runs]
    letters = words.vocabulary.take(words.tokens[concat_ranges(starts, lengths)])
    joined = pc.binary_join(list_array(letters, lengths_to_offsets(lengths)), "")
    vocabulary = pa.concat_arrays([words.vocabulary, joined, pa.array([""])])
    tokens = words.tokens.copy()
    tokens[concat_ranges(starts, lengths)] = len(vocabulary) - 1
    tokens[starts] = len(words.vocabulary) + np.arange(len(starts))
    return Words(vocabulary, tokens, words.offsets).respelled(vocabulary)


def _kernel_blocks(landmarks: Landmarks, words: pa.Array) -> Iterator[np.ndarray]:
    return (
        reduce(np.multiply, [block] * KERNEL_POWER)
        for block in landmarks.similarities(words)
    )


def _word_margins(
    landmarks: Landmarks, coefficients: np.ndarray, words: pa.Array
) -> np.ndarray:
    return np.concatenate(
        [block @ coefficients for block in _kernel_blocks(landmarks, words)]
    )


def _choose_landmarks(
    sentences: _Sentences, num_toxic_texts: int
) -> tuple[Landmarks, np.ndarray]:
    """Return the landmarks and an initial estimate of each word's contribution to the margin.

    Toxic landmarks are the words with the highest toxic log odds, alone or pooled with similar words. Clean landmarks
    are the frequent words in clean texts that most resemble them, so that the SVM can distinguish the two.
    """
    words = replace(
        sentences.words, offsets=sentences.words.offsets[sentences.text_offsets]
    ).distinct()
    tokens_by_class = np.split(words.tokens, [words.offsets[num_toxic_texts]])
    counts = np.array(
        [
            np.bincount(class_tokens, minlength=len(words.vocabulary))
            for class_tokens in tokens_by_class
        ]
    )
    toxic_fraction = len(tokens_by_class[0]) / len(words.tokens)

    candidates = np.argsort(-_toxic_log_odds(*counts, toxic_fraction), kind="stable")[
        : 4 * TOXIC_LANDMARKS
    ]
    pooled_counts = np.zeros((2, len(candidates)))
    offset = 0
    for block in _kernel_blocks(
        Landmarks(words.vocabulary.take(candidates)), words.vocabulary
    ):
        pooled_counts += counts[:, offset : offset + len(block)].astype(np.float32) @ (
            block * (block > LOOK_ALIKE)
        )
        offset += len(block)
    log_odds = np.maximum(
        _toxic_log_odds(*pooled_counts, toxic_fraction),
        _toxic_log_odds(*counts[:, candidates], toxic_fraction),
    )
    top_indices = np.argsort(-log_odds, kind="stable")[:TOXIC_LANDMARKS]
    toxic_ids = candidates[top_indices]
    toxic_weights = (
        np.clip(log_odds[top_indices] / SURE_LEANING, 0, 2).astype(np.float32) ** 2
    )

    similarity = _word_margins(
        Landmarks(words.vocabulary.take(toxic_ids)), toxic_weights, words.vocabulary
    )
    clean_ids = np.argsort(-similarity * np.log1p(counts[1]), kind="stable")[
        :CLEAN_LANDMARKS
    ]
    initial_word_margins = similarity / 1000
    initial_word_margins[toxic_ids] = toxic_weights
    return (
        Landmarks(words.vocabulary.take(np.union1d(toxic_ids, clean_ids))),
        initial_word_margins,
    )


def _toxic_log_odds(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Return the log odds that a word is specific to toxic texts, allowing for noise, rather than class-independent."""
    noise_rate = 0.03 * (1 - toxic_fraction)
    return toxic_counts * np.log(
        (1 - noise_rate) / toxic_fraction
    ) + clean_counts * np.log(noise_rate / (1 - toxic_fraction))


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Insert an underscore, which never occurs in normalized words, at a random position in each word."""
    positions = np.random.default_rng(0).integers(
        1, np.maximum(pc.utf8_length(words).to_numpy(), 2)
    )
    return pa.array(
        [
            f"{word[:pos]}_{word[pos:]}"
            for word, pos in zip(words.to_pylist(), positions)
        ],
        pa.string(),
    )


def _nystrom_basis(landmarks: Landmarks) -> np.ndarray:
    """Return the landmark kernel matrix's inverse square root, which maps kernel values to orthonormal features."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.concatenate(list(_kernel_blocks(landmarks, landmarks.words))).astype(
            np.float64
        )
    )
    above_tolerance = eigenvalues > 1e-4
    return (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)


def _sentence_kernels(
    landmarks: Landmarks, words: Words, sentence_indices: np.ndarray
) -> Iterator[np.ndarray]:
    for batch in np.array_split(sentence_indices, len(sentence_indices) // 500 + 1):
        lengths = words.offsets[batch + 1] - words.offsets[batch]
        unique_ids, tokens = np.unique(
            words.tokens[concat_ranges(words.offsets[batch], lengths)],
            return_inverse=True,
        )
        kernels = np.concatenate(
            list(_kernel_blocks(landmarks, words.vocabulary.take(unique_ids)))
        )
        yield np.array(
            [
                kernels[sentence].sum(axis=0)
                for sentence in np.split(tokens, lengths_to_offsets(lengths)[1:-1])
            ]
        )


def _fit_linear_svm(
    features: Sequence[np.ndarray], labels: np.ndarray, max_steps: int = 30
) -> np.ndarray:
    """Fit weights by minimizing the L2-regularized squared hinge loss over feature blocks with Newton's method."""

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return 1 - labels * (
            np.concatenate([block @ weights for block in features]) + BIAS
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + PENALTY * np.square(np.maximum(compute_slack(weights), 0)).sum()
        )

    weights, split_indices = (
        np.zeros(features[0].shape[1], np.float32),
        lengths_to_offsets(list(map(len, features)))[1:-1],
    )
    targets = np.split((labels - BIAS).astype(np.float32), split_indices)
    for _ in range(max_steps):
        hessian = np.eye(len(weights)) / (2 * PENALTY)
        rhs = np.zeros(len(weights))
        for block, target, is_support in zip(
            features, targets, np.split(compute_slack(weights) >= 0, split_indices)
        ):
            support_vectors = block[is_support]
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.T @ target[is_support]
        step = (np.linalg.solve(hessian, rhs) - weights).astype(np.float32)
        weights = min(
            (weights + step / 2**halvings for halvings in range(4)), key=compute_loss
        )
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _select_threshold(toxic_scores: np.ndarray, clean_scores: np.ndarray) -> float:
    """Return the lowest threshold that minimizes misclassifications.

    The search starts at 1, the raw score of a single sentence on the decision boundary.
    """
    thresholds = np.arange(1, 2 * WORST_SENTENCES, 0.05)
    errors = np.searchsorted(np.sort(toxic_scores), thresholds) - np.searchsorted(
        np.sort(clean_scores), thresholds
    )
    return float(thresholds[np.argmin(errors)])
