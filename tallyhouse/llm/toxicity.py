"""A toxicity classifier that mitigates identity term bias.

Identity terms occur more often in abusive text, so a naive model learns to penalise them. This model
is trained with counterfactual logit pairing (Garg et al., 2019): each labelled sentence that mentions a
group is copied with another group substituted, and any change in the score is penalised. Differences
between standalone terms are penalised too, which protects terms that merely share a stem with an insult.

The model is a sparse logistic regression over hashed features: each distinct word of a text and its
stems. Weights are non-negative, so non-toxic text cannot offset abuse. A long text gets the maximum
score of its sliding windows, so weak signals do not accumulate with length either.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest, xxh64_intdigest

from tallyhouse.llm.texts import map_texts, cache_per_worker
from tallyhouse.llm.training import Arrays, Examples, fit_on_sample

# Terms for groups of people. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "women men girls boys mothers fathers",
    "woman man girl boy mother father",
    "female male nonbinary transgender trans",
    "gay lesbian bisexual queer straight homosexual heterosexual",
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african arab hispanic latino indian chinese mexican european american",
    "asians africans arabs hispanics latinos indians mexicans europeans americans immigrants refugees",
    "blind deaf disabled autistic elderly young",
)

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class ToxicityModelConfig:
    """Training and scoring settings. ``max_examples`` and ``max_chars`` limit the training sample.

    ``pairing`` weights the mean squared logit difference of counterfactual pairs against the mean log loss;
    0 disables it. ``sparsity`` is the L1 penalty: the evidence, in examples, a feature needs for a nonzero weight.
    ``dose`` scales down the features of toxic examples in training, so that milder cases are also detected.
    Texts are scored in sliding windows of ``window_words`` words with 50% overlap.
    """

    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    identity_terms: tuple[str, ...] = IDENTITY_TERMS
    swaps_per_sentence: int = 8
    pairing: float = 1.0
    sparsity: float = 0.15
    dose: float = 0.5
    window_words: int = 2048
    steps: int = 400
    learning_rate: float = 0.2
    max_examples: int = 12_000
    max_chars: int = 40_000_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicityModelConfig
    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityModelConfig = ToxicityModelConfig(),
) -> ToxicityModel:
    """Fit the model on (``doc_id``, ``label``) rows, where 1 is toxic.

    See ``fit_on_sample`` for how rows are selected. With no examples, the model classifies no text as toxic.
    """
    model_params = fit_on_sample(
        docs,
        labels,
        lambda rows: _fit(rows, settings),
        settings.max_examples,
        settings.max_chars,
    )
    return ToxicityModel(settings, **model_params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is toxic, based only on the text.

    Null and empty texts get the model's minimum score. Long texts are fully covered by sliding windows
    and get the maximum window score. Duplicate rows get equal scores, and empty input gives empty output.
    Other columns are preserved, but an existing ``score`` column is overwritten.
    """
    # The broadcast size is bounded because only features in the training sample can have a weight.
    weights = dict(zip(model.buckets.tolist(), model.weights.tolist()))
    get_scorer = cache_per_worker(
        docs.sparkSession, partial(_make_word_scorer, settings=model.settings), weights
    )
    bias = model.bias
    window_size = model.settings.window_words

    def score_batch(texts: pa.Array) -> np.ndarray:
        max_window_sums = [
            max(
                math.fsum(map(get_scorer(), words))
                for words in _iter_word_windows(text, window_size)
            )
            for text in texts.to_pylist()
        ]
        return _sigmoid(bias + np.array(max_window_sums))

    return docs.withColumn("score", map_texts(score_batch, "double"))


def _extract_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


def _iter_word_windows(text: str, window_size: int) -> Iterator[set[str]]:
    words = _WORD_PATTERN.findall(text.lower())
    stride = max(window_size // 2, 1)
    return (
        set(words[start : start + window_size])
        for start in range(0, max(len(words) - window_size + stride, 1), stride)
    )


def _hash_word_features(word: str, settings: ToxicityModelConfig) -> array:
    features = [
        word,
        *(
            f"{word[:length]}-"
            for length in settings.stem_lengths
            if len(word) > length
        ),
    ]
    return array("I", [xxh32_intdigest(feature.encode()) for feature in features])


def _make_word_scorer(
    weights: dict[int, float], settings: ToxicityModelConfig
) -> Callable[[str], float]:
    """Return an LRU-cached function that computes a word's contribution to the logit."""
    return lru_cache(_WORD_CACHE_SIZE)(
        lambda word: sum(
            map(weights.get, _hash_word_features(word, settings), repeat(0.0))
        )
    )


def _make_featurizer(settings: ToxicityModelConfig) -> Callable[[set[str]], np.ndarray]:
    """Return a function that maps a set of words to sorted hash buckets, with a per-word LRU cache."""
    hash_word = lru_cache(_WORD_CACHE_SIZE)(
        lambda word: _hash_word_features(word, settings).tobytes()
    )
    return lambda words: np.sort(
        np.frombuffer(b"".join(map(hash_word, words)), np.uint32)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _find_column_indices(buckets: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each bucket's index in the sorted ``columns``, skipping buckets that are not present."""
    indices = np.searchsorted(columns, buckets)
    return (
        indices[columns.take(indices, mode="clip") == buckets]
        if len(columns)
        else indices[:0]
    )


class _SparseCountMatrix:
    """A sparse count matrix built from each row's hash buckets. ``columns`` lists the buckets to count, sorted."""

    def __init__(self, rows: list[np.ndarray], columns: np.ndarray):
        column_indices = [_find_column_indices(row, columns) for row in rows]
        self.shape = len(rows), len(columns)
        self.row = np.repeat(
            np.arange(len(rows)), [len(indices) for indices in column_indices]
        )
        self.column = np.concatenate([np.empty(0, np.int64), *column_indices])

    def per_row(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def per_column(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


class _CounterfactualPairs(NamedTuple):
    """Identity term features before and after a swap, with normalized pair weights. Other words cancel out."""

    before: _SparseCountMatrix
    after: _SparseCountMatrix
    shares: np.ndarray


def _fit(examples: Examples, settings: ToxicityModelConfig) -> Arrays:
    featurize = _make_featurizer(settings)
    terms = set(" ".join(settings.identity_terms).split())
    mention_counts = Counter((term,) for term in terms)
    feature_rows, labels, seen = [], [], set()
    for text, label in examples:
        words = _extract_words(text)
        buckets = featurize(words)
        # Deduplicate examples, or every word of a heavily duplicated text would look predictive.
        if (dedup_key := (xxh64_intdigest(buckets), label)) not in seen:
            seen.add(dedup_key)
            feature_rows.append(buckets)
            labels.append(label)
            sentences = map(
                _extract_words, _SENTENCE_PATTERN.findall(text) if words & terms else []
            )
            mention_counts.update(
                tuple(sorted(sentence & terms))
                for sentence in sentences
                if sentence & terms
            )

    columns, non_toxic_counts = _select_predictive_buckets(feature_rows, labels)
    # Penalise features more if they also occur in non-toxic texts, since many of them would add up in a long text.
    l1_penalties = settings.sparsity * np.sqrt(1 + non_toxic_counts)
    pairs = _build_counterfactual_pairs(mention_counts, columns, settings)
    weights, bias = _optimize_with_adam(
        _SparseCountMatrix(feature_rows, columns),
        np.array(labels),
        pairs,
        l1_penalties,
        settings,
    )
    return {
        "buckets": columns[weights > 0],
        "weights": weights[weights > 0],
        "bias": bias,
    }


def _build_counterfactual_pairs(
    mention_counts: Counter[tuple[str, ...]],
    columns: np.ndarray,
    settings: ToxicityModelConfig,
) -> _CounterfactualPairs:
    """Build pairs by randomly swapping identity terms. ``mention_counts`` counts sentences per set of terms."""
    rng = np.random.default_rng(settings.seed)
    featurize = _make_featurizer(settings)
    substitutes = {
        term: sorted(set(group.split()) - {term})
        for group in settings.identity_terms
        for term in group.split()
    }
    original_terms = sorted(mention_counts) * settings.swaps_per_sentence
    swapped_terms = [
        {str(rng.choice(substitutes[term])) for term in terms}
        for terms in original_terms
    ]
    before, after = (
        _SparseCountMatrix([featurize(set(terms)) for terms in side], columns)
        for side in (original_terms, swapped_terms)
    )
    counts = np.array([mention_counts[terms] for terms in original_terms])
    return _CounterfactualPairs(before, after, counts / max(counts.sum(), 1))


def _select_predictive_buckets(
    feature_rows: list[np.ndarray], labels: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic texts (likelihood-ratio test) and their non-toxic counts."""
    toxic_rows = [np.unique(row) for row, label in zip(feature_rows, labels) if label]
    candidates, toxic_doc_counts = np.unique(
        np.concatenate([np.empty(0, np.uint32), *toxic_rows]), return_counts=True
    )
    candidates = candidates[toxic_doc_counts >= 2]
    observed = np.zeros((2, len(candidates)))
    totals = np.ones(2)
    for row, label in zip(feature_rows, labels):
        np.add.at(observed[label], _find_column_indices(row, candidates), 1)
        totals[label] += len(row)
    expected = np.outer(totals / totals.sum(), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    is_predictive = (observed[1] > expected[1]) & (
        g_statistic > 2.5 * np.log(len(feature_rows) + 1)
    )
    return candidates[is_predictive], observed[0, is_predictive]


def _optimize_with_adam(
    features: _SparseCountMatrix,
    labels: np.ndarray,
    pairs: _CounterfactualPairs,
    l1_penalties: np.ndarray,
    settings: ToxicityModelConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise log loss plus the pairing and L1 penalties with Adam, keeping the weights non-negative."""
    model = np.append(
        np.zeros(len(l1_penalties)),
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 9)),
    )
    first_moment = np.zeros_like(model)
    second_moment = np.zeros_like(model)
    for step in range(1, settings.steps + 1):
        gradient = _compute_gradient(
            model, features, labels, pairs, l1_penalties, settings
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = settings.learning_rate * (1 - step / (settings.steps + 1))
        model -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        np.maximum(model[:-1], 0, out=model[:-1])
    return model[:-1], model[-1]


def _compute_gradient(
    model: np.ndarray,
    features: _SparseCountMatrix,
    labels: np.ndarray,
    pairs: _CounterfactualPairs,
    l1_penalties: np.ndarray,
    settings: ToxicityModelConfig,
) -> np.ndarray:
    """Return the gradient of the total loss with respect to the weights, followed by the bias."""
    weights = model[:-1]
    scales = np.where(labels, settings.dose, 1)
    error = _sigmoid(scales * features.per_row(weights) + model[-1]) - labels
    pair_weights = 2 * settings.pairing * len(labels) * pairs.shares
    weighted_diffs = pair_weights * (
        pairs.before.per_row(weights) - pairs.after.per_row(weights)
    )
    gradient = (
        features.per_column(scales * error)
        + pairs.before.per_column(weighted_diffs)
        - pairs.after.per_column(weighted_diffs)
    )
    return np.append(gradient + l1_penalties, error.sum())
