"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A
document is represented by the mean of its embeddings, from which a softmax layer predicts the class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from tallyhouse.llm.texts import to_bytes_list, map_texts
from tallyhouse.llm.training import Arrays, Examples, fit_on_sample

# An odd multiplier that mixes the bits of a rolling hash.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Features are extracted for this many words at a time to limit memory overhead on very large texts.
_BLOCK_WORDS = 1 << 16


@dataclass(frozen=True)
class QualityModelConfig:
    """Model hyperparameters. ``max_examples`` and ``max_chars`` limit the labelled training sample.

    Words and bigrams are weighted by ``word_weight`` in the mean so that character n-grams do not dominate.
    Training targets ``updates`` steps, within the (minimum, maximum) number of ``epochs``.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    char_ngrams: tuple[int, int] = (2, 4)
    word_weight: int = 4
    updates: int = 6000
    epochs: tuple[int, int] = (3, 100)
    learning_rate: float = 0.5
    max_examples: int = 5000
    max_chars: int = 16_000_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    settings: QualityModelConfig
    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityModelConfig = QualityModelConfig(),
) -> QualityModel:
    """Fit the model by stochastic gradient descent on (``doc_id``, ``label``) rows.

    See ``fit_on_sample`` for how training rows are selected. With none, the model scores every text 0.5.
    """
    weights = fit_on_sample(
        docs,
        labels,
        lambda examples: _fit(examples, settings),
        settings.max_examples,
        settings.max_chars,
    )
    return QualityModel(settings, **weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, which depends only on the text.

    Null and empty texts are scored from the end-of-text embedding that every document has. Long texts
    are scored in full. Duplicate rows get identical scores, and empty input gives empty output. Other
    columns are preserved, but an existing ``score`` is overwritten.
    """
    # Averaging commutes with the output layer, so broadcast only two logits for each of the fixed buckets.
    logits = docs.sparkSession.sparkContext.broadcast(model.embeddings @ model.output)
    settings = model.settings

    def score_batch(texts: pa.Array) -> list[float]:
        return [
            _predict_probability(text, logits.value, settings)
            for text in to_bytes_list(texts)
        ]

    return docs.withColumn("score", map_texts(score_batch, "double"))


def _extract_features(
    text: bytes, settings: QualityModelConfig
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (bucket indices, weight) batches covering all of a text's features, including duplicates."""
    words = text.split()
    shift = 32 - settings.bucket_bits
    word_hashes = np.fromiter(map(xxh32_intdigest, [*words, b""]), np.uint32)
    # Bigrams of two identical words share a bucket, so repetition is also detected for unseen words.
    bigram_hashes = np.where(
        word_hashes[1:] == word_hashes[:-1],
        1,
        word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:],
    )
    yield np.concatenate(
        [word_hashes, bigram_hashes * _HASH_MULTIPLIER]
    ) >> shift, settings.word_weight

    (min_n, max_n), overlap = settings.char_ngrams, ""
    for start in range(0, len(words), _BLOCK_WORDS):
        block_text = (overlap if start else " ") + b" ".join(
            [*words[start : start + _BLOCK_WORDS], b""]
        ).decode()
        code_points = np.frombuffer(block_text.encode("utf-32-le"), "<u4")
        rolling_hashes = np.zeros(len(code_points) + 1, np.uint32)
        for size in range(1, max_n + 1):
            rolling_hashes = (
                rolling_hashes[:-1] + code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size >= min_n:
                yield rolling_hashes[max(len(overlap) - size + 1, 0) :] >> shift, 1
        # Prepend these characters to the next block to capture n-grams that cross the boundary.
        overlap = block_text[max(len(block_text) - max_n + 1, 0) :]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _predict_probability(
    text: bytes, logits: np.ndarray, settings: QualityModelConfig
) -> float:
    logit_sum, total_weight = np.zeros(2), 0
    for buckets, weight in _extract_features(text, settings):
        logit_sum += np.full(len(buckets), weight, np.float32) @ logits.take(
            buckets, axis=0
        )
        total_weight += weight * len(buckets)
    return float(_softmax(logit_sum / total_weight)[1])


def _compute_gradients(
    doc_embedding: np.ndarray, output: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of one example's log loss with respect to its mean embedding and the output layer."""
    error = _softmax(doc_embedding @ output)
    error[label] -= 1
    return output @ error, np.outer(doc_embedding, error)


def _fit(examples: Examples, settings: QualityModelConfig) -> Arrays:
    samples = []
    for text, label in examples:
        weighted_buckets = [
            batch.repeat(weight)
            for batch, weight in _extract_features(text.encode(), settings)
        ]
        buckets, counts = np.unique(
            np.concatenate(weighted_buckets), return_counts=True
        )
        samples.append((buckets, (counts / counts.sum()).astype(np.float32), label))

    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    epochs = np.clip(settings.updates // max(len(samples), 1), *settings.epochs)
    sample_order = np.concatenate(
        [rng.permutation(len(samples)) for _ in range(epochs)]
    )
    for step, sample_index in enumerate(sample_order):
        buckets, feature_weights, label = samples[sample_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = feature_weights @ vectors
        doc_grad, output_grad = _compute_gradients(doc_embedding, output, label)
        learning_rate = settings.learning_rate * (1 - step / len(sample_order))
        # Divide by the sum of squared weights so that long and short documents' means update at the same rate.
        embeddings[buckets] = vectors - np.outer(
            feature_weights * (learning_rate / (feature_weights @ feature_weights)),
            doc_grad,
        )
        output -= output_grad * (
            learning_rate / (1 + doc_embedding @ doc_embedding) / settings.dimensions
        )
    return {"embeddings": embeddings, "output": output}
