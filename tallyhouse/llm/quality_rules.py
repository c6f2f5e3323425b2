"""Filter low-quality text by word counts and compression ratio.

The compression ratio of prose falls in a narrow band: far lower indicates repetition, far higher indicates
encoded or random data. The band is lower for longer texts, since the compressor has more history to use.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.texts import to_bytes_list, map_texts

SYMBOLS = b"#*$%&|<>"

# Header size of a single-block zstandard frame, excluded from ratios because it is independent of the text.
FRAME_OVERHEAD_BYTES = 9

METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "reason": "string",
    "compression_ratio": "double",
    "n_chunks": "bigint",
    "n_repetitive_chunks": "bigint",
    "n_incompressible_chunks": "bigint",
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality checks.

    ``bands`` lists (bytes, minimum ratio, maximum ratio); lengths between two entries are
    interpolated on a log scale. The defaults allow for technical prose at the low end and Chinese
    at the high end, and stop just under the ratio of Base64.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.35, 1.05),
        (256, 0.32, 0.97),
        (512, 0.28, 0.87),
        (1024, 0.24, 0.775),
        (4096, 0.19, 0.72),
        (16384, 0.16, 0.70),
        (1 << 20, 0.10, 0.70),
    )

    def band(self, size: int) -> tuple[float, float]:
        sizes, min_ratios, max_ratios = zip(*self.bands)
        log_size = np.log(max(size, 1))
        log_band_sizes = np.log(sizes)
        return float(np.interp(log_size, log_band_sizes, min_ratios)), float(
            np.interp(log_size, log_band_sizes, max_ratios)
        )


def judge_quality(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the ``METRIC_TYPES`` columns: counts, ratios, the ``kept`` flag and any rejection ``reason``.

    The reason is the first failed check among ``too_short`` and ``repeated_words``, which set
    ``base_failed``; ``repetitive`` and ``incompressible`` for the whole text; and
    ``repetitive_chunks`` and ``incompressible_chunks`` if too many fixed-size chunks fall outside the
    band. The last chunk is aligned with the end of the text so that every byte is covered.

    Null and empty texts are ``too_short``, with a null ratio. Long texts are measured in full. A
    value exactly on a threshold passes. Rows are evaluated independently, so duplicates get identical results,
    and empty input gives empty output. Other columns are preserved unless their names clash with a metric.
    """
    metrics = _quality_metrics_column(rules)
    return docs.withColumns({name: metrics[name] for name in METRIC_TYPES})


def drop_low_quality(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with the input schema unchanged."""
    return docs.where(_quality_metrics_column(rules)["kept"])


def _quality_metrics_column(rules: QualityThresholds) -> Column:
    def evaluate_batch(texts: pa.Array) -> list[dict]:
        compressor = zstandard.ZstdCompressor(rules.level, write_content_size=False)
        chunk_band = rules.band(rules.chunk_bytes)
        return [
            _evaluate_text(text, rules, compressor, chunk_band)
            for text in to_bytes_list(texts)
        ]

    return map_texts(
        evaluate_batch,
        ", ".join(f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()),
    )


def _evaluate_text(
    text: bytes,
    rules: QualityThresholds,
    compressor: zstandard.ZstdCompressor,
    chunk_band: tuple[float, float],
) -> dict:
    def compute_ratio(data: bytes) -> float:
        return (len(compressor.compress(data)) - FRAME_OVERHEAD_BYTES) / len(data)

    words = text.split()
    n_whitespace = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_ngram_words(words, rules.window_words)

    text_ratio, (min_ratio, max_ratio) = (
        compute_ratio(text) if text else None
    ), rules.band(len(text))
    last_start = len(text) - rules.chunk_bytes
    starts = (
        [*range(0, last_start, rules.chunk_bytes), last_start]
        if last_start >= 0
        else []
    )
    chunk_ratios = [
        compute_ratio(text[start : start + rules.chunk_bytes]) for start in starts
    ]
    n_repetitive = sum(r < chunk_band[0] for r in chunk_ratios)
    n_incompressible = sum(r > chunk_band[1] for r in chunk_ratios)

    violations = {
        "too_short": len(words) < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * len(words),
        "repetitive": text_ratio is not None and text_ratio < min_ratio,
        "incompressible": text_ratio is not None and text_ratio > max_ratio,
        "repetitive_chunks": n_repetitive
        > rules.max_odd_chunk_share * len(chunk_ratios),
        "incompressible_chunks": n_incompressible
        > rules.max_odd_chunk_share * len(chunk_ratios),
    }
    reason = next((name for name, failed in violations.items() if failed), None)
    return {
        "n_words": len(words),
        "word_chars": len(text.decode()) - n_whitespace,
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] or violations["repeated_words"],
        "kept": reason is None,
        "reason": reason,
        "compression_ratio": text_ratio,
        "n_chunks": len(chunk_ratios),
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
    }


def _count_repeated_ngram_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by repeated n-grams. To save memory, each n-gram's ID is built from two shorter ones."""
    ngram_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        ngram_ids = np.unique(
            ngram_ids[:-step] * len(words) + ngram_ids[step:], return_inverse=True
        )[1]
        current_size += step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), ngram_size).sum())
