"""Fitting a small model on a bounded sample of labelled documents."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import VALID_TEXT_EXPR
from tallyhouse.operators.stored import aggregate

Examples = Iterator[tuple[str, int]]
Arrays = dict[str, np.ndarray]


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[Examples], Arrays],
    max_examples: int,
    max_chars: int,
) -> Arrays:
    """Run ``fit`` in a task, on (text, label) pairs, and return the arrays that it gives.

    ``labels`` has ``doc_id`` and ``label``. Documents are drawn whole, in the order of a hash of
    their id, until there are ``max_examples`` or their texts reach ``max_chars``. The sample is thus
    bounded, and the same on every run.

    Labels other than 0 and 1, null ids and labels without a document are ignored. An id counts
    once, with its highest label and its first text in code point order.
    """
    texts = docs.selectExpr("doc_id", f"{VALID_TEXT_EXPR} AS text")
    chosen = (
        labels.selectExpr("doc_id", "int(label) AS label")
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn", "doc_id")
        .limit(max_examples)
    )
    sample = aggregate(
        texts.join(F.broadcast(chosen), "doc_id"),
        ["turn", "doc_id", "label"],
        text="min(text)",
    )

    def examples(batches: Iterator[pa.RecordBatch]) -> Examples:
        taken = 0
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                if taken < max_chars:
                    example = text.as_py()
                    taken += len(example)
                    yield example, label.as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = io.BytesIO()
        np.savez(saved, **fit(examples(batches)))
        yield pa.record_batch({"model": [saved.getvalue()]})

    fitted = (
        sample.repartition(1)
        .sortWithinPartitions("turn", "doc_id")
        .mapInArrow(run, "model binary")
        .collect()
    )
    return dict(np.load(io.BytesIO(fitted[0].model))) if fitted else fit(iter(()))
