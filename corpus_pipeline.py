"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results are
materialized as Parquet, so losing an executor never recomputes more than one stage. All stages except
the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.queries import read_documents
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tokens import LOW_MEMORY_LIMITS
from tallyhouse.session import get_session
from tallyhouse.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or incompressible. Long texts are evaluated in full."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, treating null as empty. Keep one row with the largest id, even if rows repeat."""
    return drop_exact_duplicates(docs, keep="largest")


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, even if rows repeat."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    # Sorts in earlier stages have filled the executor heaps, leaving little memory for Python workers.
    return pack_documents(docs, memory=LOW_MEMORY_LIMITS).select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.source).write.parquet(options.output)
