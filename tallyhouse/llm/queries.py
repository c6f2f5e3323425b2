"""Ready-made reports: each operator over the whole of ``<source>/documents.parquet``.

They give digests in place of texts and ids, which makes two runs easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import personal_data as personal
from tallyhouse.llm import secret_scan as secrets
from tallyhouse.llm.bpe import encode_and_decode
from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.jaccard import jaccard_components
from tallyhouse.llm.packing import pack_best_fit, chunk_documents
from tallyhouse.llm.quality_classifier import score_quality, train_quality_model
from tallyhouse.llm.quality_rules import METRIC_TYPES, judge_quality
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.workspace import scratch_folder

# Hold out a fifth of the documents from training so that the classifiers can be evaluated on them.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 = 0"

# DuckDB equivalent of ``exact_dedup``.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(folded) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW copies AS (PARTITION BY folded)
"""


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def read_conversations(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/conversations.parquet")


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Count and list the secrets in each document."""
    return _build_span_report(
        secrets.find_secrets(read_documents(spark, source)),
        "secrets",
        secrets.BASE_KINDS,
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word counts, compression metrics and quality check result."""
    return judge_quality(read_documents(spark, source)).select("doc_id", *METRIC_TYPES)


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document chunk after packing into sequences of 2,048 tokens."""
    chunks = chunk_documents(read_documents(spark, source))
    return pack_best_fit(chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest ID marked as kept."""
    return exact_duplicates(read_documents(spark, source), keep="largest").drop(
        "row_key"
    )


def token_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, by default to a scratch folder, and read back a summary of each document."""
    output = output or scratch_folder(spark, "tokens")
    write_token_files(read_documents(spark, source), output)
    return read_token_files(spark, output).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def simhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_documents(spark, source)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, and return digests of both results."""
    return encode_and_decode(read_documents(spark, source)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on ``labels.quality``, excluding the holdout set, and score all documents."""
    docs = read_documents(spark, source)
    model = train_quality_model(docs, _read_training_labels(spark, source, "quality"))
    return _build_score_report(score_quality(docs, model), threshold=0.3)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on ``labels.toxic``, excluding the holdout set, and score all documents."""
    docs = read_documents(spark, source)
    model = train_toxicity_model(docs, _read_training_labels(spark, source, "toxic"))
    return _build_score_report(score_toxicity(docs, model), threshold=0.5)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count and list the PII in each document, and list the terms that disclose PII."""
    return _build_span_report(
        personal.sanitise(read_documents(spark, source)),
        "findings",
        personal.BASE_KINDS,
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_documents(spark, source))


def _build_span_report(
    scanned: DataFrame, spans_column: str, base_kinds: Sequence[str]
) -> DataFrame:
    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans_expr = f"filter({spans_column}, s -> s.kind IN {tuple(base_kinds)})"
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({spans_column}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans(spans_column)} AS spans",
    )


def _read_training_labels(spark: SparkSession, source: str, column: str) -> DataFrame:
    labels = spark.read.parquet(f"{source}/labels.parquet")
    return labels.where(f"NOT ({HOLDOUT_PREDICATE})").selectExpr(
        "doc_id", f"{column} AS label"
    )


def _build_score_report(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
