"""Streaming metrics for parser calls. Handles out-of-order, duplicate and arbitrarily late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_date
from tallyhouse.model import DATE_TYPE, ID_TYPE, TIMESTAMP_TYPE, TEXT_TYPE, Table
from tallyhouse.operators.payloads import HAS_RESPONSE, decode
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.tables import TableStore
from tallyhouse.streaming.sinks import start_upsert_stream

PARSER_HEALTH = Table.of(
    "parser_health",
    upsert_key=("parse_day", "doc_type"),
    parse_day=DATE_TYPE,
    doc_type=TEXT_TYPE,
    calls=ID_TYPE,
    failed_calls=ID_TYPE,
    unreadable_calls=ID_TYPE,
    max_wait_seconds="int",
    alert="boolean",
)

REPEAT_UPLOADS = Table.of(
    "repeat_uploads",
    upsert_key=("content_sha256",),
    content_sha256=TEXT_TYPE,
    paid_calls=ID_TYPE,
    file_names=ID_TYPE,
    first_parse_id=ID_TYPE,
    first_parsed_at=TIMESTAMP_TYPE,
    last_parsed_at=TIMESTAMP_TYPE,
)


def decoded_calls(answers: DataFrame) -> DataFrame:
    """Decode batch or streaming parser responses into the input for ``track_health``, dropping the payload."""
    return decode(answers).selectExpr(
        "parse_id",
        f"{utc_date('parsed_at')} AS parse_day",
        "doc_type",
        "decode_status",
        "wait_seconds",
    )


def paid_calls(answers: DataFrame) -> DataFrame:
    """Select the batch or streaming calls that returned a response for ``track_repeats``, dropping the payload."""
    return answers.where(HAS_RESPONSE).select(
        "content_sha256", "parse_id", "parsed_at", "source_file"
    )


def track_health(
    calls: DataFrame,
    store: TableStore,
    checkpoint: str,
    alert_percent: int = 20,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily metrics per document type from a stream of ``decoded_calls``.

    A row is flagged when more than ``alert_percent`` percent of its calls failed or were unreadable.
    """
    daily_metrics_df = aggregate(
        calls.dropDuplicates(["parse_id"]),
        PARSER_HEALTH.upsert_key,
        calls="count(*)",
        failed_calls="count_if(decode_status = 'parser_failed')",
        unreadable_calls="count_if(decode_status IN ('bad_utf8', 'bad_json'))",
        max_wait_seconds="max(wait_seconds)",
    ).selectExpr(
        "*",
        f"100 * (failed_calls + unreadable_calls) > {alert_percent} * calls AS alert",
    )
    return start_upsert_stream(
        daily_metrics_df, store, PARSER_HEALTH, checkpoint, every
    )


def track_repeats(
    paid: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the content hashes that were billed more than once in a stream of ``paid_calls``.

    Calls and file names are deduplicated on separate keys, so the aggregation state per hash
    stays constant in size regardless of how many file names it has.
    """
    occurrences_df = union_all(
        [
            paid.select("content_sha256", "parse_id", "parsed_at"),
            paid.select("content_sha256", "source_file"),
        ]
    )
    content_metrics_df = aggregate(
        occurrences_df.dropDuplicates(["content_sha256", "parse_id", "source_file"]),
        REPEAT_UPLOADS.upsert_key,
        paid_calls="count(parse_id)",
        file_names="count(source_file)",
        first_parse_id="min(if(parse_id IS NULL, NULL, struct(parsed_at, parse_id))).parse_id",
        first_parsed_at="min(parsed_at)",
        last_parsed_at="max(parsed_at)",
    )
    return start_upsert_stream(
        content_metrics_df.where("paid_calls > 1"),
        store,
        REPEAT_UPLOADS,
        checkpoint,
        every,
    )
