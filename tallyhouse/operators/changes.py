"""Apply incoming files and delete requests to the stored tables in event-time order.

Regardless of prior state, a document exists after a valid file and is absent after a delete request. An event
therefore changes state if and only if the previous event for its key was of the other type, so a whole batch can
be resolved at once. The tables receive only the net change per key, while the change log records every change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    DOCUMENT_KEY,
    ID_TYPE,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators.loading import Batch, store_documents, with_new_ids
from tallyhouse.operators.maintenance import (
    get_requested_documents,
    remove_documents,
    with_line_counts,
)
from tallyhouse.operators.outcomes import HAS_VALID_HEADER
from tallyhouse.operators.skew import (
    with_running_aggregates,
    first_after,
    join_per_key,
    last_before,
    sum_before,
)
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.tables import Transaction, Tables
from tallyhouse.workspace import materialize

CHANGE_LOG = Table.of(
    "change_log",
    doc_type=TEXT_TYPE,
    vendor=TEXT_TYPE,
    doc_no=TEXT_TYPE,
    change_no="int",
    action=TEXT_TYPE,
    event_id=ID_TYPE,
    changed_at=TIMESTAMP_TYPE,
    source_file=TEXT_TYPE,
    po=TEXT_TYPE,
    total=MONEY_TYPE,
    line_count=ID_TYPE,
)

# One row per event. The outcome is added, duplicate, deleted, not_found or the file's rejection reason.
EVENT_OUTCOMES = Table.of(
    "event_outcomes",
    is_file="boolean",
    event_id=ID_TYPE,
    happened_at=TIMESTAMP_TYPE,
    doc_type=TEXT_TYPE,
    vendor=TEXT_TYPE,
    doc_no=TEXT_TYPE,
    outcome=TEXT_TYPE,
)

EVENT_KEY = ["is_file", "event_id"]

# Delete requests sort before files with the same timestamp.
EVENT_SORT_COLUMNS = ("happened_at", *EVENT_KEY)

_DOCUMENT_STRUCT_EXPR = (
    "struct(source_file, po, total, bigint(line_count) AS line_count)"
)


def to_events(files: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Union ``validate_documents`` output and ``delete_requests`` into one event table or stream."""
    return union_all(
        [
            files.selectExpr(
                "*",
                "true AS is_file",
                "parse_id AS event_id",
                "parsed_at AS happened_at",
            ),
            delete_requests.selectExpr(
                *DOCUMENT_KEY,
                "false AS is_file",
                "request_id event_id",
                "requested_at happened_at",
            ),
        ]
    )


def apply_events(change: Transaction, batch: Batch) -> None:
    """Apply a batch of ``to_events`` rows to the four document tables, the change log and the event outcomes.

    Events that already have an outcome are skipped, so replays are idempotent. A late-arriving event is
    applied to the current state of the tables, even if newer events have already been applied.
    """
    if not batch.slots:
        return
    tables = change.result()
    events = materialize(_filter_new_events(tables, batch))
    has_valid_key = f"({' AND '.join(f'{name} IS NOT NULL' for name in DOCUMENT_KEY)} AND (NOT is_file OR {HAS_VALID_HEADER}))"
    existing_docs = get_requested_documents(tables, events.where(has_valid_key))
    docs_to_delete = materialize(
        with_line_counts(
            tables,
            existing_docs.join(events.where("NOT is_file"), DOCUMENT_KEY, "left_semi"),
        )
    )

    keyed_outcomes = materialize(
        _with_event_outcomes(events.where(has_valid_key), existing_docs)
    )
    changes = materialize(
        _build_change_log_rows(
            keyed_outcomes.where("outcome IN ('added', 'deleted')"),
            docs_to_delete,
            tables.read(CHANGE_LOG),
        )
    )
    unkeyed_outcomes = events.where(f"NOT {has_valid_key}").selectExpr(
        "*", "if(is_file, verdict, 'not_found') AS outcome"
    )
    change.append(
        {
            CHANGE_LOG: changes,
            EVENT_OUTCOMES: union_all([keyed_outcomes, unkeyed_outcomes]),
        }
    )

    remove_documents(change, docs_to_delete)
    docs_to_insert = changes.where(
        "action = 'added' AND next_event IS NULL"
    ).selectExpr("slot", "'stored' AS status")
    store_documents(change, batch, with_new_ids(change, docs_to_insert))


def _filter_new_events(tables: Tables, batch: Batch) -> DataFrame:
    events = batch.files.withColumnRenamed("lines_stored", "line_count").selectExpr(
        *EVENT_SORT_COLUMNS,
        *DOCUMENT_KEY,
        "verdict",
        "slot",
        f"if(is_file, {_DOCUMENT_STRUCT_EXPR}, NULL) AS document",
    )
    if tables.has(EVENT_OUTCOMES):
        # Event IDs increase over time, so a range filter lets Parquet skip most of the history.
        id_ranges = aggregate(
            events, ["is_file"], low="min(event_id)", high="max(event_id)"
        ).collect()
        range_filter = " OR ".join(
            f"(is_file = {is_file} AND event_id BETWEEN {min_id}L AND {max_id}L)"
            for is_file, min_id, max_id in id_ranges
        )
        events = events.join(
            tables.read(EVENT_OUTCOMES).where(range_filter), EVENT_KEY, "left_anti"
        )
    return events.dropDuplicates(EVENT_KEY)


def _with_event_outcomes(events: DataFrame, existing_docs: DataFrame) -> DataFrame:
    """Add each event's ``outcome``, treating an existing document as a valid file that precedes all events."""
    timeline = union_all(
        [events, existing_docs.selectExpr(*DOCUMENT_KEY, "'valid' AS verdict")]
    )
    exists_after_event = F.expr(
        "CASE WHEN verdict = 'valid' THEN true WHEN NOT is_file THEN false END"
    )
    outcome_expr = """CASE
        WHEN NOT is_file THEN if(present, 'deleted', 'not_found')
        WHEN present THEN 'duplicate'
        ELSE if(verdict = 'valid', 'added', verdict)
    END"""
    windowed = with_running_aggregates(
        timeline,
        DOCUMENT_KEY,
        EVENT_SORT_COLUMNS,
        present=last_before(exists_after_event),
    )
    return windowed.where("event_id IS NOT NULL").selectExpr(
        "* EXCEPT (present)", f"{outcome_expr} AS outcome"
    )


def _build_change_log_rows(
    changes: DataFrame, docs_to_delete: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Build change log rows. A delete takes its details from the preceding insert, or else the stored document."""
    timeline = union_all(
        [
            changes,
            docs_to_delete.selectExpr(
                *DOCUMENT_KEY, f"{_DOCUMENT_STRUCT_EXPR} AS document"
            ),
        ]
    )
    windowed = with_running_aggregates(
        timeline,
        DOCUMENT_KEY,
        EVENT_SORT_COLUMNS,
        in_batch=sum_before(F.expr("int(event_id IS NOT NULL)")),
        previous=last_before(F.col("document")),
        next_event=first_after(F.col("event_id")),
    )
    changed_keys = changes.select(*DOCUMENT_KEY).distinct()
    last_change_numbers = aggregate(
        change_log.join(changed_keys, DOCUMENT_KEY, "left_semi"),
        DOCUMENT_KEY,
        logged="max(change_no)",
    )
    return (
        join_per_key(
            windowed.where("event_id IS NOT NULL"),
            last_change_numbers,
            DOCUMENT_KEY,
            "left",
        )
        .withColumn("document", F.coalesce("document", "previous"))
        .selectExpr(
            *DOCUMENT_KEY,
            "coalesce(logged, 0) + in_batch + 1 AS change_no",
            "outcome AS action",
            "happened_at AS changed_at",
            *("event_id", "document.*", "slot", "next_event"),
        )
    )
