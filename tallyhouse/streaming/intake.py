"""Streaming ingestion of parser responses and validation of incoming files.

A duplicate can arrive years after the original, so deduplication state cannot be bounded by a
watermark. The target tables are used to determine what has already been processed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import (
    DOCUMENT_TABLES,
    DOCUMENT_TYPES,
    ID_TYPE,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators.changes import (
    EVENT_SORT_COLUMNS,
    CHANGE_LOG,
    EVENT_OUTCOMES,
    apply_events,
    to_events,
)
from tallyhouse.operators.documents import validate_documents
from tallyhouse.operators.extraction import (
    READ_ERROR_MESSAGE,
    RESPONSE_CACHE,
    Extractor,
    resolve_responses,
)
from tallyhouse.operators.loading import (
    LOAD_OUTCOMES,
    Batch,
    append_batch,
    checked_batch,
)
from tallyhouse.operators.outcomes import ORDER_BY_ARRIVAL
from tallyhouse.sources.folders import (
    PendingFiles,
    describe_files,
    list_tree,
    classify_files,
)
from tallyhouse.sources.tables import Tables, TableStore
from tallyhouse.streaming.feeds import make_idempotent_batch_writer, start
from tallyhouse.workspace import materialize, scratch_scope

# A file's fingerprint at validation time, used to detect and revalidate replaced files.
FILE_STATE = {
    "content_sha256": TEXT_TYPE,
    "size_bytes": ID_TYPE,
    "modified_at": TIMESTAMP_TYPE,
}

FILE_LEDGER = Table.of(
    "file_ledger",
    upsert_key=("file_path",),
    file_path=TEXT_TYPE,
    vendor=TEXT_TYPE,
    doc_type=TEXT_TYPE,
    verdict=TEXT_TYPE,
    doc_no=TEXT_TYPE,
    po=TEXT_TYPE,
    total=MONEY_TYPE,
    lines_seen="int",
    **FILE_STATE,
)


def load_continuously(
    responses: DataFrame,
    store: TableStore,
    checkpoint: str,
    mappings: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of parser responses, storing the first valid occurrence of each document."""
    return load_checked(
        validate_documents(responses, mappings=mappings), store, checkpoint, every
    )


def load_checked(
    files: DataFrame, store: TableStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Like ``load_continuously``, but for a stream of ``validate_documents`` output."""

    def prepare_batch(rows: DataFrame) -> Batch:
        return _drop_recorded_calls(
            checked_batch(rows, DOCUMENT_TYPES, ORDER_BY_ARRIVAL), store.latest()
        )

    process_batch = make_idempotent_batch_writer(
        store,
        checkpoint,
        prepare_batch,
        append_batch,
        [LOAD_OUTCOMES, *DOCUMENT_TABLES],
    )
    return start(
        store.spark, files.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def apply_changes(
    files: DataFrame,
    requests: DataFrame,
    store: TableStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply streams of ``validate_documents`` rows and ``delete_requests`` in time order, and log each change.

    Events are only ordered within a micro-batch, so the two streams should stay in sync.
    """
    prepare_batch = partial(
        checked_batch, kinds=DOCUMENT_TYPES, order=EVENT_SORT_COLUMNS
    )
    process_batch = make_idempotent_batch_writer(
        store,
        checkpoint,
        prepare_batch,
        apply_events,
        [CHANGE_LOG, EVENT_OUTCOMES, *DOCUMENT_TABLES],
    )
    return start(
        store.spark,
        to_events(files, requests).writeStream.foreachBatch(process_batch),
        checkpoint,
        every,
    )


def keep_ledger(
    files: DataFrame,
    store: TableStore,
    checkpoint: str,
    extractor: Extractor,
    mappings: DataFrame | None = None,
    every: str | None = None,
    waiting: Callable[[DataFrame], PendingFiles] = PendingFiles.of_table,
) -> StreamingQuery:
    """Validate a stream of files and upsert the results into ``FILE_LEDGER``.

    The stream needs ``file_path`` and ``content``, or whichever columns ``waiting`` expects.
    A file already in the ledger is revalidated only if its content has changed.
    """

    def get_pending_files(batch_df: DataFrame, ledger_df: DataFrame) -> PendingFiles:
        incoming = waiting(batch_df)
        unprocessed_df = incoming.catalog.join(
            ledger_df, ["file_path", "content_sha256"], "left_anti"
        )
        return replace(
            incoming, catalog=materialize(unprocessed_df.dropDuplicates(["file_path"]))
        )

    return _start_validation_stream(
        files, get_pending_files, store, checkpoint, extractor, mappings, every
    )


def keep_tree_ledger(
    listing: DataFrame,
    root: str,
    store: TableStore,
    checkpoint: str,
    extractor: Extractor,
    mappings: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``keep_ledger``, but for a stream of ``file_path`` values that refer to files under ``root``.

    A file is read only if its size or mtime differs from the ledger, so one validated while partially
    copied is revalidated. A temporarily unreadable file is retried the next time it is listed.
    """

    def get_pending_files(batch_df: DataFrame, ledger_df: DataFrame) -> PendingFiles:
        metadata_df = describe_files(
            classify_files(batch_df).select("file_path").distinct(), root
        )
        return PendingFiles.of_tree(
            metadata_df.join(
                ledger_df, ["file_path", "size_bytes", "modified_at"], "left_anti"
            ),
            root,
        )

    return _start_validation_stream(
        listing, get_pending_files, store, checkpoint, extractor, mappings, every
    )


def watch_tree(
    root: str,
    store: TableStore,
    checkpoint: str,
    extractor: Extractor,
    mappings: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``keep_tree_ledger`` on a growing directory tree, listing it again in every micro-batch."""
    trigger_stream = store.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return keep_tree_ledger(
        list_tree(trigger_stream, root),
        root,
        store,
        checkpoint,
        extractor,
        mappings,
        every,
    )


def _start_validation_stream(
    rows: DataFrame,
    get_pending_files: Callable[[DataFrame, DataFrame], PendingFiles],
    store: TableStore,
    checkpoint: str,
    extractor: Extractor,
    mappings: DataFrame | None,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            entries_df = _validate_files(
                get_pending_files(batch_df, store.latest().read(FILE_LEDGER)),
                store,
                extractor,
                mappings,
            )
            if not entries_df.isEmpty():
                store.update(lambda txn: txn.append({FILE_LEDGER: entries_df}))
        store.merge_small_folders([RESPONSE_CACHE])

    return start(
        store.spark, rows.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def _validate_files(
    files: PendingFiles,
    store: TableStore,
    extractor: Extractor,
    mappings: DataFrame | None,
) -> DataFrame:
    responses_df = resolve_responses(files, extractor, store, mappings).where(
        f"NOT parser_error <=> '{READ_ERROR_MESSAGE}'"
    )
    valid_only_cols = ("doc_no", "po", "total", "lines_seen")
    return materialize(
        validate_documents(responses_df, mappings=mappings).selectExpr(
            *(name for name in FILE_LEDGER.columns if name not in valid_only_cols),
            *(
                f"if(verdict = 'valid', {name}, NULL) AS {name}"
                for name in valid_only_cols
            ),
        )
    )


def _drop_recorded_calls(batch: Batch, tables: Tables) -> Batch:
    """Drop parser calls recorded by earlier batches. IDs increase, so a range filter prunes most of the history."""
    if not (batch.slots and tables.has(LOAD_OUTCOMES)):
        return batch
    in_id_range = F.col("parse_id").between(
        *batch.files.selectExpr("min(parse_id)", "max(parse_id)").first()
    )
    return replace(
        batch,
        files=batch.files.join(
            tables.read(LOAD_OUTCOMES).where(in_id_range), "parse_id", "left_anti"
        ),
    )
