"""Load documents into the four document tables atomically and exactly once."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    DOCUMENT_TYPES,
    ID_TYPE,
    TIMESTAMP_TYPE,
    TEXT_TYPE,
    DocumentType,
    Table,
)
from tallyhouse.operators.documents import validate_documents
from tallyhouse.operators.extraction import Extractor, resolve_responses
from tallyhouse.operators.outcomes import (
    ORDER_BY_NAME,
    ORDER_BY_PATH,
    HAS_VALID_HEADER,
    assign_load_status,
    count_by_status,
)
from tallyhouse.operators.stored import (
    DOCUMENT_ID,
    aggregate,
    documents,
    sort_by_po,
    union_all,
)
from tallyhouse.sources.folders import PendingFiles
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

LOAD_OUTCOMES = Table.of(
    "load_outcomes",
    parse_id=ID_TYPE,
    file_path=TEXT_TYPE,
    vendor=TEXT_TYPE,
    doc_type=TEXT_TYPE,
    source_file=TEXT_TYPE,
    content_sha256=TEXT_TYPE,
    answer_from=TEXT_TYPE,
    doc_no=TEXT_TYPE,
    doc_id=ID_TYPE,
    status=TEXT_TYPE,
    reason=TEXT_TYPE,
    lines_seen="int",
    lines_stored="int",
    missing_fields=TEXT_TYPE,
    bad_fields=TEXT_TYPE,
    first_bad_line="int",
    loaded_at=TIMESTAMP_TYPE,
)


@dataclass(frozen=True)
class Batch:
    """Validated, typed files that have not yet been deduplicated against stored documents.

    Each row has a unique ``slot`` less than ``slots``, and no file has more than ``longest`` lines. IDs
    are computed from these values, so assigning them needs no shuffle and is stable across task retries.
    """

    files: DataFrame
    kinds: Sequence[DocumentType]
    order: Sequence[str]
    slots: int
    longest: int

    def where(self, condition: str) -> Batch:
        """Return this batch with its files filtered by a SQL condition."""
        return replace(self, files=self.files.where(condition))


def prepare_batch(
    answers: DataFrame,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    order: Sequence[str] = ORDER_BY_NAME,
    mappings: DataFrame | None = None,
) -> Batch:
    """Validate parser responses and materialize their mapped fields, so a load reads them only once."""
    return checked_batch(validate_documents(answers, kinds, mappings), kinds, order)


def checked_batch(
    checked: DataFrame, kinds: Sequence[DocumentType], order: Sequence[str]
) -> Batch:
    """Build a batch from the output of ``validate_documents``."""
    files = materialize(
        checked.selectExpr(
            "* EXCEPT (repeated_lines)",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS place",
        )
    )
    num_partitions, max_partition_rows, max_lines = files.selectExpr(
        "coalesce(max(part) + 1, 0)",
        "coalesce(max(place) + 1, 0)",
        "coalesce(max(lines_seen), 0)",
    ).first()
    indexed_files = files.selectExpr(
        "* EXCEPT (part, place)", f"place * {num_partitions} + part AS slot"
    )
    return Batch(
        indexed_files, kinds, order, num_partitions * max_partition_rows, max_lines
    )


def record_outcomes(change: Transaction, batch: Batch) -> DataFrame:
    """Assign each file a load status against the transaction's current state, and write the outcomes."""
    files_with_status = assign_load_status(
        batch.files, documents(change.result(), batch.kinds), batch.order
    )
    return change.append({LOAD_OUTCOMES: with_new_ids(change, files_with_status)}).read(
        LOAD_OUTCOMES
    )


def with_new_ids(change: Transaction, files_with_status: DataFrame) -> DataFrame:
    """Add ``loaded_at`` to files with a ``slot`` and a ``status``, and a ``doc_id`` to those to be stored."""
    first_id = change.notes.get("last_doc_id", 0) + 1
    return files_with_status.selectExpr(
        "*",
        f"if(status = 'stored', {first_id}L + slot, NULL) AS doc_id",
        f"TIMESTAMP '{datetime.now(timezone.utc).isoformat()}' AS loaded_at",
    )


def build_new_rows(
    change: Transaction, batch: Batch, outcomes: DataFrame
) -> dict[Table, DataFrame]:
    """Build the summary and line rows for files whose status in ``outcomes`` is ``stored``."""
    first_id = change.notes.get("last_doc_id", 0) + 1
    line_id_expr = (
        f"{change.notes.get('last_line_id', 0)}L + slot * {batch.longest} + line_pos"
    )
    stored_outcomes = outcomes.where("status = 'stored'").selectExpr(
        "doc_id", f"doc_id - {first_id}L AS slot", "loaded_at AS ingested_at"
    )
    rows_by_table = {}
    for doc_type in batch.kinds:
        valid_files = batch.files.where(
            f"doc_type = '{doc_type.name}' AND verdict = 'valid'"
        )
        new_docs = valid_files.join(
            stored_outcomes.withColumnRenamed("doc_id", doc_type.doc_id), "slot"
        )
        line_items = new_docs.selectExpr(doc_type.doc_id, "po", "slot", "inline(lines)")
        rows_by_table[doc_type.summary] = sort_by_po(new_docs)
        rows_by_table[doc_type.lines] = sort_by_po(
            line_items.selectExpr("*", f"{line_id_expr} AS {doc_type.line_id}")
        )
    return rows_by_table


def append_batch(change: Transaction, batch: Batch) -> None:
    """Append a batch's outcomes, summaries and lines within the transaction."""
    if batch.slots:
        store_documents(change, batch, record_outcomes(change, batch))


def store_documents(change: Transaction, batch: Batch, outcomes: DataFrame) -> None:
    """Append the rows from ``build_new_rows`` and advance the ID counters past the batch's range."""
    change.append(build_new_rows(change, batch, outcomes))
    for counter, ids_per_slot in {
        "last_doc_id": 1,
        "last_line_id": batch.longest,
    }.items():
        change.notes[counter] = (
            change.notes.get(counter, 0) + batch.slots * ids_per_slot
        )


def load_batch(store: TableStore, batch: Batch) -> Tables:
    """Store each new, valid document once, and return the rows that this load added.

    Summaries, lines and outcomes are committed atomically, so a load is safe to rerun, interrupt
    or run concurrently with other loads. On a commit conflict, it recomputes statuses from its
    validated files without rereading the responses.
    """
    added = store.update(lambda change: append_batch(change, batch))
    if log.isEnabledFor(logging.INFO):
        log.info("files per status: %s", count_by_status(added.read(LOAD_OUTCOMES)))
    return added


def load_documents(
    store: TableStore,
    answers: DataFrame,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    order: Sequence[str] = ORDER_BY_NAME,
    mappings: DataFrame | None = None,
) -> Tables:
    """Validate and load parser responses by running ``prepare_batch``, then ``load_batch``."""
    with scratch_scope():
        return load_batch(store, prepare_batch(answers, kinds, order, mappings))


def load_files(
    store: TableStore,
    files: PendingFiles,
    extractor: Extractor,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    mappings: DataFrame | None = None,
    history: DataFrame | None = None,
) -> Tables:
    """Load pending files, parsing only those with no reusable response, and return the rows added."""
    with scratch_scope():
        responses = resolve_responses(files, extractor, store, mappings, history)
        return load_documents(store, responses, kinds, ORDER_BY_PATH, mappings)


def backfill_from_duplicates(change: Transaction, batch: Batch) -> DataFrame:
    """Backfill null ``on_request`` columns of stored documents from duplicate files in the batch.

    Values come from the document's first duplicate with exactly the same PO and total. No other
    columns change. Returns the ``doc_type`` and ``doc_id`` of the updated documents.
    """
    tables, backfilled_ids = change.result(), []
    for doc_type in batch.kinds:
        column_names = [field.name for field in doc_type.summary.on_request]
        join_key = ["vendor", doc_type.number, "po", "total"]
        candidates = aggregate(
            batch.files.where(f"doc_type = '{doc_type.name}' AND {HAS_VALID_HEADER}"),
            join_key,
            offer=f"min_by(struct({', '.join(column_names)}), struct({', '.join(batch.order)}))",
        )
        can_backfill = " OR ".join(
            f"({name} IS NULL AND offer.{name} IS NOT NULL)" for name in column_names
        )
        existing_docs = tables.read(doc_type.summary)
        updates = materialize(
            existing_docs.join(candidates, join_key)
            .where(can_backfill)
            .select(doc_type.doc_id, "offer")
        )
        if not updates.isEmpty():
            backfill_exprs = {
                name: F.coalesce(name, f"offer.{name}") for name in column_names
            }
            merged_docs = existing_docs.join(
                updates, doc_type.doc_id, "left"
            ).withColumns(backfill_exprs)
            change.replace({doc_type.summary: sort_by_po(merged_docs)})
        backfilled_ids.append(
            updates.selectExpr(
                f"'{doc_type.name}' AS doc_type", f"{doc_type.doc_id} AS doc_id"
            )
        )
    return union_all(backfilled_ids)


def load_and_backfill(
    store: TableStore, answers: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Load responses whose ``mappings`` populate extra columns, and backfill those on existing documents.

    Both run in one transaction. Returns the affected documents, with ``action`` set to ``added`` or ``filled``.
    """
    batch = prepare_batch(answers, mappings=mappings)
    backfill_attempts = []

    def backfill_and_append(change: Transaction) -> None:
        backfill_attempts.append(backfill_from_duplicates(change, batch))
        append_batch(change, batch)

    outcomes = store.update(backfill_and_append).read(LOAD_OUTCOMES)
    actions = union_all(
        [
            outcomes.where("status = 'stored'").selectExpr(
                *DOCUMENT_ID, "'added' AS action"
            ),
            backfill_attempts[-1].selectExpr(*DOCUMENT_ID, "'filled' AS action"),
        ]
    )
    return documents(store.latest()).join(actions, DOCUMENT_ID)


def get_final_outcomes(tables: Tables) -> DataFrame:
    """Return one outcome per file, preferring the load that stored it, then the earliest that could read it."""
    sort_key = "struct(status != 'stored', reason <=> 'unreadable', loaded_at)"
    final_outcome_expr = (
        f"min_by(struct({', '.join(LOAD_OUTCOMES.columns)}), {sort_key})"
    )
    file_key = ["parse_id", "file_path", "content_sha256"]
    return aggregate(
        tables.read(LOAD_OUTCOMES), file_key, final=final_outcome_expr
    ).select("final.*")
