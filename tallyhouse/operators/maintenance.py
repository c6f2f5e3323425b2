"""Initialize the four document tables in a store, and delete documents from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.model import DOCUMENT_KEY, DOCUMENT_TYPES, DocumentType
from tallyhouse.operators.stored import (
    documents,
    lines,
    sort_by_po,
    union_all,
    with_line_metrics,
)
from tallyhouse.sources.data_files import KeyFilter, remove_rows
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.workspace import materialize


def clone_tables(
    source: Tables,
    output_path: str | None = None,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
) -> TableStore:
    """Return the store at ``output_path``, shallow-cloning any missing document tables from ``source``.

    A clone shares the source's files until its table is rewritten, so creating it copies no
    data. The source is never modified, and files added to it later are not visible to the clone.
    """

    def clone_missing(txn: Transaction) -> None:
        missing_types = _get_types_to_copy(source, txn, kinds)
        txn.folders.update(
            {
                t.name: source.pinned_paths(t)
                for doc_type in missing_types
                for t in doc_type.tables
            }
        )
        _reserve_ids(txn, missing_types)

    store = TableStore(source.spark, output_path)
    store.update(clone_missing)
    return store


def copy_tables(source: Tables, output_path: str | None = None) -> TableStore:
    """Like ``clone_tables``, but make a deep copy. A missing required value aborts the whole copy."""

    def copy_missing(txn: Transaction) -> None:
        missing_types = _get_types_to_copy(source, txn, DOCUMENT_TYPES)
        txn.replace(
            {
                t: sort_by_po(source.read(t))
                for doc_type in missing_types
                for t in doc_type.tables
            }
        )
        _reserve_ids(txn, missing_types)

    store = TableStore(source.spark, output_path)
    store.update(copy_missing)
    return store


def get_requested_documents(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the stored documents that match ``requests`` on (doc_type, vendor, doc_no).

    The result is materialized so Spark knows its size and, if small, can broadcast it in joins with large tables.
    """
    keys = requests.select(*DOCUMENT_KEY).distinct()
    requested_docs = (
        KeyFilter(requests.select("doc_no"))
        .narrow(documents(tables))
        .join(keys, DOCUMENT_KEY)
    )
    return materialize(
        requested_docs.select(*DOCUMENT_KEY, "doc_id", "po", "total", "source_file")
    )


def with_line_counts(tables: Tables, docs: DataFrame) -> DataFrame:
    """Add ``line_count`` to a subset of the stored documents."""
    return with_line_metrics(
        docs, KeyFilter(docs.select("doc_id")).pick(lines(tables)), "line_count"
    )


def delete_documents(txn: Transaction, requests: DataFrame) -> DataFrame:
    """Delete the documents that match ``requests``, along with their lines, and return those documents."""
    docs_to_delete = get_requested_documents(txn.result(), requests)
    remove_documents(txn, docs_to_delete)
    return docs_to_delete


def remove_documents(txn: Transaction, docs_to_delete: DataFrame) -> None:
    """Delete documents and their lines by ``doc_type`` and ``doc_id``.

    Only files containing matching rows are rewritten. Existing orphaned lines are kept, and deleted IDs
    are never reused.
    """
    filters_by_table = {}
    for doc_type in DOCUMENT_TYPES:
        id_filter = KeyFilter(
            docs_to_delete.where(f"doc_type = '{doc_type.name}'").selectExpr(
                f"doc_id AS {doc_type.doc_id}"
            )
        )
        filters_by_table |= dict.fromkeys(doc_type.tables, id_filter)
    remove_rows(txn, filters_by_table)


def _get_types_to_copy(
    source: Tables, txn: Transaction, kinds: Sequence[DocumentType]
) -> list[DocumentType]:
    """Return the document types in ``source`` that the target lacks. The source may be empty, as on the initial load."""
    return [k for k in kinds if source.has(k.summary) and not txn.base.has(k.summary)]


def _reserve_ids(txn: Transaction, kinds: Sequence[DocumentType]) -> None:
    """Advance the ID counters past all copied IDs, including parent IDs referenced by orphaned lines."""
    if not kinds:
        return
    tables = txn.result()
    ids = union_all([lines(tables, kinds), documents(tables, kinds).select("doc_id")])
    max_ids = ids.selectExpr(
        "max(doc_id) AS last_doc_id", "max(line_id) AS last_line_id"
    ).first()
    for counter, value in max_ids.asDict().items():
        txn.notes[counter] = max(value or 0, txn.notes.get(counter, 0))
