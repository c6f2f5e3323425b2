"""Reprocess documents that were loaded before their vendor's field mappings existed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import (
    DOCUMENT_KEY,
    DOCUMENT_TYPES,
    ID_TYPE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    TEXT_TYPE,
    DocumentType,
    Table,
)
from tallyhouse.operators.layout import with_path_overrides
from tallyhouse.operators.loading import (
    LOAD_OUTCOMES,
    Batch,
    append_batch,
    prepare_batch,
)
from tallyhouse.operators.maintenance import remove_documents
from tallyhouse.operators.stored import (
    DOCUMENT_ID,
    aggregate,
    read_documents_with_metrics,
    union_all,
)
from tallyhouse.sources.data_files import KeyFilter
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.workspace import materialize, scratch_scope

# The latest repair of each document.
REPAIRS = Table.of(
    "repairs",
    upsert_key=tuple(DOCUMENT_KEY),
    doc_type=TEXT_TYPE,
    vendor=TEXT_TYPE,
    doc_no=TEXT_TYPE,
    action=TEXT_TYPE,
    changed_fields=TEXT_TYPE,
    source_file=TEXT_TYPE,
    po=TEXT_TYPE,
    total=MONEY_TYPE,
    line_count=ID_TYPE,
    line_total=MONEY_SUM_TYPE,
)


def remap_documents(
    store: TableStore, responses: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Update the store as if ``responses`` had been loaded with ``mappings``, and return the changed documents.

    Only responses from vendors with mappings are reprocessed, and the parser is not called. A document
    loaded from one of them is ``removed`` if no response produces it any more, or ``updated`` with a new id
    if its content has changed. Documents that have become loadable are ``added``. All other documents are
    unchanged, and the changes are committed in the same transaction as the report.
    """
    affected_responses = (
        with_path_overrides(responses, mappings)
        .where("own_paths IS NOT NULL")
        .drop("own_paths")
    )

    def repair(txn: Transaction) -> None:
        stored_files = txn.base.read(LOAD_OUTCOMES).where("status = 'stored'")
        loaded_ids = materialize(
            stored_files.join(batch.files, "parse_id", "left_semi").select(*DOCUMENT_ID)
        )
        stale = materialize(
            union_all(
                _find_stale_documents(txn.base, doc_type, loaded_ids, batch)
                for doc_type in DOCUMENT_TYPES
            )
        )
        remove_documents(txn, stale)
        after_removal = txn.result()
        append_batch(txn, batch)
        added = read_documents_with_metrics(
            txn.result().since(after_removal), "line_count", "line_total"
        )
        action_sql = "CASE WHEN old_id IS NULL THEN 'added' WHEN doc_id IS NULL THEN 'removed' ELSE 'updated' END"
        report = stale.withColumnRenamed("doc_id", "old_id").join(
            added, DOCUMENT_KEY, "full"
        )
        txn.append({REPAIRS: report.selectExpr("*", f"{action_sql} AS action")})

    with scratch_scope():
        batch = prepare_batch(affected_responses, mappings=mappings)
        return store.update(repair).read(REPAIRS)


def _find_stale_documents(
    tables: Tables, doc_type: DocumentType, loaded_ids: DataFrame, batch: Batch
) -> DataFrame:
    """Return documents in ``loaded_ids`` that have no valid file in the batch, or differ from the first one."""
    type_filter = f"doc_type = '{doc_type.name}'"
    header_columns = [
        field.name for field in doc_type.summary.mapped + doc_type.summary.on_request
    ] + ["source_file"]
    line_struct = f"struct({', '.join(f'line.{field.name} AS {field.name}' for field in doc_type.lines.mapped)})"

    def fingerprint_sql(lines_column: str) -> str:
        """Build a struct of the header fields and a hash of the sorted lines.

        Sorting makes the lines compare as a multiset, and hashing keeps the shuffle small.
        """
        lines_json = f"to_json(sort_array(transform(coalesce({lines_column}, array()), line -> {line_struct})))"
        return f"struct({', '.join(header_columns)}, sha2({lines_json}, 256) AS lines)"

    remapped = aggregate(
        batch.files.where(f"{type_filter} AND verdict = 'valid'").selectExpr(
            "*", f"{fingerprint_sql('lines')} AS described"
        ),
        DOCUMENT_KEY,
        new=f"min_by(described, struct({', '.join(batch.order)}))",
    )
    id_filter = KeyFilter(
        loaded_ids.where(type_filter).selectExpr(f"doc_id AS {doc_type.doc_id}")
    )
    lines = aggregate(
        id_filter.pick(tables.read(doc_type.lines)),
        [doc_type.doc_id],
        items="collect_list(struct(*))",
    )
    existing = id_filter.pick(tables.read(doc_type.summary)).join(
        lines, doc_type.doc_id, "left"
    )
    existing = existing.selectExpr(
        f"'{doc_type.name}' AS doc_type",
        "vendor",
        f"{doc_type.number} AS doc_no",
        f"{doc_type.doc_id} AS doc_id",
        f"{fingerprint_sql('items')} AS old",
    )
    diffs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted([*header_columns, "lines"])
    )
    return (
        existing.join(remapped, DOCUMENT_KEY, "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "doc_id",
            f"if(new IS NULL, NULL, concat_ws(',', {diffs})) AS changed_fields",
        )
        .where("NOT changed_fields <=> ''")
    )
