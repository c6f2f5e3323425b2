"""Jobs that initialize, repair, replicate and export the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.model import (
    DELETE_REQUESTS,
    DOCUMENT_KEY,
    DOCUMENT_TABLES,
    DOCUMENT_TYPES,
    FIELD_MAPPINGS,
    ID_TYPE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators import arranging, loading, maintenance, remapping
from tallyhouse.operators.stored import (
    aggregate,
    read_documents_with_metrics,
    union_all,
)
from tallyhouse.plans.inputs import read_vendor_mappings, read_parser_responses
from tallyhouse.sources import deliveries, exports
from tallyhouse.sources.tables import Transaction, Tables, TableStore, open_tables

HELD_BACK_LINES = Table.of(
    "held_back_lines",
    doc_type=TEXT_TYPE,
    line_id=ID_TYPE,
    doc_id=ID_TYPE,
    po=TEXT_TYPE,
    line_no="int",
    extension=MONEY_TYPE,
)


def compact_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_file_rows: int = arranging.MAX_FILE_ROWS,
) -> DataFrame:
    """Compact the data written by loads and deletes into files clustered by PO, and summarize them.

    To compact an existing store, pass it as both ``source`` and ``output``.
    """
    store = maintenance.clone_tables(open_tables(spark, source), output)
    arranging.cluster_by_po(store, max_file_rows)
    return arranging.describe_runs(store.latest())


def index_store_by_po(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Cluster a store by PO before and after a load, and report the rows scanned per PO lookup."""
    store = maintenance.clone_tables(open_tables(spark, source), output)
    arranging.cluster_by_po(store)
    loading.load_documents(
        store,
        read_parser_responses(spark, source),
        mappings=read_vendor_mappings(spark, mappings),
    )
    arranging.cluster_by_po(store)
    return arranging.compute_lookup_costs(store.latest())


def cascade_delete(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete the requested documents and their lines, and count the deleted and remaining rows."""
    tables = open_tables(spark, source)
    store = maintenance.clone_tables(tables, output)
    requests_df = tables.read(DELETE_REQUESTS)
    attempts = []
    store.update(
        lambda txn: attempts.append(
            (txn.base, maintenance.delete_documents(txn, requests_df))
        )
    )
    deleted_df = maintenance.with_line_counts(*attempts[-1]).selectExpr(
        "doc_type", "vendor", "line_count AS lines_gone"
    )
    return aggregate(
        union_all(
            [deleted_df, read_documents_with_metrics(store.latest(), "line_count")]
        ),
        ["doc_type", "vendor"],
        documents_deleted="count(lines_gone)",
        lines_deleted="coalesce(sum(lines_gone), 0)",
        documents_left="count(doc_id)",
        lines_left="coalesce(sum(line_count), 0)",
        total_left="coalesce(sum(total), 0)",
    )


def replace_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Delete the requested documents and load pending responses in one transaction, and return the changes."""
    tables = open_tables(spark, source)
    store = maintenance.clone_tables(tables, output)
    requests_df = tables.read(DELETE_REQUESTS)
    initial_snapshot = store.latest()
    batch = loading.prepare_batch(
        read_parser_responses(spark, source),
        mappings=read_vendor_mappings(spark, mappings),
    )

    def delete_and_append(txn: Transaction) -> None:
        maintenance.delete_documents(txn, requests_df)
        loading.append_batch(txn, batch)

    store.update(delete_and_append)
    old_df = _get_requested_with_line_counts(initial_snapshot, requests_df).selectExpr(
        *DOCUMENT_KEY, "po AS old_po", "total AS old_total", "line_count AS old_lines"
    )
    new_df = _get_requested_with_line_counts(store.latest(), requests_df).selectExpr(
        *DOCUMENT_KEY,
        "source_file AS new_source_file",
        "po AS new_po",
        "total AS new_total",
        "line_count AS new_lines",
    )
    return old_df.join(new_df, DOCUMENT_KEY, "left").selectExpr(
        *DOCUMENT_KEY,
        "if(new_po IS NULL, 'removed', 'replaced') AS action",
        f"* EXCEPT ({', '.join(DOCUMENT_KEY)})",
    )


def repair_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Repair a store by reprocessing its loaded responses with new mappings, and return the changes.

    Uses ``field_mappings`` unless ``mappings`` points to another table.
    """
    tables = open_tables(spark, source)
    store = maintenance.clone_tables(tables, output)
    mappings_df = read_vendor_mappings(spark, mappings)
    return remapping.remap_documents(
        store,
        read_parser_responses(spark, source),
        mappings_df or tables.read(FIELD_MAPPINGS),
    )


def remap_loaded_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a new store with the standard layout, repair it using ``field_mappings``, and return all repairs."""
    store = maintenance.clone_tables(open_tables(spark, source), output)
    if not store.latest().has(loading.LOAD_OUTCOMES):
        loading.load_documents(store, read_parser_responses(spark, source))
    repair_documents(spark, source, store.root)
    return store.latest().read(remapping.REPAIRS)


def export_validated(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "csv",
    line_columns: Mapping[str, str] = exports.LINE_COLUMNS,
    header_columns: Mapping[str, str] = exports.HEADER_COLUMNS,
    scale: int = 2,
) -> DataFrame:
    """Export the invoices of matched POs for the business system, and read the lines back."""
    tables = open_tables(spark, source)
    root = TableStore(spark, output).root
    return exports.export_matched(
        tables, root, file_format, line_columns, header_columns, scale
    )


def feed_business_system(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    receiver: deliveries.Receiver | None = None,
    line_columns: Mapping[str, str] = exports.LINE_COLUMNS,
    header_columns: Mapping[str, str] = exports.HEADER_COLUMNS,
    scale: int = 2,
    max_calls: int | None = None,
    cutoffs: Sequence[str] = ("2025-01-01", "2025-07-01"),
    retries: int = 0,
) -> DataFrame:
    """Send each validated invoice to the business system once, and return the delivery ledger.

    Runs once per cutoff date on the documents loaded before it, then once on all documents. On an existing
    ledger, the latest run sends only new invoices; ``retries`` additional runs then resend the
    rejected ones. Without a ``receiver`` this is a dry run, with a separate ledger in
    ``<output>/rehearsal`` so that nothing is marked as delivered for the real receiver.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, output)
    if not receiver:
        receiver = deliveries.make_dry_run_receiver(header_columns, line_columns)
        store = TableStore(spark, f"{store.root}/rehearsal")
    feed = deliveries.DeliveryFeed(
        receiver, header_columns, line_columns, scale, max_calls
    )
    last_completed_run = deliveries.last_run(store)
    for run_no, cutoff in list(enumerate(cutoffs, start=1))[last_completed_run:]:
        feed.run(store, tables, run_no, f"ingested_at < {utc_midnight(cutoff)}")
    latest_run = max(last_completed_run, len(cutoffs) + 1)
    for run_no in range(latest_run, latest_run + retries + 1):
        feed.run(store, tables, run_no)
    return (
        store.latest()
        .read(deliveries.DELIVERIES)
        .drop("last_run", "reference", "refusal")
    )


def _get_requested_with_line_counts(
    tables: Tables, requests_df: DataFrame
) -> DataFrame:
    """Return the documents referenced by ``requests_df``, with their line counts."""
    return maintenance.with_line_counts(
        tables, maintenance.get_requested_documents(tables, requests_df)
    )
