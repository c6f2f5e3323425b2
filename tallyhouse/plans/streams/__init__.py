"""Jobs that stream all available source rows and return the resulting table.

Stored tables and order-sensitive rows are replayed; otherwise the stream watches the source's
files. When rerun with the same ``output``, a job resumes from its checkpoint and processes new
data from added or replaced files. ``tallyhouse.streaming`` runs the same logic on live feeds.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    DELETE_REQUESTS,
    DOCUMENT_KEY,
    DOCUMENT_TYPES,
    DROP_FILES,
    ORDER_KEY,
    PARSED_FILES,
    PO_KEY,
)
from tallyhouse.operators.changes import CHANGE_LOG
from tallyhouse.operators.documents import validate_documents
from tallyhouse.operators.extraction import Extractor
from tallyhouse.operators.maintenance import clone_tables
from tallyhouse.operators.statements import read_statement_lines
from tallyhouse.operators.stored import documents, lines, with_line_metrics
from tallyhouse.plans.inputs import (
    in_drop_files,
    read_vendor_mappings,
    read_parser_responses,
    read_summaries,
)
from tallyhouse.sources.folders import listed_in, parquet_catalog
from tallyhouse.sources.parsers import DEFAULT_TIMEOUT_SECONDS, Parser, embedded_answer
from tallyhouse.sources.tables import TableStore, open_tables
from tallyhouse.streaming import intake, orders, parser_calls
from tallyhouse.streaming.feeds import stream_changed_files, replay_history
from tallyhouse.workspace import materialize, scratch_scope


def stream_ingest_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    mappings: str | None = None,
) -> DataFrame:
    """Load parser responses in arrival order, and return all documents inserted since the stream first started."""
    store = clone_tables(open_tables(spark, source), output)
    store.update(
        lambda txn: txn.notes.setdefault(
            "streamed_after_doc_id", txn.notes.get("last_doc_id", 0)
        )
    )
    # Raw responses may contain bank details, so only their validated, mapped fields are staged.
    validated_df = validate_documents(
        read_parser_responses(spark, source),
        mappings=read_vendor_mappings(spark, mappings),
    )
    with scratch_scope():
        job = partial(intake.load_checked, store=store)
        replay_history(
            [materialize(validated_df)],
            "parsed_at",
            _get_checkpoint_path(store, "documents"),
            job,
            batches,
        )
    tables = store.latest()
    metrics = ("line_count", "line_total")
    inserted_filter = f"doc_id > {tables.notes['streamed_after_doc_id']}L"
    return with_line_metrics(
        documents(tables).where(inserted_filter),
        lines(tables).where(inserted_filter),
        *metrics,
    ).select(*DOCUMENT_KEY, "source_file", "po", "total", *metrics)


def stream_document_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    mappings: str | None = None,
) -> DataFrame:
    """Apply parser responses and delete requests to the store in arrival order, and return the change log."""
    tables = open_tables(spark, source)
    store = clone_tables(tables, output)
    validated_df = validate_documents(
        read_parser_responses(spark, source),
        mappings=read_vendor_mappings(spark, mappings),
    )
    feeds = [
        validated_df.selectExpr("*", "parsed_at AS arrived_at"),
        tables.read(DELETE_REQUESTS).selectExpr("*", "requested_at AS arrived_at"),
    ]
    replay_history(
        feeds,
        "arrived_at",
        _get_checkpoint_path(store, "changes"),
        partial(intake.apply_changes, store=store),
        batches,
    )
    return store.latest().read(CHANGE_LOG)


def stream_drop_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tree: str | None = None,
    parser: Parser = embedded_answer,
    max_calls: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    mappings: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Parse and validate each new or replaced file, and return the ledger showing which can be loaded.

    Given a ``manifest`` of the tree, the stream watches that table instead of listing directories.
    """
    store = TableStore(spark, output)
    extractor = Extractor(parser, max_calls, timeout)
    mappings_df = read_vendor_mappings(spark, mappings)
    ledger_kwargs = {"store": store, "extractor": extractor, "mappings": mappings_df}
    if manifest:
        job = partial(intake.keep_tree_ledger, root=tree, **ledger_kwargs)
        list_files = partial(listed_in, root=tree)
        stream_changed_files(
            spark,
            [str(manifest)],
            "file_path string",
            list_files,
            _get_checkpoint_path(store, "manifest_ledger"),
            job,
        )
    elif tree:
        intake.watch_tree(
            tree, checkpoint=_get_checkpoint_path(store, "tree_ledger"), **ledger_kwargs
        ).awaitTermination()
    else:
        tables = open_tables(spark, source)
        checkpoint_path = _get_checkpoint_path(store, "file_ledger")
        job = partial(
            intake.keep_ledger, waiting=partial(in_drop_files, tables), **ledger_kwargs
        )
        stream_changed_files(
            spark,
            tables.paths(DROP_FILES),
            DROP_FILES.schema,
            parquet_catalog,
            checkpoint_path,
            job,
        )
    return store.latest().read(intake.FILE_LEDGER).drop(*intake.FILE_STATE)


def stream_parser_health(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track daily parser failures and latency, and flag unhealthy days."""
    store = TableStore(spark, output)
    paths = open_tables(spark, source).paths(PARSED_FILES)
    job = partial(parser_calls.track_health, store=store)
    stream_changed_files(
        spark,
        paths,
        PARSED_FILES.schema,
        parser_calls.decoded_calls,
        _get_checkpoint_path(store, "health"),
        job,
    )
    return store.latest().read(parser_calls.PARSER_HEALTH)


def stream_repeat_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the file contents with more than one paid parser call."""
    store = TableStore(spark, output)
    paths = open_tables(spark, source).paths(PARSED_FILES)
    job = partial(parser_calls.track_repeats, store=store)
    stream_changed_files(
        spark,
        paths,
        PARSED_FILES.schema,
        parser_calls.paid_calls,
        _get_checkpoint_path(store, "repeats"),
        job,
    )
    return store.latest().read(parser_calls.REPEAT_UPLOADS)


def stream_reconcile_orders(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 1
) -> DataFrame:
    """Update each PO's three-way match as documents and statement lines arrive."""
    store, (invoices_df, oas_df) = TableStore(spark, output), read_summaries(
        spark, source
    )
    statement_lines_df = read_statement_lines(open_tables(spark, source))
    feeds = [
        invoices_df.select("invoice_id", *PO_KEY, "total", "currency", "ingested_at"),
        oas_df.select("oa_id", *PO_KEY, "total", "ship_date", "ingested_at"),
        statement_lines_df.selectExpr(
            "statement_line_id", *PO_KEY, "amount", "received_at AS ingested_at"
        ),
    ]
    job = partial(orders.track_order_status, store=store)
    replay_history(
        feeds, "ingested_at", _get_checkpoint_path(store, "order_status"), job, batches
    )
    return store.latest().read(orders.ORDER_STATUS)


def stream_match_invoices(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Match each invoice to its order's acknowledgement as soon as both have been loaded."""
    store = TableStore(spark, output)
    job = partial(orders.match_arrivals, store=store)
    replay_history(
        _read_arrivals(spark, source),
        "ingested_at",
        _get_checkpoint_path(store, "matches"),
        job,
        batches,
    )
    return store.latest().read(orders.INVOICE_MATCHES)


def stream_unbilled_orders(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Raise an alert for each acknowledged order that has no invoice 90 days after ingestion."""
    store = TableStore(spark, output)
    job = partial(orders.watch_unbilled, store=store)
    replay_history(
        _read_arrivals(spark, source),
        "ingested_at",
        _get_checkpoint_path(store, "unbilled"),
        job,
        batches,
    )
    orders.flush_unbilled_alerts(store)
    return store.latest().read(orders.UNBILLED_ALERTS)


def _get_checkpoint_path(store: TableStore, stream_name: str) -> str:
    return f"{store.root}/streams/{stream_name}"


def _read_arrivals(spark: SparkSession, source: str) -> list[DataFrame]:
    tables = open_tables(spark, source)
    return [
        tables.read(doc_type.summary).select(
            doc_type.doc_id, *ORDER_KEY, "po", "total", "ingested_at"
        )
        for doc_type in DOCUMENT_TYPES
    ]
