"""Jobs that load documents.

Each job loads into the table store at ``output``. A new store is initialized with a copy of the
source's stored tables; an existing one is appended to, so every job is safe to rerun.
"""

import math
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.model import (
    DOCUMENT_KEY,
    DOCUMENT_TABLES,
    DOCUMENT_TYPES,
    FIELD_MAPPINGS,
    INVOICE,
    MONEY_SUM_TYPE,
    OA,
    PARSED_FILES,
    PO_KEY,
    STATEMENT_LINES,
    DocumentType,
)
from tallyhouse.operators import loading, maintenance, review
from tallyhouse.operators.extraction import (
    CONTENT_KEY,
    RESPONSE_CACHE,
    Extractor,
    build_extraction_report,
)
from tallyhouse.operators.reconciliation import PO_STATUS, refresh_po_status
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.statements import STATEMENTS, load_statements
from tallyhouse.operators.stored import (
    aggregate,
    documents,
    read_documents_with_metrics,
    union_all,
)
from tallyhouse.plans.inputs import (
    read_vendor_mappings,
    read_parser_responses,
    get_pending_files,
)
from tallyhouse.sources.exports import export_matched
from tallyhouse.sources.folders import PendingFiles
from tallyhouse.sources.metering import ParserCallMeter
from tallyhouse.sources.parsers import DEFAULT_TIMEOUT_SECONDS, Parser, embedded_answer
from tallyhouse.sources.tables import Tables, TableStore, open_tables
from tallyhouse.workspace import run_concurrently


def ingest_invoices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load parsed invoices, skipping duplicates, and return the inserted summaries."""
    return _load_document_type(spark, source, output, INVOICE).read(INVOICE.summary)


def ingest_invoice_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load parsed invoices, skipping duplicates, and return the inserted lines."""
    return _get_lines_with_document_key(
        _load_document_type(spark, source, output, INVOICE), INVOICE
    )


def ingest_acknowledgements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load parsed acknowledgements, skipping duplicates, and return the inserted summaries."""
    return _load_document_type(spark, source, output, OA).read(OA.summary)


def ingest_acknowledgement_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load parsed acknowledgements, skipping duplicates, and return the inserted lines."""
    return _get_lines_with_document_key(
        _load_document_type(spark, source, output, OA), OA
    )


def ingest_drop_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tree: str | None = None,
    parser: Parser = embedded_answer,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    max_calls: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    mappings: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Parse, validate and load the pending files, and return the inserted documents.

    Files come from the ``tree`` directory or its ``manifest``, falling back to ``drop_files``. The standard
    layout applies unless ``mappings`` points to a Parquet table of vendor-specific field paths.
    """
    store = _prepare_target_store(spark, source, output)
    files = get_pending_files(spark, source, tree, manifest, kinds)
    extractor = Extractor(parser, max_calls, timeout)
    inserted = loading.load_files(
        store, files, extractor, kinds, read_vendor_mappings(spark, mappings)
    )
    metrics = ("line_count", "line_total")
    return read_documents_with_metrics(inserted, *metrics).select(
        *DOCUMENT_KEY, "po", "doc_date", "total", "source_file", *metrics
    )


def ingest_without_reparsing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tree: str | None = None,
    parser: Parser = embedded_answer,
    max_calls: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    mappings: str | None = None,
    cutoffs: Sequence[str] = ("2026-04-08",),
    manifest: str | None = None,
) -> DataFrame:
    """Load a directory tree incrementally, reusing cached responses, and report each file's response source.

    Runs once per cutoff date on the files modified before it, then once on all files. Responses are
    reused from both the store's cache and the source's ``parsed_files``, so none is paid for twice.
    """
    tables = open_tables(spark, source)
    store = _prepare_target_store(spark, source, output)
    files = get_pending_files(spark, source, tree, manifest)
    extractor = Extractor(parser, max_calls, timeout)
    load = partial(
        loading.load_files,
        mappings=read_vendor_mappings(spark, mappings),
        history=tables.read(PARSED_FILES) if tables.has(PARSED_FILES) else None,
    )
    batches = [
        files.where(f"modified_at < {utc_midnight(cutoff)}") for cutoff in cutoffs
    ] + [files]
    report_columns = (
        "file_path",
        "vendor",
        "doc_type",
        "answer_from",
        "doc_no",
        "status",
        "reason",
    )
    return union_all(
        load(store, batch, extractor)
        .read(loading.LOAD_OUTCOMES)
        .selectExpr(f"{run_no} AS run_no", *report_columns)
        for run_no, batch in enumerate(batches, start=1)
    )


def vendor_mappings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all vendors into the same tables, applying each vendor's ``field_mappings``."""
    mappings_df = open_tables(spark, source).read(FIELD_MAPPINGS)
    store = _prepare_target_store(spark, source, output)
    inserted = loading.load_documents(
        store, read_parser_responses(spark, source), mappings=mappings_df
    )
    metrics = ("line_count", "product_count", "qty_sum", "line_total", "max_net_price")
    return read_documents_with_metrics(inserted, *metrics).select(
        *DOCUMENT_KEY, "source_file", "po", "doc_date", "salesman", "total", *metrics
    )


def capture_extra_columns(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Load with mappings for freight and other unpopulated columns, and backfill them on stored documents.

    Uses ``field_mappings`` unless ``mappings`` points to another table.
    """
    mappings_df = read_vendor_mappings(spark, mappings) or open_tables(
        spark, source
    ).read(FIELD_MAPPINGS)
    changed_df = loading.load_and_backfill(
        _prepare_target_store(spark, source, output),
        read_parser_responses(spark, source),
        mappings_df,
    )
    extra_columns = dict.fromkeys(
        field.name
        for doc_type in DOCUMENT_TYPES
        for field in doc_type.summary.on_request
    )
    return changed_df.select(
        *DOCUMENT_KEY, "action", "source_file", "total", *extra_columns
    )


def incremental_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = ("2026-02-01", "2026-03-01"),
    mappings: str | None = None,
) -> DataFrame:
    """Load a backlog incrementally: once up to each cutoff date, then in full.

    Each run rereads the earlier files and inserts only new documents. Returns the inserted documents
    with the number of the run that loaded them.
    """
    store = _prepare_target_store(spark, source, output)
    responses_df = read_parser_responses(spark, source)
    backlog = loading.prepare_batch(
        responses_df, mappings=read_vendor_mappings(spark, mappings)
    )
    batches = [
        backlog.where(f"parsed_at < {utc_midnight(cutoff)}") for cutoff in cutoffs
    ] + [backlog]
    return union_all(
        read_documents_with_metrics(
            loading.load_batch(store, batch), "line_count"
        ).selectExpr(
            *DOCUMENT_KEY,
            f"{run_no} AS run_no",
            "source_file",
            "po",
            "total",
            "line_count",
        )
        for run_no, batch in enumerate(batches, start=1)
    )


def overlapping_ingest_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_until: str = "2026-03-01",
    second_from: str = "2026-02-01",
) -> DataFrame:
    """Run two concurrent loads over overlapping periods, and return the documents inserted by either."""
    store = _prepare_target_store(spark, source, output)
    responses_df = read_parser_responses(spark, source)
    initial_snapshot = store.latest()
    predicates = (
        f"parsed_at < {utc_midnight(first_until)}",
        f"parsed_at >= {utc_midnight(second_from)}",
    )
    run_concurrently(
        spark,
        (
            partial(loading.load_documents, store, responses_df.where(p))
            for p in predicates
        ),
    )
    return read_documents_with_metrics(
        store.latest().since(initial_snapshot), "line_count"
    ).select(*DOCUMENT_KEY, "source_file", "total", "line_count")


def resume_interrupted_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simulate a load failure between writing summaries and lines, then rerun the load.

    Returns the final metrics per document type and vendor, which should match an uninterrupted load.
    """
    store = _prepare_target_store(spark, source, output)
    initial_snapshot = store.latest()
    batch = loading.prepare_batch(read_parser_responses(spark, source))

    uncommitted_txn = store.begin()
    new_rows = loading.build_new_rows(
        uncommitted_txn, batch, loading.record_outcomes(uncommitted_txn, batch)
    )
    uncommitted_txn.append(
        {doc_type.summary: new_rows[doc_type.summary] for doc_type in DOCUMENT_TYPES}
    )

    reopened_store = TableStore(spark, store.root)
    loading.load_documents(reopened_store, read_parser_responses(spark, source))
    return aggregate(
        read_documents_with_metrics(
            reopened_store.latest(), "line_count", "line_total"
        ),
        ["doc_type", "vendor"],
        documents="count(*)",
        new_documents=f"count_if(doc_id > {initial_snapshot.notes['last_doc_id']}L)",
        total_sum="sum(total)",
        line_count="sum(line_count)",
        line_total=f"CAST(sum(line_total) AS {MONEY_SUM_TYPE})",
    )


def resume_interrupted_parsing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tree: str | None = None,
    parser: Parser = embedded_answer,
    max_calls: int = 16,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    manifest: str | None = None,
    stop_fraction: float = 0.25,
) -> DataFrame:
    """Simulate a crash during parsing, rerun the load, and report the paid parser calls per file.

    The first attempt's tasks are killed once ``stop_fraction`` of the distinct contents are parsed, so Spark logs
    worker crashes. ``paid_calls`` and ``answered_in`` come from a call log that the parser writes to
    the store, which must therefore be on a shared mount. An already loaded store runs only the second attempt.
    """
    store = _prepare_target_store(spark, source, output)
    files = get_pending_files(spark, source, tree, manifest)
    meter = ParserCallMeter(f"{store.root}/parser_record")
    stop_after = (
        0
        if store.latest().has(loading.LOAD_OUTCOMES)
        else math.ceil(stop_fraction * _count_parseable_contents(files, parser))
    )
    if not meter.has_given(stop_after):
        try:
            loading.load_files(
                store,
                files,
                Extractor(meter.metered(parser, 1, stop_after), max_calls, timeout),
            )
        except (Py4JJavaError, PySparkException):
            if not meter.has_given(stop_after):
                raise

    reopened_store = TableStore(spark, store.root)
    loading.load_files(
        reopened_store, files, Extractor(meter.metered(parser, 2), max_calls, timeout)
    )
    file_key_expr = "struct(file_path, content_sha256) AS file"
    outcomes_df = loading.get_final_outcomes(reopened_store.latest()).selectExpr(
        "*", file_key_expr
    )
    paid_calls_df = aggregate(
        meter.answers(spark),
        CONTENT_KEY,
        paid_calls="int(count(*))",
        answered_in="max(attempt)",
    )
    return join_per_key(
        outcomes_df.join(files.catalog.selectExpr(file_key_expr), "file"),
        paid_calls_df,
        CONTENT_KEY,
        "left",
    ).selectExpr(
        "file_path",
        *CONTENT_KEY,
        "coalesce(paid_calls, 0) AS paid_calls",
        "answered_in",
        "doc_no",
        "status",
        "reason",
    )


def ingest_and_reconcile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Load a batch, refresh the stored PO statuses, and return each affected PO's old and new status."""
    store = _prepare_target_store(spark, source, output)
    refresh_po_status(store)
    old_status_df = store.latest().read(PO_STATUS)
    inserted = loading.load_documents(
        store,
        read_parser_responses(spark, source),
        mappings=read_vendor_mappings(spark, mappings),
    )
    refresh_po_status(store)
    inserted_counts_df = aggregate(
        documents(inserted),
        PO_KEY,
        new_invoices="count_if(doc_type = 'invoice')",
        new_oas="count_if(doc_type = 'oa')",
    )
    new_status_df = store.latest().read(PO_STATUS)
    return inserted_counts_df.join(
        old_status_df.selectExpr(*PO_KEY, "status AS old_status"), PO_KEY, "left"
    ).join(
        new_status_df.selectExpr(
            *PO_KEY, "status AS new_status", "invoice_total", "oa_total"
        ),
        PO_KEY,
    )


def ingest_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load statement lines, skipping duplicates and quarantining invalid ones, and return the statements."""
    store = TableStore(spark, output)
    load_statements(store, open_tables(spark, source).read(STATEMENT_LINES))
    return store.latest().read(STATEMENTS)


def cross_validate_backlog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tree: str | None = None,
    parser: Parser = embedded_answer,
    max_calls: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    manifest: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline on one store: load, three-way match, report and export.

    Loads parser responses and then pending files, both using ``field_mappings``, followed by statements.
    Returns the status of each PO.
    """
    tables = open_tables(spark, source)
    store = _prepare_target_store(spark, source, output)
    mappings_df = tables.read(FIELD_MAPPINGS)
    extractor = Extractor(parser, max_calls, timeout)
    loading.load_documents(
        store, read_parser_responses(spark, source), mappings=mappings_df
    )
    loading.load_files(
        store,
        get_pending_files(spark, source, tree, manifest),
        extractor,
        mappings=mappings_df,
    )
    load_statements(store, tables.read(STATEMENT_LINES))
    store.update(review.write_review_tables)
    snapshot = store.latest()
    return review.build_po_overview(snapshot, export_matched(snapshot, store.root))


def _prepare_target_store(
    spark: SparkSession,
    source: str,
    output: str | None,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
) -> TableStore:
    store = maintenance.clone_tables(open_tables(spark, source), output, kinds)
    store.merge_small_folders([*DOCUMENT_TABLES, loading.LOAD_OUTCOMES, RESPONSE_CACHE])
    return store


def _count_parseable_contents(files: PendingFiles, parser: Parser) -> int:
    """Count the distinct contents expected to parse. Only the built-in parser can be checked at no cost."""
    contents_df = files.catalog
    if parser is embedded_answer:
        contents_df = build_extraction_report(files, Extractor()).where("status = 'ok'")
    return contents_df.select(*CONTENT_KEY).distinct().count()


def _load_document_type(
    spark: SparkSession, source: str, output: str | None, doc_type: DocumentType
) -> Tables:
    return loading.load_documents(
        _prepare_target_store(spark, source, output, [doc_type]),
        read_parser_responses(spark, source),
        [doc_type],
    )


def _get_lines_with_document_key(inserted: Tables, doc_type: DocumentType) -> DataFrame:
    summaries_df = inserted.read(doc_type.summary).select(
        doc_type.doc_id, "vendor", doc_type.number
    )
    lines_df = inserted.read(doc_type.lines).join(summaries_df, doc_type.doc_id)
    return lines_df.select("vendor", doc_type.number, *doc_type.lines.columns)
