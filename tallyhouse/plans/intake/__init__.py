"""Jobs that scan and parse the drop folder files and report on parser usage.

Where a job takes ``tree``, it is a directory containing ``data/<vendor>/<invoices|oas>``, read
instead of the ``drop_files`` table. A ``manifest`` is a Parquet table with the ``file_path`` of each
file in the tree, such as a storage inventory; providing one avoids directory listing.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import DROP_FILES, PARSED_FILES
from tallyhouse.operators import extraction
from tallyhouse.plans.inputs import read_tree_listing, get_pending_files
from tallyhouse.sources.folders import describe_files, classify_files
from tallyhouse.sources.parsers import DEFAULT_TIMEOUT_SECONDS, Parser, embedded_answer
from tallyhouse.sources.tables import TableStore, open_tables
from tallyhouse.workspace import materialize


def scan_documents(
    spark: SparkSession,
    source: str,
    tree: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """List pending documents in processing order, with vendor and type derived from the path."""
    if tree or manifest:
        listing_df = describe_files(
            classify_files(read_tree_listing(spark, tree, manifest)), tree
        )
    else:
        files_df = open_tables(spark, source).read(DROP_FILES)
        listing_df = files_df.selectExpr(
            "file_path", "bigint(length(content)) AS size_bytes"
        )
    classified_df = classify_files(listing_df).select(
        "file_path", "vendor", "doc_type", "source_file", "size_bytes"
    )
    return extraction.with_processing_order(materialize(classified_df))


def extract_documents(
    spark: SparkSession,
    source: str,
    tree: str | None = None,
    parser: Parser = embedded_answer,
    max_calls: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    manifest: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse each pending file and report its response digest or failure.

    If ``output`` is set, trimmed responses are cached there as they arrive, for a restart or a later load.
    """
    files = get_pending_files(spark, source, tree, manifest)
    extractor = extraction.Extractor(parser, max_calls, timeout)
    return extraction.build_extraction_report(
        files, extractor, TableStore(spark, output) if output else None
    )


def plan_extractions(
    spark: SparkSession,
    source: str,
    tree: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Determine which pending files need a paid parser call and which can reuse another file's response."""
    files = get_pending_files(spark, source, tree, manifest)
    return extraction.plan_extractions(
        files, open_tables(spark, source).read(PARSED_FILES)
    )


def retry_queue(spark: SparkSession, source: str) -> DataFrame:
    """List the file contents with no successful parser response, so that only those are retried."""
    return extraction.find_failed_extractions(
        open_tables(spark, source).read(PARSED_FILES)
    )


def parser_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count total, failed and redundant parser calls per vendor and month."""
    return extraction.compute_monthly_usage(
        open_tables(spark, source).read(PARSED_FILES)
    )
