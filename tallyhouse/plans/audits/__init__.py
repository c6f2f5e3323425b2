"""Jobs that audit the stored tables and fetch rows for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import PO_REQUESTS
from tallyhouse.operators import arranging
from tallyhouse.operators.stored import read_documents_with_metrics
from tallyhouse.plans.inputs import read_parser_responses
from tallyhouse.sources.tables import open_tables


def load_spot_check(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PO, total and line counts, to check a load against the source documents."""
    metric_names = ("line_count", "accessory_lines", "zero_lines")
    return read_documents_with_metrics(
        open_tables(spark, source), *metric_names
    ).select("doc_type", "doc_id", "vendor", "doc_no", "po", "total", *metric_names)


def lookup_by_po(
    spark: SparkSession, source: str, pos: Sequence[str] = ()
) -> DataFrame:
    """Fetch all stored rows for the POs in ``pos``, defaulting to those in ``po_requests``."""
    tables = open_tables(spark, source)
    return arranging.read_rows_by_po(tables, pos or tables.read(PO_REQUESTS))
