"""Jobs that match invoices, acknowledgements and statements with one another."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import INVOICE_SUMMARY, PO_KEY
from tallyhouse.operators import (
    billing,
    linking,
    lump_sums,
    reconciliation,
    statements,
    unlisted,
)
from tallyhouse.operators.reconciliation import MISMATCH_REPORT
from tallyhouse.plans.inputs import read_summaries
from tallyhouse.sources.tables import TableStore, open_tables

ZERO_TOLERANCE = Decimal(0)


def reconcile_totals(
    spark: SparkSession, source: str, tolerance: Decimal = ZERO_TOLERANCE
) -> DataFrame:
    """Compare invoiced and acknowledged totals for each PO."""
    return reconciliation.match_totals(*read_summaries(spark, source), tolerance)


def reconcile_lines(
    spark: SparkSession,
    source: str,
    qty_tolerance: Decimal = ZERO_TOLERANCE,
    price_tolerance: Decimal = ZERO_TOLERANCE,
) -> DataFrame:
    """Compare invoiced and acknowledged quantities and prices for each PO and product."""
    tables = open_tables(spark, source)
    return reconciliation.match_lines(tables, qty_tolerance, price_tolerance).drop(
        "free"
    )


def reconcile_statements(
    spark: SparkSession, source: str, tolerance: Decimal = ZERO_TOLERANCE
) -> DataFrame:
    """Run a three-way match of acknowledgements, invoices and vendor statements for each PO."""
    return _compute_three_way_match(spark, source, tolerance).select(
        *PO_KEY,
        "invoice_total",
        "oa_total",
        "statement_total",
        "statement_count",
        "status"
    )


def mismatch_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tolerance: Decimal = ZERO_TOLERANCE,
    qty_tolerance: Decimal = ZERO_TOLERANCE,
    price_tolerance: Decimal = ZERO_TOLERANCE,
) -> DataFrame:
    """Write the mismatches in totals, lines and statements, overwriting the previous report."""
    line_matches_df = reconciliation.match_lines(
        open_tables(spark, source), qty_tolerance, price_tolerance
    )
    report_df = reconciliation.find_mismatches(
        _compute_three_way_match(spark, source, tolerance), line_matches_df
    )
    return TableStore(spark, output).save(MISMATCH_REPORT, report_df)


def reconcile_order_terms(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices whose PO, account, order date or terms differ from the acknowledgement."""
    return reconciliation.find_term_mismatches(*read_summaries(spark, source))


def suggest_po_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the intended PO for invoices whose PO matches no acknowledgement."""
    return billing.po_corrections(*read_summaries(spark, source))


def link_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that share POs or order numbers into cases for review."""
    return linking.link_document_cases(open_tables(spark, source))


def product_code_families(spark: SparkSession, source: str) -> DataFrame:
    """Group the product codes that vendors bill as substitutes for one another."""
    return linking.find_code_families(open_tables(spark, source))


def pair_statement_lines(spark: SparkSession, source: str) -> DataFrame:
    """Match statement lines to invoices one-to-one, with or without an invoice number."""
    return statements.pair_with_invoices(
        *_read_statement_lines_and_invoices(spark, source)
    )


def explain_lump_sums(spark: SparkSession, source: str) -> DataFrame:
    """Match lump-sum statement lines to the two or three invoices of one order that they cover."""
    return lump_sums.match_lump_sums(*_read_statement_lines_and_invoices(spark, source))


def unlisted_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices missing from all statements even though the vendor has sent a later statement."""
    return unlisted.find_unlisted_invoices(
        *_read_statement_lines_and_invoices(spark, source)
    )


def _read_statement_lines_and_invoices(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, source)
    return statements.read_statement_lines(tables), tables.read(INVOICE_SUMMARY)


def _compute_three_way_match(
    spark: SparkSession, source: str, tolerance: Decimal
) -> DataFrame:
    statement_lines_df = statements.read_statement_lines(open_tables(spark, source))
    return reconciliation.match_three_ways(
        *read_summaries(spark, source), statement_lines_df, tolerance
    )
