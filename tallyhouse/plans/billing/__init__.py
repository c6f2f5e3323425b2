"""Jobs that detect invoice and price anomalies and report on open orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import INVOICE_SUMMARY
from tallyhouse.operators import billing, pricing, similarity
from tallyhouse.plans.inputs import read_summaries
from tallyhouse.sources.tables import open_tables


def overbilling_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices that push a PO over its acknowledged amount, and report the excess."""
    return billing.find_overbilling(*read_summaries(spark, source))


def suspected_double_billing(
    spark: SparkSession, source: str, within_days: int = 30
) -> DataFrame:
    """Find invoices with the same PO and total as a recent invoice but a different number."""
    return billing.find_duplicate_invoices(
        open_tables(spark, source).read(INVOICE_SUMMARY), within_days
    )


def near_duplicate_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices whose lines nearly duplicate an earlier invoice, regardless of PO or total."""
    return similarity.find_near_duplicate_invoices(open_tables(spark, source))


def allocate_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Allocate invoiced quantities to acknowledged lines in FIFO order, and compute the price variance."""
    return billing.allocate(open_tables(spark, source))


def open_order_balances(
    spark: SparkSession, source: str, report_date: str = "2025-12-31"
) -> DataFrame:
    """Build an aging report of acknowledged amounts that have not been invoiced yet."""
    return billing.compute_open_balances(
        *read_summaries(spark, source), date.fromisoformat(report_date)
    )


def open_backorders(spark: SparkSession, source: str) -> DataFrame:
    """List the products still on backorder according to each vendor's latest invoices."""
    return billing.find_backorders(open_tables(spark, source))


def price_outliers(spark: SparkSession, source: str, percent: int = 15) -> DataFrame:
    """Find invoice lines priced far from what the vendor usually charges for the product."""
    return pricing.find_price_outliers(open_tables(spark, source), percent)


def price_history(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each product's list price history, with effective date ranges, from acknowledgements."""
    return pricing.build_price_periods(open_tables(spark, source))


def list_price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Find invoice lines whose list price differs from the one in effect on the order date."""
    return pricing.find_list_price_mismatches(open_tables(spark, source))
