"""Analytics jobs for spend, vendors and products."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import INVOICE_SUMMARY
from tallyhouse.operators import companions, similarity, spend
from tallyhouse.plans.inputs import read_summaries
from tallyhouse.sources.tables import open_tables


def spend_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up invoiced spend by currency, vendor, year and month, with subtotals."""
    return spend.rollup_spend(open_tables(spark, source).read(INVOICE_SUMMARY))


def top_products(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Rank the products with the highest spend for each vendor and currency."""
    return spend.rank_top_products(open_tables(spark, source), top)


def vendor_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare vendors by billing match rate and invoicing delay."""
    return spend.build_vendor_scorecard(*read_summaries(spark, source))


def frequent_products(
    spark: SparkSession, source: str, one_in: int = 1000
) -> DataFrame:
    """Find the products that appear on the most invoice lines, to prioritize their setup downstream."""
    return spend.find_frequent_products(open_tables(spark, source), one_in)


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many distinct POs and products each vendor billed, per year and overall."""
    return spend.estimate_distinct_counts(open_tables(spark, source))


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate line amount quantiles per vendor, to set approval thresholds."""
    return spend.estimate_amount_quantiles(open_tables(spark, source))


def products_ordered_together(spark: SparkSession, source: str) -> DataFrame:
    """Mine association rules for products frequently ordered together, to help detect missing items."""
    return companions.mine_association_rules(
        companions.get_ordered_products(open_tables(spark, source))
    )


def missing_companion_lines(
    spark: SparkSession, source: str, min_percent: int = 80
) -> DataFrame:
    """Find acknowledgements missing an accessory that is nearly always ordered with one of their products."""
    ordered_products = companions.get_ordered_products(open_tables(spark, source))
    rules = companions.mine_association_rules(ordered_products, min_percent=min_percent)
    return companions.find_missing_companions(ordered_products, rules)


def similar_products(spark: SparkSession, source: str) -> DataFrame:
    """Find products that another vendor lists under a nearly identical description."""
    return similarity.find_similar_products(open_tables(spark, source))
