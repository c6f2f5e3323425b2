"""Spend, product and vendor metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import INVOICE, PRODUCT_KEY
from tallyhouse.operators.billing import with_first_invoice_date
from tallyhouse.operators.reconciliation import IS_COMPARABLE, aggregate_by_po
from tallyhouse.operators.stored import aggregate, join_lines_to_parent
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def rollup_spend(invoices: DataFrame) -> DataFrame:
    """Roll up spend by currency, vendor, year and month. Subtotals never span currencies."""
    keys = ["currency", "vendor", "invoice_year", "invoice_month"]
    level_sql = "decode(grouping_id(), 0, 'month', 1, 'year', 3, 'vendor', 'currency')"
    metrics = {
        "invoices": "count(*)",
        "po_count": "count(DISTINCT po)",
        "spend": "sum(total)",
        "credits": "sum(least(total, 0))",
    }
    return (
        invoices.withColumns(
            {
                "invoice_year": F.year("invoice_date"),
                "invoice_month": F.month("invoice_date"),
            }
        )
        .groupingSets([keys[:depth] for depth in range(1, 5)], *keys)
        .agg(
            F.expr(f"{level_sql} AS rollup_level"),
            *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()),
        )
        .select("rollup_level", *keys, *metrics)
    )


def rank_top_products(tables: Tables, top_n: int = 10) -> DataFrame:
    """Rank the products with the highest spend per vendor and currency.

    Spark applies the rank limit before the window's shuffle, so a large vendor shuffles only
    ``top_n`` rows per partition.
    """
    invoice_lines = join_lines_to_parent(tables, INVOICE, "vendor", "currency")
    group_keys = ["vendor", "currency", "product_code"]
    product_totals = aggregate(
        invoice_lines.where("extension IS NOT NULL AND product_code != ''"),
        group_keys,
        spend="sum(extension)",
        shipped_qty="coalesce(sum(ship_qty), 0)",
        invoices="count(DISTINCT invoice_id)",
    )
    rank_sql = "row_number() OVER (PARTITION BY vendor, currency ORDER BY spend DESC, product_code)"
    return product_totals.selectExpr(
        *group_keys, f"{rank_sql} AS spend_rank", "spend", "shipped_qty", "invoices"
    ).where(F.col("spend_rank") <= top_n)


def find_frequent_products(tables: Tables, one_in: int = 1000) -> DataFrame:
    """Find products that appear on at least ``1 / one_in`` of the invoice lines with a product code.

    An exact count with map-side aggregation shuffles less data than the join that adds the vendor,
    so a sketch would save nothing and ``approx_lines`` is exact.
    """
    product_lines = join_lines_to_parent(tables, INVOICE, "vendor").where(
        "product_code != ''"
    )
    counts = materialize(aggregate(product_lines, PRODUCT_KEY, approx_lines="count(*)"))
    total_lines = counts.agg(F.sum("approx_lines")).scalar()
    return counts.withColumn("total_lines", total_lines).where(
        F.col("approx_lines") * one_in >= F.col("total_lines")
    )


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Estimate distinct POs and products per vendor and year, merging yearly sketches for the ``all`` period."""
    # Hash values first because the sketch would skip '', which counts as a product code.
    sketch_template = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_LG_CONFIG_K})"
    yearly_sketches = aggregate(
        join_lines_to_parent(
            tables, INVOICE, "vendor", "po", "invoice_date"
        ).selectExpr(
            "*", "coalesce(lpad(string(year(invoice_date)), 4, '0'), 'undated') AS year"
        ),
        ["vendor", "year"],
        lines="count(*)",
        pos=sketch_template.format("po"),
        products=sketch_template.format("product_code"),
    )
    return aggregate(
        yearly_sketches.selectExpr("*", "explode(array(year, 'all')) AS period"),
        ["vendor", "period"],
        line_count="sum(lines)",
        approx_pos="hll_sketch_estimate(hll_union_agg(pos))",
        approx_products="hll_sketch_estimate(hll_union_agg(products))",
    )


def estimate_amount_quantiles(tables: Tables) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of line amounts per vendor and currency."""
    amounts = join_lines_to_parent(tables, INVOICE, "vendor", "currency").dropna(
        subset=["extension"]
    )
    quantiles = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}
    probabilities = ", ".join(quantiles.values())
    return aggregate(
        amounts,
        ["vendor", "currency"],
        line_count="count(*)",
        min_amount="min(extension)",
        max_amount="max(extension)",
        cents=f"percentile_approx(bigint(extension * 100), array({probabilities}), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (cents)",
        *(
            f"CAST(cents[{i}] * 0.01 AS DECIMAL(12, 2)) AS {q}"
            for i, q in enumerate(quantiles)
        ),
    )


def compute_median_days(
    rows: DataFrame, keys: Sequence[str], days_sql: str, output_column: str
) -> DataFrame:
    """Compute the exact lower median of a day count, using a histogram bounded by the date range."""
    durations = rows.selectExpr(*keys, f"{days_sql} AS days").where("days IS NOT NULL")
    partition_by = f"PARTITION BY {', '.join(keys)}"
    upper_half = (
        aggregate(durations, [*keys, "days"], cases="count(*)")
        .selectExpr(
            "*",
            f"2 * sum(cases) OVER ({partition_by} ORDER BY days) >= sum(cases) OVER ({partition_by}) AS upper",
        )
        .where("upper")
    )
    return aggregate(upper_half, keys, **{output_column: "min(days)"})


def build_vendor_scorecard(invoices: DataFrame, oas: DataFrame) -> DataFrame:
    """Compute each vendor's billing match rate and median delay from promised ship date to first invoice."""
    vendor_metrics = aggregate(
        aggregate_by_po(invoices, oas),
        ["vendor"],
        po_count="count(*)",
        comparable_pos=f"count_if({IS_COMPARABLE})",
        matched_pos=f"count_if({IS_COMPARABLE} AND invoice_total = oa_total)",
        overbilled_pos=f"count_if({IS_COMPARABLE} AND invoice_total > oa_total)",
    ).selectExpr("*", "try_divide(matched_pos, comparable_pos) AS match_rate")
    median_delays = compute_median_days(
        with_first_invoice_date(oas, invoices),
        ["vendor"],
        "datediff(first_invoice_date, ship_date)",
        "median_delay_days",
    )
    return vendor_metrics.join(median_delays, "vendor", "left")
