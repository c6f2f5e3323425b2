"""List price history and invoice price anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import INVOICE, OA, PRODUCT_KEY
from tallyhouse.operators.skew import (
    with_running_aggregates,
    join_per_key,
    last_before,
    sum_before,
)
from tallyhouse.operators.stored import aggregate, join_lines_to_parent, union_all
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize


def get_daily_list_prices(tables: Tables) -> DataFrame:
    """Return the list price from the last acknowledgement line for each product and order date."""
    quotes = join_lines_to_parent(tables, OA, "vendor", "order_date").dropna(
        subset=["product_code", "retail_price", "order_date"]
    )
    return aggregate(
        quotes,
        [*PRODUCT_KEY, "order_date"],
        retail_price="max_by(retail_price, oa_line_id)",
    )


def build_price_periods(tables: Tables) -> DataFrame:
    """Build each product's list price history (SCD Type 2), with one row per period of constant price.

    Window partitions have at most one row per day, so high-volume products do not cause skew.
    """
    partition_clause = "PARTITION BY vendor, product_code"
    date_window = f"OVER ({partition_clause} ORDER BY order_date)"
    return (
        get_daily_list_prices(tables)
        .selectExpr(
            "*",
            f"lag(retail_price) {date_window} AS previous_price",
            f"row_number() {date_window} AS day_no",
            f"count(*) OVER ({partition_clause}) AS all_days",
        )
        .where("NOT (retail_price <=> previous_price)")
        .selectExpr(
            *PRODUCT_KEY,
            "order_date AS valid_from",
            f"lead(order_date) {date_window} AS valid_to",
            "retail_price",
            "previous_price",
            f"coalesce(lead(day_no) {date_window}, all_days + 1) - day_no AS days_seen",
        )
    )


def find_list_price_mismatches(tables: Tables) -> DataFrame:
    """Return invoice lines whose list price differs from the latest acknowledged price as of their order date."""
    quotes = get_daily_list_prices(tables).selectExpr(
        *PRODUCT_KEY, "order_date", "struct(order_date, retail_price) AS quoted"
    )
    invoice_lines = (
        join_lines_to_parent(tables, INVOICE, "vendor", "order_date")
        .select("invoice_line_id", *PRODUCT_KEY, "order_date", "price_list")
        .dropna()
    )
    # Quotes have a null line id, so they sort before invoice lines with the same date.
    with_latest_quote = with_running_aggregates(
        materialize(union_all([invoice_lines, quotes])),
        PRODUCT_KEY,
        ["order_date", "invoice_line_id"],
        quote=last_before(F.col("quoted")),
    )
    return with_latest_quote.where("price_list != quote.retail_price").selectExpr(
        *invoice_lines.columns,
        "quote.order_date AS quote_date",
        "quote.retail_price AS quoted_price",
        "price_list - quote.retail_price AS difference",
    )


def find_price_outliers(
    tables: Tables, threshold_pct: int = 15, min_lines: int = 5
) -> DataFrame:
    """Return invoice lines priced over ``threshold_pct`` percent away from their product's exact (lower) median."""
    group_key = ["vendor", "currency", "product_code"]
    priced_lines = (
        join_lines_to_parent(tables, INVOICE, "vendor", "currency")
        .where("net_price > 0 AND product_code != ''")
        .select("invoice_line_id", *group_key, "net_price")
    )
    price_counts = materialize(
        aggregate(priced_lines, [*group_key, "net_price"], lines="count(*)")
    )
    # Skip products whose price range is too narrow to contain an outlier.
    candidate_products = aggregate(
        price_counts,
        group_key,
        group_lines="sum(lines)",
        varied=f"(max(net_price) - min(net_price)) * 100 > min(net_price) * {threshold_pct}",
    ).where(f"varied AND group_lines >= {min_lines}")
    ranked = with_running_aggregates(
        materialize(join_per_key(price_counts, candidate_products, group_key)),
        group_key,
        ["net_price"],
        cheaper=sum_before(F.col("lines")),
    )
    medians = materialize(
        ranked.where(
            "(group_lines + 1) DIV 2 BETWEEN cheaper + 1 AND cheaper + lines"
        ).selectExpr(*group_key, "net_price AS median_price", "group_lines")
    )
    return (
        priced_lines.join(medians, group_key)
        .where(f"abs(net_price - median_price) * 100 > median_price * {threshold_pct}")
        .selectExpr(
            *priced_lines.columns,
            "median_price",
            "group_lines",
            "if(net_price > median_price, 'high', 'low') AS direction",
        )
    )
