"""Billing reconciliation: overbilling, duplicate invoices, open balances and mismatched POs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    INVOICE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    OA,
    ORDER_KEY,
    PO_KEY,
    QUANTITY_TYPE,
)
from tallyhouse.operators.reconciliation import IS_COMPARABLE, aggregate_by_po
from tallyhouse.operators.skew import (
    with_running_aggregates,
    first_after,
    join_per_key,
    last_before,
    sum_before,
)
from tallyhouse.operators.stored import aggregate, join_lines_to_parent, union_all
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize


def find_overbilling(invoices: DataFrame, oas: DataFrame) -> DataFrame:
    """Return invoices that take their PO's running total above the acknowledged amount."""
    confirmed_totals = (
        aggregate_by_po(invoices, oas, charges="sum(greatest(billed, 0))")
        .where(f"{IS_COMPARABLE} AND charges > oa_total")
        .selectExpr(*PO_KEY, "oa_total AS confirmed_total")
    )
    invoice_totals = invoices.select(
        "invoice_id", *PO_KEY, "invoice_no", "total", "invoice_date"
    )
    running_totals = with_running_aggregates(
        materialize(join_per_key(invoice_totals, confirmed_totals, PO_KEY)),
        PO_KEY,
        ["invoice_date IS NULL", "invoice_date", "invoice_id"],
        earlier=sum_before(F.col("total")),
    )
    return running_totals.where(
        "total > 0 AND earlier + total > confirmed_total"
    ).selectExpr(
        "invoice_id",
        *PO_KEY,
        "invoice_no",
        "total",
        f"CAST(earlier + total AS {MONEY_SUM_TYPE}) AS billed_so_far",
        "confirmed_total",
        f"CAST(least(total, earlier + total - confirmed_total) AS {MONEY_TYPE}) AS excess",
    )


def find_duplicate_invoices(invoices: DataFrame, within_days: int = 30) -> DataFrame:
    """Return invoices dated at most ``within_days`` after another with the same PO, currency and total."""
    duplicate_key = [*PO_KEY, "currency", "total"]
    candidates = invoices.where("total > 0 AND invoice_date IS NOT NULL").select(
        *duplicate_key, "invoice_id", "invoice_no", "invoice_date", "order_no"
    )
    previous = last_before(F.struct("invoice_id", "invoice_date", "order_no"))
    return (
        with_running_aggregates(
            candidates, duplicate_key, ["invoice_date", "invoice_id"], previous=previous
        )
        .selectExpr(
            "invoice_id",
            *PO_KEY,
            "invoice_no",
            "total",
            "previous.invoice_id AS previous_invoice_id",
            "datediff(invoice_date, previous.invoice_date) AS days_apart",
            "coalesce(order_no = previous.order_no, false) AS same_order",
        )
        .where(F.col("days_apart") <= within_days)
    )


def allocate(tables: Tables) -> DataFrame:
    """Allocate shipped quantities to acknowledged lines of the same PO and product in FIFO order.

    Each line maps to an interval of its side's cumulative quantity, and an allocation is the overlap
    of two intervals. Every overlap begins at the start of one of its two intervals, so each interval
    is compared only with the other side's latest one. This avoids a many-to-many join.
    """
    allocation_key = [*PO_KEY, "product_code"]
    lines = union_all(
        join_lines_to_parent(tables, kind, *PO_KEY, kind.date)
        .where(f"product_code IS NOT NULL AND {kind.quantity} > 0")
        .selectExpr(
            *allocation_key,
            f"{kind is INVOICE} AS billed",
            f"{kind.date} AS day",
            f"{kind.line_id} AS line_id",
            f"bigint({kind.quantity} * 1000) AS thousandths",
            "net_price",
        )
        for kind in (INVOICE, OA)
    )
    running_totals = with_running_aggregates(
        materialize(lines),
        allocation_key,
        ["billed", "day IS NULL", "day", "line_id"],
        confirmed_before=sum_before(F.expr("if(billed, 0, thousandths)")),
        billed_before=sum_before(F.expr("if(billed, thousandths, 0)")),
    )
    intervals = materialize(
        running_totals.selectExpr(
            *allocation_key,
            *("billed", "line_id", "net_price"),
            "if(billed, billed_before, confirmed_before) AS start",
            "start + thousandths AS stop",
            # Acknowledged lines sort first, so on an invoice line confirmed_before is the full confirmed quantity.
            "if(billed, stop - greatest(start, confirmed_before), 0) AS uncovered",
        )
    )
    interval_expr = "struct(line_id, net_price, stop)"
    overlaps = (
        with_running_aggregates(
            intervals,
            allocation_key,
            ["start", "billed"],
            last_billed=last_before(F.expr(f"if(billed, {interval_expr}, NULL)")),
            last_confirmed=last_before(F.expr(f"if(billed, NULL, {interval_expr})")),
        )
        .selectExpr(
            *allocation_key,
            "start",
            f"if(billed, {interval_expr}, last_billed) AS shipment",
            f"if(billed, last_confirmed, {interval_expr}) AS promise",
        )
        .where("shipment.stop > start AND promise.stop > start")
        .selectExpr(
            "shipment.line_id",
            "promise.line_id AS oa_line_id",
            *allocation_key,
            "least(shipment.stop, promise.stop) - start AS thousandths",
            "shipment.net_price - promise.net_price AS markup",
        )
    )
    unallocated = intervals.where("uncovered > 0").withColumnRenamed(
        "uncovered", "thousandths"
    )
    return union_all([overlaps, unallocated]).selectExpr(
        "line_id AS invoice_line_id",
        "oa_line_id",
        *allocation_key,
        f"CAST(thousandths * 0.001 AS {QUANTITY_TYPE}) AS allocated_qty",
        f"CAST(allocated_qty * markup AS {MONEY_SUM_TYPE}) AS price_variance",
    )


def compute_open_balances(
    invoices: DataFrame, oas: DataFrame, report_date: date
) -> DataFrame:
    """Return acknowledged amounts that are not yet invoiced, aged from the latest promised ship date."""
    return (
        aggregate_by_po(invoices, oas, due_date="max(ship_date)")
        .where("NOT mixed_currencies AND oa_total > coalesce(invoice_total, 0)")
        .selectExpr(
            *PO_KEY,
            "oa_total AS confirmed_total",
            "coalesce(invoice_total, 0) AS billed_total",
            f"CAST(oa_total - coalesce(invoice_total, 0) AS {MONEY_SUM_TYPE}) AS open_amount",
            "due_date",
            f"datediff(DATE '{report_date.isoformat()}', due_date) AS days_overdue",
        )
        .selectExpr(
            "*",
            """CASE
                WHEN days_overdue IS NULL THEN 'undated'
                WHEN days_overdue <= 0 THEN 'not_due'
                WHEN days_overdue <= 30 THEN '1_30'
                WHEN days_overdue <= 60 THEN '31_60'
                WHEN days_overdue <= 90 THEN '61_90'
                ELSE 'over_90'
            END AS age_band""",
        )
    )


def find_backorders(tables: Tables) -> DataFrame:
    """Return products still on backorder according to the latest invoice for each order and product."""
    order_product_key = [*ORDER_KEY, "product_code"]
    invoice_quantities = aggregate(
        join_lines_to_parent(tables, INVOICE, *ORDER_KEY, "po", "invoice_date").where(
            "order_no IS NOT NULL AND product_code IS NOT NULL"
        ),
        [*order_product_key, "invoice_id", "invoice_date", "po"],
        owed="coalesce(sum(bo_qty), 0)",
        shipped="coalesce(sum(ship_qty), 0)",
    )
    return (
        aggregate(
            invoice_quantities,
            order_product_key,
            latest="max(struct(invoice_date, invoice_id, po, owed))",
            shipped_qty="CAST(sum(shipped) AS DECIMAL(22, 3))",
        )
        .where("latest.owed > 0")
        .selectExpr(
            *order_product_key,
            "latest.po",
            "latest.invoice_id AS last_invoice_id",
            "latest.invoice_date AS last_invoice_date",
            "latest.owed AS backordered_qty",
            "shipped_qty",
        )
    )


def with_first_invoice_date(oas: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the date of each acknowledged order's earliest invoice, if it has one."""
    first_invoice_dates = aggregate(
        invoices, ORDER_KEY, first_invoice_date="min(invoice_date)"
    )
    return oas.join(first_invoice_dates, ORDER_KEY, "left")


def po_corrections(invoices: DataFrame, oas: DataFrame) -> DataFrame:
    """Suggest the most likely unbilled PO within edit distance 1 for each invoice-only PO.

    POs are normalized to letters and digits for comparison. Among unbilled POs with the same normalized
    value, only the two whose totals are just below and above the invoice-only PO's total can be the
    best match, and sorting by total finds them.
    """
    unmatched = materialize(
        aggregate_by_po(invoices, oas)
        .where("invoice_count = 0 OR oa_count = 0")
        .selectExpr(
            *PO_KEY,
            "oa_count = 0 AS stray",
            "coalesce(invoice_total, oa_total) AS total",
            "upper(regexp_replace(po, '[^A-Za-z0-9]', '')) AS plain",
        )
        .where("plain != ''")
    )
    invoice_only = unmatched.where("stray")
    unbilled = unmatched.where("NOT stray")
    fuzzy_matches = invoice_only.join(
        _match_within_one_edit(invoice_only, unbilled), ["vendor", "plain"]
    )
    unbilled_by_total = aggregate(
        unbilled, ["vendor", "plain", "total"], offer="min(struct(total, po))"
    )
    candidate_col = F.col("offer")
    with_neighbors = with_running_aggregates(
        materialize(
            union_all(
                [fuzzy_matches, unbilled_by_total.withColumnRenamed("plain", "near")]
            )
        ),
        ["vendor", "near"],
        ["total", "po"],
        below=last_before(candidate_col),
        above=first_after(candidate_col),
    )
    candidates = with_neighbors.where("stray").selectExpr(
        *PO_KEY,
        "total",
        "distance",
        "explode(array_compact(array(below, above))) AS other",
    )
    best_match_expr = "min(struct(distance, abs(total - other.total), other.po, total - other.total AS gap))"
    return aggregate(candidates, PO_KEY, best=best_match_expr).selectExpr(
        *PO_KEY,
        "best.po AS suggested_po",
        "best.distance",
        f"CAST(best.gap AS {MONEY_SUM_TYPE}) AS difference",
    )


def _match_within_one_edit(invoice_only: DataFrame, unbilled: DataFrame) -> DataFrame:
    """Return each vendor's normalized PO pairs (``plain``, ``near``) with an edit ``distance`` of 0 or 1.

    Two such values become equal when a wildcard replaces a character or is inserted, so the wildcard
    pattern is the join key. A pattern matches at most 37 values, which bounds the join's fan-out.
    """
    substitutions = "transform(sequence(1, length(plain)), i -> xxhash64(overlay(plain, '?', i, 1)))"
    insertions = "transform(sequence(1, length(plain) + 1), i -> xxhash64(overlay(plain, '?', i, 0)))"

    def explode_patterns(df: DataFrame) -> DataFrame:
        normalized_pos = df.select("vendor", "plain").distinct()
        return normalized_pos.selectExpr(
            "*", f"explode({substitutions} || {insertions}) AS pattern"
        )

    # The planner underestimates the size of exploded rows, so hint a sort-merge join to prevent a broadcast.
    unbilled_patterns = (
        explode_patterns(unbilled).withColumnRenamed("plain", "near").hint("merge")
    )
    return (
        explode_patterns(invoice_only)
        .join(unbilled_patterns, ["vendor", "pattern"])
        .select("vendor", "plain", "near")
        .distinct()
        .selectExpr("*", "levenshtein(plain, near, 1) AS distance")
        .where("distance >= 0")
    )
