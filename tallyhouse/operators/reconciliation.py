"""Reconcile invoices, acknowledgements and statements by purchase order.

A PO can have many documents on each side, so a join would fan out and inflate amounts, and a
standing order would skew one task. Instead the sides are unioned and summed in one aggregation,
which uses map-side combining and works unchanged on streams.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.model import (
    ID_TYPE,
    INVOICE,
    INVOICE_SUMMARY,
    MONEY_SUM_TYPE,
    OA,
    OA_SUMMARY,
    ORDER_KEY,
    PO_KEY,
    QUANTITY_SUM_TYPE,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import (
    aggregate,
    documents,
    join_lines_to_parent,
    union_all,
)
from tallyhouse.sources.tables import Transaction, Tables, TableStore

Tolerance = Decimal | int

PO_STATUS = Table.of(
    "po_status",
    upsert_key=("vendor", "po"),
    vendor=TEXT_TYPE,
    po=TEXT_TYPE,
    invoice_count=ID_TYPE,
    oa_count=ID_TYPE,
    invoice_total=MONEY_SUM_TYPE,
    oa_total=MONEY_SUM_TYPE,
    difference=MONEY_SUM_TYPE,
    status=TEXT_TYPE,
)

MISMATCH_REPORT = Table.of(
    "mismatch_report",
    check_level=TEXT_TYPE,
    vendor=TEXT_TYPE,
    po=TEXT_TYPE,
    product_code=TEXT_TYPE,
    status=TEXT_TYPE,
    expected="decimal(24,4)",
    actual="decimal(24,4)",
)

IS_COMPARABLE = "(invoice_count > 0 AND oa_count > 0 AND NOT mixed_currencies)"

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def aggregate_by_po(
    invoices: DataFrame,
    oas: DataFrame,
    statement_lines: DataFrame | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Return each side's count and total per vendor and PO, with a flag for mixed currencies.

    ``extra_aggs`` adds aggregate expressions, which can also use the acknowledgements' ``ship_date``.
    """
    sides = [
        invoices.selectExpr(*PO_KEY, "total AS billed", "currency"),
        oas.selectExpr(*PO_KEY, "total AS confirmed", "ship_date"),
    ]
    aggs = {
        "invoice_count": "count(billed)",
        "oa_count": "count(confirmed)",
        "invoice_total": "sum(billed)",
        "oa_total": "sum(confirmed)",
        "mixed_currencies": "coalesce(min(currency) != max(currency), false)",
    }
    if statement_lines is not None:
        lines_with_po = statement_lines.where("po IS NOT NULL")
        distinct_lines = lines_with_po.select(
            "statement_line_id", *PO_KEY, "amount"
        ).distinct()
        sides.append(distinct_lines)
        aggs["statement_count"] = "count(statement_line_id)"
        aggs["statement_total"] = "sum(amount)"
        aggs["blank_amounts"] = "count(statement_line_id) - count(amount)"
    return aggregate(union_all(sides), PO_KEY, **aggs, **extra_aggs)


def _totals_status_sql(tolerance: Tolerance) -> str:
    return f"""CASE
        WHEN invoice_count + oa_count = 0 THEN NULL
        WHEN oa_count = 0 THEN 'invoice_only'
        WHEN invoice_count = 0 THEN 'oa_only'
        WHEN mixed_currencies THEN 'not_comparable'
        WHEN {_exceeds_tolerance_sql("invoice_total", "oa_total", tolerance)} THEN 'total_mismatch'
        ELSE 'match'
    END"""


def _exceeds_tolerance_sql(left: str, right: str, tolerance: Tolerance) -> str:
    return f"abs({left} - {right}) > {Decimal(str(tolerance)):f}"


def match_totals(
    invoices: DataFrame, oas: DataFrame, tolerance: Tolerance = 0
) -> DataFrame:
    """Compare invoice and acknowledgement totals for each PO."""
    return aggregate_by_po(invoices, oas).selectExpr(
        "* EXCEPT (mixed_currencies)",
        f"CAST(invoice_total - oa_total AS {MONEY_SUM_TYPE}) AS difference",
        f"{_totals_status_sql(tolerance)} AS status",
    )


def match_three_ways(
    invoices: DataFrame,
    oas: DataFrame,
    statement_lines: DataFrame,
    tolerance: Tolerance = 0,
) -> DataFrame:
    """Compare invoice, acknowledgement and statement totals for each PO.

    ``totals_status`` holds the two-way status, as computed by ``match_totals``.
    """
    status_sql = f"""CASE
        WHEN totals_status IS NULL THEN 'statement_only'
        WHEN totals_status != 'match' THEN totals_status
        WHEN statement_count = 0 THEN 'not_on_statement'
        WHEN blank_amounts > 0 THEN 'not_comparable'
        WHEN {_exceeds_tolerance_sql("statement_total", "invoice_total", tolerance)} THEN 'statement_mismatch'
        ELSE 'match'
    END"""
    return (
        aggregate_by_po(invoices, oas, statement_lines)
        .selectExpr("*", f"{_totals_status_sql(tolerance)} AS totals_status")
        .selectExpr(
            "* EXCEPT (mixed_currencies, blank_amounts)", f"{status_sql} AS status"
        )
    )


def match_lines(
    tables: Tables, qty_tolerance: Tolerance = 0, price_tolerance: Tolerance = 0
) -> DataFrame:
    """Compare invoiced and acknowledged quantities and prices for each PO and product.

    Lines are matched by product because line numbers are not comparable across documents. ``free``
    flags groups whose acknowledged lines all have an extension of 0.
    """
    invoices = tables.read(INVOICE_SUMMARY)
    mixed = aggregate(
        invoices, PO_KEY, mixed_currencies="min(currency) != max(currency)"
    ).where("mixed_currencies")
    # Join the mixed-currency flag at invoice level, which shuffles far fewer rows than product level.
    headers = join_per_key(
        invoices.select("invoice_id", *PO_KEY), mixed, PO_KEY, "left"
    )
    invoice_lines = (
        tables.read(INVOICE.lines)
        .drop("po")
        .join(headers, "invoice_id")
        .selectExpr(
            *PO_KEY,
            "product_code",
            "true AS billed",
            "ship_qty AS quantity",
            "net_price",
            "mixed_currencies",
        )
    )
    oa_lines = join_lines_to_parent(tables, OA, *PO_KEY).selectExpr(
        *PO_KEY,
        "product_code",
        "false AS billed",
        "qty AS quantity",
        "net_price",
        "extension",
    )
    products = aggregate(
        union_all([invoice_lines, oa_lines]),
        [*PO_KEY, "product_code"],
        invoice_lines="count_if(billed)",
        oa_lines="count_if(NOT billed)",
        shipped_qty=f"CAST(sum(if(billed, quantity, NULL)) AS {QUANTITY_SUM_TYPE})",
        confirmed_qty=f"CAST(sum(if(billed, NULL, quantity)) AS {QUANTITY_SUM_TYPE})",
        invoice_min_price="min(if(billed, net_price, NULL))",
        invoice_max_price="max(if(billed, net_price, NULL))",
        oa_min_price="min(if(billed, NULL, net_price))",
        oa_max_price="max(if(billed, NULL, net_price))",
        has_gaps="bool_or(quantity IS NULL OR net_price IS NULL)",
        free="bool_and(billed OR extension <=> 0)",
        mixed_currencies="bool_or(mixed_currencies)",
    )
    status_sql = f"""CASE
        WHEN oa_lines = 0 THEN 'invoice_only'
        WHEN invoice_lines = 0 THEN 'oa_only'
        WHEN has_gaps OR mixed_currencies THEN 'not_comparable'
        WHEN {_exceeds_tolerance_sql("shipped_qty", "confirmed_qty", qty_tolerance)} THEN 'qty_mismatch'
        WHEN {_exceeds_tolerance_sql("invoice_min_price", "oa_min_price", price_tolerance)}
          OR {_exceeds_tolerance_sql("invoice_max_price", "oa_max_price", price_tolerance)} THEN 'price_mismatch'
        ELSE 'match'
    END"""
    return products.selectExpr(
        "* EXCEPT (has_gaps, mixed_currencies)", f"{status_sql} AS status"
    )


def find_mismatches(po_matches: DataFrame, line_matches: DataFrame) -> DataFrame:
    """Return the mismatches from ``match_three_ways`` and ``match_lines``, excluding uninvoiced free items."""
    is_totals_mismatch = "coalesce(totals_status != 'match', false)"
    po_mismatches = po_matches.where("status != 'match'").selectExpr(
        f"if({is_totals_mismatch}, 'total', 'statement') AS check_level",
        *PO_KEY,
        "status",
        f"if({is_totals_mismatch}, oa_total, invoice_total) AS expected",
        f"if({is_totals_mismatch}, invoice_total, statement_total) AS actual",
    )
    value_template = """CASE
        WHEN status != 'price_mismatch' THEN {quantity}
        WHEN invoice_max_price != oa_max_price THEN {side}_max_price
        ELSE {side}_min_price
    END"""
    line_mismatches = line_matches.where(
        "status != 'match' AND NOT (invoice_lines = 0 AND free)"
    ).selectExpr(
        "'line' AS check_level",
        *PO_KEY,
        "product_code",
        "status",
        f"{value_template.format(quantity='confirmed_qty', side='oa')} AS expected",
        f"{value_template.format(quantity='shipped_qty', side='invoice')} AS actual",
    )
    return union_all([line_mismatches, po_mismatches]).selectExpr(
        "* EXCEPT (expected, actual)",
        "CAST(expected AS DECIMAL(24, 4)) AS expected",
        "CAST(actual AS DECIMAL(24, 4)) AS actual",
    )


def find_term_mismatches(invoices: DataFrame, oas: DataFrame) -> DataFrame:
    """Return the header fields that differ between an invoice and the acknowledgement of its order."""
    lowercase_template = f"translate({{}}, '{UPPER_CASE}', '{UPPER_CASE.lower()}')"
    field_templates = {
        "po": "{}",
        "account_no": "{}",
        "order_date": "{}",
        "terms": lowercase_template,
        "freight_terms": lowercase_template,
    }
    fields = f"struct({', '.join(field_templates)})"
    differences = ", ".join(
        f"""if({template.format(f"billed.{name}")} != {template.format(f"confirmed.{name}")},
            struct('{name}', string(billed.{name}), string(confirmed.{name})), NULL)"""
        for name, template in field_templates.items()
    )
    return (
        invoices.selectExpr("invoice_id", *ORDER_KEY, f"{fields} AS billed")
        .join(oas.selectExpr("oa_id", *ORDER_KEY, f"{fields} AS confirmed"), ORDER_KEY)
        .selectExpr(
            "*",
            f"inline(array_compact(array({differences}))) AS (field_name, invoice_value, oa_value)",
        )
        .select(
            "invoice_id", "field_name", "oa_id", *ORDER_KEY, "invoice_value", "oa_value"
        )
    )


def get_matched_invoices(
    invoices: DataFrame, oas: DataFrame, tolerance: Tolerance = 0
) -> DataFrame:
    """Return the invoices for POs whose totals match."""
    matched_keys = (
        match_totals(invoices, oas, tolerance).where("status = 'match'").select(*PO_KEY)
    )
    return join_per_key(invoices, matched_keys, PO_KEY, "left_semi")


def refresh_po_status(store: TableStore) -> None:
    """Incrementally refresh the ``match_totals`` results saved in ``PO_STATUS``.

    The last processed store version is recorded, and only POs with new documents since then are
    recomputed. A refresh can therefore follow any number of loads, or an interruption, without
    double counting. A deletion triggers a full rebuild.
    """
    summaries = (INVOICE_SUMMARY, OA_SUMMARY)

    def refresh(txn: Transaction) -> None:
        current = txn.base
        previous = store.at(txn.notes.get("po_status_version", 0))
        if previous.version and all(
            current.paths(table) == previous.paths(table) for table in summaries
        ):
            return
        sides = [current.read(table) for table in summaries]
        if not previous.version or any(
            previous.since(current).paths(table) for table in summaries
        ):
            txn.replace({PO_STATUS: match_totals(*sides)})
        else:
            affected_keys = (
                documents(current.since(previous)).select(*PO_KEY).distinct()
            )
            sides = [
                join_per_key(side, affected_keys, PO_KEY, "left_semi") for side in sides
            ]
            txn.append({PO_STATUS: match_totals(*sides)})
        txn.notes["po_status_version"] = current.version

    store.update(refresh)
