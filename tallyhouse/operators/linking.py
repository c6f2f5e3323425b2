"""Group documents into cases and product codes into families using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import INVOICE, MONEY_SUM_TYPE, OA, ORDER_KEY, PO_KEY
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import (
    DOCUMENT_ID,
    aggregate,
    documents,
    join_lines_to_parent,
)
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize


def link_document_cases(tables: Tables) -> DataFrame:
    """Return each document with metrics for its case: all documents transitively linked by PO or order number.

    The graph's nodes are POs, so a standing order is a single node, and only order numbers that
    appear under multiple POs create edges.
    """
    docs = documents(tables)
    order_refs = docs.where("order_no IS NOT NULL").select(*ORDER_KEY, "po")
    multi_po_orders = aggregate(
        order_refs, ORDER_KEY, a="min(po)", several="min(po) != max(po)"
    ).where("several")
    components = connected_components(
        join_per_key(order_refs, multi_po_orders, ORDER_KEY).withColumnRenamed(
            "po", "b"
        ),
        ["vendor"],
    )
    case_key = ["vendor", "component"]
    case_docs = join_per_key(
        docs, components.withColumnRenamed("node", "po"), PO_KEY, "left"
    ).selectExpr(*DOCUMENT_ID, *PO_KEY, "total", "coalesce(component, po) AS component")
    case_metrics = aggregate(
        case_docs,
        case_key,
        case_po="min(po)",
        case_documents="count(*)",
        case_pos="count(DISTINCT po)",
        case_balance=f"CAST(sum(if(doc_type = 'invoice', total, -total)) AS {MONEY_SUM_TYPE})",
    )
    return join_per_key(case_docs, case_metrics, case_key).select(
        *DOCUMENT_ID, "vendor", "case_po", "case_documents", "case_pos", "case_balance"
    )


def find_code_families(tables: Tables) -> DataFrame:
    """Group product codes linked by substitutions: the same order line and price invoiced under another code."""
    join_key = [*ORDER_KEY, "line_no", "net_price"]
    invoice_lines, oa_lines = (
        join_lines_to_parent(tables, doc_type, *ORDER_KEY)
        .where("product_code != ''")
        .selectExpr(*join_key, f"product_code AS {alias}")
        for doc_type, alias in ((INVOICE, "a"), (OA, "b"))
    )
    # An order has one acknowledgement with unique line numbers, so the join cannot fan out.
    substitutions = materialize(
        aggregate(
            invoice_lines.join(oa_lines, join_key).where("a != b"),
            ["vendor", "a", "b"],
            n="count(*)",
        )
    )
    substitution_counts = aggregate(
        substitutions.selectExpr("vendor", "explode(array(a, b)) AS node", "n"),
        ["vendor", "node"],
        substitutions="sum(n)",
    )
    components = connected_components(substitutions, ["vendor"])
    family_key = ["vendor", "component"]
    families = aggregate(
        components, family_key, family_code="min(node)", family_size="count(*)"
    )
    return (
        join_per_key(components, families, family_key)
        .join(substitution_counts, ["vendor", "node"])
        .selectExpr(
            "vendor",
            "node AS product_code",
            "family_code",
            "family_size",
            "substitutions",
        )
    )
