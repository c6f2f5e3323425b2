"""Find invoices missing from vendor statements, which may be forged, cancelled or filed under the wrong vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.lump_sums import match_lump_sums
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.statements import pair_with_invoices
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize


def find_unlisted_invoices(
    statement_lines: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return unmatched invoices, with the count and the earliest of the vendor's later statement dates.

    An invoice is matched if one of its vendor's statement lines references its number, if it is paired
    with a line, or if it is part of the lump-sum match for an unpaired line. Only invoices with a
    later statement can be considered missing, so undated invoices are never reported.
    """
    matches = materialize(
        pair_with_invoices(statement_lines, invoices).where("invoice_id IS NOT NULL")
    )
    unmatched_lines = materialize(
        statement_lines.where("invoice_no IS NULL").join(
            matches, "statement_line_id", "anti"
        )
    )
    lump_sum_invoice_ids = match_lump_sums(unmatched_lines, invoices).selectExpr(
        "explode(array(first_invoice_id, second_invoice_id, third_invoice_id)) AS invoice_id"
    )
    unmatched_invoices = invoices.join(
        statement_lines, ["vendor", "invoice_no"], "anti"
    ).join(
        matches.select("invoice_id").union(lump_sum_invoice_ids), "invoice_id", "anti"
    )

    # Aggregate to one row per vendor and day, so each window partition is bounded by the date range.
    vendor_dates = union_all(
        [
            statement_lines.selectExpr(
                "vendor", "statement_date AS invoice_date", "statement_date"
            ),
            invoices.select("vendor", "invoice_date"),
        ]
    ).where("invoice_date IS NOT NULL")
    later_window = "OVER (PARTITION BY vendor ORDER BY invoice_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    statement_stats = aggregate(
        vendor_dates, ["vendor", "invoice_date"], stated="max(statement_date)"
    ).selectExpr(
        "* EXCEPT (stated)",
        f"count(stated) {later_window} AS later_statements",
        f"min(stated) {later_window} AS first_statement_date",
    )
    return join_per_key(
        unmatched_invoices,
        statement_stats.where("later_statements > 0"),
        ["vendor", "invoice_date"],
    ).select(
        *(
            "invoice_id",
            "vendor",
            "invoice_no",
            "po",
            "invoice_date",
            "total",
            "currency",
        ),
        *("later_statements", "first_statement_date"),
    )
