"""Post-load review tables: file outcomes, rejected files and PO reconciliation status."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import (
    ID_TYPE,
    INVOICE_SUMMARY,
    MONEY_SUM_TYPE,
    OA_SUMMARY,
    PO_KEY,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators.loading import LOAD_OUTCOMES, get_final_outcomes
from tallyhouse.operators.outcomes import get_rejected_files
from tallyhouse.operators.reconciliation import (
    MISMATCH_REPORT,
    match_lines,
    match_three_ways,
    find_mismatches,
)
from tallyhouse.operators.statements import read_statement_lines
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.exports import LINE_COLUMNS
from tallyhouse.sources.tables import Transaction, Tables

REJECTED_FILES = Table("file_quarantine", LOAD_OUTCOMES.fields)

# The ``match_three_ways`` output used to build the saved mismatch report.
PO_MATCHES = Table.of(
    "po_matches",
    vendor=TEXT_TYPE,
    po=TEXT_TYPE,
    invoice_count=ID_TYPE,
    oa_count=ID_TYPE,
    statement_count=ID_TYPE,
    invoice_total=MONEY_SUM_TYPE,
    oa_total=MONEY_SUM_TYPE,
    statement_total=MONEY_SUM_TYPE,
    totals_status=TEXT_TYPE,
    status=TEXT_TYPE,
)


def write_review_tables(change: Transaction) -> None:
    """Deduplicate outcomes to one per file, and overwrite the file quarantine, PO matches and mismatch report."""
    tables = change.base
    saved = change.replace(
        {
            LOAD_OUTCOMES: get_final_outcomes(tables),
            PO_MATCHES: _compute_three_way_match(tables),
        }
    )
    report = find_mismatches(saved.read(PO_MATCHES), match_lines(tables))
    change.replace(
        {
            REJECTED_FILES: get_rejected_files(saved.read(LOAD_OUTCOMES)),
            MISMATCH_REPORT: report,
        }
    )


def build_po_overview(tables: Tables, exported_lines: DataFrame) -> DataFrame:
    """Return each PO's saved three-way match, with its row counts in the mismatch report and the line export."""
    exported_keys = exported_lines.selectExpr(
        *(f"{LINE_COLUMNS[name]} AS {name}" for name in PO_KEY)
    )
    row_counts = aggregate(
        union_all([tables.read(MISMATCH_REPORT), exported_keys]),
        PO_KEY,
        findings="count(check_level)",
        exported_lines="count_if(check_level IS NULL)",
    )
    return (
        tables.read(PO_MATCHES)
        .join(row_counts, PO_KEY, "left")
        .selectExpr(
            *PO_KEY,
            "invoice_count + oa_count AS documents",
            *(
                "invoice_total",
                "oa_total",
                "statement_total",
                "statement_count",
                "status",
            ),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("findings", "exported_lines")
            ),
        )
    )


def _compute_three_way_match(tables: Tables) -> DataFrame:
    return match_three_ways(
        tables.read(INVOICE_SUMMARY),
        tables.read(OA_SUMMARY),
        read_statement_lines(tables),
    )
