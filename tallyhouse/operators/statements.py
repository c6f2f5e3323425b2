"""Load vendor statement lines and reconcile them against invoices."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    DATE_TYPE,
    ID_TYPE,
    MONEY_SUM_TYPE,
    PO_KEY,
    STATEMENT_LINES,
    TEXT_TYPE,
    Field,
    Table,
)
from tallyhouse.operators.skew import with_running_aggregates, join_per_key, rows_before
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.workspace import materialize

STATEMENT_KEY = ["vendor", "statement_no"]

ACCEPTED_LINES = Table("statement_line_items", STATEMENT_LINES.fields)
REJECTED_LINES = Table(
    "statement_quarantine",
    (*STATEMENT_LINES.fields, Field("missing_fields", TEXT_TYPE)),
)
STATEMENTS = Table.of(
    "statement_summary",
    upsert_key=("vendor", "statement_no"),
    vendor=TEXT_TYPE,
    statement_no=TEXT_TYPE,
    statement_date=DATE_TYPE,
    line_count=ID_TYPE,
    po_count=ID_TYPE,
    total=MONEY_SUM_TYPE,
    rejected_lines=ID_TYPE,
)

# Maximum number of days an invoice may precede the statement that lists it.
STATEMENT_MATCH_WINDOW_DAYS = 60


def read_statement_lines(tables: Tables) -> DataFrame:
    """Read statement lines from plain input tables or from a table store, including quarantined lines."""
    if tables.has(STATEMENT_LINES):
        return tables.read(STATEMENT_LINES)
    if not tables.has(ACCEPTED_LINES):
        raise FileNotFoundError(
            "the source has no statements; load them with ingest_statements first"
        )
    return tables.read(ACCEPTED_LINES).union(
        tables.read(REJECTED_LINES).select(*STATEMENT_LINES.columns)
    )


def load_statements(store: TableStore, statement_lines: DataFrame) -> None:
    """Append or quarantine each new line, and upsert the summaries of the affected statements."""
    missing_fields_sql = """concat_ws(',',
        if(amount IS NULL, 'amount', NULL),
        if(coalesce(po, '') = '', 'po', NULL),
        if(coalesce(statement_no, '') = '', 'statement_no', NULL))"""
    line_tables = (ACCEPTED_LINES, REJECTED_LINES)

    def load_new_lines(transaction: Transaction) -> None:
        existing_lines = union_all(
            transaction.base.read(table) for table in line_tables
        )
        new_lines = statement_lines.distinct().join(
            existing_lines, "statement_line_id", "left_anti"
        )
        validated = materialize(
            new_lines.selectExpr("*", f"{missing_fields_sql} AS missing_fields")
        )
        if validated.isEmpty() and transaction.base.has(ACCEPTED_LINES):
            return
        transaction.append(
            {
                ACCEPTED_LINES: validated.where("missing_fields = ''"),
                REJECTED_LINES: validated.where("missing_fields != ''"),
            }
        )
        all_lines = union_all(transaction.result().read(table) for table in line_tables)
        affected_keys = validated.select(*STATEMENT_KEY).distinct()
        accepted_filter = "FILTER (WHERE missing_fields IS NULL)"
        summaries = aggregate(
            join_per_key(all_lines, affected_keys, STATEMENT_KEY, "left_semi"),
            STATEMENT_KEY,
            statement_date=f"max(statement_date) {accepted_filter}",
            line_count=f"count(*) {accepted_filter}",
            po_count="count(DISTINCT if(missing_fields IS NULL, po, NULL))",
            total=f"sum(amount) {accepted_filter}",
            rejected_lines="count(missing_fields)",
        )
        transaction.append({STATEMENTS: summaries.where("line_count > 0")})

    store.update(load_new_lines)
    store.merge_small_folders(line_tables)


def pair_with_invoices(
    statement_lines: DataFrame,
    invoices: DataFrame,
    window_days: int = STATEMENT_MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Match statement lines one-to-one with invoices that have the same PO and amount.

    Lines with an invoice number are matched first. The rest are matched by smallest date
    difference, with ties broken by the lower line id and the lower invoice id.
    """
    lines = statement_lines.drop("statement_no", "received_at").distinct()
    candidate_invoices = invoices.selectExpr(
        "invoice_id", *PO_KEY, "invoice_no", "total AS amount", "invoice_date"
    )
    number_candidates = (
        lines.join(candidate_invoices, [*PO_KEY, "amount", "invoice_no"])
        .selectExpr("*", "datediff(statement_date, invoice_date) AS days_apart")
        .where(F.col("days_apart").between(0, window_days))
    )
    best_per_invoice = aggregate(
        number_candidates,
        ["invoice_id"],
        best="min(struct(days_apart, statement_line_id))",
    )
    number_matches = materialize(best_per_invoice.select("invoice_id", "best.*"))
    amount_matches = _pair_by_amount(
        lines.where("invoice_no IS NULL"),
        candidate_invoices.join(number_matches, "invoice_id", "left_anti"),
        window_days,
    )
    return lines.join(
        union_all([number_matches, amount_matches]), "statement_line_id", "left"
    ).selectExpr(
        "statement_line_id",
        "vendor",
        "invoice_id",
        "days_apart",
        """CASE
            WHEN invoice_id IS NULL THEN 'none'
            WHEN invoice_no IS NULL THEN 'amount'
            ELSE 'number'
        END AS matched_by""",
    )


def _pair_by_amount(
    lines: DataFrame, invoices: DataFrame, window_days: int
) -> DataFrame:
    """Greedily match lines to invoices by PO and amount, without enumerating candidate pairs.

    For a given PO and amount, lines with the same date are interchangeable, as are invoices with
    the same date; both are matched in id order. Matching therefore runs on daily counts, whose size
    is bounded by the date range, and rows are then joined on their rank within the day.
    """
    match_keys = [*PO_KEY, "amount"]
    records = union_all(
        df.selectExpr(
            *match_keys,
            f"{is_line} AS is_line",
            f"bigint(unix_date({date_column})) AS day",
            f"{id_column} AS id",
        )
        for df, is_line, date_column, id_column in (
            (lines, True, "statement_date", "statement_line_id"),
            (invoices, False, "invoice_date", "invoice_id"),
        )
    )
    records = materialize(records.dropna())
    ranked = with_running_aggregates(
        records, [*match_keys, "is_line", "day"], ["id"], rank=rows_before()
    )
    daily_counts = aggregate(
        aggregate(records, [*match_keys, "is_line", "day"], members="count(*)"),
        match_keys,
        line_days="collect_list(if(is_line, array(day, members), NULL))",
        invoice_days="collect_list(if(is_line, NULL, array(day, members)))",
    ).where("size(line_days) > 0 AND size(invoice_days) > 0")

    @F.arrow_udf("array<array<bigint>>")
    def pair_daily_counts_udf(line_days: pa.Array, invoice_days: pa.Array) -> pa.Array:
        groups = zip(line_days.to_pylist(), invoice_days.to_pylist())
        runs = [
            pair_daily_counts(dict(line_counts), dict(invoice_counts), window_days)
            for line_counts, invoice_counts in groups
        ]
        return pa.array(runs, pa.list_(pa.list_(pa.int64())))

    run_fields = ("day", "days_apart", "first_line", "first_invoice", "pairs")
    # Fast path: nearly all groups have one date on each side, so the match is unambiguous and needs no UDF.
    is_single_day = "size(line_days) = 1 AND size(invoice_days) = 1"
    gap_sql = "line_days[0][0] - invoice_days[0][0]"
    single_day_runs = daily_counts.where(
        f"{is_single_day} AND {gap_sql} BETWEEN 0 AND {window_days}"
    ).selectExpr(
        *match_keys,
        f"array(line_days[0][0], {gap_sql}, 0, 0, least(line_days[0][1], invoice_days[0][1])) AS run",
    )
    multi_day_runs = daily_counts.where(f"NOT ({is_single_day})").select(
        *match_keys,
        F.explode_outer(pair_daily_counts_udf("line_days", "invoice_days")).alias(
            "run"
        ),
    )
    runs = union_all([single_day_runs, multi_day_runs]).selectExpr(
        *match_keys,
        *(f"run[{index}] AS {field}" for index, field in enumerate(run_fields)),
    )
    matched_lines = (
        join_per_key(ranked.where("is_line"), runs, [*match_keys, "day"])
        .where("rank >= first_line AND rank < first_line + pairs")
        .selectExpr(
            *match_keys,
            "id AS statement_line_id",
            "int(days_apart) AS days_apart",
            "day - days_apart AS day",
            "rank - first_line + first_invoice AS rank",
        )
    )
    return matched_lines.join(
        ranked.where("NOT is_line"), [*match_keys, "day", "rank"]
    ).selectExpr("statement_line_id", "id AS invoice_id", "days_apart")


def pair_daily_counts(
    line_counts: dict[int, int], invoice_counts: dict[int, int], window_days: int
) -> list[list[int]]:
    """Greedily match daily line counts to daily invoice counts, smallest date difference first.

    Return runs of consecutive matches as [line day, days apart, first line rank, first invoice rank, pair count].
    """
    lines_matched = Counter()
    invoices_matched = Counter()
    runs = []
    for days_apart in range(window_days + 1):
        for line_day, line_count in line_counts.items():
            invoice_day = line_day - days_apart
            if invoice_day not in invoice_counts:
                continue
            pair_count = min(
                line_count - lines_matched[line_day],
                invoice_counts[invoice_day] - invoices_matched[invoice_day],
            )
            if pair_count:
                runs.append(
                    [
                        line_day,
                        days_apart,
                        lines_matched[line_day],
                        invoices_matched[invoice_day],
                        pair_count,
                    ]
                )
                lines_matched[line_day] += pair_count
                invoices_matched[invoice_day] += pair_count
    return runs
