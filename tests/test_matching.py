"""Check tolerances, statement matching and searches that avoid enumerating pairs against brute-force results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from math import comb

import pytest
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.operators import companions, lump_sums
from tallyhouse.operators.arranging import read_rows_by_po
from tallyhouse.operators.statements import (
    ACCEPTED_LINES,
    REJECTED_LINES,
    STATEMENTS,
    load_statements,
)
from tallyhouse.plans import insights, loads, matching
from tallyhouse.plans.catalog import get_reference_sql
from tallyhouse.sources.tables import TableStore, open_tables
from tests.support import (
    make_acknowledgement,
    assert_rows_equal,
    invoice,
    read_rows,
    run_sql,
    write_tables,
)

MONTH_END = date(2025, 6, 30)


def make_statement_line(line_id, **overrides):
    return {
        "statement_line_id": line_id,
        "vendor": "ACME",
        "po": "PO-1",
        "statement_date": MONTH_END,
        "amount": 10,
        **overrides,
    }


def test_differences_within_tolerance_match(spark, tmp_path):
    line = {"product_code": "DESK", "extension": 10}
    source = write_tables(
        tmp_path,
        invoice_summary=[invoice(1, total="10.05")],
        oa_summary=[make_acknowledgement(1)],
        invoice_line_items=[
            {**line, "invoice_id": 1, "ship_qty": "2.001", "net_price": "5.005"}
        ],
        oa_line_items=[
            {**line, "oa_id": 1, "qty": 2, "net_price": 5},
            {"oa_id": 1, "line_no": 900, "product_code": "KIT", "extension": 0},
        ],
        statement_lines=[make_statement_line(1, amount="10.10")],
    )

    def get_mismatch_statuses(*tolerances):
        rows = matching.mismatch_report(
            spark, source, None, *map(Decimal, tolerances)
        ).collect()
        return sorted(row.status for row in rows)

    assert get_mismatch_statuses("0.04", "0", "0") == ["qty_mismatch", "total_mismatch"]
    assert get_mismatch_statuses("0.05", "0.001", "0.0049") == ["price_mismatch"]
    assert get_mismatch_statuses("0.05", "0.001", "0.005") == []


def compute_expected_greedy_matches(source):
    lines = {
        row["statement_line_id"]: row
        for row in read_rows(source, model.STATEMENT_LINES)
    }
    candidates = [
        (line["invoice_no"] is None, days, line_id, header["invoice_id"])
        for header in read_rows(source, model.INVOICE_SUMMARY)
        for line_id, line in lines.items()
        if (line["amount"], line["po"], line["vendor"])
        == (header["total"], header["po"], header["vendor"])
        and line["invoice_no"] in (None, header["invoice_no"])
        and line["statement_date"]
        and header["invoice_date"]
        and 0 <= (days := (line["statement_date"] - header["invoice_date"]).days) <= 60
    ]
    matches, matched_invoice_ids = {}, set()
    for by_amount, days, line_id, invoice_id in sorted(candidates):
        if line_id not in matches and invoice_id not in matched_invoice_ids:
            matched_invoice_ids.add(invoice_id)
            matches[line_id] = (invoice_id, days, "amount" if by_amount else "number")
    match_columns = ("invoice_id", "days_apart", "matched_by")
    return [
        line | dict(zip(match_columns, matches.get(n, (None, None, "none"))))
        for n, line in lines.items()
    ]


def test_statement_pairing_matches_brute_force(spark, source):
    assert_rows_equal(
        matching.pair_statement_lines(spark, source),
        compute_expected_greedy_matches(source),
    )


def test_statement_pairing_when_all_rows_share_a_join_key(spark, tmp_path, as_if_large):
    rng = random.Random(5)

    def random_date():
        return MONTH_END - timedelta(rng.choice([0, 0, 61, rng.randrange(200)]))

    source = write_tables(
        tmp_path,
        invoice_summary=[invoice(n, invoice_date=random_date()) for n in range(400)],
        statement_lines=[
            make_statement_line(
                n,
                statement_date=random_date(),
                invoice_no=rng.choice([None, None, f"I{rng.randrange(90)}"]),
            )
            for n in range(500)
        ],
    )
    assert_rows_equal(
        matching.pair_statement_lines(spark, source),
        compute_expected_greedy_matches(source),
    )


def explain_lump_sums(spark, source, **options):
    tables = open_tables(spark, source)
    return lump_sums.match_lump_sums(
        tables.read(model.STATEMENT_LINES),
        tables.read(model.INVOICE_SUMMARY),
        **options,
    )


@pytest.mark.parametrize("block_size", [4, 11, 1024])
def test_lump_sum_matches_are_independent_of_block_size(spark, tmp_path, block_size):
    rng = random.Random(6)
    source = write_tables(
        tmp_path,
        invoice_summary=[
            invoice(
                n,
                order_no=rng.choice(["WIDE"] * 4 + [f"S{n % 7}", None]),
                total=rng.randrange(-6, 25),
                invoice_date=MONTH_END - timedelta(rng.randrange(-5, 80)),
            )
            for n in range(110)
        ],
        statement_lines=[
            make_statement_line(
                n,
                amount=n % 90 - 12,
                statement_date=MONTH_END - timedelta(n // 90 * 30),
            )
            for n in range(180)
        ],
    )
    expected = run_sql(source, get_reference_sql(matching.explain_lump_sums))
    assert_rows_equal(explain_lump_sums(spark, source, block_size=block_size), expected)


def test_combinations_of_equivalent_invoices_are_counted_without_enumeration(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        invoice_summary=[
            invoice(n, order_no="S", invoice_date=MONTH_END) for n in range(20_000)
        ],
        statement_lines=[
            make_statement_line(1, amount=20),
            make_statement_line(2, amount=30),
        ],
    )
    assert [
        tuple(row)[4:] for row in sorted(explain_lump_sums(spark, source).collect())
    ] == [
        (comb(20_000, 2), 0, 1, None),
        (comb(20_000, 3), 0, 1, 2),
    ]


@pytest.fixture
def results_of(monkeypatch):
    """Record the DataFrames that a module's function returns."""

    def spy_on(module, name):
        original, results = getattr(module, name), []
        monkeypatch.setattr(
            module, name, lambda *args: results.append(original(*args)) or results[-1]
        )
        return results

    return spy_on


def get_max_task_share(rows):
    partition_sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_large_invoice_group_search_is_exact_and_distributed(
    spark, tmp_path, results_of
):
    combination_dfs = results_of(lump_sums, "_combinations")
    source = write_tables(
        tmp_path,
        invoice_summary=[
            invoice(n, order_no="S", total=n, invoice_date=MONTH_END)
            for n in range(1, 1001)
        ],
        statement_lines=[
            make_statement_line(1, amount=999),
            make_statement_line(2, amount=2997),
            make_statement_line(3, amount=2998),
        ],
    )
    pair_count = 499
    triple_count = sum((999 - a - 1) // 2 - a for a in range(1, 333))
    assert [
        tuple(row)[4:] for row in sorted(explain_lump_sums(spark, source).collect())
    ] == [
        (pair_count + triple_count, 1, 998, None),
        (1, 998, 999, 1000),
    ]
    assert (
        combination_dfs[-1].count() == comb(1002, 2)
        and get_max_task_share(combination_dfs[-1]) < 0.35
    )


def compute_expected_unlisted_invoices(source):
    lines = compute_expected_greedy_matches(source)
    unmatched_line_ids = {
        line["statement_line_id"] for line in lines if line["invoice_id"] is None
    }
    matched_invoice_ids = {line["invoice_id"] for line in lines}
    for row in run_sql(source, get_reference_sql(matching.explain_lump_sums)):
        if row["statement_line_id"] in unmatched_line_ids:
            matched_invoice_ids |= {
                row[f"{ordinal}_invoice_id"] for ordinal in ("first", "second", "third")
            }
    for header in read_rows(source, model.INVOICE_SUMMARY):
        vendor_lines = [line for line in lines if line["vendor"] == header["vendor"]]
        statement_dates = {
            line["statement_date"] for line in vendor_lines if line["statement_date"]
        }
        later_dates = {
            day for day in statement_dates if day > (header["invoice_date"] or date.max)
        }
        is_referenced = any(
            line["invoice_no"] == header["invoice_no"] for line in vendor_lines
        )
        if (
            later_dates
            and not is_referenced
            and header["invoice_id"] not in matched_invoice_ids
        ):
            yield header | {
                "later_statements": len(later_dates),
                "first_statement_date": min(later_dates),
            }


def test_unlisted_invoices(spark, source):
    assert_rows_equal(
        matching.unlisted_invoices(spark, source),
        compute_expected_unlisted_invoices(source),
    )


def test_unlisted_invoices_exclude_number_amount_and_lump_sum_matches(spark, tmp_path):
    june, july = date(2025, 6, 1), date(2025, 7, 31)
    totals = {1: 99, 2: 10, 3: 30, 4: 40, 5: 3, 6: 7}
    source = write_tables(
        tmp_path,
        invoice_summary=[
            *(
                invoice(n, total=total, order_no="S", invoice_date=june)
                for n, total in totals.items()
            ),
            invoice(7, total=0, invoice_date=MONTH_END),
            invoice(8, total=1, invoice_date=july),
            invoice(9, total=1),
        ],
        statement_lines=[
            make_statement_line(
                1, invoice_no="I1", po=None, amount=None, statement_date=july
            ),
            make_statement_line(2, amount=10),
            make_statement_line(3, amount=70),
        ],
    )
    unlisted_df = matching.unlisted_invoices(spark, source).select(
        "invoice_id", "later_statements", "first_statement_date"
    )
    assert sorted(map(tuple, unlisted_df.collect())) == [
        (5, 2, MONTH_END),
        (6, 2, MONTH_END),
        (7, 1, july),
    ]


def test_po_suggestions_with_many_spelling_variants(spark, tmp_path, as_if_large):
    rng = random.Random(8)

    def random_order():
        po = "".join(rng.choices("aAB01- é", k=rng.randrange(1, 7)))
        return {"po": po, "total": rng.randrange(12)}

    source = write_tables(
        tmp_path,
        invoice_summary=[invoice(n, **random_order()) for n in range(300)],
        oa_summary=[make_acknowledgement(n, **random_order()) for n in range(300)],
    )
    job = matching.suggest_po_corrections
    assert_rows_equal(job(spark, source), run_sql(source, get_reference_sql(job)))


def test_finds_products_that_cooccur_only_in_large_orders(spark, tmp_path):
    rng = random.Random(9)
    orders = [rng.sample(range(8), rng.randrange(1, 6)) for _ in range(60)]
    orders += [
        [100, 101, *rng.sample(range(100), size)] for size in (30, 60, 60, 90, 90, 95)
    ]
    source = write_tables(
        tmp_path,
        oa_summary=[make_acknowledgement(n) for n in range(len(orders))],
        oa_line_items=[
            {"oa_id": n, "product_code": f"P{code}"}
            for n, codes in enumerate(orders)
            for code in codes
        ],
    )
    job = insights.products_ordered_together
    expected = run_sql(source, get_reference_sql(job))
    assert any(
        (row["product_code"], row["companion_code"]) == ("P100", "P101")
        for row in expected
    )
    assert_rows_equal(job(spark, source), expected)


def test_product_pairing_within_large_orders_is_exact_and_distributed(
    spark, tmp_path, results_of
):
    pair_dfs = results_of(companions, "_within_orders")
    rng = random.Random(10)
    orders = [[-1, -2, *rng.sample(range(2000), 600)] for _ in range(20)]
    source = write_tables(
        tmp_path,
        oa_summary=[make_acknowledgement(n) for n in range(len(orders))],
        oa_line_items=[
            {"oa_id": n, "product_code": f"P{code}"}
            for n, codes in enumerate(orders)
            for code in codes
        ],
    )
    job = insights.products_ordered_together
    assert_rows_equal(job(spark, source), run_sql(source, get_reference_sql(job)))
    first_order_df = (
        pair_dfs[0].withColumn("task", F.spark_partition_id()).where("oa_id = 0")
    )
    assert first_order_df.select("task").distinct().count() >= 4


def test_incremental_statement_loads_match_full_load(spark, awkward, tmp_path):
    store = TableStore(spark, tmp_path)
    lines_df = open_tables(spark, awkward).read(model.STATEMENT_LINES)
    for batch_df in (lines_df.where("statement_line_id < 100"), lines_df, lines_df):
        load_statements(store, batch_df)
    tables = store.latest()
    assert tables.version == 2
    assert_rows_equal(
        tables.read(STATEMENTS),
        run_sql(awkward, get_reference_sql(loads.ingest_statements)),
    )
    rejected_df = tables.read(REJECTED_LINES)
    lines_by_id = {
        row["statement_line_id"]: row
        for row in read_rows(awkward, model.STATEMENT_LINES)
    }
    assert_rows_equal(
        tables.read(ACCEPTED_LINES).union(rejected_df.drop("missing_fields")),
        lines_by_id.values(),
    )
    for row in rejected_df.collect():
        missing_fields = [
            name for name in ("amount", "po", "statement_no") if row[name] in (None, "")
        ]
        assert row.missing_fields == ",".join(missing_fields)


def test_po_filter_is_pushed_down_to_all_four_scans(spark, awkward):
    tables = open_tables(spark, awkward)
    filtered_df = read_rows_by_po(tables, ["HOT-1", "PO-3"])
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("PushedFilters: [In(po")
        == 4
    )
    assert filtered_df.count() == sum(
        row["po"] in ("HOT-1", "PO-3")
        for table in model.DOCUMENT_TABLES
        for row in read_rows(awkward, table)
    )
