"""Tests for the billing and pricing jobs, using small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans import billing, insights
from tests.support import make_acknowledgement, invoice, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns).sort(*columns).collect()]


def billed(line_id, invoice_id, **columns):
    return {
        "invoice_line_id": line_id,
        "invoice_id": invoice_id,
        "product_code": "DESK",
        **columns,
    }


def confirmed(line_id, oa_id, **columns):
    return {"oa_line_id": line_id, "oa_id": oa_id, "product_code": "DESK", **columns}


def test_overbilling_flags_invoices_where_running_total_exceeds_confirmed_total(
    spark, tmp_path
):
    # The running totals are 60, 110, 90, 100 and 105; the confirmed total is 70 + 30.
    invoices = [
        (5, JANUARY, 60),
        (2, FEBRUARY, 50),
        (3, MARCH, -20),
        (4, MARCH, 10),
        (1, None, 5),
    ]
    source = write_tables(
        tmp_path,
        invoice_summary=[
            invoice(n, invoice_date=day, total=total) for n, day, total in invoices
        ],
        oa_summary=[
            make_acknowledgement(1, total=70),
            make_acknowledgement(2, total=30),
        ],
    )
    overbilled_df = billing.overbilling_invoices(spark, source)
    assert values(overbilled_df, "invoice_id", "billed_so_far", "excess") == [
        (1, 105, 5),
        (2, 110, 10),
    ]


def test_shipments_are_allocated_to_confirmed_quantities_in_fifo_order(spark, tmp_path):
    source = write_tables(
        tmp_path,
        oa_summary=[
            make_acknowledgement(1, order_date=FEBRUARY),
            make_acknowledgement(2, order_date=JANUARY),
        ],
        oa_line_items=[
            confirmed(11, 1, qty=4, net_price=12),
            confirmed(12, 2, qty=3, net_price=10),
        ],
        invoice_summary=[
            invoice(1, invoice_date=MARCH),
            invoice(2, invoice_date=APRIL),
        ],
        invoice_line_items=[
            billed(21, 1, ship_qty=5, net_price=11),
            billed(22, 2, ship_qty=3, net_price="12.0025"),
        ],
    )
    allocations_df = billing.allocate_shipments(spark, source)
    assert values(
        allocations_df,
        "invoice_line_id",
        "oa_line_id",
        "allocated_qty",
        "price_variance",
    ) == [
        (21, 11, 2, -2),
        (21, 12, 3, 3),
        (22, None, 1, None),
        (22, 11, 2, Decimal("0.01")),
    ]


@pytest.fixture
def quoted(tmp_path):
    """Write tables where a desk's list price is 100 in January and February, 90 then 120 in March, and 100 in April."""
    quotes = [(JANUARY, 100), (FEBRUARY, 100), (MARCH, 90), (MARCH, 120), (APRIL, 100)]
    orders = [
        (date(2024, 12, 31), 7),
        (date(2025, 2, 28), 100),
        (MARCH, 100),
        (date(2025, 3, 31), 120),
        (APRIL, 120),
    ]
    return write_tables(
        tmp_path,
        oa_summary=[
            make_acknowledgement(n, order_date=day) for n, (day, _) in enumerate(quotes)
        ],
        oa_line_items=[
            confirmed(n, n, retail_price=price) for n, (_, price) in enumerate(quotes)
        ],
        invoice_summary=[
            invoice(n, order_date=day) for n, (day, _) in enumerate(orders)
        ],
        invoice_line_items=[
            billed(n, n, price_list=price) for n, (_, price) in enumerate(orders)
        ],
    )


def test_reverted_price_starts_new_validity_period(spark, quoted):
    periods_df = billing.price_history(spark, quoted)
    assert values(
        periods_df,
        "valid_from",
        "valid_to",
        "retail_price",
        "previous_price",
        "days_seen",
    ) == [
        (JANUARY, MARCH, 100, None, 2),
        (MARCH, APRIL, 120, 100, 1),
        (APRIL, None, 100, 120, 1),
    ]


def test_line_is_compared_with_quote_as_of_order_date(spark, quoted):
    mismatches_df = billing.list_price_as_of(spark, quoted)
    assert values(mismatches_df, "invoice_line_id", "quote_date", "difference") == [
        (2, MARCH, -20),
        (4, APRIL, 20),
    ]


def test_missing_companion_is_reported_only_at_high_confidence(spark, tmp_path):
    # Legs appear in 8 of the 10 desk orders, and lamps in only 7.
    orders = [["DESK", "LEGS", "LAMP"]] * 7 + [
        ["DESK", "LEGS"],
        ["DESK"],
        ["DESK", "DESK"],
    ]
    source = write_tables(
        tmp_path,
        oa_summary=[make_acknowledgement(n) for n in range(10)],
        oa_line_items=[
            {"oa_id": n, "product_code": code}
            for n, codes in enumerate(orders)
            for code in codes
        ],
    )
    missing_df = insights.missing_companion_lines(spark, source)
    assert values(
        missing_df, "oa_id", "product_code", "companion_code", "confidence"
    ) == [
        (7, "LEGS", "LAMP", 7 / 8),
        (8, "DESK", "LEGS", 0.8),
        (9, "DESK", "LEGS", 0.8),
    ]
