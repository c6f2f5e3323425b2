"""Tests for idempotent delivery of validated invoices to the business system."""

import json
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tallyhouse import model
from tallyhouse.plans.upkeep import feed_business_system
from tallyhouse.sources.deliveries import Receipt
from tallyhouse.sources.tables import Transaction
from tests.brute_force import read_stored_documents
from tests.support import (
    make_acknowledgement,
    assert_rows_equal,
    invoice,
    read_rows,
    collect_rows,
    write_tables,
)

CUTOFFS = [
    datetime(year, month, 1, tzinfo=timezone.utc)
    for year, month in ((2025, 1), (2025, 7), (9999, 1))
]


def compute_expected_ledger(source):
    invoices = [
        row
        for row in read_stored_documents(source).values()
        if row["doc_type"] == "invoice"
    ]
    ledger = {}
    for run_no, cutoff in enumerate(CUTOFFS, start=1):
        orders = defaultdict(lambda: ([], []))
        for side, rows in enumerate((invoices, read_rows(source, model.OA_SUMMARY))):
            for row in (row for row in rows if row["ingested_at"] < cutoff):
                orders[row["vendor"], row["po"]][side].append(row)
        matched_invoices = [
            inv
            for po_invoices, oas in orders.values()
            if oas and len({inv["currency"] for inv in po_invoices}) == 1
            if sum(inv["total"] for inv in po_invoices)
            == sum(oa["total"] for oa in oas)
            for inv in po_invoices
        ]
        for inv in matched_invoices:
            delivery_defaults = dict.fromkeys(
                ("delivered_run", "lines_received", "amount_received")
            )
            entry = ledger.setdefault(
                inv["invoice_id"], inv | delivery_defaults | {"attempts": 0}
            )
            if not entry["delivered_run"]:
                entry["attempts"] += 1
                if inv["invoice_date"] and not (
                    run_no == 1 and inv["invoice_no"].endswith("7")
                ):
                    entry.update(
                        zip(
                            delivery_defaults,
                            (run_no, inv["line_count"], inv["line_total"]),
                        )
                    )
    matched_ids = {inv["invoice_id"] for inv in matched_invoices}
    for invoice_id, entry in ledger.items():
        entry["status"] = (
            "failed"
            if not entry["delivered_run"]
            else "delivered" if invoice_id in matched_ids else "reopened"
        )
    return list(ledger.values())


def test_ledger_matches_reference_and_rerun_is_idempotent(spark, source, tmp_path):
    for _ in range(2):
        assert_rows_equal(
            feed_business_system(spark, source, tmp_path),
            compute_expected_ledger(source),
        )


def test_retries_and_crash_recovery_reuse_idempotency_key_and_skip_delivered_invoices(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "received"
    tables = {
        "invoice_summary": [invoice(n, invoice_date=date(2025, 1, 1)) for n in (1, 2)],
        "oa_summary": [make_acknowledgement(1, total=20)],
        "invoice_line_items": [
            {"invoice_line_id": 1, "invoice_id": 1, "ship_qty": "0.125"}
        ],
    }

    def flaky_receiver(message):
        with log_path.open("a") as file:
            print(json.dumps(message, default=str), file=file)
        if message.header["nr"] == "I2" and message.run_no == 1:
            raise TimeoutError
        return Receipt(len(message.lines), Decimal(0))

    def run_delivery(**options):
        log_path.write_text("")
        source = write_tables(tmp_path / "tables", **tables)
        column_mappings = ({"ship_qty": "units"}, {"invoice_no": "nr"})
        ledger_df = feed_business_system(
            spark,
            source,
            tmp_path / "store",
            flaky_receiver,
            *column_mappings,
            cutoffs=(),
            **options
        )
        return [
            (row["attempts"], row["status"])
            for row in collect_rows(ledger_df.sort("invoice_id"))
        ]

    def read_messages():
        messages = map(json.loads, log_path.read_text().splitlines())
        return {
            header["nr"]: (reference, lines) for reference, _, header, lines in messages
        }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "publish", lambda _: 1 / 0)
        run_delivery()
    sent = read_messages()
    assert [sent[invoice_no][1] for invoice_no in ("I1", "I2")] == [
        [{"units": "0.13"}],
        [],
    ]
    assert (
        run_delivery() == [(1, "delivered"), (1, "failed")] and read_messages() == sent
    )
    assert run_delivery(retries=1) == [
        (1, "delivered"),
        (2, "delivered"),
    ] and read_messages() == {"I2": sent["I2"]}
    tables["invoice_summary"].append(invoice(3))
    assert run_delivery() == [(1, "reopened"), (2, "reopened")] and not read_messages()


def test_dry_run_does_not_block_delivery_to_real_receiver(spark, tmp_path):
    tables = {
        "invoice_summary": [invoice(1, invoice_date=date(2025, 1, 1))],
        "oa_summary": [make_acknowledgement(1)],
    }
    source = write_tables(tmp_path / "tables", **tables)
    store_path = tmp_path / "store"
    assert (
        feed_business_system(spark, source, store_path, cutoffs=()).first().status
        == "delivered"
    )
    ledger_df = feed_business_system(
        spark, source, store_path, lambda message: Receipt(7, Decimal(0)), cutoffs=()
    )
    assert ledger_df.select("attempts", "lines_received").collect() == [(1, 7)]
