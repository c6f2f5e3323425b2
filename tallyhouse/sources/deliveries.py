"""Deliver validated invoices to the business system one at a time and track the results in a ledger."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model import (
    ID_TYPE,
    INVOICE_LINES,
    INVOICE_SUMMARY,
    MONEY_SUM_TYPE,
    OA_SUMMARY,
    PO_KEY,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators.reconciliation import match_totals
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.exports import (
    HEADER_COLUMNS,
    LINE_COLUMNS,
    build_export_columns,
)
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.workspace import materialize, scratch_scope, task_count

DELIVERIES = Table.of(
    "delivery_ledger",
    upsert_key=("invoice_id",),
    invoice_id=ID_TYPE,
    vendor=TEXT_TYPE,
    invoice_no=TEXT_TYPE,
    po=TEXT_TYPE,
    attempts="int",
    status=TEXT_TYPE,
    delivered_run="int",
    lines_received=ID_TYPE,
    amount_received=MONEY_SUM_TYPE,
    last_run="int",
    reference=TEXT_TYPE,
    refusal=TEXT_TYPE,
)


class Message(NamedTuple):
    """An invoice mapped to the receiver's field names. ``reference`` is an idempotency key, stable across retries."""

    reference: str
    run_no: int
    header: dict
    lines: list[dict]


class Receipt(NamedTuple):
    lines: int
    amount: Decimal


# Any exception raised by the receiver counts as a rejection of that invoice.
Receiver = Callable[[Message], Receipt]


def make_dry_run_receiver(
    header_columns: Mapping[str, str], line_columns: Mapping[str, str]
) -> Receiver:
    """Create a dry-run receiver that posts nothing to the business system.

    Undated invoices are always rejected. To exercise retries, run 1 also rejects invoice numbers ending in 7.
    """

    def receive(message: Message) -> Receipt:
        invoice_no, invoice_date = (
            message.header[header_columns[name]]
            for name in ("invoice_no", "invoice_date")
        )
        if invoice_date is None:
            raise ValueError("the invoice has no date")
        if message.run_no == 1 and invoice_no.endswith("7"):
            raise ConnectionError("try again later")
        amounts = (line[line_columns["extension"]] or 0 for line in message.lines)
        return Receipt(len(message.lines), sum(amounts, Decimal(0)))

    return receive


@dataclass(frozen=True)
class DeliveryFeed:
    """An outbound feed, configured with a receiver, column mappings, decimal scale and concurrency limit."""

    receiver: Receiver
    header_columns: Mapping[str, str] = field(default_factory=HEADER_COLUMNS.copy)
    line_columns: Mapping[str, str] = field(default_factory=LINE_COLUMNS.copy)
    scale: int = 2
    max_calls: int | None = None

    def run(
        self,
        store: TableStore,
        tables: Tables,
        run_no: int,
        document_filter: str = "true",
    ) -> None:
        """Send undelivered invoices for matched POs, considering only documents that pass ``document_filter``.

        An invoice is sent at most once per run number: rerunning a number sends only unattempted invoices,
        and a higher number retries rejected ones. Delivered invoices are marked ``reopened`` while their PO
        does not match. An interruption or task failure before the ledger is committed causes messages to be
        resent with the same references.
        """
        invoices_df, oas_df = (
            tables.read(table).where(document_filter)
            for table in (INVOICE_SUMMARY, OA_SUMMARY)
        )
        with scratch_scope():
            matched_pos_df = materialize(
                match_totals(invoices_df, oas_df)
                .where("status = 'match'")
                .select(*PO_KEY)
            )
            processed_df = (
                store.latest()
                .read(DELIVERIES)
                .where(f"delivered_run IS NOT NULL OR last_run >= {run_no}")
            )
            pending_df = materialize(
                invoices_df.join(matched_pos_df, PO_KEY, "semi").join(
                    processed_df, "invoice_id", "anti"
                )
            )
            receipts_df = materialize(
                self._send(
                    self._messages(pending_df, tables.read(INVOICE_LINES)), run_no
                )
            )
            sent_df = pending_df.select("invoice_id", "invoice_no", *PO_KEY).join(
                receipts_df, "invoice_id"
            )
            store.update(
                lambda txn: _record_deliveries(txn, sent_df, matched_pos_df, run_no)
            )

    def _messages(self, invoices_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        line_items_df = lines_df.drop("po").join(invoices_df, "invoice_id")
        line_struct = F.struct(
            *build_export_columns(line_items_df, self.line_columns, self.scale)
        ).alias("line")
        lines_by_invoice_df = aggregate(
            line_items_df.select("invoice_id", "invoice_line_id", line_struct),
            ["invoice_id"],
            lines="sort_array(collect_list(struct(invoice_line_id, line))).line",
        )
        return invoices_df.select(
            "invoice_id",
            F.expr(
                "sha2(to_json(struct(vendor, invoice_no, invoice_id)), 256) AS reference"
            ),
            F.struct(
                *build_export_columns(invoices_df, self.header_columns, self.scale)
            ).alias("header"),
        ).join(lines_by_invoice_df, "invoice_id", "left")

    def _send(self, messages_df: DataFrame, run_no: int) -> DataFrame:
        receiver = self.receiver
        output_ddl = f"invoice_id {ID_TYPE}, reference {TEXT_TYPE}, lines_received {ID_TYPE}, amount_received {TEXT_TYPE}, refusal {TEXT_TYPE}"
        arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

        def send_invoice(
            invoice_id: int, reference: str, header: dict, lines: list[dict] | None
        ) -> dict:
            result = {"invoice_id": invoice_id, "reference": reference}
            try:
                line_count, amount = receiver(
                    Message(reference, run_no, header, lines or [])
                )
            except Exception as exc:
                return result | {"refusal": type(exc).__name__}
            return result | {
                "lines_received": line_count,
                "amount_received": str(amount),
            }

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
                yield pa.RecordBatch.from_pylist(
                    [send_invoice(**row) for row in rows], arrow_schema
                )

        num_partitions = self.max_calls or task_count(messages_df.sparkSession)
        receipts_df = messages_df.repartition(num_partitions, "invoice_id").mapInArrow(
            send_partition, output_ddl
        )
        return receipts_df.withColumn(
            "amount_received", F.col("amount_received").try_cast(MONEY_SUM_TYPE)
        )


def last_run(store: TableStore) -> int:
    """Return the highest delivery run number recorded in the store, or 0 if there is none."""
    return store.latest().notes.get("last_delivery_run", 0)


def _record_deliveries(
    txn: Transaction, sent_df: DataFrame, matched_pos_df: DataFrame, run_no: int
) -> None:
    ledger_df = txn.base.read(DELIVERIES)
    attempted_df = sent_df.join(
        ledger_df.select("invoice_id", "attempts"), "invoice_id", "left"
    ).selectExpr(
        "* EXCEPT (attempts)",
        "coalesce(attempts, 0) + 1 AS attempts",
        f"{run_no} AS last_run",
        f"if(refusal IS NULL, {run_no}, NULL) AS delivered_run",
    )
    status_expr = "CASE WHEN delivered_run IS NULL THEN 'failed' WHEN matches THEN 'delivered' ELSE 'reopened' END"
    updates_df = (
        union_all([attempted_df, ledger_df.join(sent_df, "invoice_id", "anti")])
        .join(matched_pos_df.selectExpr("*", "true AS matches"), PO_KEY, "left")
        .where(f"NOT status <=> {status_expr}")
        .withColumn("status", F.expr(status_expr))
    )
    txn.append({DELIVERIES: updates_df})
    txn.notes["last_delivery_run"] = max(run_no, txn.notes.get("last_delivery_run", 0))
