"""Streaming reconciliation of order acknowledgements, invoices and statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import fixed_day_interval
from tallyhouse.model import (
    ID_TYPE,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    ORDER_KEY,
    TEXT_TYPE,
    Field,
    Table,
)
from tallyhouse.operators.reconciliation import Tolerance, match_three_ways
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.tables import Transaction, Tables, TableStore
from tallyhouse.streaming.feeds import make_idempotent_batch_writer, start
from tallyhouse.streaming.sinks import start_upsert_stream
from tallyhouse.workspace import materialize

ORDER_STATUS = Table.of(
    "order_status",
    upsert_key=("vendor", "po"),
    vendor=TEXT_TYPE,
    po=TEXT_TYPE,
    invoice_count=ID_TYPE,
    oa_count=ID_TYPE,
    statement_count=ID_TYPE,
    invoice_total=MONEY_SUM_TYPE,
    oa_total=MONEY_SUM_TYPE,
    statement_total=MONEY_SUM_TYPE,
    status=TEXT_TYPE,
)

INVOICE_MATCHES = Table.of(
    "invoice_matches",
    invoice_id=ID_TYPE,
    oa_id=ID_TYPE,
    vendor=TEXT_TYPE,
    order_no=TEXT_TYPE,
    invoice_total=MONEY_TYPE,
    oa_total=MONEY_TYPE,
    same_po="boolean",
    matched_at=TIMESTAMP_TYPE,
)

UNBILLED_ALERTS = Table.of(
    "unbilled_alerts",
    oa_id=ID_TYPE,
    vendor=TEXT_TYPE,
    order_no=TEXT_TYPE,
    po=TEXT_TYPE,
    total=MONEY_TYPE,
    deadline=TIMESTAMP_TYPE,
)

# Append-only state tables. Later batches filter on the ``micros`` timestamp to skip most of the data.
SEEN_ARRIVALS = Table.of(
    "seen_arrivals",
    invoice_id=ID_TYPE,
    oa_id=ID_TYPE,
    vendor=TEXT_TYPE,
    order_no=TEXT_TYPE,
    po=TEXT_TYPE,
    total=MONEY_TYPE,
    micros=ID_TYPE,
)
ORDER_DEADLINES = Table(
    "order_deadlines",
    (*UNBILLED_ALERTS.fields, Field("billed", "boolean"), Field("micros", ID_TYPE)),
)

DAY_MICROS = 24 * 3600 * 10**6
NEVER_MICROS = -(2**62)


def track_order_status(
    invoices: DataFrame,
    oas: DataFrame,
    statement_lines: DataFrame,
    store: TableStore,
    checkpoint: str,
    tolerance: Tolerance = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each PO's three-way match status, using the same aggregation as the batch job."""
    status_df = match_three_ways(invoices, oas, statement_lines, tolerance)
    return start_upsert_stream(status_df, store, ORDER_STATUS, checkpoint, every)


def match_arrivals(
    invoices: DataFrame,
    oas: DataFrame,
    store: TableStore,
    checkpoint: str,
    days_before: int = 30,
    days_after: int = 120,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row to ``INVOICE_MATCHES`` once an invoice and its order acknowledgement have both arrived.

    Each micro-batch is joined with itself and with earlier arrivals within the time window, so late
    rows are never dropped and adaptive query execution can handle skew from orders with many invoices.
    """
    common_cols = (*ORDER_KEY, "po", "total", "unix_micros(ingested_at) AS micros")
    arrivals_df = union_all(
        [
            invoices.selectExpr("invoice_id", *common_cols),
            oas.selectExpr("oa_id", *common_cols),
        ]
    )

    def write_matches(txn: Transaction, batch_df: DataFrame) -> None:
        history_df = _read_time_range(
            txn.base, SEEN_ARRIVALS, batch_df, max(days_before, days_after)
        )
        candidates_df = union_all([batch_df.selectExpr("*", "true AS new"), history_df])
        invoice_df, oa_df = (
            candidates_df.where(f"{side}_id IS NOT NULL").selectExpr(
                *ORDER_KEY,
                f"{side}_id",
                *(
                    f"{name} AS {side}_{name}"
                    for name in ("po", "total", "micros", "new")
                ),
            )
            for side in ("invoice", "oa")
        )
        lag_micros = F.col("invoice_micros") - F.col("oa_micros")
        matches_df = (
            invoice_df.join(oa_df, ORDER_KEY)
            .where("invoice_new OR oa_new")
            .where(
                lag_micros.between(-days_before * DAY_MICROS, days_after * DAY_MICROS)
            )
            .selectExpr("*", "invoice_po = oa_po AS same_po")
            .selectExpr(
                "*",
                "timestamp_micros(greatest(invoice_micros, oa_micros)) AS matched_at",
            )
        )
        txn.append(
            {
                INVOICE_MATCHES: matches_df,
                SEEN_ARRIVALS: batch_df.sortWithinPartitions("micros"),
            }
        )

    process_batch = make_idempotent_batch_writer(
        store, checkpoint, materialize, write_matches, [INVOICE_MATCHES, SEEN_ARRIVALS]
    )
    writer = arrivals_df.where("order_no IS NOT NULL").writeStream.foreachBatch(
        process_batch
    )
    return start(store.spark, writer, checkpoint, every)


def watch_unbilled(
    invoices: DataFrame,
    oas: DataFrame,
    store: TableStore,
    checkpoint: str,
    grace_days: int = 90,
    every: str | None = None,
) -> StreamingQuery:
    """Alert once for each order that has no invoice ``grace_days`` after it was loaded.

    An unbilled order is held in a state table until the invoice stream's event time passes its
    deadline. This ensures no on-time invoice is still in flight, however much one stream lags the
    other. Each micro-batch reads only the orders that become due. Once both streams are drained,
    call ``flush_unbilled_alerts`` to use the latest event time of either stream instead.
    """
    arrivals_df = union_all(
        [
            invoices.selectExpr(*ORDER_KEY, "ingested_at AS billed_at"),
            oas.selectExpr(
                *ORDER_KEY, "oa_id", "po", "total", "ingested_at AS confirmed_at"
            ),
        ]
    )
    orders_df = aggregate(
        arrivals_df,
        ORDER_KEY,
        **{name: f"max({name})" for name in ("oa_id", "po", "total", "confirmed_at")},
        first_billed_at="min(billed_at)",
        last_billed_at="max(billed_at)",
    ).selectExpr("*", f"confirmed_at + {fixed_day_interval(grace_days)} AS deadline")

    def write_deadlines_and_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        max_event_times_df = batch_df.selectExpr(
            "unix_micros(max(last_billed_at)) AS invoice_clock",
            "unix_micros(max(greatest(last_billed_at, confirmed_at))) AS latest_arrival",
        )
        for clock_key, micros in max_event_times_df.first().asDict().items():
            if micros is not None:
                txn.notes[clock_key] = max(micros, txn.notes.get(clock_key, micros))
        confirmed_df = batch_df.where("oa_id IS NOT NULL").selectExpr(
            "*",
            "(first_billed_at <= deadline) IS TRUE AS billed",
            "unix_micros(deadline) AS micros",
        )
        # An order can arrive already overdue. A late invoice also re-emits its order, so exclude those already seen.
        overdue_df = confirmed_df.where(
            f"NOT billed AND micros < {txn.notes.get('alerted_until', NEVER_MICROS)}L"
        )
        new_overdue_df = overdue_df.join(
            _read_time_range(txn.base, ORDER_DEADLINES, overdue_df),
            "oa_id",
            "left_anti",
        )
        txn.append({ORDER_DEADLINES: confirmed_df.sortWithinPartitions("micros")})
        txn.append(
            {
                UNBILLED_ALERTS: union_all(
                    [new_overdue_df, _advance_alert_clock(txn, "invoice_clock")]
                )
            }
        )

    process_batch = make_idempotent_batch_writer(
        store,
        checkpoint,
        materialize,
        write_deadlines_and_alerts,
        [ORDER_DEADLINES, UNBILLED_ALERTS],
    )
    return start(
        store.spark,
        orders_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )


def flush_unbilled_alerts(store: TableStore) -> None:
    """Emit the alerts due as of the latest event time in either stream. Both streams must be drained."""

    def write_due_alerts(txn: Transaction) -> None:
        if txn.notes.get("latest_arrival", NEVER_MICROS) > txn.notes.get(
            "alerted_until", NEVER_MICROS
        ):
            txn.append({UNBILLED_ALERTS: _advance_alert_clock(txn, "latest_arrival")})

    store.update(write_due_alerts)


def _advance_alert_clock(txn: Transaction, clock_key: str) -> DataFrame:
    """Advance the alert watermark to the time stored under ``clock_key`` and return newly overdue unbilled orders."""
    old_watermark = txn.notes.get("alerted_until", NEVER_MICROS)
    new_watermark = txn.notes["alerted_until"] = max(
        old_watermark, txn.notes.get(clock_key, NEVER_MICROS)
    )
    due_df = (
        txn.result()
        .read(ORDER_DEADLINES)
        .where(f"micros >= {old_watermark}L AND micros < {new_watermark}L")
    )
    return aggregate(due_df, UNBILLED_ALERTS.columns, billed="bool_or(billed)").where(
        "NOT billed"
    )


def _read_time_range(
    tables: Tables, table: Table, rows: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Read ``table`` filtered to the ``micros`` range of ``rows``, widened by ``margin_days`` on each side."""
    margin_micros = margin_days * DAY_MICROS
    bounds = rows.selectExpr(
        f"min(micros) - {margin_micros}L", f"max(micros) + {margin_micros}L"
    ).first()
    return tables.read(table).where(F.col("micros").between(*bounds))
