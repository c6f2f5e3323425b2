"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import random
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import model
from tallyhouse.operators.extraction import Extractor
from tallyhouse.operators.loading import LOAD_OUTCOMES
from tallyhouse.operators.maintenance import clone_tables
from tallyhouse.operators.outcomes import ORDER_BY_ARRIVAL
from tallyhouse.operators.stored import read_documents_with_metrics
from tallyhouse.plans import streams
from tallyhouse.plans.catalog import get_reference_sql
from tallyhouse.sources.parsers import embedded_answer
from tallyhouse.sources.tables import Transaction, TableStore, open_tables
from tallyhouse.streaming import intake, orders, parser_calls
from tallyhouse.streaming.feeds import read_parquet_stream
from tests import brute_force
from tests.awkward import BANK_MARKER
from tests.support import (
    NEW_YEAR,
    make_acknowledgement,
    answer,
    create_arrow_table,
    assert_rows_equal,
    call,
    invoice,
    pdf,
    write_file_tree,
    read_rows,
    run_sql,
    write_tables,
)


class IncrementalFileSource:
    """A streaming file source that delivers a table's rows in incremental Parquet batches."""

    def __init__(self, spark, folder, source, table, order=None):
        self.table = table
        self.folder = folder / table.name
        self.folder.mkdir()
        self.rows = read_rows(source, table)
        random.Random(1).shuffle(self.rows)
        if order:
            self.rows.sort(key=lambda row: [row[name] for name in order])
        self.sent = 0
        self.stream = read_parquet_stream(spark, str(self.folder), table.schema)

    def deliver_up_to(self, fraction):
        batch = self.rows[self.sent : int(len(self.rows) * fraction)]
        if batch:
            pq.write_table(
                create_arrow_table(self.table, batch),
                self.folder / f"{self.sent}.parquet",
            )
            self.sent += len(batch)


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that crashes a stream after it publishes but before Spark commits the micro-batch."""

    def run_until_crash(start_query):
        original_publish = Transaction.publish

        def publish_then_fail(txn):
            original_publish(txn)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(Transaction, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query().awaitTermination()

    return run_until_crash


def test_replayed_ingestion_matches_reference(spark, sample):
    files = brute_force.load_source(sample, order=ORDER_BY_ARRIVAL)
    assert_rows_equal(
        streams.stream_ingest_documents(spark, sample), brute_force.added(files)
    )


def test_ingestion_is_idempotent_on_batch_redelivery(spark, awkward, tmp_path, crash):
    feed = IncrementalFileSource(
        spark, tmp_path, awkward, model.PARSED_FILES, ORDER_BY_ARRIVAL
    )
    feed.rows += feed.rows[:40]
    store = clone_tables(open_tables(spark, awkward), tmp_path / "store")
    initial_snapshot = store.latest()

    def start_query():
        return intake.load_continuously(
            feed.stream, store, str(tmp_path / "checkpoint")
        )

    feed.deliver_up_to(0.5)
    crash(start_query)
    feed.deliver_up_to(1)
    start_query().awaitTermination()
    files = brute_force.load_source(awkward, order=ORDER_BY_ARRIVAL)
    added = store.latest().since(initial_snapshot)
    assert_rows_equal(
        read_documents_with_metrics(added, "line_count").select(
            *model.DOCUMENT_KEY, "total", "line_count"
        ),
        brute_force.added(files),
    )
    assert_rows_equal(
        added.read(LOAD_OUTCOMES).select("parse_id", "status"),
        (f.record() for f in files),
    )


def test_replayed_ingestion_recovers_from_crash_after_each_batch_without_leaking_bank_details(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.workspace.shared_root", lambda _: str(tmp_path / "scratch")
    )
    original_merge = TableStore.merge_small_folders
    leaks_by_version = {}

    def fail_after_each_new_batch(store, tables):
        if (version := store.latest().version) not in leaks_by_version:
            file_contents = (
                pq.ParquetFile(file).read().to_pylist()
                for file in tmp_path.rglob("*.parquet")
            )
            leaks_by_version[version] = any(
                BANK_MARKER in str(rows) for rows in file_contents
            )
            raise RuntimeError("made-up crash")
        original_merge(store, tables)

    monkeypatch.setattr(TableStore, "merge_small_folders", fail_after_each_new_batch)
    for _ in range(3):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            streams.stream_ingest_documents(spark, awkward, tmp_path / "store")
    result_df = streams.stream_ingest_documents(spark, awkward, tmp_path / "store")
    assert_rows_equal(
        result_df,
        brute_force.added(brute_force.load_source(awkward, order=ORDER_BY_ARRIVAL)),
    )
    assert list(leaks_by_version.values()) == [False] * 3


def test_small_micro_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.tables.FOLDERS_PER_MERGE", 2)
    source = write_tables(
        tmp_path / "tables",
        parsed_files=[call(n, answer(str(n % 7))) for n in range(8)],
    )
    assert (
        streams.stream_ingest_documents(
            spark, source, tmp_path / "store", batches=4
        ).count()
        == 7
    )
    tables = open_tables(spark, tmp_path / "store")
    assert (
        len(tables.paths(LOAD_OUTCOMES)) == 1
        and tables.read(LOAD_OUTCOMES).count() == 8
    )


def test_failed_file_read_is_retried_on_next_poll(spark, tmp_path):
    tree = write_file_tree(
        tmp_path / "tree",
        {f"data/acme/oas/{name}.pdf": pdf(answer(name)) for name in "AB"},
    )

    def delete_files_then_parse(content):
        for path in (tmp_path / "tree").rglob("*.pdf"):
            path.unlink()
        return embedded_answer(content)

    def run_stream(parser):
        ledger_df = streams.stream_drop_folders(
            spark, "", tmp_path / "store", tree, parser, max_calls=1
        )
        return [row.verdict for row in ledger_df.collect()]

    assert run_stream(delete_files_then_parse) == ["valid"]
    write_file_tree(
        tree, {f"data/acme/oas/{name}.pdf": pdf(answer(name)) for name in "AB"}
    )
    assert run_stream(embedded_answer) == ["valid", "valid"]


def expected_ledger(source):
    for file in map(brute_force.read_file, brute_force.read_drop_files(source)):
        entry = file.record() | {"verdict": file.verdict, "lines_seen": len(file.items)}
        yield (
            entry
            if file.verdict == "valid"
            else entry | dict.fromkeys(("doc_no", "po", "total", "lines_seen"))
        )


def test_ledger_matches_reference(spark, source):
    assert_rows_equal(
        streams.stream_drop_folders(spark, source), expected_ledger(source)
    )


@pytest.mark.parametrize("stored_as", ["table", "tree", "manifest"])
def test_only_modified_files_are_reprocessed(spark, tmp_path, stored_as):
    call_log, files = tmp_path / "calls", {
        "data/acme/oas/a.pdf": b"%PDF-",
        "data/acme/oas/b.pdf": b"no pdf",
    }

    def parser_spy(content):
        with call_log.open("a") as log_file:
            log_file.write("+")
        return embedded_answer(content)

    def run_stream():
        rows = [
            {"file_path": path, "content": content} for path, content in files.items()
        ]
        source = write_tables(tmp_path / "tables", drop_files=rows)
        tree = tmp_path / "tree" if stored_as != "table" else None
        manifest = f"{source}/drop_files.parquet" if stored_as == "manifest" else None
        ledger_df = streams.stream_drop_folders(
            spark, source, tmp_path / "store", tree, parser_spy, manifest=manifest
        )
        return [
            row.verdict for row in sorted(ledger_df.collect())
        ], call_log.read_text()

    write_file_tree(tmp_path / "tree", files)
    assert run_stream() == (["unreadable", "unreadable"], "++")
    files |= (modified_files := {"data/acme/oas/a.pdf": pdf(answer("A"))})
    write_file_tree(tmp_path / "tree", modified_files)
    assert run_stream() == (["valid", "unreadable"], "+++")


def test_incrementally_added_files_are_parsed_once(spark, tmp_path):
    call_log = str(tmp_path / "calls")

    def parser_spy(content):
        with open(call_log, "a") as log_file:
            log_file.write("+")
        return embedded_answer(content)

    def run_stream():
        ledger_df = streams.stream_drop_folders(
            spark, "", tmp_path / "store", tree, parser_spy
        )
        return sorted(
            (row.file_path.split("/")[-1], row.verdict) for row in ledger_df.collect()
        )

    tree = write_file_tree(tmp_path / "tree", {"data/acme/oas/a.pdf": pdf(answer("A"))})
    assert run_stream() == [("a.pdf", "valid")]
    write_file_tree(
        tree,
        {
            "data/new/invoices/.old.pdf": pdf(answer("B")),
            "data/acme/oas/empty.pdf": b"",
        },
    )
    os.utime(f"{tree}/data/new/invoices/.old.pdf", (0, 0))
    assert run_stream() == [
        (".old.pdf", "valid"),
        ("a.pdf", "valid"),
        ("empty.pdf", "unreadable"),
    ]
    assert (tmp_path / "calls").read_text() == "+++"


def test_running_watcher_detects_new_files(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    tree = tmp_path / "tree"
    (tree / "data/acme/oas").mkdir(parents=True)
    query = intake.watch_tree(
        tree, store, str(tmp_path / "checkpoint"), Extractor(), every="1 second"
    )
    try:
        (tmp_path / "a.pdf").write_bytes(pdf(answer("A")))
        (tmp_path / "a.pdf").rename(tree / "data/acme/oas/a.pdf")
        for _ in range(120):
            if store.latest().has(intake.FILE_LEDGER) or query.awaitTermination(1):
                break
    finally:
        query.stop()
    assert [
        row.doc_no for row in store.latest().read(intake.FILE_LEDGER).collect()
    ] == ["A"]


def expected_health(source):
    calls_by_day_and_type = defaultdict(list)
    for row in brute_force.read_distinct_calls(source):
        calls_by_day_and_type[row["parsed_at"].date(), row["doc_type"]].append(row)
    for (day, doc_type), rows in calls_by_day_and_type.items():
        statuses = [brute_force.decode(row)[0] for row in rows]
        yield {
            "parse_day": day,
            "doc_type": doc_type,
            "calls": len(rows),
            "failed_calls": statuses.count("parser_failed"),
            "unreadable_calls": statuses.count("bad_utf8") + statuses.count("bad_json"),
            "max_wait_seconds": max(
                {row["wait_seconds"] for row in rows} - {None}, default=None
            ),
            "alert": 5 * (len(rows) - statuses.count("ok")) > len(rows),
        }


def expected_repeats(source):
    return run_sql(source, get_reference_sql(streams.stream_repeat_uploads))


def test_parser_health_matches_reference(spark, sample):
    assert_rows_equal(
        streams.stream_parser_health(spark, sample), expected_health(sample)
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (streams.stream_drop_folders, model.DROP_FILES, expected_ledger),
        (streams.stream_parser_health, model.PARSED_FILES, expected_health),
        (streams.stream_repeat_uploads, model.PARSED_FILES, expected_repeats),
    ],
)
@pytest.mark.parametrize("in_a_folder", [False, True])
def test_rerun_after_file_grows_matches_full_refresh(
    spark, awkward, tmp_path, job, table, expected, in_a_folder
):
    source = tmp_path / "100% source"
    rows = read_rows(awkward, table)
    growing_path = source / f"{table.name}.parquet"
    source.mkdir()
    if in_a_folder:
        growing_path.mkdir()
        static_path = growing_path / "steady.parquet"
        growing_path = growing_path / "growing.parquet"
        pq.write_table(create_arrow_table(table, rows[:5]), static_path)
        del rows[:5]

    pq.write_table(create_arrow_table(table, rows[::2]), growing_path)
    job(spark, source, tmp_path / "store")
    pq.write_table(create_arrow_table(table, rows), growing_path)
    if in_a_folder:
        # Corrupt the file but preserve its size and mtime, so the test fails if the job rereads it.
        original_stat = static_path.stat()
        static_path.write_bytes(bytes(original_stat.st_size))
        os.utime(static_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_rows_equal(job(spark, source, tmp_path / "store"), expected(awkward))


@pytest.mark.parametrize(
    ("calls", "track", "table", "expected"),
    [
        (
            parser_calls.decoded_calls,
            parser_calls.track_health,
            parser_calls.PARSER_HEALTH,
            expected_health,
        ),
        (
            parser_calls.paid_calls,
            parser_calls.track_repeats,
            parser_calls.REPEAT_UPLOADS,
            expected_repeats,
        ),
    ],
)
def test_handles_out_of_order_calls_across_restarts(
    spark, awkward, tmp_path, crash, calls, track, table, expected
):
    feed = IncrementalFileSource(spark, tmp_path, awkward, model.PARSED_FILES)
    store = TableStore(spark, tmp_path / "s")

    def start_query():
        return track(calls(feed.stream), store, str(tmp_path / "checkpoint"))

    feed.deliver_up_to(0.3)
    start_query().awaitTermination()
    feed.deliver_up_to(0.6)
    crash(start_query)
    feed.deliver_up_to(1)
    start_query().awaitTermination()
    assert_rows_equal(store.latest().read(table), expected(awkward))


# Cumulative fractions of (invoices, acknowledgements) delivered at each restart.
ARRIVAL_SCHEDULES = {
    "invoices ahead": [(0.6, 0), (1, 0.5), (1, 1)],
    "acknowledgements ahead": [(0.1, 0.8), (0.55, 1), (1, 1)],
}


def run_with_arrival_schedule(spark, source, folder, schedule, start_query):
    feeds = [
        IncrementalFileSource(spark, folder, source, t.summary, ["ingested_at"])
        for t in model.DOCUMENT_TYPES
    ]
    for fractions in ARRIVAL_SCHEDULES[schedule]:
        for feed, fraction in zip(feeds, fractions):
            feed.deliver_up_to(fraction)
        start_query(
            *(feed.stream for feed in feeds), str(folder / "checkpoint")
        ).awaitTermination()


@pytest.mark.parametrize("schedule", ARRIVAL_SCHEDULES)
def test_invoice_matching_when_one_stream_lags(spark, awkward, tmp_path, schedule):
    store = TableStore(spark, tmp_path / "store")
    run_with_arrival_schedule(
        spark,
        awkward,
        tmp_path,
        schedule,
        lambda inv, oa, ckpt: orders.match_arrivals(inv, oa, store, ckpt),
    )
    expected = run_sql(awkward, get_reference_sql(streams.stream_match_invoices))
    assert_rows_equal(store.latest().read(orders.INVOICE_MATCHES), expected)


@pytest.mark.parametrize("schedule", ARRIVAL_SCHEDULES)
def test_unbilled_alerts_when_one_stream_lags(spark, awkward, tmp_path, schedule):
    store = TableStore(spark, tmp_path / "store")
    run_with_arrival_schedule(
        spark,
        awkward,
        tmp_path,
        schedule,
        lambda inv, oa, ckpt: orders.watch_unbilled(inv, oa, store, ckpt),
    )
    orders.flush_unbilled_alerts(store)
    expected = run_sql(awkward, get_reference_sql(streams.stream_unbilled_orders))
    assert_rows_equal(store.latest().read(orders.UNBILLED_ALERTS), expected)


def test_deadlines_have_microsecond_precision_and_alerts_are_emitted_once(
    spark, tmp_path
):
    microsecond = timedelta(microseconds=1)
    cutoff = NEW_YEAR - timedelta(days=90)
    source = write_tables(
        tmp_path / "tables",
        oa_summary=[
            make_acknowledgement(1, ingested_at=cutoff),
            *(
                make_acknowledgement(n, ingested_at=cutoff - 2 * microsecond)
                for n in (2, 3, 4, 5)
            ),
            make_acknowledgement(6, ingested_at=NEW_YEAR),
        ],
        invoice_summary=[
            invoice(3, order_no="S3", ingested_at=NEW_YEAR - 2 * microsecond),
            invoice(4, order_no="S4", ingested_at=NEW_YEAR - microsecond),
            invoice(5, order_no="S5", ingested_at=NEW_YEAR - timedelta(days=2000)),
        ],
    )
    for _ in range(2):
        alerts_df = streams.stream_unbilled_orders(spark, source, tmp_path / "store")
        assert sorted(row.oa_id for row in alerts_df.collect()) == [2, 4]
