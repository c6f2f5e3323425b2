"""Parser calls run concurrently, and only in-flight calls are repeated after an interruption or retry."""

import os
import signal
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import islice
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from tallyhouse import model
from tallyhouse.operators import extraction
from tallyhouse.operators.outcomes import ORDER_BY_PATH
from tallyhouse.operators.stored import read_documents_with_metrics
from tallyhouse.plans import intake, loads
from tallyhouse.sources.contents import ParquetReader
from tallyhouse.sources.filesystem import arrow_can_open
from tallyhouse.sources.folders import sha256_of
from tallyhouse.sources.journal import ResponseJournal
from tallyhouse.sources.parsers import ParserPool, embedded_answer
from tallyhouse.sources.tables import open_tables
from tests import brute_force
from tests.awkward import BANK_MARKER
from tests.support import (
    answer,
    create_arrow_table,
    assert_rows_equal,
    pdf,
    write_file_tree,
    collect_rows,
    write_tables,
)

FILES = {f"data/acme/oas/{n}.pdf": pdf(answer(str(n))) for n in range(40)}
ROWS = [{"file_path": path, "content": content} for path, content in FILES.items()]


def make_task_rows(contents, extra_paths=()):
    return (
        {
            "file_path": str(n),
            "content": content,
            "content_sha256": sha256_of(content),
            "extra_paths": [*extra_paths],
        }
        for n, content in enumerate(contents)
    )


@pytest.fixture
def task(tmp_path):
    """Run an extraction task locally, optionally stopping early, and return its results and parser call count."""
    call_log = tmp_path / "calls"

    def counting_parser(content):
        with call_log.open("a") as log_file:
            log_file.write("+")
        return embedded_answer(content)

    def run_task(rows, run_id, unfinished_runs=(), stop_after=None):
        call_log.write_text("")
        journal = ResponseJournal(
            write_file_tree(tmp_path / "journal", {f"{run_id}/running": b""}),
            run_id,
            unfinished_runs,
        )
        with closing(ParserPool(counting_parser, timeout=60, size=4)) as pool:
            results = list(
                islice(
                    extraction._iter_extraction_results(
                        rows, itemgetter("content"), pool, journal
                    ),
                    stop_after,
                )
            )
        return results, len(call_log.read_text())

    return run_task


def test_parser_hangs_crashes_and_exceptions_are_isolated_per_file():
    def faulty_parser(content):
        if content == b"hang":
            time.sleep(60)
        if content == b"crash":
            os._exit(1)
        if content == b"raise":
            raise KeyError(content)
        return None if content == b"nothing" else content.upper()

    contents = [
        b"hang",
        b"fine",
        b"crash",
        b"fine",
        b"raise",
        b"fine",
        b"nothing",
        b"fine",
    ]
    for size in (1, 3):
        with closing(ParserPool(faulty_parser, timeout=2, size=size)) as pool:
            results = [
                *(
                    result
                    for content in contents
                    for result in pool.submit(content, content)
                ),
                *pool.finish(),
            ]
        assert sorted(result.file for result in results) == sorted(contents)
        assert results[0 if size == 1 else -1].file == b"hang"
        for content, payload, error in results:
            assert (payload, bool(error)) == (
                (b"FINE", False) if content == b"fine" else (None, True)
            )
            assert repr(content) not in (error or "")


def test_task_retry_repeats_only_in_flight_calls(task):
    contents = [b"no pdf", *FILES.values()]
    _, initial_calls = task(make_task_rows(contents), "run", stop_after=20)
    results, retry_calls = task(make_task_rows(contents), "run")
    assert 20 <= initial_calls <= 20 + 4 and retry_calls == len(contents) - 20
    assert len(results) == len(contents) and {
        result["answer_from"] for result in results
    } == {"parser"}


def test_failing_task_journals_in_flight_calls_before_raising(tmp_path):
    contents = list(islice(FILES.values(), 4))
    failure_marker = tmp_path / "failed"

    def parse_after_failure(content):
        while not failure_marker.exists():
            time.sleep(0.01)
        return embedded_answer(content)

    def read_or_fail(row):
        if row["content"] == contents[-1]:
            failure_marker.touch()
            raise ConnectionResetError
        return row["content"]

    journal = ResponseJournal(
        write_file_tree(tmp_path / "journal", {"run/running": b""}), "run", ()
    )
    with closing(ParserPool(parse_after_failure, timeout=60, size=4)) as pool:
        with pytest.raises(ConnectionResetError):
            list(
                extraction._iter_extraction_results(
                    make_task_rows(contents), read_or_fail, pool, journal
                )
            )
    entries = [journal.find(sha256_of(content), []) or {} for content in contents]
    assert ["answer" in entry for entry in entries] == [True, True, True, False]


def test_killing_idle_parser_process_does_not_fail_next_file():
    with closing(ParserPool(lambda content: b"%d" % os.getpid(), timeout=60)) as pool:
        [first] = pool.submit("first", b"")
        os.kill(int(first.payload), signal.SIGKILL)
        os.waitid(os.P_PID, int(first.payload), os.WEXITED | os.WNOWAIT)
        [second] = pool.submit("second", b"")
    assert second.error is None and second.payload != first.payload


def test_later_run_reuses_only_complete_responses_with_required_paths(task, tmp_path):
    contents = [b"no pdf", *islice(FILES.values(), 3)]
    task(make_task_rows(contents), "stopped")
    truncated_entry = next((tmp_path / "journal").rglob(sha256_of(contents[1])))
    truncated_entry.write_bytes(truncated_entry.read_bytes()[:-1])
    results, call_count = task(make_task_rows(contents), "next", ["stopped"])
    origins = [
        result["answer_from"] for result in sorted(results, key=itemgetter("sent_path"))
    ]
    assert (call_count, origins) == (
        2,
        ["parser", "parser", "earlier_run", "earlier_run"],
    )
    assert (
        task(make_task_rows(contents, ["order.ref"]), "remapped", ["stopped"])[1] == 4
    )


def test_parquet_reader_fetches_content_by_row_index(tmp_path):
    pq.write_table(
        create_arrow_table(model.DROP_FILES, ROWS * 5),
        tmp_path / "100% #1.parquet",
        row_group_size=70,
    )
    reader, uri = ParquetReader(), (tmp_path / "100% #1.parquet").as_uri()
    for index in (0, 1, 68, 69, 70, 199, 3, 3):
        assert (
            reader({"data_file": uri, "row_index": index})
            == ROWS[index % 40]["content"]
        )
    assert reader({"data_file": uri, "row_index": 200}) is None
    assert reader({"data_file": f"{uri}.gone", "row_index": 0}) is None


@pytest.mark.parametrize(
    ("stored_as", "max_calls"),
    [("table", 16), ("tree", 16), ("table", 11), ("table", 3)],
)
def test_peak_concurrency_equals_max_calls(spark, tmp_path, stored_as, max_calls):
    call_log = tmp_path / "calls"

    def parse_after_barrier(content):
        with call_log.open("ab", buffering=0) as log_file:
            log_file.write(b"+")
            deadline = time.time() + 20
            while (
                call_log.read_text().count("+") < max_calls and time.time() < deadline
            ):
                time.sleep(0.02)
            time.sleep(0.1)
            log_file.write(b"-")
        return embedded_answer(content)

    source = write_tables(tmp_path / "tables", drop_files=ROWS)
    tree = write_file_tree(tmp_path / "tree", FILES) if stored_as == "tree" else None
    report_df = intake.extract_documents(
        spark, source, tree, parse_after_barrier, max_calls
    )
    assert [row.status for row in report_df.collect()] == ["ok"] * len(FILES)
    events = call_log.read_text()
    assert (
        max(2 * events[:end].count("+") - end for end in range(len(events)))
        == max_calls
    )
    assert events.count("+") == len(FILES)


def test_resuming_killed_load_repeats_only_in_flight_calls(spark, source, tmp_path):
    expected_documents = brute_force.read_stored_documents(source)
    files = brute_force.load(
        brute_force.read_drop_files(source), expected_documents, ORDER_BY_PATH
    )
    rows = collect_rows(loads.resume_interrupted_parsing(spark, source, tmp_path))
    assert_rows_equal(
        rows,
        (file.record() for file in files),
        ignoring=["content_sha256", "paid_calls", "answered_in"],
    )
    stored_df = read_documents_with_metrics(open_tables(spark, tmp_path), "line_count")
    assert_rows_equal(
        stored_df.select(*model.DOCUMENT_KEY, "total", "line_count"),
        expected_documents.values(),
    )

    parseable_digests = {
        sha256_of(file.row["content"])
        for file in files
        if file.row["payload"] is not None
    }
    call_stats = {
        row["content_sha256"]: (row["paid_calls"], row["answered_in"]) for row in rows
    }
    assert {
        stats for digest, stats in call_stats.items() if digest not in parseable_digests
    } == {(0, None)}
    counts = Counter(call_stats[digest] for digest in parseable_digests)
    assert counts.keys() <= {(1, 1), (1, 2), (2, 2)} and counts[2, 2] <= 16
    assert (
        len(parseable_digests) / 4
        <= counts[1, 1] + counts[2, 2]
        < len(parseable_digests)
    )

    remaining_entries = [
        path.read_text() for path in tmp_path.glob("answer_journal/*/*/*")
    ]
    assert remaining_entries and not any(
        BANK_MARKER in entry for entry in remaining_entries
    )
    assert_rows_equal(loads.resume_interrupted_parsing(spark, source, tmp_path), rows)


def test_cancellation_stops_parser_calls_and_rerun_parses_only_remaining_files(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    store = tmp_path / "store"
    tree = write_file_tree(
        tmp_path / "tree",
        {f"data/acme/oas/{n}.pdf": pdf(answer(str(n))) for n in range(120)},
    )
    call_log.touch()

    def slow_parser(content):
        time.sleep(0.2)
        with call_log.open("a") as log_file:
            log_file.write(f"{sha256_of(content)}\n")
        return embedded_answer(content)

    def extract():
        return collect_rows(
            intake.extract_documents(
                spark, tree, tree, slow_parser, max_calls=4, output=store
            )
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(extract)
        while len(call_log.read_text().split()) < 12 and not future.done():
            time.sleep(0.05)
        spark.sparkContext.cancelAllJobs()
        assert "cancelled" in str(future.exception())
    calls_at_cancellation = len(call_log.read_text().split())
    time.sleep(2)
    assert len(call_log.read_text().split()) <= calls_at_cancellation + 4 < 120

    assert [row["status"] for row in extract()] == ["ok"] * 120
    assert len(call_log.read_text().split()) <= 120 + 4


def test_report_is_unchanged_when_arrow_cannot_open_table(spark, awkward, monkeypatch):
    expected = collect_rows(intake.extract_documents(spark, awkward))
    assert arrow_can_open(f"file:{awkward}") and not arrow_can_open(
        "madeup://bucket/drop_files.parquet"
    )
    monkeypatch.setattr("tallyhouse.plans.inputs.arrow_can_open", lambda _: False)
    assert_rows_equal(intake.extract_documents(spark, awkward), expected)


def test_load_reuses_responses_saved_by_extraction(spark, tmp_path):
    def failing_parser(content):
        raise PermissionError

    tree = write_file_tree(tmp_path / "tree", FILES)
    store = tmp_path / "store"
    report = collect_rows(intake.extract_documents(spark, tree, tree, output=store))
    assert not any((store / "answer_journal").iterdir())
    assert_rows_equal(
        intake.extract_documents(spark, tree, tree, failing_parser, output=store),
        report,
    )
    assert loads.ingest_drop_folders(
        spark, tree, store, tree, failing_parser
    ).count() == len(FILES)
