"""Tests for ingestion from on-disk directory trees, including parser failure modes."""

import hashlib
import json
import os
import time
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import model
from tallyhouse.operators.extraction import Extractor, build_extraction_report
from tallyhouse.operators.layout import get_standard_paths
from tallyhouse.operators.loading import LOAD_OUTCOMES
from tallyhouse.operators.maintenance import delete_documents
from tallyhouse.plans import intake, loads
from tallyhouse.sources.folders import PendingFiles
from tallyhouse.sources.parsers import embedded_answer, prune_response
from tallyhouse.sources.tables import TableStore, open_tables
from tests import brute_force
from tests.support import (
    answer,
    assert_rows_equal,
    create_dataframe,
    pdf,
    write_file_tree,
    read_rows,
    collect_rows,
    write_tables,
)


def test_extraction_report_matches_reference(spark, source):
    def compute_sha256(content):
        return None if content is None else hashlib.sha256(content).hexdigest()

    expected = [
        {
            **row,
            "content_sha256": compute_sha256(row["content"]),
            "status": "failed" if row["payload"] is None else "ok",
            "payload_bytes": None if row["payload"] is None else len(row["payload"]),
            "payload_sha256": compute_sha256(row["payload"]),
            "error_text": (
                "parser raised ValueError" if row["payload"] is None else None
            ),
        }
        for row in brute_force.read_drop_files(source)
    ]
    assert_rows_equal(intake.extract_documents(spark, source), expected)


@pytest.mark.parametrize("job", [intake.scan_documents, intake.extract_documents])
def test_directory_input_matches_table_input(spark, source, tmp_path, job):
    files = {
        row["file_path"]: row["content"] for row in read_rows(source, model.DROP_FILES)
    }
    input_dir = write_file_tree(tmp_path / "drop 100% #1", files)
    assert_rows_equal(
        job(spark, source, tree=input_dir), collect_rows(job(spark, source))
    )


@pytest.mark.parametrize("job", [intake.scan_documents, intake.extract_documents])
def test_manifest_matches_listing_despite_duplicate_and_stale_entries(
    spark, awkward, tmp_path, job
):
    files = {
        row["file_path"]: row["content"] for row in read_rows(awkward, model.DROP_FILES)
    }
    input_dir = write_file_tree(
        tmp_path / "drop 100% #1", files | {"data/acme/oas/not announced.pdf": b""}
    )
    manifest_entries = [
        *list(files)[::2],
        *(f"{input_dir}/{path}" for path in list(files)[1:]),
        None,
        "data/acme/oas/gone.pdf",
    ]
    pq.write_table(
        pa.table({"file_path": manifest_entries}), tmp_path / "manifest.parquet"
    )
    assert_rows_equal(
        job(spark, awkward, tree=input_dir, manifest=tmp_path / "manifest.parquet"),
        collect_rows(job(spark, awkward)),
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    source = write_tables(tmp_path / "tables")
    input_dir = tmp_path / "tree"
    (input_dir / "data/acme/invoices").mkdir(parents=True)
    assert intake.scan_documents(spark, source, tree=input_dir).isEmpty()
    assert loads.ingest_drop_folders(spark, source, tree=input_dir).isEmpty()
    with pytest.raises(Exception, match="is not a folder"):
        intake.scan_documents(spark, source, tree=tmp_path / "mistyped")


def test_ingests_one_document_type_then_both(spark, tmp_path):
    source = write_tables(tmp_path / "tables")
    store_path = tmp_path / "store"
    files = {
        "data/acme/invoices/2.pdf": pdf(answer("A", total="2")),
        "data/acme/invoices/10.PDF": pdf(answer("A", total="10")),
        "data/acme/invoices/_empty.pdf": b"",
        "data/acme/invoices/notes.txt": pdf(answer("B")),
        "data/acme/invoices/old/3.pdf": pdf(answer("C")),
        "data/acme/oas/2.pdf": pdf(answer("A", total="2")),
    }
    input_dir = write_file_tree(tmp_path / "tree", files)

    def run_ingest(**options):
        result_df = loads.ingest_drop_folders(
            spark, source, store_path, input_dir, **options
        )
        return [
            (row.doc_type, row.source_file, row.total) for row in result_df.collect()
        ]

    assert run_ingest(kinds=[model.INVOICE]) == [("invoice", "10.PDF", 10)]
    outcomes = open_tables(spark, store_path).read(LOAD_OUTCOMES).collect()
    assert {row.source_file: row.status for row in outcomes} == {
        "10.PDF": "stored",
        "2.pdf": "duplicate",
        "_empty.pdf": "error",
    }
    assert run_ingest() == [("oa", "2.pdf", 2)]


def test_second_load_reparses_only_files_without_cached_response(spark, tmp_path):
    log_path = tmp_path / "calls"
    store_path = tmp_path / "store"
    contents = {
        "a": pdf(answer("A")),
        "b": pdf(answer("B")),
        "no-po": pdf(answer("C", po="")),
        "cut": b"%PDF",
    }
    input_dir = write_file_tree(
        tmp_path / "tree", {f"data/acme/oas/{n}.pdf": c for n, c in contents.items()}
    )

    def recording_parser(content):
        with log_path.open("a") as log_file:
            log_file.write(
                next(f"{name} " for name in contents if contents[name] == content)
            )
        return embedded_answer(content)

    def run_ingest():
        log_path.write_text("")
        inserted_rows = loads.ingest_drop_folders(
            spark, input_dir, store_path, input_dir, recording_parser
        ).collect()
        return sorted(log_path.read_text().split()), sorted(
            row.doc_no for row in inserted_rows
        )

    assert run_ingest() == (["a", "b", "cut", "no-po"], ["A", "B"])
    write_file_tree(input_dir, {"data/acme/oas/renamed.pdf": contents["a"]})
    request_df = create_dataframe(
        spark,
        model.DELETE_REQUESTS,
        [{"vendor": "ACME", "doc_type": "oa", "doc_no": "B"}],
    )
    store = TableStore(spark, store_path)
    store.update(lambda txn: delete_documents(txn, request_df))
    before = store.latest()
    assert run_ingest() == (["cut"], ["B"])
    outcomes = store.latest().since(before).read(LOAD_OUTCOMES).collect()
    assert sorted((row.source_file, row.doc_no, row.status) for row in outcomes) == [
        ("a.pdf", "A", "duplicate"),
        ("b.pdf", "B", "stored"),
        ("cut.pdf", None, "error"),
        ("no-po.pdf", "C", "skipped"),
        ("renamed.pdf", "A", "duplicate"),
    ]


def test_new_mapping_reparses_only_where_cached_responses_lack_its_path(
    spark, tmp_path
):
    files = {
        f"data/{name}/oas/1.pdf": pdf(answer(name, po="", order={"ref": "PO-9"}))
        for name in ("acme", "bolt")
    }
    mapping = {
        "vendor": "ACME",
        "doc_type": "oa",
        "grain": "header",
        "target_column": "po",
        "json_path": "order.ref",
    }
    source = write_tables(tmp_path / "tables", field_mappings=[mapping])
    input_dir = write_file_tree(tmp_path / "tree", files)

    def run_ingest(**options):
        runs_df = loads.ingest_without_reparsing(
            spark, source, tmp_path / "store", input_dir, cutoffs=(), **options
        )
        return [
            (row.answer_from, row.status) for row in runs_df.sort("vendor").collect()
        ]

    assert run_ingest() == [("parser", "skipped")] * 2
    assert run_ingest(mappings=f"{source}/field_mappings.parquet") == [
        ("parser", "stored"),
        ("earlier_run", "skipped"),
    ]


def test_directory_runs_select_files_by_modification_time(spark, tmp_path):
    input_dir = write_file_tree(
        tmp_path,
        {f"data/acme/oas/{name}.pdf": pdf(answer("A")) for name in ("new", "old")},
    )
    os.utime(f"{input_dir}/data/acme/oas/old.pdf", (0, 0))
    runs_df = loads.ingest_without_reparsing(
        spark, input_dir, tree=input_dir, cutoffs=["2000-01-01"]
    ).sort("run_no", "file_path")
    assert [
        (row.run_no, row.file_path[-7:], row.answer_from, row.status)
        for row in runs_df.collect()
    ] == [
        (1, "old.pdf", "parser", "stored"),
        (2, "new.pdf", "earlier_run", "duplicate"),
        (2, "old.pdf", "earlier_run", "duplicate"),
    ]


def test_pruned_response_parses_the_same_as_full_response(source):
    paths = [
        path
        for doc_type in model.DOCUMENT_TYPES
        for path in get_standard_paths(doc_type)
    ]
    for row in brute_force.read_distinct_calls(source):
        if row["payload"] is not None:
            pruned_row = row | {"payload": prune_response(row["payload"], paths)}
            assert replace(
                brute_force.read_file(pruned_row), row=row
            ) == brute_force.read_file(row)
            retained_leaves = brute_force.iter_leaves(
                json.loads(pruned_row["payload"] or "null")
            )
            assert all(
                brute_force.key_path(segments) in paths
                for segments, value in retained_leaves
                if value
            )


def test_duplicate_content_is_parsed_once_and_concurrency_is_limited(spark, tmp_path):
    log_path = str(tmp_path / "calls")

    def recording_parser(content):
        start_time = time.time()
        time.sleep(0.05)
        with open(log_path, "a") as log_file:
            log_file.write(f"{start_time} {time.time()}\n")
        return content

    rows = [
        {"file_path": f"data/acme/oas/{n}.pdf", "content": bytes([n % 12])}
        for n in range(200)
    ]
    files = PendingFiles.of_table(
        create_dataframe(spark, model.DROP_FILES, rows).repartition(8)
    )
    assert_rows_equal(
        build_extraction_report(files, Extractor(recording_parser, max_calls=2)).select(
            "file_path", "payload_sha256"
        ),
        (
            row | {"payload_sha256": hashlib.sha256(row["content"]).hexdigest()}
            for row in rows
        ),
    )
    intervals = [
        tuple(map(float, line.split()))
        for line in (tmp_path / "calls").read_text().splitlines()
    ]
    assert len(intervals) == 12
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_embedded_answer_extracts_outermost_stream():
    assert embedded_answer(b"%PDF-\nstream\n\nendstream") == b""
    nested_payload = b"a\nstream\nb\nendstream c"
    assert embedded_answer(pdf(nested_payload)) == nested_payload
    for content in (b"", b"%PDF-\nstream\nendstream", pdf(b"{}")[1:]):
        with pytest.raises(ValueError):
            embedded_answer(content)
