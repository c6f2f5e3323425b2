"""Tests for clustering and data skipping: lookups and deletes touch only the relevant files."""

import math
from collections import defaultdict
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse import model
from tallyhouse.model import DOCUMENT_TABLES, DOCUMENT_TYPES, INVOICE
from tallyhouse.operators import arranging, loading, maintenance
from tallyhouse.plans import audits, upkeep
from tallyhouse.sources.data_files import KeyFilter
from tallyhouse.sources.tables import Transaction, TableStore, open_tables
from tests import brute_force
from tests.support import (
    answer,
    assert_rows_equal,
    call,
    create_dataframe,
    invoice,
    read_rows,
    collect_rows,
    write_tables,
)

INVOICE_COUNT = 30_000


def po_of(n):
    return "STANDING" if n % 3 == 0 else f"PO-{n * 7919 % INVOICE_COUNT:05d}"


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write invoices with two lines each, plus a line with a null PO on invoice 1 and one orphan line."""
    lines = [
        {"invoice_line_id": n, "invoice_id": n // 2, "po": po_of(n // 2)}
        for n in range(2 * INVOICE_COUNT)
    ]
    lines += [
        {"invoice_line_id": -1, "invoice_id": 1},
        {"invoice_line_id": -2, "invoice_id": -2},
    ]
    invoices = [invoice(n, po=po_of(n)) for n in range(INVOICE_COUNT)]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        invoice_summary=invoices,
        invoice_line_items=lines,
    )


@pytest.fixture
def store(spark, history, tmp_path):
    upkeep.compact_store(spark, history, tmp_path / "100% books")
    return TableStore(spark, tmp_path / "100% books")


def list_data_files(snapshot, table):
    return {unquote(urlparse(file).path) for file in snapshot.read(table).inputFiles()}


def collect_with_scan_metrics(df):
    """Collect a DataFrame and return its rows with the number of files and rows its Parquet scans read."""
    rows, totals = df.collect(), [0, 0]
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    for scan in (leaves.apply(index) for index in range(leaves.size())):
        if scan.metrics().contains("numFiles"):
            totals = [
                n + scan.metrics().apply(name).value()
                for n, name in zip(totals, ("numFiles", "numOutputRows"))
            ]
    return rows, *totals


def test_index_report_matches_written_files_and_stays_within_bounds(
    spark, source, tmp_path
):
    report = collect_rows(upkeep.index_store_by_po(spark, source, tmp_path))
    snapshot = open_tables(spark, tmp_path)
    expected = []
    loaded = [
        file for file in brute_force.load_source(source) if file.status == "stored"
    ]
    for doc_type in DOCUMENT_TYPES:
        headers = [file.record() for file in loaded if file.kind is doc_type]
        lines = [
            line | {"po": file.header["po"][1]}
            for file in loaded
            if file.kind is doc_type
            for line in file.lines
        ]
        for table, new_rows, amount_col in (
            (doc_type.summary, headers, "total"),
            (doc_type.lines, lines, "extension"),
        ):
            rows, amounts_by_po = read_rows(source, table) + new_rows, defaultdict(list)
            files = [
                pq.read_table(path)["po"].to_pylist()
                for path in list_data_files(snapshot, table)
            ]
            file_stats = [
                (min(po_values), max(po_values), len(file))
                for file in files
                if (po_values := set(file) - {None})
            ]
            assert sum(map(len, files)) == len(rows) and len(files) <= math.ceil(
                len(rows) / 200
            )
            for row in (row for row in rows if row["po"] is not None):
                amounts_by_po[row["po"]].append(row[amount_col] or 0)
            for po, amounts in amounts_by_po.items():
                rows_read = sum(
                    row_count
                    for min_po, max_po, row_count in file_stats
                    if min_po <= po <= max_po
                )
                assert (
                    len(amounts)
                    <= rows_read
                    <= len(amounts) + max(2000, len(rows) / 10)
                )
                metrics = {
                    "row_count": len(amounts),
                    "amount_sum": sum(amounts),
                    "table_files": len(files),
                    "rows_read": rows_read,
                }
                expected.append({"table_name": table.name, "po": po, **metrics})
    assert_rows_equal(report, expected)
    assert_rows_equal(upkeep.index_store_by_po(spark, source, tmp_path), report)


def test_lookup_prunes_files_and_returns_all_matches_before_and_after_incremental_load(
    spark, store
):
    def run_lookup():
        rows, files_read, rows_read = collect_with_scan_metrics(
            audits.lookup_by_po(spark, store.root, [po_of(1), po_of(20_000), "UNKNOWN"])
        )
        assert 4 <= files_read <= 10 and rows_read < 0.1 * 3 * INVOICE_COUNT
        return len(rows)

    initial_files = list_data_files(store.latest(), INVOICE.lines)
    assert len(initial_files) == arranging.FILES_PER_RUN and run_lookup() == 6
    calls = [call(n, answer(f"new {n}", po_of(n), lines=({}, {}))) for n in (1, 2, 3)]
    loading.load_documents(
        store, create_dataframe(spark, model.PARSED_FILES, calls).coalesce(1)
    )
    assert run_lookup() == 9
    arranging.cluster_by_po(store)
    assert (
        run_lookup() == 9
        and len(list_data_files(store.latest(), INVOICE.lines) - initial_files) == 1
    )

    version = store.latest().version
    arranging.cluster_by_po(store)
    assert store.latest().version == version

    keys_df = spark.range(1500).selectExpr("format_string('PO-%05d', id) AS po")
    matched_df = arranging.read_rows_by_po(store.latest(), keys_df)
    assert matched_df.count() == 3 * 1000 and len(matched_df.inputFiles()) < 16


def test_delete_rewrites_only_files_containing_the_document(spark, store):
    before = store.latest()
    request_df = create_dataframe(
        spark,
        model.DELETE_REQUESTS,
        [{"vendor": "ACME", "doc_type": "invoice", "doc_no": "I1"}],
    )
    store.update(lambda txn: maintenance.delete_documents(txn, request_df))
    for table, min_files, remaining_rows in (
        (INVOICE.summary, 1, INVOICE_COUNT - 1),
        (INVOICE.lines, 2, 2 * INVOICE_COUNT - 1),
    ):
        removed_files = list_data_files(before, table) - list_data_files(
            store.latest(), table
        )
        assert len(removed_files) >= min_files and all(
            1 in pq.read_table(path)["invoice_id"].to_pylist() for path in removed_files
        )
        assert store.latest().read(table).count() == remaining_rows
    adjacent_id = max(
        (n for n in range(INVOICE_COUNT) if po_of(n) < po_of(1)), key=po_of
    )
    for _ in range(2):
        matched_df = audits.lookup_by_po(
            spark, store.root, [po_of(1), po_of(adjacent_id)]
        )
        assert [row.doc_id for row in matched_df.collect()] == [adjacent_id] * 3
        arranging.cluster_by_po(store)
    assert dict(
        arranging.describe_runs(store.latest())
        .select("table_name", "row_count")
        .collect()
    ) == {
        "invoice_summary": INVOICE_COUNT - 1,
        "invoice_line_items": 2 * INVOICE_COUNT - 1,
    }


def test_bloom_filters_skip_data_on_non_clustering_column(spark, store):
    snapshot = store.latest()
    invoice_filter = KeyFilter(spark.sql("SELECT 'I20000' AS invoice_no"))
    rows, _, rows_read = collect_with_scan_metrics(
        invoice_filter.pick(snapshot.read(INVOICE.summary))
    )
    assert len(rows) == 1 and rows_read < 0.1 * INVOICE_COUNT
    bloom_columns_sql = "SELECT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset IS NOT NULL"
    assert ("invoice_no",) in duckdb.execute(
        bloom_columns_sql, [min(list_data_files(snapshot, INVOICE.summary))]
    ).fetchall()


def test_interrupted_clustering_leaves_store_unchanged(
    spark, awkward, tmp_path, monkeypatch
):
    store = maintenance.clone_tables(open_tables(spark, awkward), tmp_path)
    before = store.latest()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "publish", lambda _: 1 / 0)
        arranging.cluster_by_po(store)
    assert store.latest() == before
    arranging.cluster_by_po(store, max_file_rows=50)
    for table in DOCUMENT_TABLES:
        assert_rows_equal(store.latest().read(table), read_rows(awkward, table))


@pytest.mark.parametrize(
    "wanted",
    [[], ["it's \\ é", "", None], ["x" * 300, "7"], list(map(str, range(0, 3000, 2)))],
)
def test_key_filter_selects_same_rows_via_predicate_or_join(spark, wanted):
    values = ["it's \\ é", "", None, "x" * 300, *map(str, range(20))]
    df, keys_df = (
        create_dataframe(
            spark, model.PO_REQUESTS, [{"po": po} for po in po_values]
        ).select("po")
        for po_values in (values, wanted)
    )
    matched_keys = set(values) & set(wanted) - {None}
    assert {row.po for row in KeyFilter(keys_df).pick(df).collect()} == matched_keys
    assert {row.po for row in KeyFilter(keys_df).omit(df).collect()} == set(
        values
    ) - matched_keys
