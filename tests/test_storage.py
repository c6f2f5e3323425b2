"""Tests for the table store, file exports and the relational mirror."""

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse import model
from tallyhouse.model import DOCUMENT_TABLES, DOCUMENT_TYPES, INVOICE, Table
from tallyhouse.operators.maintenance import clone_tables
from tallyhouse.plans import matching, upkeep
from tallyhouse.sources import tables as storage
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import TableStore, open_tables
from tallyhouse.workspace import materialize, scratch_scope
from tests.support import (
    make_acknowledgement,
    create_dataframe,
    invoice,
    write_tables,
)

LOG = Table.of("log", entry="bigint")
COUNTERS = Table.of("counters", upsert_key=("name",), name="string", value="bigint")


def test_writes_are_invisible_until_published_and_old_versions_stay_readable(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    txn, concurrent_txn = store.begin(), store.begin()
    txn.append({LOG: spark.range(3).toDF("entry")})
    concurrent_txn.append({LOG: spark.range(5).toDF("entry")})
    assert store.latest().read(LOG).isEmpty()
    assert txn.publish()
    assert not concurrent_txn.publish()
    store.save(LOG, spark.range(1).toDF("entry"))
    assert [store.at(version).read(LOG).count() for version in range(3)] == [0, 3, 1]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    target = tmp_path / "version.json"
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(lambda n: Location(spark, target).create_once(str(n)), range(16))
        )
    assert created.count(True) == 1
    assert Location(spark, target).read_text() == str(created.index(True))
    assert [path.name for path in tmp_path.iterdir()] == ["version.json"]


def test_latest_returns_most_recent_version(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for count in range(1, 12):
        store.update(lambda txn: txn.notes.update(count=txn.notes.get("count", 0) + 1))
        assert (store.latest().version, store.latest().notes) == (
            count,
            {"count": count},
        )


def test_upserts_keep_latest_row_and_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UPSERT_FOLDERS", 3)
    store, expected = TableStore(spark, tmp_path), {}
    for value, name in enumerate("abaca"):
        df = create_dataframe(spark, COUNTERS, [{"name": name, "value": value}])
        store.update(lambda txn, df=df: txn.append({COUNTERS: df}))
        expected[name] = value
        assert dict(store.latest().read(COUNTERS).collect()) == expected
        assert len(store.latest().paths(COUNTERS)) < 3


def test_compaction_preserves_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for _ in range(3):
        store.update(lambda txn: txn.append({LOG: spark.range(4).toDF("entry")}))
    store.compact([LOG])
    assert len(store.latest().paths(LOG)) == 1
    assert store.latest().read(LOG).count() == 12


def test_incremental_compaction_limits_folder_count_and_rewrites(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "FOLDERS_PER_MERGE", 3)
    store = TableStore(spark, tmp_path)
    folder_history = []
    for entry in range(12):
        store.update(
            lambda txn, n=entry: txn.append({LOG: spark.range(n, n + 1).toDF("entry")})
        )
        store.merge_small_folders([LOG])
        folder_history.append(store.latest().paths(LOG))
    assert list(map(len, folder_history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert folder_history[8][0] == folder_history[11][0]
    assert sorted(row.entry for row in store.latest().read(LOG).collect()) == list(
        range(12)
    )


def test_clone_is_unaffected_by_appends_to_source(spark, tmp_path):
    source = tmp_path / "100% plain"
    for table, rows in ((INVOICE.summary, [invoice(1)]), (INVOICE.lines, [])):
        create_dataframe(spark, table, rows).write.parquet(
            f"{source}/{table.name}.parquet"
        )
    store = clone_tables(open_tables(spark, source), tmp_path / "store")
    create_dataframe(spark, INVOICE.summary, [invoice(2)]).write.parquet(
        f"{source}/invoice_summary.parquet", "append"
    )
    assert [
        row.invoice_id for row in store.latest().read(INVOICE.summary).collect()
    ] == [1]


def test_cascade_delete_does_not_rewrite_unaffected_document_types(spark, tmp_path):
    request = {"vendor": "ACME", "doc_type": "invoice", "doc_no": "I1"}
    source = write_tables(
        tmp_path / "tables",
        invoice_summary=[invoice(1)],
        invoice_line_items=[{"invoice_line_id": 1, "invoice_id": 1}],
        oa_summary=[make_acknowledgement(1)],
        delete_requests=[request],
    )
    upkeep.cascade_delete(spark, source, tmp_path / "store")
    assert {path.name for path in (tmp_path / "store/data").iterdir()} == {
        t.name for t in INVOICE.tables
    }


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_new_report_overwrites_previous_report(spark, awkward, tmp_path):
    assert not matching.mismatch_report(spark, awkward, tmp_path / "report").isEmpty()
    matching.mismatch_report(
        spark, write_tables(tmp_path / "empty"), tmp_path / "report"
    )
    assert (
        open_tables(spark, tmp_path / "report").read(matching.MISMATCH_REPORT).isEmpty()
    )


EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "007",
    " both ",
    '"',
    '""',
    'a"b',
    ",",
    "\\",
    '\\"',
    "#",
    "null",
]
EDGE_CASE_STRINGS += [
    "\n",
    "\r",
    "a\r\nb",
    "\t",
    "\0",
    "a\0b",
    "﻿mark",
    " ",
    "é\U0001f4ba" * 9000,
]


@pytest.fixture
def difficult(tmp_path):
    line = {
        "invoice_id": 1,
        "ship_qty": "-0.125",
        "net_price": "99999999.995",
        "extension": "0.07",
    }
    return write_tables(
        tmp_path / "difficult",
        invoice_summary=[
            invoice(1),
            invoice(2, invoice_no="I1 "),
            invoice(3, po="UNMATCHED"),
        ],
        oa_summary=[make_acknowledgement(1, total=20)],
        invoice_line_items=[
            {**line, "invoice_line_id": n, "product_code": text, "description": text}
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ]
        + [{"invoice_line_id": 99, "invoice_id": 99}],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_round_trips_edge_case_strings(spark, difficult, tmp_path, file_format):
    upkeep.export_validated(spark, difficult, tmp_path / "export", file_format)
    rows = upkeep.export_validated(
        spark, difficult, tmp_path / "export", file_format
    ).collect()
    assert [row.item_text for row in sorted(rows)] == EDGE_CASE_STRINGS
    assert {(row.quantity, row.unit_cost) for row in rows} == {
        (Decimal("-0.13"), Decimal(10**8))
    }


def test_csv_files_contain_only_latest_export_with_custom_columns_and_scale(
    spark, sample, difficult, tmp_path
):
    column_mapping = {
        "invoice_line_id": "n",
        "description": "the text",
        "ship_qty": "units",
    }
    assert not upkeep.export_validated(spark, sample, tmp_path / "export").isEmpty()
    upkeep.export_validated(
        spark, difficult, tmp_path / "export", line_columns=column_mapping, scale=1
    )

    def read_csv_rows(subfolder):
        rows = []
        for path in (tmp_path / "export").glob(f"export/{subfolder}/*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                rows += csv.DictReader(file)
        return rows

    assert sorted(read_csv_rows("lines"), key=lambda row: int(row["n"])) == [
        {"n": str(n), "the text": text or "", "units": "-0.1"}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    assert sorted(row["document_number"] for row in read_csv_rows("headers")) == [
        "I1",
        "I1 ",
    ]
