"""Helpers for building small test tables and comparing results."""

import hashlib
import json
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import model
from tallyhouse.plans.catalog import discover_jobs

INPUT_TABLES = (
    *model.DOCUMENT_TABLES,
    model.DROP_FILES,
    model.PARSED_FILES,
    model.STATEMENT_LINES,
    model.DELETE_REQUESTS,
    model.PO_REQUESTS,
    model.FIELD_MAPPINGS,
)

NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_selected_jobs(request, spark, source):
    """Run the jobs named by the requesting fixture's tests and return (columns, rows) futures keyed by job name.

    Query planning dominates the runtime of small jobs, so running them concurrently is several times faster.
    """

    def run_job(name):
        df = discover_jobs()[name](spark, source)
        return df.columns, collect_rows(df)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in {t.callspec.params["name"] for t in tests}
        }


def create_arrow_table(table, rows):
    """Build an Arrow table from dict rows. Missing columns are null, and decimals may be ints or strings."""
    columns = {}
    for field in table.fields:
        values = [row.get(field.name) for row in rows]
        if field.data_type in ARROW_TYPES:
            columns[field.name] = pa.array(values, ARROW_TYPES[field.data_type])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            precision_and_scale = map(int, re.findall(r"\d+", field.data_type))
            columns[field.name] = pa.array(
                decimals, pa.decimal128(*precision_and_scale)
            )
    return pa.table(columns)


def write_tables(folder, **rows):
    """Write all input tables as Parquet and return the folder path. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows.pop(table.name, [])),
            f"{folder}/{table.name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def read_rows(source, table):
    return pq.read_table(f"{source}/{table.name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(source, sql):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{source}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_rows_equal(actual, expected, ignoring=()):
    """Assert that rows are equal as multisets on the columns of ``actual`` (a DataFrame or a list of dicts)."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = list(expected)
    columns = [name for name in (actual or expected or [{}])[0] if name not in ignoring]

    def to_multiset(rows):
        return Counter(
            tuple(
                round(row[c], 9) if isinstance(row[c], float) else row[c]
                for c in columns
            )
            for row in rows
        )

    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not (unexpected or missing), (
        f"{columns}\n{unexpected.total()} unexpected, such as {list(unexpected)[:3]}"
        f"\n{missing.total()} missing, such as {list(missing)[:3]}"
    )


def answer(number="1", po="PO-1", total="10.00", lines=(), **header):
    """Build a fake parser response in the standard format."""
    return {
        "invoice": {"invoiceNo": number, "poNo": po, **header.pop("invoice", {})},
        "paymentDetails": {"total": total, **header.pop("paymentDetails", {})},
        "lineItems": list(lines) if isinstance(lines, tuple) else lines,
        **header,
    }


def encode_payload(content):
    return (
        content
        if content is None or isinstance(content, bytes)
        else json.dumps(content).encode()
    )


def call(parse_id, content, **columns):
    """Build a ``parsed_files`` row."""
    payload = encode_payload(content)
    return {
        "parse_id": parse_id,
        "vendor": "ACME",
        "doc_type": "invoice",
        "source_file": f"{parse_id:04d}.pdf",
        "content_sha256": hashlib.sha256(payload or b"").hexdigest(),
        "parsed_at": NEW_YEAR + timedelta(minutes=parse_id),
        "payload": payload,
        **columns,
    }


def pdf(content):
    """Build a fake PDF for the parser that reads a response embedded in the file."""
    return b"%PDF-1.4\nstream\n" + encode_payload(content) + b"\nendstream\n%%EOF\n"


def invoice(invoice_id, **columns):
    return {
        "invoice_id": invoice_id,
        "vendor": "ACME",
        "invoice_no": f"I{invoice_id}",
        "po": "PO-1",
        "total": 10,
        "currency": "USD",
        "ingested_at": NEW_YEAR,
        **columns,
    }


def make_acknowledgement(oa_id, **columns):
    return {
        "oa_id": oa_id,
        "vendor": "ACME",
        "order_no": f"S{oa_id}",
        "po": "PO-1",
        "total": 10,
        "ingested_at": NEW_YEAR,
        **columns,
    }


def write_file_tree(root, files):
    """Write a mapping of relative paths to file contents under ``root`` and return the root path."""
    for path, content in files.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(root)
