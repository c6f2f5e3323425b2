"""Strings are preserved regardless of length or content. All payloads here are synthetic."""

import hashlib
import json
from datetime import date

import pytest

from tallyhouse import model
from tallyhouse.operators.payloads import decode
from tallyhouse.plans import answers, loads
from tallyhouse.sources.tables import open_tables
from tests.support import answer, call, create_dataframe, write_tables


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=[10_000_001, 21_000_000])
def note(request):
    return '{"é\\\n\U0001f600'.ljust(request.param - 1, "x") + '"'


@pytest.fixture(scope="module")
def noted(note, tmp_path_factory):
    payloads = [
        note,
        answer("A", note=f"unmapped {note}"),
        answer("B", paymentDetails={"paymentTerms": note}),
        answer("C", lines=({"description": "short"}, {"description": note})),
    ]
    return write_tables(
        tmp_path_factory.mktemp("noted"),
        parsed_files=[call(*row) for row in enumerate(payloads)],
    )


def test_long_string_preserves_type_and_key_path(spark, noted):
    decoded = answers.decode_payloads(spark, noted).collect()
    assert [(row.status, row.root_type) for row in sorted(decoded)] == [
        ("ok", "string")
    ] + [("ok", "object")] * 3
    profile = {
        row.key_path: row.filled_files
        for row in answers.payload_key_profile(spark, noted).collect()
    }
    assert (profile["note"], profile["paymentDetails.paymentTerms"]) == (1, 1)


def test_long_header_and_line_fields_are_extracted_unchanged(spark, noted, note):
    fields_df = answers.extract_text_fields(spark, noted).where(
        "state = 'ok' AND column_name IN ('terms', 'description')"
    )
    assert sorted(
        fields_df.selectExpr("parse_id", "line_pos", "sha2(clean_value, 256)").collect()
    ) == [
        (2, 0, digest(note)),
        (3, 1, digest("short")),
        (3, 2, digest(note)),
    ]


def test_archive_keeps_long_leaf_values_only_if_mapped(spark, noted, note):
    unmapped, in_header, in_line = sorted(
        answers.exclude_banking_fields(spark, noted).collect()
    )
    assert (unmapped.kept_leaves, unmapped.dropped_leaves) == (3, 1) and len(
        unmapped.archived
    ) < 200
    assert (in_header.kept_leaves, in_line.kept_leaves) == (4, 5)
    assert digest(
        json.loads(in_header.archived)["paymentDetails"]["paymentTerms"]
    ) == digest(note)
    assert digest(
        json.loads(in_line.archived)["lineItems"][1]["description"]
    ) == digest(note)


def test_ingestion_does_not_truncate_long_text_amounts_or_dates(spark, tmp_path):
    padding = " " * 60_000
    line = {"description": f"[{padding}]", "netPrice": f"{padding}7"}
    header = {"invoiceDate": f"2025/07/04{padding}"}
    payload = answer(
        f"{padding}1", total=f"$1{padding}2.50", lines=(line,), invoice=header
    )
    source = write_tables(tmp_path / "tables", parsed_files=[call(1, payload)])
    [stored] = loads.ingest_invoices(spark, source, tmp_path / "store").collect()
    assert (stored.invoice_no, stored.total, stored.invoice_date) == (
        f"{padding}1",
        12.5,
        date(2025, 7, 4),
    )
    [item] = open_tables(spark, tmp_path / "store").read(model.INVOICE_LINES).collect()
    assert (item.description, item.net_price) == (line["description"], 7)


def test_long_keys_are_counted_and_malformed_long_strings_are_rejected(spark, tmp_path):
    key = "k" * 60_000
    texts = [
        f'{{"{key}a": 1, "{key}\\u0061": 2, "{key}b": ""}}',
        f'"{key}',
        f'"{key}\\x"',
        f'"{key}\n"',
        f'"{key}" 1',
    ]
    source = write_tables(
        tmp_path, parsed_files=[call(n, text.encode()) for n, text in enumerate(texts)]
    )
    decoded = sorted(answers.decode_payloads(spark, source).collect())
    assert [(row.status, row.root_keys) for row in decoded] == [("ok", 2)] + [
        ("bad_json", None)
    ] * 4
    profile = answers.payload_key_profile(spark, source).collect()
    assert {row.key_path: row.filled_files for row in profile} == {
        f"{key}a": 1,
        f"{key}b": 0,
    }


def test_literal_text_is_not_mistaken_for_a_placeholder(spark, tmp_path):
    long_text = "x" * 60_000
    decoded_df = decode(
        create_dataframe(
            spark, model.PARSED_FILES, [call(0, {"a": 1.5, "b": long_text})]
        ),
        numbers_as_printed=True,
    )
    placeholders = json.loads(
        decoded_df.selectExpr("to_json(answer)").first()[0]
    ).values()
    texts = [*placeholders, "\ufdd0\ufdd11.5", "A\ufdd0\ufdd1B", long_text]
    source = write_tables(
        tmp_path,
        parsed_files=[call(1, answer(lines=[{"description": text} for text in texts]))],
    )
    fields_df = answers.extract_text_fields(spark, source).where(
        "column_name = 'description'"
    )
    assert [row.clean_value for row in sorted(fields_df.collect())] == texts
