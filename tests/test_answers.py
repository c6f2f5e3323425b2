"""Tests for the parser response jobs, checked against a row-by-row Python reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse import model
from tallyhouse.operators.layout import get_standard_paths
from tallyhouse.operators.outcomes import count_by_status
from tallyhouse.plans import answers, loads
from tests import brute_force
from tests.brute_force import (
    BAD,
    DOCUMENT_TYPES_BY_NAME,
    read_distinct_calls,
    key_path,
    iter_leaves,
    read_object_responses,
)
from tests.support import (
    NEW_YEAR,
    answer,
    assert_rows_equal,
    call,
    invoice,
    collect_rows,
    write_tables,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def test_decode_payloads_matches_reference(spark, source):
    expected = []
    for row in read_distinct_calls(source):
        status, root = brute_force.decode(row)
        expected.append(
            {
                **row,
                "status": status,
                "had_bom": (row["payload"] or b"").startswith(b"\xef\xbb\xbf"),
                "root_type": (
                    JSON_TYPES.get(type(root), "number") if status == "ok" else None
                ),
                "root_keys": len(root) if isinstance(root, dict) else None,
            }
        )
    assert_rows_equal(answers.decode_payloads(spark, source), expected)


@pytest.mark.parametrize(
    ("job", "types"),
    [
        (answers.clean_numbers, ("decimal", "int")),
        (answers.clean_dates, "date"),
        (answers.extract_text_fields, "string"),
    ],
)
def test_field_values_match_reference(spark, source, job, types):
    expected = []
    for file in map(brute_force.read_file, read_distinct_calls(source)):
        for position, values in enumerate(
            [file.header, *file.items] if file.readable else []
        ):
            table = file.kind.lines if position else file.kind.summary
            expected += [
                {
                    **file.row,
                    "line_pos": position,
                    "column_name": column.name,
                    "state": values[column.name][0],
                    "clean_value": values[column.name][1],
                }
                for column in table.mapped
                if values and column.data_type.startswith(types)
            ]
    assert_rows_equal(job(spark, source), expected)


def test_jobs_handle_pathological_payloads(spark, tmp_path):
    # Synthetic corrupt input: unpaired surrogates as keys, very deep nesting and extreme numbers.
    surrogate_fields = {
        "\ud800": 1,
        "a": 2,
        "\udc01": 3,
        "\\ud800\udc00": 4,
        "\\ud800\udc01": 5,
    }
    cases = [
        (answer("\\ud800 \U0001f4ba \ud800", **surrogate_fields), None),
        (b"[" * 5000 + b"]" * 5000, "unreadable"),
        (b'{"paymentDetails": {"total": 1e999999999}}', "bad_total"),
        (answer("tiny", total="0." + "0" * 3000 + "1"), None),
        (
            answer("long", lines=({"description": "[x]", "netPrice": 1e-7},) * 5000),
            None,
        ),
        (answer("huge", lines=({"lineNo": 1e300},)), "bad_lines"),
    ]
    source = write_tables(
        tmp_path, parsed_files=[call(n, case[0]) for n, case in enumerate(cases)]
    )
    outcomes = sorted(answers.ingest_outcomes(spark, source).collect())
    assert [row.reason for row in outcomes] == [reason for _, reason in cases]
    assert outcomes[0].doc_no == "\\ud800 \U0001f4ba \ufffd"
    for job in (
        answers.decode_payloads,
        answers.payload_key_profile,
        answers.exclude_banking_fields,
    ):
        assert job(spark, source).collect()


def test_key_profile_matches_reference(spark, source):
    occurrences_by_key = defaultdict(list)
    for row, root in read_object_responses(source):
        populated = defaultdict(bool)
        for segments, value in iter_leaves(root):
            populated[key_path(segments)] |= value is not None and value != ""
        for path in populated:
            occurrences_by_key[row["vendor"], row["doc_type"], path].append(
                (row["parsed_at"], populated[path])
            )
    expected = [
        {
            "vendor": vendor,
            "doc_type": doc_type,
            "key_path": path,
            "files": len(occurrences),
            "filled_files": sum(is_populated for _, is_populated in occurrences),
            "first_seen": min(occurrences)[0],
            "last_seen": max(occurrences)[0],
            "mapped": path in get_standard_paths(DOCUMENT_TYPES_BY_NAME[doc_type]),
        }
        for (vendor, doc_type, path), occurrences in occurrences_by_key.items()
    ]
    assert_rows_equal(answers.payload_key_profile(spark, source), expected)


def test_key_profile_handles_deeply_nested_json(spark, tmp_path):
    nested_payload = b'{"a":[' * 200 + b"1" + b"]}" * 200
    profile_df = answers.payload_key_profile(
        spark, write_tables(tmp_path, parsed_files=[call(1, nested_payload)])
    )
    assert [row.key_path for row in profile_df.collect()] == [".".join(["a[]"] * 200)]


def keys_in(node):
    if isinstance(node, dict):
        return set(node).union(*map(keys_in, node.values()))
    return set().union(*map(keys_in, node)) if isinstance(node, list) else set()


def test_archive_contains_exactly_the_mapped_leaves(spark, source):
    archive = {
        row["parse_id"]: row
        for row in collect_rows(answers.exclude_banking_fields(spark, source))
    }
    for row, root in read_object_responses(source):
        all_leaves, allowed_paths = dict(iter_leaves(root)), get_standard_paths(
            DOCUMENT_TYPES_BY_NAME[row["doc_type"]]
        )
        mapped_leaves = {
            segments: value
            for segments, value in all_leaves.items()
            if key_path(segments) in allowed_paths
        }
        entry = archive.pop(row["parse_id"])
        assert (
            dict(iter_leaves(json.loads(entry["archived"], parse_float=Decimal)))
            == mapped_leaves
        )
        assert entry["kept_leaves"] == len(mapped_leaves)
        assert entry["dropped_leaves"] == len(all_leaves) - len(mapped_leaves)
        assert entry["had_banking"] == bool(
            keys_in(root) & {"bankingInformation", "remitTo"}
        )
    assert not archive


def test_archive_ignores_text_resembling_mapped_or_banking_keys(spark, tmp_path):
    payload = {
        "invoice.poNo": "dotted key",
        "note": ',"remitTo":\\',
        'x"remitTo': ["a" * 200_000, "\n"],
    }
    source = write_tables(tmp_path, parsed_files=[call(1, payload)])
    entry = answers.exclude_banking_fields(spark, source).first()
    assert (entry.had_banking, entry.kept_leaves, entry.dropped_leaves) == (False, 0, 4)


def test_ingest_outcomes_match_reference(spark, source):
    files = brute_force.load_source(source)
    outcomes_df = answers.ingest_outcomes(spark, source)
    assert_rows_equal(outcomes_df, (file.record() for file in files))
    assert count_by_status(outcomes_df) == Counter(file.status for file in files)


def test_load_totals_match_reference(spark, awkward):
    groups = defaultdict(list)
    for row in (file.record() for file in brute_force.load_source(awkward)):
        groups[row["vendor"], row["doc_type"], row["status"], row["reason"]].append(row)
    expected = []
    for rows in groups.values():
        sum_columns = (
            ("lines_seen", "lines_stored") if rows[0]["status"] == "stored" else ()
        )
        expected.append(
            rows[0]
            | {"files": len(rows)}
            | {name: sum(r[name] for r in rows) for name in sum_columns}
        )
    assert_rows_equal(answers.load_totals(spark, awkward), expected)


def test_misread_amounts_are_classified_by_format(spark, tmp_path):
    expected_forms = {
        "(1,100.00)": "negative_in_brackets",
        "100.00 CR": "credit_mark",
        "−5.00": "typographic_minus",
        "1.234,56": "decimal_comma",
        "12,5 €": "decimal_comma",
        "1e3": "digits_run_together",
        "2 x 10": "digits_run_together",
        "Rs. 100": "abbreviation_point",
        "CR 100.00": "credit_mark",
        "927,8500": "decimal_comma",
        "1.2k": "scale_suffix",
        "12 5": "irregular",
        "<5": "irregular",
    }
    unflagged = [
        "$1,234.56",
        "1,234",
        "-5",
        "5 EA",
        "1 234.00",
        "USD -.5",
        "1,23,456",
        "(n/a)",
        "(1.2.3)",
        1e-7,
        None,
    ]
    lines = tuple({"netPrice": text} for text in [*expected_forms, *unflagged])
    rows = [call(1, answer(total="(5)", lines=lines))] * 2 + [
        call(2, answer(lines=None))
    ]
    flagged_rows = answers.misread_amounts(
        spark, write_tables(tmp_path, parsed_files=rows)
    ).collect()
    assert sorted(
        (row.line_pos, row.column_name, row.form) for row in flagged_rows
    ) == [
        (0, "total", "negative_in_brackets"),
        *(
            (n, "net_price", form)
            for n, form in enumerate(expected_forms.values(), start=1)
        ),
    ]


def test_renamed_key_is_reported_as_coverage_drop(spark, tmp_path):
    rows = [
        call(
            day,
            answer(
                customField={
                    "slm" if day < 59 else "salesRep": "007",
                    "freight": "x"[: day % 9],
                }
            ),
            parsed_at=NEW_YEAR + timedelta(days=day),
        )
        for day in range(92)
    ]
    drops_df = answers.field_coverage_drops(
        spark, write_tables(tmp_path, parsed_files=rows * 2)
    )
    assert list(map(tuple, drops_df.collect())) == [
        ("ACME", "invoice", "customField.slm", date(2026, 3, 1), 31, 0.0, 1.0)
    ]


def test_key_rename_is_detected_on_any_day_and_for_mapped_and_low_volume_vendors(
    spark, tmp_path
):
    def make_key_history(vendor, rename_day, days, key="slm"):
        return [
            {
                "vendor": vendor,
                "parsed_at": NEW_YEAR + timedelta(days=day),
                "key": key if day < rename_day else "new",
            }
            for day in days
        ]

    records = [
        row
        for day in range(31, 59)
        for row in make_key_history(f"DAY{day}", day, range(90))
    ]
    records += make_key_history("MAPPED", 45, range(90), key="rep") + make_key_history(
        "SMALL", 200, range(0, 360, 30)
    )
    records += make_key_history("STEADY", 999, range(0, 360, 7))
    rows = [
        call(n, answer(customField={row.pop("key"): "007"}), **row)
        for n, row in enumerate(records)
    ]
    mapping = {
        "vendor": "MAPPED",
        "doc_type": "invoice",
        "grain": "header",
        "target_column": "salesman",
    }
    source = write_tables(
        tmp_path,
        parsed_files=rows,
        field_mappings=[mapping | {"json_path": "customField.rep"}],
    )
    assert sorted(
        (row.vendor, row.key_path)
        for row in answers.field_coverage_drops(spark, source).collect()
    ) == [
        *((f"DAY{day}", "customField.slm") for day in range(31, 59)),
        ("MAPPED", "customField.rep"),
        ("SMALL", "customField.slm"),
    ]


def test_json_numbers_keep_formatting_in_text_fields_and_value_in_amounts(
    spark, tmp_path
):
    tokens = ["4711.10", "4711.1", "100.0", "12e3", "1.50E+2", "-0", "0.0000001"]
    template = json.dumps(
        answer("TOKEN", total="TOKEN", note='" 1.50'), indent=1, sort_keys=True
    )
    # Synthetic malformed JSON that must stay invalid after its numbers are quoted.
    malformed = ["{1.5: 2}", "[01.5]", "[1.]", "[+1.5]", "[1.5 2.5]", "[1.5.5]"]
    payloads = [*(template.replace('"TOKEN"', token) for token in tokens), *malformed]
    source = write_tables(
        tmp_path,
        parsed_files=[call(n, text.encode()) for n, text in enumerate(payloads)],
    )
    stored_rows = loads.ingest_invoices(spark, source).collect()
    assert {row.invoice_no: row.total for row in stored_rows} == {
        token: round(Decimal(token), 2) for token in tokens
    }
    assert answers.ingest_outcomes(spark, source).where(
        "reason = 'unreadable'"
    ).count() == len(malformed)


def test_outcome_rules_and_their_precedence(spark, tmp_path):
    bad_line = ({"shipQty": "1.2.3"},)
    bad_subtotal = {"subtotal": "1.2.3"}
    cases = [
        (answer("A", po="", total="1.2.3"), "error", "bad_total"),
        (answer("A", po="", paymentDetails=bad_subtotal), "skipped", "missing_field"),
        ([], "skipped", "missing_field"),
        (answer("A", lines=bad_line), "error", "bad_lines"),
        (answer("A", total="0.00"), "stored", None),
        (answer("A", lines=bad_line), "duplicate", "known_key"),
        (answer("A", invoice={"invoiceDate": "2025/02/30"}), "error", "bad_header"),
        (answer("A "), "stored", None),
        (answer("I1", total="99"), "duplicate", "known_key"),
        (answer("B", lines=None), "error", "bad_lines"),
        (
            answer("B", lines=({"lineNo": 1}, {"lineNo": 1, "netPrice": "--"})),
            "error",
            "bad_lines",
        ),
        (answer("B", lines=""), "stored", None),
    ]
    rows = [call(n, content) for n, (content, *_) in enumerate(cases)]
    source = write_tables(tmp_path, parsed_files=rows, invoice_summary=[invoice(1)])
    outcomes = answers.ingest_outcomes(spark, source).orderBy("parse_id").collect()
    assert [(row.status, row.reason) for row in outcomes] == [
        case[1:] for case in cases
    ]


def test_quarantine_matches_reference(spark, source):
    expected = []
    for file in brute_force.load_source(source):
        bad_fields = {name for name, value in file.header.items() if value == BAD}
        bad_fields.update(["lines"] * file.bad_list, *file.line_faults.values())
        details = {
            "missing_fields": ",".join(sorted(file.missing)),
            "bad_fields": ",".join(sorted(bad_fields)),
            "first_bad_line": min(file.line_faults, default=None),
        }
        if file.status in ("error", "skipped"):
            expected.append(
                file.record() | (details if file.readable else dict.fromkeys(details))
            )
    assert_rows_equal(answers.quarantine_documents(spark, source), expected)


def test_conflicting_duplicates_match_reference(spark, source):
    stored_documents = brute_force.read_stored_documents(source)
    expected = []
    for file in brute_force.load(read_distinct_calls(source), stored_documents):
        incoming = file.record()
        existing = stored_documents.get(file.key)
        if file.status == "duplicate" and (incoming["po"], incoming["total"]) != (
            existing["po"],
            existing["total"],
        ):
            incoming["kept_from"] = "batch" if "parse_id" in existing else "table"
            incoming["difference"] = incoming["total"] - existing["total"]
            expected.append(
                incoming | {"kept_po": existing["po"], "kept_total": existing["total"]}
            )
    assert expected
    assert_rows_equal(answers.conflicting_duplicates(spark, source), expected)


def test_dropped_duplicate_lines_match_reference(spark, source):
    expected = []
    for file in brute_force.load_source(source):
        retained_lines = {line["line_no"]: line for line in file.lines}
        for line in file.all_lines if file.status == "stored" else []:
            retained_line = retained_lines[line["line_no"]]
            if line["line_no"] is not None and line != retained_line:
                retained_fields = {
                    "kept_pos": retained_line["line_pos"],
                    "kept_extension": retained_line["extension"],
                }
                expected.append(file.record() | line | retained_fields)
    assert expected
    assert_rows_equal(answers.dropped_duplicate_lines(spark, source), expected)
