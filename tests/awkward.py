"""Synthetic tables with low-cardinality columns, so that ties, key collisions and edge cases are common.

All documents, bank details and corrupted bytes here are synthetic test data.
"""

import hashlib
import json
import random
from datetime import date, timedelta

from tallyhouse.model import DATE_TYPE, DOCUMENT_TYPES, LINE_NUMBER_TYPE, TEXT_TYPE
from tests.support import (
    NEW_YEAR,
    make_acknowledgement,
    call,
    invoice,
    pdf,
    write_tables,
)

BANK_MARKER = "MADE-UP-BANK-0000"

VENDORS = ["ACME"] * 6 + ["acme", "ACME ", "ÉTOILE", "\U0001f3ed"]
POS = ["HOT-1"] * 24 + ["hot-1", "HOT 1 ", "", "--"] + [f"PO-{n}" for n in range(1, 45)]
CODES = ["DESK"] * 8 + ["LEG"] * 5 + ["desk", "DESK ", "", None, "Ａ", "\U0001f4ba"]
CODES += [f"P{n}" for n in range(12)]
WORDS = "oak desk with grün legs 48x30 Érable drawer lock tray".split()
TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", comma',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    '"',
]
TOTALS = [10, 10, 10, 20, 20, 30, 40, -10, 0, "0.01", "9999999999.99"]
AMOUNTS = [10, 10, 20, 20, 30, 40, 50, 60, 0, -10, None]
DAYS = [0, 0, 1, 2, 30, 31, 59, 60, 61, 62, 90, 91, 400]

VALID_NUMBERS = [
    "1",
    "2.5",
    "$ 2,410.005 USD",
    "(5.00)",
    "5.",
    "-.5",
    "007",
    3,
    1.005,
    -2.5,
    1e-7,
]
BLANKS = [None, "", "-", ".", "N/A", True]
INVALID_NUMBERS = ["1.2.3", "5-", "--", "-.", "99999999999.995", 1e22, {}, [1], "1e3"]
VALID_TEXTS = [
    "007",
    " ",
    "",
    None,
    12,
    False,
    "{braces}",
    "[1]",
    "naïve \U0001f4ba",
    "null",
]
DATES = [
    "2025/07/04",
    "\t2024-02/29 ",
    "07/04/2025",
    "2025/7/4",
    "2025-07-04 10:00",
    20250704,
]
DATES += ["1582-10-10", None, {"y": 2025}]
INVALID_DATES = ["2025/02/30", "0000-01-01"]
EDGE_CASE_PAYLOADS = [
    b"",
    b" ",
    b"null",
    b"[]",
    b"12",
    b'"text"',
    b"true",
    b"{}",
    b"{} junk",
    b"{}{}",
]
EDGE_CASE_PAYLOADS += [
    b"1,2",
    b"{'a': 1}",
    b"NaN",
    b'{"a": "\xff"}',
    b'{"a": 1, "a": {"b": [[], [null]]}}',
]
EDGE_CASE_PAYLOADS += [
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf" * 2 + b"{}",
    "{}".encode("utf-16"),
    b"[" * 40 + b"]" * 40,
]


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    responses = _answers(rng)
    return write_tables(
        folder,
        **_random_document_tables(rng),
        statement_lines=_shuffle_with_duplicates(
            rng, [_random_statement_line(rng, n) for n in range(260)]
        ),
        parsed_files=_shuffle_with_duplicates(rng, responses),
        drop_files=_random_files(rng, responses),
        delete_requests=_shuffle_with_duplicates(
            rng, [_random_delete_request(rng, n) for n in range(60)]
        ),
        po_requests=_shuffle_with_duplicates(
            rng,
            [
                {"request_id": n, "po": rng.choice([*POS, None, "NONE"])}
                for n in range(14)
            ],
        ),
        field_mappings=[
            dict(
                zip(("vendor", "doc_type", "grain", "target_column", "json_path"), row)
            )
            for row in [
                ("acme", "invoice", "header", "total", 'odd "key".sum[0] due?'),
                ("acme", "invoice", "header", "salesman", "customField.absent"),
                ("acme", "invoice", "line", "product_code", "item.it's"),
                ("acme", "oa", "header", "lines", "order.rows"),
                ("ACME", "invoice", "line", "po", "ignored.wrong grain"),
                ("ACME", "invoice", "line", "qty", "item"),
                ("ACME", "oa", "header", "invoice_no", "invoice"),
                ("ACME", "oa", "line", "lines", "ignored"),
            ]
        ],
    )


def _shuffle_with_duplicates(rng, rows):
    """Return the rows shuffled, with a random sample duplicated and the first row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _random_date(rng):
    return (
        None if rng.random() < 0.1 else date(2025, 12, 31) - timedelta(rng.choice(DAYS))
    )


def _random_timestamp(rng):
    days = rng.choice([0, 30, 60, 90, 120, 150, 240])
    return NEW_YEAR - timedelta(days=days, microseconds=rng.choice([0, 0, 1]))


def _random_header(rng):
    return {
        "vendor": rng.choice(VENDORS),
        "po": rng.choice(POS),
        "account_no": rng.choice(["001", "001", "1", None]),
        "salesman": rng.choice(["007", "007", "salesman", None]),
        "order_date": _random_date(rng),
        "terms": rng.choice(
            ["NET 30", "net 30", "NÉT 30", "nét 30", "2% 10 NET 30", None]
        ),
        "freight_terms": rng.choice(["PAID", "Paid", "PAID ", None]),
        "subtotal": rng.choice([*TOTALS, None]),
        "total": rng.choice(TOTALS),
        "source_file": rng.choice(["a.pdf", "請求\U0001f4c4.pdf", None]),
        "ingested_at": _random_timestamp(rng),
    }


def _random_document_tables(rng):
    oas = [
        make_acknowledgement(3 * n, **_random_header(rng), ship_date=_random_date(rng))
        for n in range(1, 131)
    ]
    invoices = []
    for n in range(1, 241):
        row = invoice(2 * n, **_random_header(rng), invoice_date=_random_date(rng))
        order = rng.choice(oas[:3] * 12 + oas)
        if rng.random() < 0.8:
            row.update(vendor=order["vendor"], order_no=order["order_no"])
            row.update({"po": order["po"]} if rng.random() < 0.85 else {})
        if row["po"] != "HOT-1" and rng.random() < 0.1:
            row["currency"] = rng.choice(["usd", "CAD"])
        invoices.append(row)
    tables = {"invoice_summary": invoices, "oa_summary": oas}
    for doc_type in DOCUMENT_TYPES:
        lines = []
        for parent in [
            *tables[doc_type.summary.name],
            {doc_type.doc_id: 5000, "po": "HOT-1"},
        ]:
            for line_no in [1, 2, 3, None, None, 900, 904, 905][: rng.randrange(9)]:
                lines.append(
                    {
                        doc_type.doc_id: parent[doc_type.doc_id],
                        "po": rng.choice([parent["po"]] * 9 + [None]),
                        "line_no": line_no,
                        doc_type.quantity: rng.choice(
                            [1, 1, 1, 1, 2, 2, "0.125", 0, -1, None]
                        ),
                        "bo_qty": rng.choice([None, None, 0, 1, -1]),
                        "product_code": rng.choice(CODES),
                        "description": rng.choice(
                            [*TEXTS, *[" ".join(rng.sample(WORDS, 8))] * 9]
                        ),
                        doc_type.list_price: rng.choice([20, 20, 20, 25, 0, None]),
                        "discount_pct": rng.choice([50, 50, "33.333", None]),
                        "net_price": rng.choice(
                            [10] * 9 + ["11.5", "11.5001", "10.005", 0, None]
                        ),
                        "extension": rng.choice(
                            [10, 10, 20, "10.01", "10.02", 0, 0, -10, None]
                        ),
                    }
                )
        line_ids = rng.sample(range(10 * len(lines)), len(lines))
        tables[doc_type.lines.name] = [
            {**line, doc_type.line_id: n} for line, n in zip(lines, line_ids)
        ]
    return tables


def _random_statement_line(rng, line_id):
    return {
        "statement_line_id": line_id,
        "vendor": rng.choice(VENDORS),
        "statement_no": rng.choice(["A", "A", "B", "B ", "", None]),
        "statement_date": _random_date(rng),
        "po": rng.choice([*POS, *POS[:24], None]),
        "invoice_no": rng.choice([None, None, f"I{2 * rng.randrange(240)}"]),
        "amount": rng.choice(AMOUNTS),
        "received_at": _random_timestamp(rng),
    }


def _random_delete_request(rng, request_id):
    doc_type = rng.choice(["invoice", "oa"])
    doc_no = rng.choice([_random_doc_number(rng, doc_type)] * 8 + [None, " I2"])
    return {
        "request_id": request_id,
        "vendor": "ACME",
        "doc_type": doc_type,
        "doc_no": doc_no,
    }


def _random_doc_number(rng, doc_type):
    return f"{'I' if doc_type == 'invoice' else 'S'}{rng.randrange(70)}"


def _random_raw_value(rng, field, error_rate):
    is_invalid = rng.random() < error_rate
    if field.data_type == TEXT_TYPE:
        return rng.choice([{"remitTo": BANK_MARKER}, []] if is_invalid else VALID_TEXTS)
    if field.data_type == DATE_TYPE:
        return rng.choice(INVALID_DATES if is_invalid else DATES)
    if field.data_type == LINE_NUMBER_TYPE and not is_invalid:
        return rng.choice(["1", 2, "2.0", "2.5", "3.5", "#900", "", None])
    valid_values = VALID_NUMBERS if field.name != "discount_pct" else ["61.5%", 50]
    return rng.choice(INVALID_NUMBERS if is_invalid else valid_values * 4 + BLANKS)


def _random_document(rng, doc_type):
    error_rate = rng.choice([0, 0, 0, 0.05])
    document = {"vendor": {"name": "Acme"}, 'odd "key"': {"sum[0] due?": "12.345"}}
    for field in doc_type.summary.mapped:
        parent_key, child_key = field.path.split(".")
        if rng.random() < 0.97:
            document.setdefault(parent_key, {})[child_key] = _random_raw_value(
                rng, field, error_rate
            )
    if rng.random() < 0.9:
        document["invoice"] |= {
            "invoiceNo": _random_doc_number(rng, doc_type.name),
            "poNo": rng.choice(POS),
        }
    lines = [
        {
            field.path: _random_raw_value(rng, field, error_rate)
            for field in doc_type.lines.mapped
        }
        | {"item": {"it's": "MAPPED"}}
        for _ in range(rng.randrange(6))
    ]
    document["lineItems"] = rng.choice(
        [lines] * 24
        + [None, {}, "", "see attached", {"a": 1}, 0, [*lines, None], [[]], [{}, {}]]
    )
    if rng.random() < 0.3:
        document["order"] = {"rows": document.pop("lineItems")}
    if rng.random() < 0.3:
        rng.choice([document, document["vendor"], *lines])["bankingInformation"] = {
            "no": BANK_MARKER
        }
    return document


def _answers(rng):
    rows = []
    for n in range(320):
        doc_type = rng.choice(DOCUMENT_TYPES)
        json_bytes = json.dumps(
            _random_document(rng, doc_type), ensure_ascii=rng.random() < 0.5
        ).encode()
        payload = rng.choice(
            [json_bytes] * 20 + [b"\xef\xbb\xbf" + json_bytes, json_bytes[:-9], None]
        )
        payload = (
            EDGE_CASE_PAYLOADS[n - 1] if 0 < n <= len(EDGE_CASE_PAYLOADS) else payload
        )
        content = rng.choice([pdf(payload or b"")] * 3 + [bytes([rng.randrange(9)])])
        rows.append(
            call(
                n,
                payload,
                vendor=rng.choice(VENDORS),
                doc_type=doc_type.name,
                source_file=rng.choice(["10", "2", "B", "a", "Ａ", "\U0001f4c4"])
                + ".pdf",
                content_sha256=hashlib.sha256(content).hexdigest(),
                parsed_at=NEW_YEAR
                + timedelta(
                    days=rng.choice([1, 31, 45, 59, 70]), microseconds=-rng.randrange(2)
                ),
                wait_seconds=rng.choice([1, 5, None]),
                parser_error=rng.choice([None] * 25 + ["job failed"]),
            )
        )
    return rows


def _random_files(rng, responses):
    files = {}
    for row in responses[:150]:
        folder = rng.choice(
            [f"{row['doc_type']}s"] * 12 + ["Invoices", "oas/old", "quotes"]
        )
        vendor = rng.choice(["acme"] * 9 + ["Acme", "étoile", ""])
        name_template = rng.choice(
            ["{}.pdf"] * 5 + ["._{}.PDF", "_{} 50% #1.pdf", "{}.txt", "{}.pdf\n"]
        )
        valid_pdf = pdf(row["payload"] or b"")
        content = rng.choice(
            [valid_pdf] * 12
            + [b"", valid_pdf[:-20], valid_pdf[1:], b"%PDF-\nstream\nendstream"]
        )
        files[f"data/{vendor}/{folder}/{name_template.format(rng.randrange(200))}"] = (
            content
        )
    return [
        {"file_path": p, "modified_at": _random_timestamp(rng), "content": c}
        for p, c in files.items()
    ]
