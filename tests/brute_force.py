"""Plain Python reference implementation of the load rules, applied file by file to verify the Spark jobs."""

import json
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation

from tallyhouse import model
from tests.support import read_rows

DOCUMENT_TYPES_BY_NAME = {doc_type.name: doc_type for doc_type in model.DOCUMENT_TYPES}
ABSENT = object()
MISSING, BAD = ("missing", None), ("bad", None)


def read_distinct_calls(source):
    return list(
        {row["parse_id"]: row for row in read_rows(source, model.PARSED_FILES)}.values()
    )


def decode(row):
    """Decode the row's payload and return the status and parsed JSON value."""

    def reject_constant(constant):
        raise ValueError(constant)

    if row.get("parser_error") is not None or row["payload"] is None:
        return "parser_failed", ABSENT
    try:
        text = row["payload"].decode().removeprefix("﻿")
        return "ok", json.loads(
            text, parse_float=Decimal, parse_constant=reject_constant
        )
    except UnicodeDecodeError:
        return "bad_utf8", ABSENT
    except ValueError:
        return "bad_json", ABSENT


def read_object_responses(source):
    decoded = ((row, decode(row)[1]) for row in read_distinct_calls(source))
    return [(row, root) for row, root in decoded if isinstance(root, dict)]


def iter_leaves(node, path=()):
    """Yield (path, value) for every scalar, where the path is a tuple of keys and array indexes."""
    if isinstance(node, (dict, list)):
        for segment, child in (
            node.items() if isinstance(node, dict) else enumerate(node)
        ):
            yield from iter_leaves(child, (*path, segment))
    else:
        yield path, node


def key_path(path):
    return "".join(
        "[]" if isinstance(segment, int) else f".{segment}" for segment in path
    )[1:]


def resolve_key_path(node, dotted_path):
    key, separator, rest = dotted_path.partition(".")
    child = node.get(key, ABSENT) if isinstance(node, dict) else ABSENT
    return resolve_key_path(child, rest) if separator else child


def clean(raw, column, in_header=True):
    """Convert a raw JSON value to the column's type and return (state, value)."""
    if column.data_type == model.DATE_TYPE:
        return _clean_date(raw)
    if isinstance(raw, (dict, list)):
        return BAD
    if raw is ABSENT or raw is None or (raw == "" and in_header):
        return "missing", column.default
    if column.data_type != model.TEXT_TYPE:
        return _clean_number(raw, column.data_type)
    return "ok", json.dumps(raw) if isinstance(raw, bool) else str(raw)


def _clean_date(raw):
    parts = raw.strip().replace("/", "-").split("-") if isinstance(raw, str) else []
    if [len(part) for part in parts] != [4, 2, 2] or set("".join(parts)) - set(
        "0123456789"
    ):
        return MISSING
    try:
        return "ok", date(*map(int, parts))
    except ValueError:
        return BAD


def _clean_number(raw, data_type):
    if isinstance(raw, str):
        raw = "".join(character for character in raw if character in "0123456789.-")
    if isinstance(raw, bool) or raw in ("", "-", "."):
        return MISSING
    try:
        if data_type == model.LINE_NUMBER_TYPE:
            integer = int(Decimal(raw).quantize(1, ROUND_HALF_EVEN))
            return ("ok", integer) if -(2**31) <= integer < 2**31 else BAD
        precision, scale = map(int, data_type[8:-1].split(","))
        rounded = Decimal(raw).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return ("ok", rounded) if abs(rounded) < 10 ** (precision - scale) else BAD
    except InvalidOperation:
        return BAD


@dataclass
class CleanedFile:
    """A parsed file and its cleaned fields. Non-object line items appear as None in ``items``."""

    row: dict
    readable: bool
    header: dict
    items: list
    bad_list: bool
    status: str | None = field(default=None)
    reason: str | None = field(default=None)

    @property
    def kind(self):
        return DOCUMENT_TYPES_BY_NAME[self.row["doc_type"]]

    @property
    def key(self):
        return (
            self.row["doc_type"],
            self.row["vendor"],
            self.header[self.kind.number][1],
        )

    @property
    def missing(self):
        return [
            name
            for name in (self.kind.number, "po", "total")
            if self.header[name] == MISSING
        ]

    @property
    def line_faults(self):
        """Invalid column names, keyed by line position."""
        invalid_columns = {
            position: (
                ["lines"]
                if item is None
                else [n for n, result in item.items() if result == BAD]
            )
            for position, item in enumerate(self.items, start=1)
        }
        return {position: names for position, names in invalid_columns.items() if names}

    @property
    def verdict(self):
        checks = {
            "unreadable": not self.readable,
            "bad_total": self.header["total"] == BAD,
            "missing_field": self.missing,
            "bad_header": BAD in self.header.values(),
            "bad_lines": self.bad_list or self.line_faults,
        }
        return next((name for name, failed in checks.items() if failed), "valid")

    @property
    def all_lines(self):
        return [
            {"line_pos": position, **{name: value for name, (_, value) in item.items()}}
            for position, item in enumerate(self.items, start=1)
            if item is not None
        ]

    @property
    def lines(self):
        deduplicated = {}
        for line in self.all_lines:
            deduplicated.setdefault(
                (line["line_no"], line["line_no"] is None and line["line_pos"]), line
            )
        return list(deduplicated.values())

    def record(self):
        """Return every field the jobs report for this file, keyed by output column name."""
        lines = self.lines
        is_stored = self.status == "stored"
        prices = [line["net_price"] for line in lines if line["net_price"] is not None]
        return {
            **dict.fromkeys(self.kind.summary.columns),
            **self.row,
            **{name: value for name, (_, value) in self.header.items()},
            "doc_no": self.key[2],
            "doc_date": self.header[self.kind.date][1],
            "status": self.status,
            "reason": self.reason,
            "lines_seen": len(self.items) if is_stored else None,
            "lines_stored": len(lines) if is_stored else None,
            "line_count": len(lines),
            "line_total": sum(line["extension"] or 0 for line in lines),
            "qty_sum": sum(line[self.kind.quantity] or 0 for line in lines),
            "product_count": len({line["product_code"] for line in lines} - {None}),
            "max_net_price": max(prices, default=None),
        }


def read_file(row, mappings=()):
    doc_type, (status, root) = DOCUMENT_TYPES_BY_NAME[row["doc_type"]], decode(row)
    overrides = {
        (mapping["grain"], mapping["target_column"]): mapping["json_path"]
        for mapping in mappings
        if (mapping["vendor"], mapping["doc_type"]) == (row["vendor"], row["doc_type"])
    }

    def clean_fields(node, grain, table):
        return {
            c.name: clean(
                resolve_key_path(node, overrides.get((grain, c.name), c.path)),
                c,
                grain == "header",
            )
            for c in table.mapped
        }

    raw_items = resolve_key_path(
        root, overrides.get(("header", "lines"), model.LINE_ITEMS_PATH)
    )
    items = raw_items if isinstance(raw_items, list) else []
    return CleanedFile(
        row,
        status == "ok",
        clean_fields(root, "header", doc_type.summary),
        [
            (
                clean_fields(item, "line", doc_type.lines)
                if isinstance(item, dict)
                else None
            )
            for item in items
        ],
        not isinstance(raw_items, list) and raw_items not in (ABSENT, {}, ""),
    )


def read_stored_documents(source):
    """Return the stored summaries by business key, each with its line count and line total."""
    stored_docs = {}
    for doc_type in model.DOCUMENT_TYPES:
        by_id = {}
        for row in read_rows(source, doc_type.summary):
            row |= {
                "doc_type": doc_type.name,
                "doc_no": row[doc_type.number],
                "line_count": 0,
                "line_total": 0,
            }
            stored_docs[doc_type.name, row["vendor"], row[doc_type.number]] = by_id[
                row[doc_type.doc_id]
            ] = row
        for line in read_rows(source, doc_type.lines):
            if parent := by_id.get(line[doc_type.doc_id]):
                parent["line_count"] += 1
                parent["line_total"] += line["extension"] or 0
    return stored_docs


def load(rows, stored_docs, order=("source_file", "parse_id"), mappings=()):
    """Process the files in order, inserting new valid documents into ``stored_docs``. Return all files."""
    files = [
        read_file(row, mappings)
        for row in sorted(rows, key=lambda r: [r[c] for c in order])
    ]
    for file in files:
        verdict = file.verdict
        if verdict in ("valid", "bad_lines") and file.key in stored_docs:
            file.status, file.reason = "duplicate", "known_key"
        elif verdict == "valid":
            file.status = "stored"
            stored_docs[file.key] = file.record()
        else:
            file.status, file.reason = (
                "skipped" if verdict == "missing_field" else "error"
            ), verdict
    return files


def load_source(source, **options):
    return load(read_distinct_calls(source), read_stored_documents(source), **options)


def added(files):
    return [file.record() for file in files if file.status == "stored"]


def read_drop_files(source):
    """Return the document rows in ``drop_files``, each with its embedded response payload."""
    documents = []
    for row in read_rows(source, model.DROP_FILES):
        match row["file_path"].split("/"):
            case ["data", vendor, "invoices" | "oas" as folder, name]:
                content = row["content"]
                start = content.find(b"\nstream\n") + 8
                stop = content.rfind(b"\nendstream")
                is_well_formed = content[:5] == b"%PDF-" and 8 <= start <= stop
                row |= {
                    "vendor": vendor.upper(),
                    "doc_type": folder[:-1],
                    "source_file": name,
                }
                if vendor and name.lower().endswith(".pdf"):
                    documents.append(
                        row
                        | {"payload": content[start:stop] if is_well_formed else None}
                    )
    return documents
