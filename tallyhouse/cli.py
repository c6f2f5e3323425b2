"""Run a built-in job from the command line, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from tallyhouse.model import DOCUMENT_TYPES, DocumentType
from tallyhouse.plans.catalog import discover_jobs
from tallyhouse.session import get_session


def json_file(path: str) -> dict[str, str]:
    """Load a mapping from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def document_types(names: str) -> list[DocumentType]:
    types_by_name = {doc_type.name: doc_type for doc_type in DOCUMENT_TYPES}
    if not set(names.split(",")) <= set(types_by_name):
        raise argparse.ArgumentTypeError(f"choose from {', '.join(types_by_name)}")
    return [types_by_name[name] for name in names.split(",")]


# Converter and help text for options whose type cannot be inferred from the default value.
OPTIONS = {
    "output": (
        str,
        "table store to write to (default: a new folder in spark.checkpoint.dir)",
    ),
    "tree": (
        str,
        "folder holding data/<vendor>/<invoices|oas>, instead of the drop_files table",
    ),
    "manifest": (
        str,
        "Parquet table with the file_path of each file in the tree, instead of listing it",
    ),
    "parser": (
        pkgutil.resolve_name,
        "module:function that turns a file's bytes into JSON bytes",
    ),
    "receiver": (
        pkgutil.resolve_name,
        "module:function that books one invoice and returns a receipt",
    ),
    "kinds": (document_types, "invoice, oa, or both with a comma between"),
    "mappings": (str, "Parquet table of vendors' own field paths"),
    "cutoffs": (
        lambda dates: dates.split(",") if dates else [],
        "days, as yyyy-mm-dd with commas between",
    ),
    "pos": (
        lambda po_numbers: po_numbers.split(","),
        "purchase orders with commas between, instead of the po_requests table",
    ),
    "max_calls": (int, "parser or receiver calls at a time"),
    "url": (str, "JDBC URL of the database"),
    "properties": (
        json_file,
        "JSON file of JDBC properties, such as user and password",
    ),
    "line_columns": (json_file, "JSON file from stored to exported column names"),
    "header_columns": (json_file, "JSON file from stored to exported column names"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder of Parquet tables, or a table store"
        )
        subparser.add_argument(
            "--save", help="new folder for the result (default: print the top)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default_spec = (type(parameter.default), f"default: {parameter.default}")
            converter, help_text = OPTIONS.get(parameter.name, default_spec)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converter,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(get_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
