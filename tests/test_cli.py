"""Tests for the command-line interface."""

import inspect

import pytest

from tallyhouse.cli import OPTIONS, build_parser, main
from tallyhouse.plans.catalog import discover_jobs
from tests.support import answer, pdf, write_file_tree


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.get_session", lambda: spark)


def test_ingest_and_reconcile_end_to_end(spark, tmp_path, capsys):
    files = {
        "data/acme/invoices/1.pdf": pdf(answer("I1", total="10.05")),
        "data/acme/oas/1.pdf": pdf(answer("S1", total="10.00")),
    }
    input_dir = write_file_tree(tmp_path / "tree", files)
    store_path = str(tmp_path / "store")
    ingest_args = [
        "ingest_drop_folders",
        input_dir,
        "--tree",
        input_dir,
        "--output",
        store_path,
        "--max-calls",
        "2",
    ]
    main(
        [
            *ingest_args,
            "--kinds",
            "oa,invoice",
            "--parser",
            "tallyhouse.sources.parsers:embedded_answer",
        ]
    )
    main(["reconcile_totals", store_path])
    assert "total_mismatch" in capsys.readouterr().out
    main(
        [
            "reconcile_totals",
            store_path,
            "--tolerance",
            "0.05",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().status == "match"


def test_cli_supports_every_job_parameter():
    assert all(name in build_parser().format_help() for name in discover_jobs())
    for job in discover_jobs().values():
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = parameter.default
            assert parameter.name in OPTIONS or type(default)(str(default)) == default
