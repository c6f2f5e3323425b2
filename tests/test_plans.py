"""Check the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.model import FIELD_MAPPINGS, PARSED_FILES
from tallyhouse.operators.documents import validate_documents
from tallyhouse.plans import answers, insights, intake, loads, matching
from tallyhouse.plans.inputs import (
    READERS_PER_SPLIT_CONF,
    read_parser_responses,
    get_pending_files,
)
from tallyhouse.sources.tables import open_tables
from tests.support import answer, assert_rows_equal, pdf, write_file_tree, collect_rows


@pytest.fixture
def plan_of(settings):
    settings(
        {
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("remapped", [False, True])
def test_validation_parses_once_in_jvm_without_shuffling_payloads(
    spark, sample, plan_of, remapped
):
    tables = open_tables(spark, sample)
    mappings_df = tables.read(FIELD_MAPPINGS) if remapped else None
    plan = plan_of(validate_documents(tables.read(PARSED_FILES), mappings=mappings_df))
    assert plan.count("parseJson") == 1
    assert "Exchange hash" not in plan.split("BroadcastExchange")[0]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        answers.decode_payloads,
        answers.clean_numbers,
        answers.payload_key_profile,
        answers.field_coverage_drops,
        answers.misread_amounts,
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, sample, plan_of, job):
    assert plan_of(job(spark, sample)).count("parseJson") == 1


@pytest.fixture
def written_steps(monkeypatch, settings):
    """Record the name and output columns of every physical operator in each Parquet write's plan."""
    settings({"spark.sql.adaptive.enabled": "false"})
    operators = []
    original_write = DataFrameWriter.parquet

    def visit(node):
        operators.append((node.nodeName(), set(node.schema().fieldNames())))
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def record_write(writer, *args, **options):
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return operators


def get_exchange_columns(operators):
    return set().union(*(columns for name, columns in operators if "Exchange" in name))


@pytest.mark.parametrize("job", [loads.ingest_drop_folders, intake.extract_documents])
def test_file_tree_is_listed_once_without_shuffling_content_or_payloads(
    spark, tmp_path, as_if_large, written_steps, job
):
    tree = write_file_tree(
        tmp_path, {f"data/acme/oas/{n}.pdf": pdf(answer(str(n % 3))) for n in range(9)}
    )
    job(spark, tree, tree=tree)
    assert written_steps.count(("MapInArrow", {"folder"})) == 1
    assert "file_path" in get_exchange_columns(written_steps)
    assert not {"content", "payload"} & get_exchange_columns(written_steps)


def test_table_source_shuffles_row_references_instead_of_content(
    spark, awkward, as_if_large, written_steps
):
    loads.ingest_drop_folders(spark, awkward, max_calls=16)
    assert "row_index" in get_exchange_columns(written_steps)
    assert not {"content", "payload"} & get_exchange_columns(written_steps)


def test_manifest_skips_directory_listing_and_catalogs_one_folder_in_parallel(
    spark, tmp_path, written_steps
):
    tree = write_file_tree(
        tmp_path / "tree", {f"data/acme/oas/{n}.pdf": b"" for n in range(400)}
    )
    spark.range(400).selectExpr(
        "'data/acme/oas/' || id || '.pdf' AS file_path"
    ).write.parquet(f"{tmp_path}/manifest")
    catalog_df = get_pending_files(spark, tree, tree, tmp_path / "manifest").catalog
    rows_per_file = [
        row[1] for row in catalog_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 400 and max(rows_per_file) < 100
    assert ("MapInArrow", {"folder"}) not in written_steps


@pytest.mark.parametrize("job", [loads.ingest_invoices, answers.exclude_banking_fields])
def test_raw_payloads_are_not_shuffled_with_few_input_splits(
    spark, awkward, as_if_large, written_steps, job
):
    job(spark, awkward)
    assert "parse_id" in get_exchange_columns(written_steps)
    assert not {"payload", "answer"} & get_exchange_columns(written_steps)


def test_multiple_readers_share_a_split_without_a_shuffle(
    spark, awkward, plan_of, settings
):
    expected = collect_rows(
        validate_documents(read_parser_responses(spark, awkward)).select(
            "parse_id", "verdict"
        )
    )
    settings({READERS_PER_SPLIT_CONF: "3"})
    actual_df = validate_documents(read_parser_responses(spark, awkward)).select(
        "parse_id", "verdict"
    )
    assert plan_of(actual_df).count("parseJson") == 1 and "Exchange" not in plan_of(
        actual_df
    )
    assert actual_df.rdd.getNumPartitions() == 3
    assert_rows_equal(actual_df, expected)


def test_reconcile_totals_uses_one_shuffle_and_prunes_columns(spark, sample, plan_of):
    plan = plan_of(matching.reconcile_totals(spark, sample))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan and "Join" not in plan
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert scanned_columns == [
        ["vendor", "po", "total", "currency"],
        ["vendor", "po", "total"],
    ]


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(insights.top_products(spark, sample))
    )
