import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.bpe import encode_and_decode
from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.jaccard import jaccard_components
from tallyhouse.llm.packing import chunk_documents, pack_documents
from tallyhouse.llm.personal_data import sanitise
from tallyhouse.llm.quality_classifier import score_quality, train_quality_model
from tallyhouse.llm.quality_rules import judge_quality
from tallyhouse.llm.secret_scan import find_secrets
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import MemoryLimits
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.workspace import scratch_folder
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    documents,
    prose,
    write_corpus,
)
from tests.llm.test_packing import count_valid_sequences, expected_pieces
from tests.support import assert_rows_equal, collect_rows


def through_files(docs):
    output_dir = scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir)
    return read_token_files(docs.sparkSession, output_dir)


def make_parity_labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS label")


OPERATORS = {
    "secrets": find_secrets,
    "quality_rules": judge_quality,
    "packing": lambda docs: pack_documents(docs).where("piece = 0"),
    "exact_dedup": exact_duplicates,
    "token_files": through_files,
    "simhash": near_duplicates,
    "bpe": encode_and_decode,
    "quality_classifier": lambda docs: score_quality(
        docs, train_quality_model(docs, make_parity_labels(docs))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_parity_labels(docs))
    ),
    "personal_data": sanitise,
    "jaccard": jaccard_components,
}


def with_clashing_columns(docs):
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def as_json(rows, columns):
    return collect_rows(rows.select(F.to_json(F.struct(*columns)).alias("row")))


def test_pipeline_applies_all_stages(spark, tmp_path):
    long_text = prose(3, 4000)
    rows = [
        (0, prose(0)),
        (1, "too short"),
        (2, "spam " * 500),
        (3, long_text),
        (4, f"{long_text} indeed"),
        (5, prose(5).upper()),
        (6, prose(5)),
        # Fake credential for testing.
        (7, f"{prose(7)} password = hunter2hunter2"),
        (8, None),
    ]
    packed_rows = collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, rows)))
    expected_docs = [
        rows[0],
        rows[3],
        rows[6],
        (7, f"{prose(7)} password = [REDACTED]"),
    ]
    assert_rows_equal(
        packed_rows,
        expected_pieces(expected_docs),
        ignoring=["sequence_id", "offset", "ids"],
    )
    assert count_valid_sequences(packed_rows) == -(
        -sum(row["length"] for row in packed_rows) // 2048
    )


def test_chunking_is_independent_of_memory_limits(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert_rows_equal(
        chunk_documents(docs, memory=MemoryLimits(portion_bytes=100, fragments=8)),
        collect_rows(chunk_documents(docs)),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_edge_case_regardless_of_extra_columns(
    spark, name
):
    docs = documents(spark, EDGE_CASE_ROWS)
    baseline_df = OPERATORS[name](docs)
    expected = as_json(baseline_df, baseline_df.columns)
    assert len(expected) == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        as_json(OPERATORS[name](with_clashing_columns(docs)), baseline_df.columns),
        expected,
    )
    empty_df = OPERATORS[name](documents(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_column_collisions_and_empty_input(spark, name, stage):
    expected_counts = {
        "quality_rules": 7,
        "exact_dedup": 15,
        "simhash_dedup": 14,
        "secret_scan": len(EDGE_CASE_ROWS),
    }
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, "")
    actual = collect_rows(result)
    if name in expected_counts:
        assert result.dtypes == docs.dtypes and len(actual) == expected_counts[name]
        assert all(row in collect_rows(docs) for row in actual[:2])
        assert {row[column] for row in actual for column in CLASHING_NAMES} == {"mine"}
    else:
        assert_rows_equal(
            actual,
            expected_pieces(EDGE_CASE_ROWS),
            ignoring=["sequence_id", "offset", "ids"],
        )
    empty_df = stage(spark, docs.limit(0), "")
    assert empty_df.dtypes == result.dtypes and empty_df.count() == 0
