import re
from collections import defaultdict

import duckdb
import pytest

from tallyhouse.llm import exact_dedup, queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tallyhouse.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return list(groups.values())


@pytest.fixture
def written(monkeypatch):
    """Capture the intermediate DataFrames that the operator materializes."""
    materialized_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda rows: materialized_dfs.append(rows) or materialize(rows),
    )
    return materialized_dfs


def test_report_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DEDUP_SQL).to_arrow_table().to_pylist()
    assert_rows_equal(queries.exact_dedup(spark, corpus), expected)


@pytest.mark.parametrize(
    ("keep", "pick", "ranges"),
    [("smallest", min, 1), ("smallest", min, 37), ("largest", max, 7)],
)
def test_duplicate_groups_are_independent_of_range_boundaries(
    spark, keep, pick, ranges
):
    prefix = prose(0, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + i, f"{prefix}{i % 7 % 5}".upper() if i % 2 else f"{prefix}{i % 5}")
            for i in range(150)
        ),
    ]
    result = exact_duplicates(documents(spark, rows), keep, ranges).collect()

    groups = [
        (pick((i for i in ids if i is not None), default=None), ids)
        for ids in group_duplicates(rows)
    ]
    expected = [
        {"doc_id": i, "keep_id": keep_id, "group_size": len(ids)}
        for keep_id, ids in groups
        for i in ids
    ]
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert_rows_equal(
        [{"id": row.doc_id} for row in result if row.kept],
        ({"id": keep_id} for keep_id, _ in groups),
    )


def test_keeps_one_row_per_group_even_with_identical_rows(spark):
    deduplicated = [
        (row.doc_id, row.text)
        for row in drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS * 2)).collect()
    ]
    assert (
        len(deduplicated)
        == len(group_duplicates(deduplicated))
        == len(group_duplicates(EDGE_CASE_ROWS))
    )
    assert {(0, None), (4, "Two Words"), (-7, prose(52)), (None, prose(53))} <= set(
        deduplicated
    )


def test_skewed_group_is_split_across_ranges_without_python_udfs(spark, written):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'copy', string(id)) AS text"
    )
    result_df = exact_duplicates(docs_df, ranges=10)
    assert result_df.where("group_size = 15000 AND keep_id = 0").count() == 15_000
    assert (
        max(row["count"] for row in written[-1].groupBy("_slice").count().collect())
        < 6000
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written, result_df]
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
