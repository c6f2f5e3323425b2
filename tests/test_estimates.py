"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallyhouse import model
from tallyhouse.plans import insights
from tests.brute_force import read_stored_documents
from tests.support import run_sql

BILLED_LINES_FROM_CLAUSE = "FROM invoice_summary JOIN (SELECT * EXCLUDE (po) FROM invoice_line_items) USING (invoice_id)"


@pytest.fixture(params=["large", "awkward"])
def large_or_awkward(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_error_bound(spark, large_or_awkward):
    groups = defaultdict(list)
    for row in run_sql(large_or_awkward, BILLED_LINES_FROM_CLAUSE):
        year = f"{row['invoice_date'].year:04d}" if row["invoice_date"] else "undated"
        for period in (year, "all"):
            groups[row["vendor"], period].append(row)
    for row in insights.approx_distinct_counts(spark, large_or_awkward).collect():
        lines = groups.pop((row.vendor, row.period))
        assert row.line_count == len(lines)
        for estimate, column in (
            (row.approx_pos, "po"),
            (row.approx_products, "product_code"),
        ):
            exact_count = len({line[column] for line in lines} - {None})
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
    assert not groups


def test_approx_amount_quantiles_are_within_rank_error_bound(spark, large_or_awkward):
    groups = defaultdict(list)
    for row in run_sql(
        large_or_awkward, f"{BILLED_LINES_FROM_CLAUSE} WHERE extension IS NOT NULL"
    ):
        groups[row["vendor"], row["currency"]].append(row["extension"])
    for row in insights.approx_amount_quantiles(spark, large_or_awkward).collect():
        amounts = sorted(groups.pop((row.vendor, row.currency)))
        n = len(amounts)
        assert (row.line_count, row.min_amount, row.max_amount) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(abs(rank - quantile * n) <= n / 200 + 1 for rank in ranks)
    assert not groups
