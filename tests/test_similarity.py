"""Tests for similarity search against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.operators import similarity
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.plans import billing, insights
from tests.support import run_sql


def jaccard(a, b):
    return len(a & b) / len(a | b)


def find_similar_pairs(sets):
    keys = list(sets)
    tokens = list(set().union(*sets.values()))
    membership = np.array(
        [[token in sets[key] for token in tokens] for key in keys], np.float32
    )
    overlap = membership @ membership.T
    sizes = membership.sum(axis=1)
    is_similar = 5 * overlap >= 4 * (sizes[:, None] + sizes - overlap)
    return [(keys[a], keys[b]) for a, b in zip(*np.nonzero(is_similar))]


def check(matches, sets, eligible):
    """Assert that ``matches``, a mapping of id to (matched id, similarity), is correct and complete."""
    for key, (other, score) in matches.items():
        assert eligible(key, other)
        assert score == jaccard(sets[key], sets[other]) >= 0.8
    expected_pairs = [(a, b) for a, b in find_similar_pairs(sets) if eligible(a, b)]
    assert expected_pairs
    assert set(matches) == {key for key, _ in expected_pairs}


def test_near_duplicate_invoices(spark, sample):
    sets = defaultdict(set)
    for row in run_sql(
        sample, "FROM invoice_line_items JOIN invoice_summary USING (invoice_id)"
    ):
        item = (row["product_code"], row["ship_qty"], row["net_price"])
        if None not in item and row["ship_qty"] > 0:
            sets[row["vendor"], row["invoice_id"]].add(item)
    matches = {
        (row.vendor, row.invoice_id): (
            (row.vendor, row.earlier_invoice_id),
            row.similarity,
        )
        for row in billing.near_duplicate_invoices(spark, sample).collect()
    }
    filtered_sets = {key: items for key, items in sets.items() if len(items) >= 4}
    check(
        matches,
        filtered_sets,
        lambda key, other: key[0] == other[0] and other[1] < key[1],
    )


def test_similar_products(spark, source):
    description_counts = defaultdict(Counter)
    for row in run_sql(
        source, "FROM oa_line_items JOIN oa_summary USING (oa_id) WHERE net_price > 0"
    ):
        if row["product_code"] and row["description"]:
            description_counts[row["vendor"], row["product_code"]][
                row["description"]
            ] += 1
    sets = {
        product: set(
            re.findall(
                r"[^\W_]+", min(counts, key=lambda text: (-counts[text], text)).lower()
            )
        )
        for product, counts in description_counts.items()
    }
    matches = {
        (row.vendor, row.product_code): (
            (row.other_vendor, row.other_code),
            row.similarity,
        )
        for row in insights.similar_products(spark, source).collect()
    }
    filtered_sets = {
        product: words for product, words in sets.items() if len(words) >= 3
    }
    check(matches, filtered_sets, lambda key, other: key[0] != other[0])


@pytest.mark.parametrize(
    ("condition", "eligible"),
    [
        ("other_owner < owner", lambda key, other: other[0] < key[0]),
        ("other_owner != owner", lambda key, other: key[0] != other[0]),
    ],
)
def test_sets_near_similarity_threshold_match_brute_force(spark, condition, eligible):
    rng, sets = random.Random(4), {}
    for size in [4, 5, 8, 9, 10, 12, 13, 14, 15, 16, 20, 40, 300]:
        base = rng.sample(range(10**6), size)
        for _ in range(25):
            num_removed = rng.randrange(size // 5 + 2)
            extra = rng.sample(range(-1000, 0), rng.randrange(num_removed + 1))
            sets[rng.choice([0, 0, 0, 0, 1, 2]), len(sets)] = {
                *rng.sample(base, size - num_removed),
                *extra,
            }
    tokens_df = spark.createDataFrame(
        [(key, list(items)) for key, items in sets.items()],
        "id struct<owner: int, n: int>, items array<int>",
    ).selectExpr("id", "id.owner", "transform(items, item -> xxhash64(item)) AS tokens")
    rows = find_similar_sets(tokens_df, condition, portion=2).collect()
    matches = {tuple(row.id): (tuple(row.other), row.similarity) for row in rows}
    assert len(matches) == len(rows)
    check(matches, sets, eligible)


@pytest.fixture
def candidates(monkeypatch):
    counts, original_verify = [], similarity._verified

    def counting_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity, "_verified", counting_verify)
    return counts


def test_small_vocabulary_finds_all_matches_with_few_candidates(spark, candidates):
    rng = random.Random(0)
    sets = {
        n: set(rng.sample(range(300), 20 if n < 2000 else 28 + n % 45))
        for n in range(2090)
    }
    sets |= {
        n + 200: set(rng.sample(sorted(sets[n]), -(-4 * len(sets[n]) // 5)))
        for n in range(1980, 2090)
    }
    items_df = spark.createDataFrame(
        [(n, list(items)) for n, items in sets.items()], "id int, items array<int>"
    )
    df = items_df.selectExpr(
        "id", "id AS owner", "transform(items, item -> xxhash64(item)) AS tokens"
    )
    matches = {
        row.id: (row.other, row.similarity)
        for row in find_similar_sets(df, "other_owner < owner").collect()
    }
    check(matches, sets, lambda key, other: other < key)
    assert sum(candidates) < 0.01 * len(sets) ** 2 / 2


@pytest.mark.parametrize(("common", "with_partner"), [(16, 0), (18, 99_999)])
def test_many_sets_with_shared_tokens_generate_few_candidates(
    spark, candidates, common, with_partner
):
    tokens_expr = f"transform(sequence(1, 20), item -> xxhash64(item, if(item <= {common}, -1, id))) AS tokens"
    tokens_df = spark.range(100_000).selectExpr("id", "id AS owner", tokens_expr)
    assert find_similar_sets(tokens_df, "other_owner < owner").count() == with_partner
    assert sum(candidates) <= 2 * 100_000
