import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import (
    SimilarityConfig,
    bitmap,
    pairwise_hamming_distances,
    jaccard_components,
    find_jaccard_pairs,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_corpus
from tests.llm.test_simhash import find_connected_components
from tests.support import assert_rows_equal


def shingles(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def brute_force(rows, rule=SimilarityConfig()):
    shingle_sets = [shingles(text, rule.words) for _, text in rows]

    def is_similar(a, b):
        n_shared = len(a & b)
        return n_shared and 100 * n_shared >= rule.percent * (
            len(a) + len(b) - n_shared
        )

    indices = range(len(rows))
    components = find_connected_components(
        indices,
        [
            (i, j)
            for i, j in combinations(indices, 2)
            if is_similar(shingle_sets[i], shingle_sets[j])
        ],
    )
    for index, (doc_id, _) in enumerate(rows):
        component_id = min(
            {rows[other][0] for other in components[index]} - {None}, default=None
        )
        n_shingles = len(shingle_sets[index])
        yield {
            "doc_id": doc_id,
            "n_shingles": n_shingles,
            "component_id": component_id,
            "group_size": len(components[index]),
        }


def find_all_links(rows, rule):
    def is_similar(a, b):
        return not a.isdisjoint(b) and 100 * len(a & b) >= rule.percent * len(a | b)

    doc_shingles = [
        (doc_id, frozenset(shingles(text, rule.words))) for doc_id, text in rows
    ]
    class_ids = {
        shingle_set: min(
            {i for i, other in doc_shingles if other == shingle_set} - {None},
            default=None,
        )
        for _, shingle_set in doc_shingles
        if shingle_set
    }
    members = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "class_id": class_ids.get(shingle_set, doc_id),
            "n_links": sum(is_similar(shingle_set, other) for _, other in doc_shingles)
            - bool(shingle_set),
        }
        for doc_id, shingle_set in doc_shingles
    ]
    sorted_sets = sorted(
        class_ids,
        key=lambda shingle_set: (
            class_ids[shingle_set] is None,
            class_ids[shingle_set],
        ),
    )
    links = [
        {
            "class_id": class_ids[a],
            "other_id": class_ids[b],
            "n_shared": len(a & b),
            "n_union": len(a | b),
        }
        for a, b in combinations(sorted_sets, 2)
        if is_similar(a, b)
    ]
    return members, links


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"]
    return words


@pytest.fixture
def compared(monkeypatch):
    """Count the tile pairs compared and the shingle set pairs intersected."""
    counts = {"tiles": 0, "sets": 0}
    tile_pairs = jaccard.tile_pairs
    overlaps = jaccard._overlaps

    def record_count(name, rows):
        counts[name] += rows.count()
        return rows

    monkeypatch.setattr(
        jaccard, "tile_pairs", lambda *args: record_count("tiles", tile_pairs(*args))
    )
    monkeypatch.setattr(
        jaccard,
        "_overlaps",
        lambda pairs_df, *args: overlaps(record_count("sets", pairs_df), *args),
    )
    return counts


def test_report_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.jaccard_join(spark, corpus), brute_force(read_corpus(corpus))
    )


@pytest.mark.parametrize(
    ("rule", "tile_sets"),
    [(SimilarityConfig(), 1024), (SimilarityConfig(), 3), (SimilarityConfig(2, 30), 8)],
)
def test_components_match_brute_force_for_chains_near_threshold(
    spark, as_if_large, rule, tile_sets
):
    rng, texts = random.Random(tile_sets), []
    for length in [6, 9, 14, 30, 50, 52, 65, 130, 260]:
        variants = [prose(length, length).split()]
        for _ in range(40):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(1, 1 + length // 40)
                )
            )
        texts += map(" ".join, variants)
    rows = [*EDGE_CASE_ROWS, *enumerate(rng.sample(texts, len(texts)), start=100)]
    assert_rows_equal(
        jaccard_components(documents(spark, rows), rule, tile_sets),
        brute_force(rows, rule),
    )


@pytest.mark.parametrize(
    ("rule", "tile_sets"), [(SimilarityConfig(), 1024), (SimilarityConfig(2, 50), 3)]
)
def test_all_similar_pairs_are_listed_and_counted(spark, rule, tile_sets):
    rng, texts = random.Random(tile_sets), []
    for length in [9, 50, 65, 260]:
        variants = [prose(length, length).split()]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 60)
                )
            )
        texts += map(" ".join, variants)
    rows = [*EDGE_CASE_ROWS, *enumerate(rng.sample(texts, len(texts)), start=100)]
    result = find_jaccard_pairs(
        documents(spark, rows).selectExpr("*", "1 AS node", "2 AS n_links"),
        rule,
        tile_sets,
    )
    expected_members, expected_links = find_all_links(rows, rule)
    assert len(expected_links) > 40
    assert_rows_equal(result.members, expected_members)
    assert_rows_equal(result.links, expected_links)


def test_exact_duplicates_are_counted_without_pairwise_comparison(spark, compared):
    result = find_jaccard_pairs(
        documents(spark, [(i, prose(0, 100) + " more" * (i % 2)) for i in range(3000)])
    )
    assert result.members.select("class_id", "n_links").distinct().sort(
        "class_id"
    ).collect() == [(0, 2999), (1, 2999)]
    assert result.links.count() == compared["sets"] == 1


def test_empty_input_returns_no_members_or_links(spark):
    assert all(df.isEmpty() for df in find_jaccard_pairs(documents(spark, [])))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = list(
        enumerate(
            [
                make_text("a", 100),
                make_text("A", 80),
                make_text("b", 100),
                make_text("b", 79),
                make_text("c", 4),
                make_text("c", 5),
            ]
        )
    )
    result = jaccard_components(documents(spark, rows)).sort("doc_id").collect()
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 4]


def test_large_near_duplicate_group_needs_few_comparisons_per_document(spark, compared):
    rng = random.Random(0)
    words = prose(0, 300).split()
    rows = [(i, " ".join(apply_random_edits(rng, words, 2))) for i in range(2000)]
    result_df = jaccard_components(documents(spark, rows), tile_sets=16)
    assert result_df.select("component_id", "group_size").distinct().collect() == [
        (0, 2000)
    ]
    assert compared["sets"] < 8 * len(rows) and compared["tiles"] < 10 * len(rows) / 16


def test_bitmap_filter_prunes_pairs_that_only_share_a_passage(spark, compared):
    rows = [(i, f"{prose('shared', 150)} {prose(i, 60)}") for i in range(300)]
    assert jaccard_components(documents(spark, rows)).where("group_size > 1").isEmpty()
    assert compared["tiles"] > 0 and compared["sets"] == 0


HASHES = st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=80)


@given(HASHES, HASHES, HASHES)
def test_hamming_distance_never_exceeds_symmetric_difference(shared, left, right):
    hash_sets = [shared | left, shared | right]
    left_bitmaps, right_bitmaps = (
        [np.frombuffer(bitmap(np.array(sorted(s), np.uint64)), np.uint64)]
        for s in hash_sets
    )
    assert pairwise_hamming_distances(left_bitmaps, right_bitmaps).item() <= len(
        hash_sets[0] ^ hash_sets[1]
    )


@given(st.integers(1, 10**8), st.sampled_from([1, 50, 80, 99]))
def test_compatible_set_sizes_are_at_most_one_band_apart(size, percent):
    rule = SimilarityConfig(percent=percent)
    assert rule.band(size * 100 // percent) - rule.band(size) <= 1
