import random
import re

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_corpus
from tests.support import assert_rows_equal


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def all_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, all_close_pairs(distinct_fingerprints, 3)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp]
        ]
        component_id = min((i for i in member_ids if i is not None), default=None)
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{fp:016x}",
            "component_id": component_id,
            "group_size": len(member_ids),
        }


def test_report_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.simhash_dedup(spark, corpus), brute_force(read_corpus(corpus))
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "parts"),
    [(3, 2048, None), (3, 7, 1), (3, 5, 3), (2, 50, 8), (6, 40, 2)],
)
def test_tiling_preserves_connected_components(spark, radius, tile_size, parts):
    rng, fingerprints = random.Random(0), set()
    for fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(12):
            fingerprints.add(fp - (fp >> 63 << 64))
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, tile_size, parts
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, all_close_pairs(fingerprints, radius)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = {1 << a | 1 << b for a in range(60) for b in range(60)}
    edges = find_near_duplicate_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint"), 3
    ).collect()
    assert (
        len(edges) < 4 * len(fingerprints)
        and find_connected_components(fingerprints, edges)[1] == fingerprints
    )


def test_keeps_one_row_per_group_for_edge_cases_and_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{prose(7, 3000)} page {i}") for i in range(20)),
    ]
    expected = list(brute_force(rows))
    docs = documents(spark, rows)
    assert_rows_equal(
        near_duplicates(docs).select("doc_id", "component_id", "group_size"), expected
    )
    retained_ids = [row.doc_id for row in drop_near_duplicates(docs).collect()]
    assert len(retained_ids) == round(sum(1 / row["group_size"] for row in expected))
    assert (
        [i for i in retained_ids if i and i >= 100] == [100]
        and retained_ids.count(50) == 2
        and retained_ids.count(None) == 1
    )
