import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import packing, queries
from tallyhouse.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, library_ids, read_corpus
from tests.support import assert_rows_equal, collect_rows


def expected_pieces(rows, capacity=2048):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            crc = zlib.crc32(ids[start:stop])
            yield {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": stop - start,
                "ids_crc32": crc,
            }


def count_valid_sequences(packed_rows, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequential_best_fit(lengths, capacity=2048):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_pieces_df(spark, lengths):
    return spark.createDataFrame(
        [(i, 0, n) for i, n in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )


def test_report_packs_all_pieces_efficiently(spark, corpus):
    packed_rows = collect_rows(queries.best_fit_packing(spark, corpus))
    assert_rows_equal(
        packed_rows,
        expected_pieces(read_corpus(corpus)),
        ignoring=["sequence_id", "offset"],
    )
    assert count_valid_sequences(packed_rows) <= 1.005 * sequential_best_fit(
        row["length"] for row in packed_rows
    )


@pytest.mark.parametrize(
    "length",
    [
        lambda rng: rng.randint(1, 256),
        lambda rng: rng.randint(1, 9),
        lambda rng: 1,
        lambda rng: rng.choice([43, rng.randint(1, 200)]),
    ],
    ids=["uniform", "tiny", "all_tied", "one_dominant_length"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, length):
    rng = random.Random(0)
    lengths = [length(rng) for _ in range(5000)]
    packed_rows = collect_rows(pack_best_fit(make_pieces_df(spark, lengths), 256))
    assert sorted(row["doc_id"] for row in packed_rows) == list(range(5000))
    assert count_valid_sequences(packed_rows, 256) <= 1.01 * sequential_best_fit(
        lengths, 256
    )


def test_assigns_pieces_by_best_fit_and_resolves_conflicts_by_rank(spark):
    lengths = [90, 80, 70, 19, 18, 10]
    lengths_by_sequence = defaultdict(list)
    for row in (
        pack_best_fit(make_pieces_df(spark, lengths), 100).sort("offset").collect()
    ):
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert sorted(lengths_by_sequence.values()) == [[70, 18], [80, 19], [90, 10]]


def test_result_is_independent_of_partitioning(spark, settings):
    pieces_df = make_pieces_df(
        spark, random.Random(0).choices([3, 5, 5, 5, 8, 11], k=300)
    )
    expected = collect_rows(pack_best_fit(pieces_df, 16))
    settings({"spark.sql.shuffle.partitions": "23"})
    assert_rows_equal(pack_best_fit(pieces_df.repartition(5), 16), expected)


def test_identical_rows_and_slots_of_one_gap_do_not_skew_partitions(spark, monkeypatch):
    partition_sizes = []
    original_with_depth = packing._with_depth

    def record_partition_sizes(rows, counts):
        depth_df = original_with_depth(rows, counts)
        partition_sizes.append(
            Counter(depth_df.selectExpr("spark_partition_id()").collect()).values()
        )
        return depth_df

    monkeypatch.setattr(packing, "_with_depth", record_partition_sizes)
    pieces_df = spark.range(4096).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "1L AS length"
    )
    assert count_valid_sequences(collect_rows(pack_best_fit(pieces_df))) == 2
    assert all(
        len(sizes) >= 8 and max(sizes) < 1.5 * min(sizes) for sizes in partition_sizes
    )


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_best_fit(make_pieces_df(spark, [4, length]), 16)


def test_sequences_preserve_tokens_of_edge_case_rows(spark):
    actual = []
    for row in assemble_sequences(
        pack_documents(documents(spark, EDGE_CASE_ROWS), 512)
    ).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual += [
            {"doc_id": i, "ids_crc32": zlib.crc32(piece)}
            for i, piece in zip(row.doc_ids, pieces)
        ]
        assert len(row.ids) <= 4 * 512
    assert_rows_equal(actual, expected_pieces(EDGE_CASE_ROWS, 512))
