"""All conversations defined in this file are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.prefix_trie import build_trie, order_turns, prefix_trie, trie_tables
from tests.llm.corpus import CLASHING_NAMES
from tests.support import assert_rows_equal

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def read_turns(source):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{source}/conversations.parquet").to_pylist()
    ]


def group_turns_by_conversation(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    internal_nodes = {node[:-1] for node in ids_by_prefix if node}
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(node)
        )
        yield {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": sum(len(other) == len(node) + 1 for other in subtree),
            "n_leaves": sum(other not in internal_nodes for other in subtree),
            "saved_tokens": sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
            "n_ends": len(terminal_ids.split(",")) if terminal_ids else 0,
        }


def test_trie_matches_hand_computed_example(spark):
    conversations = {
        7: ["hi", "héllo", "bye"],
        3: ["hi", "héllo"],
        5: ["hi", "what"],
        9: ["yo"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    assert sorted(
        row[:7] for row in prefix_trie(make_turns_df(spark, rows)).collect()
    ) == [
        (3, 0, None, 4, 2, 3, 10),
        (3, 1, 3, 3, 2, 2, 10),
        (3, 2, 3, 2, 1, 1, 6),
        (5, 2, 3, 1, 0, 1, 0),
        (7, 3, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]


def test_members_table_maps_each_conversation_to_its_node_path(spark):
    rng = random.Random(5)
    rows = [
        (
            conv_id,
            rng.choice([None, turn, turn, 0]),
            rng.choice([None, "user"]),
            rng.choice([None, "", "héllo"]),
        )
        for conv_id in [None, *range(-3, 40)]
        for turn in range(rng.randint(1, 3))
    ]
    conversations = group_turns_by_conversation(rows) | {99: []}
    ids_df = spark.range(1).select(
        F.explode(F.lit([*conversations, *conversations, None])).alias("conv_id")
    )
    trie = trie_tables(order_turns(make_turns_df(spark, rows)), ids_df)

    expected = []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            member_ids = [
                other
                for other in conversations
                if conversations[other][:depth] == turns[:depth]
            ]
            saved_tokens = (
                len(turns[depth - 1][1].encode())
                if depth and conv_id > min(member_ids)
                else 0
            )
            expected.append(
                (
                    conv_id,
                    depth,
                    min(member_ids),
                    len(member_ids),
                    depth == len(turns),
                    saved_tokens,
                )
            )
    assert any(saved_tokens for *_, saved_tokens in expected)
    assert sorted(map(tuple, trie.members.collect())) == sorted(expected)
    assert_rows_equal(trie.nodes, brute_force(conversations))


def test_trie_matches_brute_force_on_sample(spark, sample):
    rows = read_turns(sample)
    assert_rows_equal(
        prefix_trie(make_turns_df(spark, rows)),
        brute_force(group_turns_by_conversation(rows)),
    )


@pytest.mark.parametrize("row_bits", [10, 2, 0])
def test_deeply_branching_trie_is_independent_of_row_layout(
    spark, as_if_large, row_bits
):
    rng, conversations = random.Random(row_bits), [[]]
    for _ in range(90):
        base = rng.choice(conversations)
        conversations.append(
            base[: rng.randint(len(base) // 2, len(base))]
            + rng.choices("aé", k=rng.randint(0, 9))
        )
    conversations += [list("a" * length) for length in (15, 16, 17, 31, 32)] + [
        conversations[5]
    ] * 30
    rows = [
        (7 * i - 99, turn, "user", text)
        for i, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    ids_df = spark.range(len(conversations)).selectExpr("7 * id - 99 AS conv_id")
    expected = brute_force(
        {
            7 * i - 99: [("user", text) for text in texts]
            for i, texts in enumerate(conversations)
        }
    )
    assert_rows_equal(
        build_trie(order_turns(make_turns_df(spark, rows)), ids_df, row_bits), expected
    )


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    long_text = "é" * 500_000
    rows = [
        *[(1, None, None, None), (1, 0, "user", long_text), (1, 1, "ab", "c")],
        *[(2, -5, "", ""), (2, 4, "user", long_text), (2, 9, "a", "bc")],
        *[
            (3, 0, None, ""),
            (3, 1, "user", f"{long_text}b"),
            (3, 1, "user", long_text),
            (3, 1, "user", long_text),
        ],
        *[(4, None, "user", "z"), (4, None, "system", "z"), (4, None, "user", "a")],
        (None, 0, "user", "nobody's"),
    ]
    column_names = [
        *CLASHING_NAMES,
        "depth",
        "digest",
        "name",
        "parent",
        "place",
        "copy",
    ]
    turns_df = make_turns_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in column_names if name != "turn"}
    )
    result = prefix_trie(turns_df)
    assert_rows_equal(result, brute_force(group_turns_by_conversation(rows)))
    empty_df = prefix_trie(make_turns_df(spark, []))
    assert empty_df.dtypes == result.dtypes and empty_df.isEmpty()


def test_handles_long_and_heavily_duplicated_conversations(spark):
    long_df = spark.range(3000).selectExpr(
        "0 AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text"
    )
    duplicates_df = spark.range(1, 5000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'abc' AS text"
    )
    nodes = {
        row.depth: row for row in prefix_trie(long_df.union(duplicates_df)).collect()
    }
    assert len(nodes) == 3001 and {row.n_leaves for row in nodes.values()} == {1}
    assert [nodes[depth].saved_tokens for depth in (0, 1, 2)] == [3 * 4999, 3 * 4999, 0]
    assert (
        nodes[1].ends_sha256
        == hashlib.sha256(",".join(map(str, range(1, 5000))).encode()).hexdigest()
    )
