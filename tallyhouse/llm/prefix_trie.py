"""Build a trie of conversation prefixes to measure what a shared prefix cache would save.

The trie is built by van Emde Boas recursion. Every sequence is split at half the height, and the prefix above
the split gets a node ID. The upper halves form the upper trie and the lower halves form forests rooted at
those IDs. All have half the height, so one recursive call builds them together. The totals of each lower
tree are then propagated to its ancestors in the upper trie. A trie of height H therefore takes log H
recursion levels, regardless of how its conversations branch.

Turns and nodes are identified by 128-bit digests to avoid shuffling texts. Conversations are chunked into rows
with a bounded number of turns, so neither a common prefix nor a very long conversation overloads a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.selection import might_contain
from tallyhouse.llm.texts import VALID_TEXT_EXPR, to_bytes_list
from tallyhouse.operators.skew import with_running_aggregates, join_per_key, rows_before
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize

# A row holds at most 2 ** ROW_BITS turns or conversation IDs.
ROW_BITS = 10

_NODE_ID_BYTES = 16
_NULL_NODE_ID = f"X'{'00' * _NODE_ID_BYTES}'"

_NODE_COLUMNS = ["name", "parent", "depth"]
_TOTAL_AGGREGATIONS = {"n_leaves": "sum(n_leaves)", "saved_tokens": "sum(saved_tokens)"}


class TrieTables(NamedTuple):
    """The node and membership tables returned by ``trie_tables``."""

    nodes: DataFrame
    members: DataFrame


class _Forest(NamedTuple):
    """Per-turn rows, per-node rows, and the partial aggregates that sum to each node's totals within its tree."""

    steps: DataFrame
    nodes: DataFrame
    amounts: list[DataFrame]


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Build the prefix trie from a table of turns by applying ``order_turns`` and then ``build_trie``."""
    return build_trie(order_turns(turns), turns.select("conv_id"))


def order_turns(turns: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) to ``conv_id``, 1-based ``depth``, ``digest`` and ``size``.

    The digest covers role and text, and the size is the text's length in UTF-8 bytes. A null role or text is
    treated as empty, and long texts count in full. Null turns sort first, and ties are broken by role and then text,
    so a duplicate row is an additional turn. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    valid_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        f"{VALID_TEXT_EXPR} AS text",
    )
    valid_turns = valid_turns.selectExpr("*", "xxhash64(conv_id, turn) AS place")
    duplicate_keys = materialize(
        aggregate(valid_turns, ["place"], rows="count(*)").where("rows > 1")
    )
    hashed_turns = valid_turns.select(
        *("conv_id", "turn", "role"),
        F.when(might_contain(duplicate_keys, "place"), F.col("text")).alias(
            "tie_break"
        ),
        F.expr(
            f"{_digest('''binary(concat(octet_length(role), ':', role, text))''')} AS digest"
        ),
        F.expr("bigint(octet_length(text)) AS size"),
        F.monotonically_increasing_id().alias("copy"),
    )
    ordered_turns = with_running_aggregates(
        materialize(hashed_turns),
        ["conv_id"],
        ["turn", "role", "tie_break", "copy"],
        before=rows_before(),
    )
    return ordered_turns.selectExpr("conv_id", "before + 1 AS depth", "digest", "size")


def build_trie(
    ordered_turns: DataFrame, conversations: DataFrame, row_bits: int = ROW_BITS
) -> DataFrame:
    """Return one row per distinct conversation prefix, starting with the root at depth 0.

    ``ordered_turns`` is the output of ``order_turns``, and ``conversations`` has every ``conv_id``, including those
    without turns. A node's members are the conversations that start with its prefix.

    - ``conv_id``, the smallest member, and ``depth`` identify the node; ``parent_conv_id`` is null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves`` count its members, its children and the leaves in its subtree;
    - ``saved_tokens``: the sum of ``size * (n_convs - 1)`` over its subtree;
    - ``n_ends`` and ``ends_sha256``: how many members end here, and a digest of their ascending, comma-joined IDs.

    Duplicate IDs count once and null IDs are ignored. With no conversations the result is empty, without a
    root row. ``row_bits`` does not affect the result.
    """
    return _summarize_nodes(
        _build_full_forest(ordered_turns, conversations, row_bits), row_bits
    )


def trie_tables(
    ordered_turns: DataFrame, conversations: DataFrame, row_bits: int = ROW_BITS
) -> TrieTables:
    """Return the ``nodes`` of ``build_trie`` and each conversation's path through them, from a single build.

    ``members`` has one row per ``conv_id`` and ``depth``, from the root to the node where it ``ends``:

    - ``node_conv_id`` and the depth identify the node, and ``n_convs`` counts its members;
    - ``saved_tokens`` is the turn's size, or 0 for the node's smallest member, which populates the cache.

    Conversations with the same node at some depth share a prefix up to that depth and can be batched
    together. A conversation without turns ends at the root. Edge cases are handled as in ``build_trie``.
    """
    forest = _build_full_forest(ordered_turns, conversations, row_bits)
    node_lookup = forest.nodes.selectExpr("name", "conv_id AS node_conv_id", "n_convs")
    members = join_per_key(forest.steps, node_lookup, ["name"]).selectExpr(
        *("conv_id", "depth", "node_conv_id", "n_convs", "ends"),
        "if(conv_id = node_conv_id, 0, size) AS saved_tokens",
    )
    return TrieTables(_summarize_nodes(forest, row_bits), members)


def _build_full_forest(
    ordered_turns: DataFrame, conversations: DataFrame, row_bits: int
) -> _Forest:
    chunks = materialize(_chunk_turns(ordered_turns, conversations, 1 << row_bits))
    max_length = chunks.selectExpr("coalesce(max(depth + size(sizes)), 0)").first()[0]
    segments = chunks.selectExpr(
        "*",
        f"{_NULL_NODE_ID} AS top",
        "binary(NULL) AS bottom",
        "CAST(map() AS map<bigint, binary>) AS cuts",
    )
    return _build_forest(segments, 1 << max_length.bit_length(), 1 << row_bits)


def _summarize_nodes(forest: _Forest, row_bits: int) -> DataFrame:
    steps, nodes, partial_totals = forest
    parts = [
        nodes.select(*_NODE_COLUMNS, "conv_id", "n_convs", "n_ends"),
        nodes.where("depth > 0").selectExpr("parent AS name", "1 AS child"),
        _compute_end_digests(steps, 1 << row_bits),
        *(part.select("name", *_TOTAL_AGGREGATIONS) for part in partial_totals),
    ]
    node_aggregations = {
        name: f"max({name})"
        for name in ("parent", "depth", "conv_id", "n_convs", "n_ends", "ends_sha256")
    }
    node_stats = aggregate(
        union_all(parts),
        ["name"],
        n_children="count(child)",
        **node_aggregations,
        **_TOTAL_AGGREGATIONS,
    )
    parents = nodes.where("n_ends < n_convs").selectExpr(
        "name AS parent", "conv_id AS parent_conv_id"
    )
    return join_per_key(node_stats, parents, ["parent"], "left").selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(lower(hex(ends_sha256)), sha2('', 256)) AS ends_sha256",
        "n_ends",
    )


def _digest(value: str) -> str:
    return f"unhex(left(sha2({value}, 256), {2 * _NODE_ID_BYTES}))"


def _chunk_turns(
    ordered_turns: DataFrame, conversations: DataFrame, turns_per_row: int
) -> DataFrame:
    """Group turns into chunks starting at ``depth``, with ``ends`` marking the last. The root counts as a turn."""
    roots = conversations.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
    turns = union_all(
        [
            ordered_turns,
            roots.selectExpr(
                "conv_id", "0L AS depth", f"{_NULL_NODE_ID} AS digest", "0L AS size"
            ),
        ]
    )
    # Also emit each chunk's first turn to the previous chunk to signal that the conversation continues.
    chunk_start_expr = f"depth - depth % {turns_per_row}"
    target_chunks_expr = f"if(depth > 0 AND depth = {chunk_start_expr}, array(depth, depth - {turns_per_row}), array({chunk_start_expr}))"
    chunks = aggregate(
        turns.selectExpr("*", f"explode({target_chunks_expr}) AS start"),
        ["conv_id", "start"],
        turns=f"slice(sort_array(collect_list(struct(depth, digest, size))), 1, {turns_per_row})",
        ends=f"count(*) <= {turns_per_row}",
    )
    digests_expr = "unhex(array_join(transform(turns, turn -> hex(turn.digest)), ''))"
    return chunks.selectExpr(
        "conv_id",
        "start AS depth",
        f"{digests_expr} AS digests",
        "turns.size AS sizes",
        "ends",
    )


def _build_forest(segments: DataFrame, height: int, turns_per_row: int) -> _Forest:
    """Recursively build the trees for all segments of at most ``height`` turns.

    ``top`` is the ID of a segment's parent node and, for a full-height segment, ``bottom`` is the ID of its last node.
    ``cuts`` maps each half-height to the split node below the segment from which its conversation continues.
    """
    if height == 1:
        return _build_single_turn_forest(segments)
    half = height // 2
    halves = (
        _split_within_rows(segments, half)
        if half < turns_per_row
        else _split_across_rows(segments, half)
    )
    return _propagate_subtree_totals(_build_forest(halves, half, turns_per_row), half)


def _split_within_rows(segments: DataFrame, half: int) -> DataFrame:
    upper_digests = f"substring(digests, 1, {half * _NODE_ID_BYTES})"
    lower_digests = f"substring(digests, {half * _NODE_ID_BYTES + 1})"
    split_map_expr = f"if(goes_on, map_concat(cuts, map({half}L, cut)), cuts)"
    halves_expr = f"""stack(2,
        depth, {upper_digests}, slice(sizes, 1, {half}), ends AND NOT goes_on, top, cut, {split_map_expr},
        depth + {half}, {lower_digests}, slice(sizes, {half + 1}, {half}), ends, cut, bottom, cuts
    ) AS (depth, digests, sizes, ends, top, bottom, cuts)"""
    split_id_expr = f"if(size(sizes) >= {half}, {_digest(f'concat(top, {upper_digests})')}, NULL) AS cut"
    with_split_ids = segments.selectExpr(
        "*", split_id_expr, f"size(sizes) > {half} AS goes_on"
    )
    return with_split_ids.selectExpr("conv_id", halves_expr).where("size(sizes) > 0")


def _split_across_rows(segments: DataFrame, half: int) -> DataFrame:
    """Split segments whose halves span rows in many tasks. Row hashes include the depth, so they combine in any order."""
    tagged_segments = segments.selectExpr(
        "*",
        f"depth DIV {2 * half}L AS piece",
        f"depth % {2 * half}L < {half}L AS above",
    )
    hash_exprs = (
        f"string(bit_xor(if(above, xxhash64({seed}, depth, digests), 0)))"
        for seed in range(2)
    )
    digest_input_expr = (
        f"concat(max(top), binary(concat_ws(',', {', '.join(hash_exprs)})))"
    )
    split_ids = aggregate(
        tagged_segments,
        ["conv_id", "piece"],
        cut=_digest(digest_input_expr),
        goes_on="bool_or(NOT above)",
    )
    return materialize(
        join_per_key(tagged_segments, split_ids, ["conv_id", "piece"]).selectExpr(
            *("conv_id", "depth", "digests", "sizes", "ends"),
            "if(above, top, cut) AS top",
            "if(above, cut, bottom) AS bottom",
            f"if(above AND goes_on, map_concat(cuts, map({half}L, cut)), cuts) AS cuts",
        )
    )


def _build_single_turn_forest(segments: DataFrame) -> _Forest:
    steps = materialize(
        segments.selectExpr(
            "bottom AS name",
            "top AS parent",
            "depth",
            "conv_id",
            "sizes[0] AS size",
            "ends",
            "cuts",
        )
    )
    nodes = materialize(
        aggregate(
            steps,
            _NODE_COLUMNS,
            conv_id="min(conv_id)",
            n_convs="count(*)",
            n_ends="count_if(ends)",
            n_leaves="bigint(bool_and(ends))",
            saved_tokens="sum(size) - max(size)",
        )
    )
    return _Forest(
        steps,
        nodes,
        [
            nodes.where("n_leaves + saved_tokens > 0").select(
                *_NODE_COLUMNS, *_TOTAL_AGGREGATIONS
            )
        ],
    )


def _propagate_subtree_totals(forest: _Forest, half: int) -> _Forest:
    """Add the totals of the subtrees below each split node to every node on the upper half's path to it."""
    lower_roots = union_all(forest.amounts).where(f"depth % {2 * half}L = {half}L")
    subtree_totals = aggregate(
        lower_roots.withColumnRenamed("parent", "cut"), ["cut"], **_TOTAL_AGGREGATIONS
    )
    paths = (
        forest.steps.selectExpr(*_NODE_COLUMNS, f"cuts[{half}L] AS cut")
        .where("cut IS NOT NULL")
        .distinct()
    )
    propagated_totals = materialize(
        join_per_key(paths, subtree_totals, ["cut"]).drop("cut")
    )
    return forest._replace(amounts=[*forest.amounts, propagated_totals])


def _compute_end_digests(steps: DataFrame, ids_per_row: int) -> DataFrame:
    """Hash the IDs ending at each node. SHA-256 is sequential, so many tasks sort and format them and one hashes them."""

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(to_bytes_list(batch["name"]), to_bytes_list(batch["ids"]))
        )
        for node_id, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for _, ids in node_chunks:
                digest.update(ids)
            yield {"name": node_id, "ends_sha256": digest.digest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows)

    ranked = with_running_aggregates(
        steps.where("ends").select("name", "conv_id"),
        ["name"],
        ["conv_id"],
        rank=rows_before(),
    )
    joined_ids_expr = "if(run > 0, ',', '') || array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
    id_chunks = aggregate(
        ranked.selectExpr("*", f"rank DIV {ids_per_row} AS run"),
        ["name", "run"],
        ids=joined_ids_expr,
    )
    sorted_chunks = id_chunks.repartition("name").sortWithinPartitions("name", "run")
    return sorted_chunks.mapInArrow(hash_partition, "name binary, ends_sha256 binary")
