"""Sequence packing for tokenized documents, using bulk-synchronous best-fit bin packing.

Each step range-sorts the pending chunks and the gaps (free space in open sequences) together, largest
first, and pairs them by bracket matching: a gap is an opening bracket, and a chunk closes the nearest
open gap, which is the smallest that fits it. Chunks competing for a gap are assigned in rank order,
each subsequent one getting the next larger gap. The matching is a prefix sum, so partitions run in
parallel. Gap sizes are then updated, and unmatched chunks are retried in the next step.

New sequences are opened only when the size histograms prove they are needed. A few steps come
within a fraction of a percent of sequential best-fit-decreasing, on any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.texts import VALID_TEXT_EXPR, to_binary_array, slice_text_batches
from tallyhouse.llm.tokens import MemoryLimits, make_library_encoder_getter
from tallyhouse.operators.skew import with_running_aggregates, rows_before
from tallyhouse.operators.stored import union_all
from tallyhouse.workspace import materialize, task_count

SEQUENCE_TOKENS = 2048

# Row roles between steps. Gaps sort before chunks of the same size, so that exact fits are found.
GAP, WAITING, PLACED = range(3)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_id: int = 0,
    memory: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Run ``chunk_documents``, then assign each chunk a ``sequence_id`` and ``offset`` with ``pack_best_fit``."""
    return pack_best_fit(
        chunk_documents(docs, capacity, tokenizer, end_id, memory), capacity
    )


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_id: int = 0,
    memory: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start`` in the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. Every chunk after a document's first has ``capacity`` tokens.

    Null and empty texts produce a single one-token chunk, and long texts are never truncated. Null ids
    and duplicate rows are chunked like any other row. Empty input returns no rows, and other
    columns are ignored.
    """
    get_encoder = make_library_encoder_getter(
        docs.sparkSession, tokenizer, memory.fragments
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_text_batches(batch["text"], memory.portion_bytes):
                ids, doc_offsets = get_encoder().encode(
                    batch["text"][batch_slice], end_id
                )
                chunk_counts = -(-np.diff(doc_offsets) // capacity)
                row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_idx = (
                    np.arange(len(row_idx))
                    - (chunk_counts.cumsum() - chunk_counts)[row_idx]
                )
                chunk_offsets = np.append(
                    0,
                    doc_offsets[row_idx + 1]
                    - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(row_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_offsets[:-1] - doc_offsets[row_idx],
                        "length": np.diff(chunk_offsets),
                        "ids": to_binary_array(ids, chunk_offsets).cast(pa.binary()),
                    }
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT_EXPR} AS text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row is placed exactly once, and each sequence is filled contiguously from offset 0. Ties on
    length are broken by a hash of the whole row and its index among duplicates, so duplicates are
    spread out and the result does not depend on partitioning. Other columns are preserved; existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = materialize(
        chunks.select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("item"),
            F.xxhash64("*").alias("content"),
            F.col("length").cast("int").alias("size"),
        )
    )
    duplicate_ranks = materialize(
        with_running_aggregates(
            indexed_chunks.drop("piece"), ["content"], ["item"], copy=rows_before()
        )
    )
    state = duplicate_ranks.selectExpr(
        *(f"{WAITING} AS role", "size", "xxhash64(content, copy) AS turn", "item"),
        *("bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"),
    )
    placed_dfs, num_sequences = [state.limit(0)], 0
    while (counts := _collect_size_histograms(state, capacity))[WAITING].any():
        num_new = _min_new_sequences(counts[WAITING], counts[GAP])
        new_sequences = spark.range(num_new).selectExpr(
            f"{GAP} AS role",
            f"{capacity} AS size",
            f"id + {num_sequences} AS sequence_id",
        )
        counts[GAP, capacity] += num_new
        num_sequences += num_new
        state = materialize(
            _run_packing_step(union_all([state, new_sequences]), counts)
        )
        placed_dfs.append(state.where(f"role = {PLACED}"))
    placements = union_all(placed_dfs).select("item", "sequence_id", "offset")
    return indexed_chunks.join(placements, "item").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _collect_size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Count gaps and pending chunks by size. Only aggregates are collected to the driver."""
    counts = np.zeros((2, capacity + 1), np.int64)
    size_col = F.expr(f"if(size BETWEEN 1 AND {capacity}, size, 0)")
    for role, size, count in (
        state.where(f"role != {PLACED}").groupBy("role", size_col).count().collect()
    ):
        counts[role, size] = count
    if counts[WAITING, 0]:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    return counts


def _min_new_sequences(waiting: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences required.

    Chunks of at least a given size fit only into gaps of at least that size. Any shortfall in those
    gaps, in tokens or in slots, must be covered by new sequences.
    """
    capacity = len(gaps) - 1
    sizes = np.arange(len(gaps))
    # First open one sequence per chunk over half the capacity, so that smaller chunks can use the remaining gaps.
    if num_large := waiting[capacity // 2 + 1 :].sum():
        return int(num_large)
    token_deficit = np.cumsum(((waiting - gaps) * sizes)[::-1]).max()
    suffix_counts = np.cumsum(waiting[::-1])[::-1]
    slot_bounds = (
        -((gaps @ (sizes // size) - suffix_counts[size]) // (capacity // size))
        for size in np.flatnonzero(waiting)
    )
    return int(max(0, -(-token_deficit // capacity), *slot_bounds))


def _run_packing_step(state: DataFrame, counts: np.ndarray) -> DataFrame:
    """Run one matching round and return the placed chunks, pending chunks and remaining gaps."""
    capacity = counts.shape[1] - 1
    sizes = np.arange(counts.shape[1])
    min_size, max_size = np.flatnonzero(counts[WAITING])[[0, -1]]

    # A gap that fits several of the largest chunks gets a slot for each, capped at what the pending chunks need.
    slots_per_gap = np.where(sizes >= min_size, np.maximum(sizes // max_size, 1), 0)
    large_gap_counts = counts[GAP] * (sizes >= max_size)
    max_slots = next(
        (
            n
            for n in sizes[1:]
            if large_gap_counts @ np.minimum(slots_per_gap, n) >= counts[WAITING].sum()
        ),
        capacity,
    )
    slots = state.where(f"role = {GAP} AND size >= {min_size}").selectExpr(
        *("role", "size", "sequence_id"),
        f"explode(sequence(1L, greatest(1L, least(size DIV {max_size}, {max_slots}L)))) AS item",
    )
    slots = slots.withColumn("turn", F.xxhash64("sequence_id", "item"))
    rows = union_all([slots, state.where(f"role = {WAITING}").drop("offset")])
    rows_with_depth = _with_depth(
        rows,
        np.stack([counts[GAP] * np.minimum(slots_per_gap, max_slots), counts[WAITING]]),
    )

    # At each depth, gaps and chunks alternate and each size occurs at most twice, so window partitions stay small.
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), "role")
    matched = rows_with_depth.select(
        "*",
        F.lead(F.struct("item", "size")).over(depth_window).alias("guest"),
        F.lag("role").over(depth_window).isNull().alias("unmatched"),
    ).where(f"role = {GAP} OR unmatched")

    gap_window = Window.partitionBy("role", F.coalesce("sequence_id", "item")).orderBy(
        "item"
    )
    full_gap_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_usage = matched.select(
        "*",
        F.sum("guest.size").over(gap_window).alias("so_far"),
        F.sum("guest.size").over(full_gap_window).alias("taken"),
    )
    next_state_expr = f"""stack(3,
        role = {WAITING}, {WAITING}, size, item, NULL,
        role = {GAP} AND item = 1, {GAP}, int(size - coalesce(taken, 0)), NULL, NULL,
        role = {GAP}, {PLACED}, guest.size, guest.item, {capacity} - size + so_far - guest.size
    ) AS (applies, role, size, item, offset)"""
    return (
        gap_usage.selectExpr("turn", "sequence_id", next_state_expr)
        .where("applies AND size > 0")
        .drop("applies")
    )


def _with_depth(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add the bracket nesting ``depth``, so that each chunk has the same depth as its matching gap.

    ``counts`` gives the start of each (size, role) group in the sort order, and the ``turn`` hash gives a
    row's position within it. This balances the range partitions without sampling, even if sizes are skewed.
    """
    spark = rows.sparkSession
    num_partitions = task_count(rows.sparkSession)
    size, role = (
        axis.ravel().astype(np.int32)
        for axis in np.mgrid[counts.shape[1] - 1 : -1 : -1, :2]
    )
    share = counts[role, size] * (num_partitions / counts.sum())
    group_ranges = pa.table(
        {
            "size": size,
            "role": role,
            "first": np.append(0, share.cumsum()[:-1]),
            "share": share,
        }
    )
    # Both broadcasts are bounded: two rows per size, and one per partition.
    bucketed = rows.join(
        F.broadcast(spark.createDataFrame(group_ranges.filter(share > 0))),
        ["size", "role"],
    ).selectExpr(
        "* EXCEPT (first, share)",
        f"least(int(first + share * (turn / {2.0**64}D + 0.5D)), {num_partitions - 1}) AS part",
        f"if(role = {GAP}, 1, -1) AS change",
    )
    totals = np.zeros(num_partitions, np.int64)
    for partition_id, delta in bucketed.groupBy("part").sum("change").collect():
        totals[partition_id] = delta
    depth_offsets = pa.table(
        {
            "part": np.arange(num_partitions, dtype=np.int32),
            "handed": totals.cumsum() - totals,
        }
    )

    partition_window = Window.partitionBy("part").orderBy(
        F.desc("size"), "role", "turn", "item"
    )
    running_sum = F.sum("change").over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(F.broadcast(spark.createDataFrame(depth_offsets)), "part")
        .repartitionById(num_partitions, "part")
        .select(
            *rows.columns,
            (F.col("handed") + running_sum + F.col("role")).alias("depth"),
        )
    )
