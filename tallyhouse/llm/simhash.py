"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

Fingerprints within a small Hamming distance have similar population counts, both overall and in
each part. Fingerprints are therefore tiled by their per-part population counts, and tiles are
compared only if the L1 distance between their counts is at most the radius. Larger corpora use
more parts, which keeps tiles small and reduces the fraction of pairs compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.selection import ROW_KEY_EXPR, filter_by_decisions
from tallyhouse.llm.texts import to_bytes_list, map_texts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate
from tallyhouse.workspace import materialize, task_count

SEED = 42
TILE_SIZE = 2048

# Use as many parts as possible while a typical cell stays within these size and neighbour limits.
MIN_CELL_SIZE = 256
MAX_NEIGHBOURS = 8192


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    parts: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (the 64 bits as a bigint),
    ``component_id`` (the group's smallest id), ``group_size``, ``row_key`` and ``keep_key``, the
    key of the group's representative row. ``tile_size`` and ``parts`` do not affect the result.

    Null texts and texts without words have fingerprint 0 and are matched normally. Long texts are
    not truncated. A bit set in exactly half of the shingles is 0. Duplicate rows share a group. A
    null id represents a group only if all its ids are null. Empty input returns no rows, and other
    columns are ignored.
    """
    fingerprint = map_texts(
        lambda texts: [
            _compute_fingerprint(t, shingle_words) for t in to_bytes_list(texts)
        ],
        "bigint",
    )
    fingerprints = materialize(
        docs.select(
            F.expr(ROW_KEY_EXPR).alias("row_key"), fingerprint.alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        aggregate(
            fingerprints,
            ["fingerprint"],
            first="min(struct(row_key.doc_id IS NULL AS unnamed, row_key))",
            copies="count(*)",
        )
    )
    labels = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius, tile_size, parts)
    )
    members = distinct_fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = aggregate(
        members, ["component"], keep_key="min(first).row_key", group_size="sum(copies)"
    )
    fingerprint_groups = join_per_key(
        members.select("fingerprint", "component"), groups, ["component"]
    )
    return join_per_key(fingerprints, fingerprint_groups, ["fingerprint"]).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "keep_key.doc_id AS component_id",
        "group_size",
        "row_key",
        "keep_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` group, preserving its columns."""
    return filter_by_decisions(
        docs,
        near_duplicates(docs, shingle_words, radius).selectExpr(
            "*", "row_key = keep_key AS kept"
        ),
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    parts: int | None = None,
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same connected components as all pairs within ``radius``."""
    parts = parts or _choose_part_count(distinct_fingerprints.count(), radius)
    # A cell id has one digit per part. The base is large enough that adding a neighbour offset never carries.
    bits_per_part = math.ceil(64 / parts)
    base = bits_per_part + radius + 1
    masks = [sum(1 << bit for bit in range(part, 64, parts)) for part in range(parts)]
    cell_expr = " + ".join(
        f"bit_count(fingerprint & {_to_signed_int64(mask)}L) * {base**part}L"
        for part, mask in enumerate(masks)
    )
    cell_assignments = distinct_fingerprints.selectExpr(
        "fingerprint", f"{cell_expr} AS cell"
    )
    tile_counts = aggregate(
        cell_assignments, ["cell"], tiles=f"int(ceil(count(*) / {tile_size}))"
    )
    tile_assignments = join_per_key(cell_assignments, tile_counts, ["cell"]).selectExpr(
        "*", "pmod(hash(fingerprint), tiles) AS tile"
    )
    tiles = materialize(
        aggregate(tile_assignments, ["cell", "tile"], own="collect_list(fingerprint)")
    )

    # Generate each tile pair once, keyed by the later tile.
    offsets_sql = ", ".join(
        f"{offset}L" for offset in _steps(parts, radius, base) if offset >= 0
    )
    pair_keys = (
        tiles.selectExpr(
            "cell AS from_cell",
            "tile AS from_tile",
            f"explode(array({offsets_sql})) AS step",
        )
        .withColumn("cell", F.expr("from_cell + step"))
        .join(tiles.select("cell", "tile"), "cell")
        .where("step > 0 OR from_tile <= tile")
    )
    pairs = (
        pair_keys.join(
            tiles.toDF("from_cell", "from_tile", "other"), ["from_cell", "from_tile"]
        )
        .repartition(task_count(distinct_fingerprints.sparkSession), "cell", "tile")
        .join(tiles, ["cell", "tile"])
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.empty((0, 2), np.int64)
            for left_tile, right_tile in zip(batch["own"], batch["other"]):
                matches = _find_pairs_within_radius(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                if len(matches):
                    edges = np.concatenate([edges, _to_star_edges(matches)])
            edges = _to_star_edges(edges)
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    return pairs.select("own", "other").mapInArrow(compare_tiles, "a bigint, b bigint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _choose_part_count(num_fingerprints: int, radius: int) -> int:
    """Return the largest part count that satisfies the cell size and neighbour limits, or 1 if none does.

    Two random w-bit parts have the same population count with probability about 1 / sqrt(pi * w).
    """

    def is_within_limits(parts: int) -> bool:
        num_neighbours = sum(
            2**k * math.comb(parts, k) * math.comb(radius, k) for k in range(parts + 1)
        )
        return (
            num_fingerprints / (math.pi * 64 / parts) ** (parts / 2) >= MIN_CELL_SIZE
            and num_neighbours <= MAX_NEIGHBOURS
        )

    return max(filter(is_within_limits, range(1, 17)), default=1)


def _steps(parts: int, radius: int, base: int) -> list[int]:
    """Return the id offsets of all cells whose population counts are within L1 distance ``radius``."""
    if not parts:
        return [0]
    return [
        delta + base * higher_offset
        for delta in range(-radius, radius + 1)
        for higher_offset in _steps(parts - 1, radius - abs(delta), base)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return pairs of unequal fingerprints within ``radius``, comparing two tiles in CPU cache-sized chunks."""
    match_indices = []
    chunk_size = max(1, (1 << 15) // len(right))
    for start in range(0, len(left), chunk_size):
        differences = (left[start : start + chunk_size, None] ^ right).view(np.uint64)
        match_indices.append(
            np.flatnonzero(np.bitwise_count(differences) <= radius) + start * len(right)
        )
    left_idx, right_idx = np.divmod(np.concatenate(match_indices), len(right))
    return np.column_stack([left[left_idx], right[right_idx]])[
        left[left_idx] != right[right_idx]
    ]


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Link each node to the smallest node in its component to avoid a quadratic number of edges."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes[root], nodes])[nodes[root] != nodes]
