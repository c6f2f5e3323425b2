"""Exact Jaccard similarity join on word shingles, using size-banded tiles of bitmaps (Sandes et al., 2020).

Similar sets have similar sizes, so only sets in the same or adjacent size bands are compared, one tile
at a time. Each shingle flips one hashed bit of its set's bitmap. Two bitmaps can differ only where the
sets do, so the popcount of their XOR gives an upper bound on the overlap. The sorted shingle arrays
are fetched and intersected only for pairs whose bound meets the threshold.

Two optimizations avoid quadratic growth in tile comparisons without missing any matches:

- Prefix filtering splits each band into blocks called *cells*. Matching sets share one of their rarest
  shingles (Chaudhuri et al., 2006), so a set is assigned only to the cells of those shingles, keyed by
  the smallest node containing each. Most sets are assigned to no cell.
- When only connected components are needed, sets are first compared with just their cell's first tile.
  This connects a large near-duplicate cluster in linear time, so comparisons within it can be skipped.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.selection import ROW_KEY_EXPR, might_contain
from tallyhouse.llm.texts import to_bytes_list, map_texts
from tallyhouse.llm.tiles import split_into_tiles, unpack_tile_pairs, tile_pairs
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize

TILE_SETS = 1024

# A bitmap has at least this many bits per shingle. Tiles of large sets are capped at about a megabyte.
BITS_PER_SHINGLE = 4
_MAX_TILE_SHINGLES = 1 << 20

# Count frequencies for this multiple of a set's required prefix length, then select the rarest shingles.
_SHINGLE_OVERSAMPLING_FACTOR = 1.5

# An odd multiplier that mixes the bits of a rolling hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent < 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 99"
            )

    def reached(
        self, overlap: np.ndarray | Column, sizes: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether two sets sharing ``overlap`` shingles, with sizes summing to ``sizes``, meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * sizes

    def band(self, size: int) -> int:
        """Return the size band index. Sets can match only if their bands are equal or adjacent."""
        return bisect_right(self._band_starts, size)

    @cached_property
    def _band_starts(self) -> list[int]:
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(starts[-1] * 100 // self.percent + 1)
        return starts


class JaccardJoinResult(NamedTuple):
    """The two DataFrames returned by ``find_jaccard_pairs``."""

    members: DataFrame
    links: DataFrame


def jaccard_components(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster matching documents into connected components. ``tile_sets`` never changes the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id)
    and ``group_size``. Text is ASCII-lowercased and split on ASCII whitespace. A text with too
    few words forms a single shingle. Shingles are identified by 64-bit hashes.

    Null and blank texts have no shingles and match nothing. Long texts are never truncated. The threshold
    is inclusive. Duplicate rows share a component. ``component_id`` is null only if all ids in the
    component are null. Empty input returns no rows, and other columns are ignored.
    """
    rows, nodes, sets = _deduplicate_shingle_sets(docs, rule)
    labelled = _compute_components(
        nodes, docs, _assign_candidate_cells(sets), rule, tile_sets
    )
    component_stats = aggregate(
        labelled, ["component"], component_id="min(least)", group_size="sum(copies)"
    )
    components_by_digest = join_per_key(
        labelled.select("digest", "component"), component_stats, ["component"]
    )
    return join_per_key(rows, components_by_digest, ["digest"], "left").selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "if(size = 0, row_key.doc_id, component_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_jaccard_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> JaccardJoinResult:
    """Find all matching pairs and their exact Jaccard similarity.

    Documents with identical shingle sets form one class, identified by its smallest id. The result contains:

    - ``members``, one row per input row: ``doc_id``, ``n_shingles``, ``class_id``, and ``n_links``, the number
      of other rows it matches, including those in its own class;
    - ``links``, one row per matching class pair: ``class_id``, the higher ``other_id``, ``n_shared`` and ``n_union``.

    Exact duplicates add no pairs, but a near-duplicate cluster adds a quadratic number. If only the clusters
    are needed, ``jaccard_components`` is much cheaper. Normalization and edge cases are the same in both.
    Different texts with the same id, or with null ids, form separate classes that share a ``class_id``.
    """
    rows, nodes, sets = _deduplicate_shingle_sets(docs, rule)
    cell_members = _assign_candidate_cells(sets)
    signed = _build_set_signatures(docs, cell_members, rule)
    candidates = _find_candidate_pairs(
        _init_components(cell_members),
        signed,
        rule,
        tile_sets,
        "tile < host_tiles",
        nearest_only=False,
    )
    edges = materialize(_overlaps(candidates, signed)).where(
        rule.reached(F.col("shared"), F.col("sizes"))
    )
    for side in "ab":
        endpoints = nodes.selectExpr(
            f"node AS {side}", f"least AS {side}_id", f"copies AS {side}_copies"
        )
        edges = join_per_key(edges, endpoints, [side])
    edges = materialize(edges)

    neighbor_counts = edges.selectExpr(
        "stack(2, a, b_copies, b, a_copies) AS (node, copies)"
    )
    classes = nodes.join(
        aggregate(neighbor_counts, ["node"], partners="sum(copies)"), "node", "left"
    )
    members = join_per_key(rows, classes, ["digest"], "left").selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "if(size = 0, row_key.doc_id, least) AS class_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
    )
    links = edges.selectExpr("*", "array_sort(array(a_id, b_id)) AS ids").selectExpr(
        "ids[0] AS class_id",
        "ids[1] AS other_id",
        "shared AS n_shared",
        "sizes - shared AS n_union",
    )
    return JaccardJoinResult(members, links)


def _deduplicate_shingle_sets(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a sketch per row, a ``node`` per distinct shingle set, and a sketch per node."""
    sketch = map_texts(
        lambda texts: [
            _build_set_sketch(hash_shingles(text, rule.words), rule)
            for text in to_bytes_list(texts)
        ],
        "struct<digest: binary, size: bigint, band: int, counted: array<bigint>, spare: int>",
    )
    rows = materialize(
        docs.select(
            F.expr(ROW_KEY_EXPR).alias("row_key"), sketch.alias("outline")
        ).selectExpr("monotonically_increasing_id() AS row", "row_key", "outline.*")
    )
    # Identical sets collapse into one ``node``, identified by their smallest row id.
    nodes = materialize(
        aggregate(
            rows.where("size > 0"),
            ["digest"],
            node="min(row)",
            least="min(row_key.doc_id)",
            copies="count(*)",
        )
    )
    sketches = rows.withColumnRenamed("row", "node")
    maybe_duplicate = might_contain(nodes.where("copies > 1"), "digest")
    return (
        rows,
        nodes,
        union_all(
            [
                sketches.where(~maybe_duplicate),
                sketches.where(maybe_duplicate).join(nodes, "node", "left_semi"),
            ]
        ),
    )


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the hashes of a text's distinct shingles in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(len(word_hashes) - shingle_size + 1, min(len(word_hashes), 1))
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        hashes = (
            hashes ^ word_hashes[offset : offset + num_shingles]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a set's bitmap signature. Its width is a power of two, so wider bitmaps can be XOR-folded to match."""
    num_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def _build_set_sketch(shingles: np.ndarray, rule: SimilarityConfig) -> tuple:
    """Return a set's digest, size, band, sampled shingles, and number of samples beyond the prefix length.

    All sets sample the same hash range, so they agree on which shingles in it are rare. A match must share at
    least one of any ``prefix_length`` shingles. A set with fewer in the range adds its next higher hashes.
    """
    size = len(shingles)
    prefix_length = size * (100 - rule.percent) // 100 + 1
    num_in_range = np.searchsorted(
        shingles,
        np.uint64(
            min(
                int(_SHINGLE_OVERSAMPLING_FACTOR * (100 - rule.percent) * 2**64) // 100,
                2**64 - 1,
            )
        ),
    )
    sampled = shingles[: max(prefix_length, num_in_range)].view(np.int64)
    return (
        xxh3_128_digest(shingles),
        size,
        rule.band(size),
        sampled,
        len(sampled) - prefix_length,
    )


def _assign_candidate_cells(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``cell``, for sets that share a rare shingle with another of compatible size."""
    postings = sets.selectExpr("node", "explode(counted) AS shingle")
    shared_shingles = materialize(
        aggregate(postings, ["shingle"], holders="count(*)", anchor="min(node)").where(
            "holders > 1"
        )
    )
    ranked_anchors = aggregate(
        postings.join(shared_shingles, "shingle"),
        ["node"],
        anchors="sort_array(collect_list(struct(holders, anchor))).anchor",
    )
    members = (
        sets.join(ranked_anchors, "node")
        .selectExpr(
            "*",
            "explode(array_distinct(slice(anchors, 1, greatest(size(anchors) - spare, 0)))) AS anchor",
        )
        .selectExpr(
            "node",
            "row_key",
            "size",
            "anchor",
            "band",
            "explode(array(band, band - 1)) AS lower_band",
        )
        .selectExpr(
            "node",
            "row_key",
            "size",
            "xxhash64(anchor, lower_band) AS cell",
            "band = lower_band AS at_home",
        )
    )
    members = materialize(members)
    candidate_cells = aggregate(
        members, ["cell"], crowded="count(*) > 1 AND bool_or(at_home)"
    ).where("crowded")
    return materialize(join_per_key(members, candidate_cells, ["cell"], "left_semi"))


def _compute_components(
    nodes: DataFrame,
    docs: DataFrame,
    members: DataFrame,
    rule: SimilarityConfig,
    tile_sets: int,
) -> DataFrame:
    """Label each node with its connected ``component``."""
    signed = _build_set_signatures(docs, members, rule)

    def find_edges(
        cell_members: DataFrame, tile_filter: str, nearest_only: bool
    ) -> DataFrame:
        overlaps = _overlaps(
            _find_candidate_pairs(
                cell_members, signed, rule, tile_sets, tile_filter, nearest_only
            ),
            signed,
        )
        return overlaps.where(rule.reached(F.col("shared"), F.col("sizes"))).select(
            "a", "b"
        )

    labels = connected_components(
        find_edges(_init_components(members), "tile = 0", True)
    )

    # Mark each cell's largest component as non-host: its members need not be compared with each other.
    labelled = _with_component(members, labels)
    component_sizes = aggregate(labelled, ["cell", "component"], members="count(*)")
    cell_stats = aggregate(
        component_sizes,
        ["cell"],
        largest="max(struct(members, component)).component",
        parts="count(*)",
    )
    unresolved = join_per_key(labelled, cell_stats.where("parts > 1"), ["cell"])
    unresolved = materialize(unresolved.selectExpr("*", "component != largest AS host"))
    remaining_edges = materialize(find_edges(unresolved, "tile < host_tiles", False))
    for side in "ab":
        remaining_edges = _apply_labels(remaining_edges, side, labels)
    return _apply_labels(
        _with_component(nodes, labels),
        "component",
        connected_components(remaining_edges),
    )


def _init_components(members: DataFrame) -> DataFrame:
    return members.selectExpr("*", "node AS component", "true AS host")


def _find_candidate_pairs(
    members: DataFrame,
    signed: DataFrame,
    rule: SimilarityConfig,
    tile_sets: int,
    tile_filter: str,
    nearest_only: bool,
) -> DataFrame:
    """Return the distinct candidate pairs found by probing each cell with its tiles that match ``tile_filter``."""
    tile_items = members.join(signed.select("node", "bitmap"), "node").selectExpr(
        *(
            "cell",
            "host",
            "struct(node, component, size, bitmap) AS item",
            "xxhash64(node) AS turn",
        ),
        f"least(greatest(1 / {tile_sets}, size / {_MAX_TILE_SHINGLES}), 1) AS share",
    )
    compare_tiles = partial(
        _generate_candidate_batches, rule=rule, nearest_only=nearest_only
    )
    return materialize(
        tile_pairs(split_into_tiles(tile_items), tile_filter)
        .mapInArrow(compare_tiles, "a bigint, b bigint")
        .distinct()
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return _apply_labels(
        nodes.withColumn("component", F.col("node")), "component", labels
    )


def _apply_labels(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_per_key(rows, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, F.coalesce("label", column)).drop("label")


def _build_set_signatures(
    docs: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Recompute each member's ``shingles`` and ``bitmap``. Storing them for all texts would double the corpus size."""

    def compute_signatures(texts: pa.Array) -> list[tuple[bytes, bytes]]:
        return [
            (shingles.tobytes(), bitmap(shingles))
            for shingles in (
                hash_shingles(text, rule.words) for text in to_bytes_list(texts)
            )
        ]

    member_keys = materialize(members.select("row_key", "node").distinct())
    texts = docs.select(F.expr(ROW_KEY_EXPR).alias("row_key"), "text").where(
        might_contain(member_keys, "row_key")
    )
    texts = texts.dropDuplicates(["row_key"]).join(member_keys, "row_key")
    signed = texts.select(
        "node",
        map_texts(compute_signatures, "struct<shingles: binary, bitmap: binary>").alias(
            "signed"
        ),
    )
    return materialize(signed.select("node", "signed.*"))


def _generate_candidate_batches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig, nearest_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield unconnected node pairs that pass the bitmap filter, or just each node's closest if ``nearest_only``."""
    for batch in batches:
        items, pairs = unpack_tile_pairs(batch)
        node, component, size = (
            items.field(name).to_numpy() for name in ("node", "component", "size")
        )
        bitmaps = [
            np.frombuffer(raw, np.uint64)
            for raw in to_bytes_list(items.field("bitmap"))
        ]
        candidates = []
        for left, right in pairs:
            distances = pairwise_hamming_distances(bitmaps[left], bitmaps[right])
            sizes = size[left, None] + size[right]
            is_candidate = rule.reached((sizes - distances) // 2, sizes)
            is_candidate &= rule.reached(
                np.minimum(size[left, None], size[right]), sizes
            )
            is_candidate &= component[left, None] != component[right]
            if left == right:
                is_candidate &= node[left, None] < node[right]
            if nearest_only:
                columns = np.flatnonzero(is_candidate.any(axis=0))
                rows = np.where(is_candidate, distances, np.inf).argmin(axis=0)[columns]
            else:
                rows, columns = np.nonzero(is_candidate)
            candidates.append(np.sort([node[left][rows], node[right][columns]], axis=0))
            if len(rows) > TILE_SETS:
                yield pa.record_batch(list(candidates.pop()), ["a", "b"])
        if candidates:
            yield pa.record_batch(list(np.hstack(candidates)), ["a", "b"])


def pairwise_hamming_distances(
    left_bitmaps: list[np.ndarray], right_bitmaps: list[np.ndarray]
) -> np.ndarray:
    """Return each bitmap pair's Hamming distance, a lower bound on the size of the sets' symmetric difference."""
    width = min(map(len, left_bitmaps + right_bitmaps))
    left, right = (
        np.array(
            [
                (
                    np.bitwise_xor.reduce(words.reshape(-1, width))
                    if len(words) > width
                    else words
                )
                for words in tile
            ]
        )
        for tile in (left_bitmaps, right_bitmaps)
    )
    # Process in blocks so that the XOR results stay in the CPU cache.
    blocks = np.array_split(
        left, min(len(left), math.ceil(len(left) * right.size / (1 << 16)))
    )
    return np.concatenate(
        [
            np.bitwise_count(block[:, None] ^ right).sum(axis=2, dtype=np.int32)
            for block in blocks
        ]
    )


def _overlaps(candidates: DataFrame, signed: DataFrame) -> DataFrame:
    """Compute the summed set sizes (``sizes``) and intersection size (``shared``) of each pair (``a``, ``b``)."""

    def count_shared(left_bytes: bytes, right_bytes: bytes) -> int:
        left = np.frombuffer(left_bytes, np.uint64)
        right = np.frombuffer(right_bytes, np.uint64)
        return np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )

    @F.arrow_udf("bigint")
    def count_shared_udf(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                (
                    count_shared(a.as_buffer(), b.as_buffer())
                    for a, b in zip(left_sets, right_sets)
                ),
                np.int64,
            )
        )

    signed = signed.where(
        might_contain(candidates.selectExpr("explode(array(a, b)) AS node"), "node")
    )
    for side in "ab":
        candidates = join_per_key(
            candidates,
            signed.selectExpr(f"node AS {side}", f"shingles AS of_{side}"),
            [side],
        )
    sizes = F.expr("length(of_a) DIV 8 + length(of_b) DIV 8 AS sizes")
    return candidates.select(
        "a", "b", sizes, count_shared_udf("of_a", "of_b").alias("shared")
    )
