"""Split cells into size-limited tiles for pairwise comparison, regardless of skew in cell size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize, task_count


def split_into_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into numbered tiles: ``cell``, ``tile``, ``tiles``, ``host_tiles``, ``items``.

    Each member has an ``item``, a ``share`` (the fraction of a tile it fills) and a ``turn`` (the hash that
    selects its tile). Members flagged ``host`` must be compared with the whole cell; the others need not be
    compared with each other. Hosts occupy the first tiles, and a small cell uses a single tile. Cells that
    require no comparisons are dropped.
    """
    cell_sizes = aggregate(
        members,
        ["cell"],
        members="count(*)",
        of_hosts="sum(if(host, share, 0))",
        of_guests="sum(if(host, 0, share))",
    )
    tile_counts = cell_sizes.where("members > 1 AND of_hosts > 0").selectExpr(
        "cell",
        "ceil(of_hosts) AS host_tiles",
        "if(of_hosts + of_guests <= 1, 1, host_tiles + ceil(of_guests)) AS tiles",
    )
    tile_expr = """CASE
        WHEN tiles = 1 THEN 0
        WHEN host THEN pmod(turn, host_tiles)
        ELSE host_tiles + pmod(turn, tiles - host_tiles)
    END"""
    tile_assignments = join_per_key(
        members, materialize(tile_counts), ["cell"]
    ).selectExpr("*", f"{tile_expr} AS tile")
    return aggregate(
        tile_assignments,
        ["cell", "tile", "tiles", "host_tiles"],
        items="collect_list(item)",
    )


def tile_pairs(tiles: DataFrame, visiting: str = "tile < host_tiles") -> DataFrame:
    """Pair each tile matching the ``visiting`` predicate with every later tile in its cell, as (``first``, ``second``).

    Each matching tile also gets a self-pair with a null ``second``. Rows are distributed evenly across tasks.
    """
    tiles = materialize(tiles)
    left_tiles = tiles.where(visiting)
    num_partitions = task_count(tiles.sparkSession)
    # Replicate tiles in two stages so that no single task handles the entire fan-out for a large cell.
    replicated_tiles = (
        left_tiles.where("tile + 1 < tiles")
        .selectExpr("*", "ceil(sqrt(tiles)) AS stride")
        .selectExpr("*", "explode(sequence(tile + 1, tiles - 1, stride)) AS start")
        .repartition("cell", "start")
        .selectExpr(
            "cell",
            "explode(sequence(start, least(start + stride, tiles) - 1)) AS tile",
            "items AS first",
        )
    )
    right_tiles = tiles.where("tile > 0").selectExpr("cell", "tile", "items AS second")
    self_pairs = left_tiles.repartition(num_partitions, "cell", "tile").selectExpr(
        "items AS first"
    )
    cross_pairs = replicated_tiles.repartition(num_partitions, "cell", "tile").join(
        right_tiles, ["cell", "tile"]
    )
    return union_all([self_pairs, cross_pairs.select("first", "second")])


def unpack_tile_pairs(
    batch: pa.RecordBatch,
) -> tuple[pa.StructArray, Iterator[tuple[slice, slice]]]:
    """Return the flattened items of a ``tile_pairs`` batch and the slices of each row's two tiles."""
    left_tiles = batch["first"]
    right_tiles = batch["second"]
    items = pa.concat_arrays(
        [left_tiles.flatten().cast(right_tiles.type.value_type), right_tiles.flatten()]
    )
    lengths = pa.concat_arrays(
        [left_tiles.value_lengths(), right_tiles.value_lengths()]
    ).fill_null(0)
    tile_slices = [
        slice(*bounds)
        for bounds in pairwise([0, *lengths.to_numpy().cumsum().tolist()])
    ]
    pairs = zip(tile_slices, tile_slices[len(batch) :])
    return items, (
        (first, second if second.stop > second.start else first)
        for first, second in pairs
    )
