"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.stored import aggregate
from tallyhouse.workspace import materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (``node``, ``component``) labels for the (``a``, ``b``) edges in each ``group_cols`` group.

    Each component is labeled with an arbitrary one of its nodes. Nodes with only self-loops are omitted.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node merges into its neighbor
    with the lowest hash until no edges remain. Every iteration shrinks the graph by a constant
    fraction, even for long chains and large stars.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        canonical_edges = df.where("a != b").selectExpr(
            *group_cols, "least(a, b) a", "greatest(a, b) b"
        )
        return materialize(canonical_edges.distinct())

    edges, contractions = normalize_edges(edges), []
    while not edges.isEmpty():
        neighbors = edges.selectExpr(
            *group_cols, "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
        )
        representative_expr = f"min_by(option, xxhash64({len(contractions)}, option))"
        contractions.append(
            materialize(
                aggregate(neighbors, [*group_cols, "node"], target=representative_expr)
            )
        )
        edges = normalize_edges(
            edges.join(
                contractions[-1].toDF(*group_cols, "a", "new_a"), [*group_cols, "a"]
            )
            .join(contractions[-1].toDF(*group_cols, "b", "new_b"), [*group_cols, "b"])
            .selectExpr(*group_cols, "new_a AS a", "new_b AS b")
        )

    labels = edges.toDF(*group_cols, "node", "component")
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.withColumnRenamed("node", "target"), [*group_cols, "target"], "left"
        )
        labels = labels.selectExpr(
            *group_cols, "node", "coalesce(component, target) AS component"
        )
    return materialize(labels)
