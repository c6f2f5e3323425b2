"""Join-based k-means for sparse vectors. Points and centroids are tables, so no task holds all dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize

CENTROID_KEY = ["start", "cluster"]


def kmeans(
    points: DataFrame,
    num_clusters: int,
    seed: int = 0,
    num_runs: int = 8,
    max_iter: int = 20,
) -> DataFrame:
    """Assign a ``cluster`` to each ``point``, given (``point``, ``axis``, ``value``) rows. Axis 0 is reserved.

    A single run can converge to a poor local optimum, so several run in parallel and the lowest-cost one is
    used. Each is initialized with k-means++ (Arthur and Vassilvitskii, 2007). Identical points share a cluster.
    """
    # Axis 0 makes every point join with every centroid, and carries the point's squared norm.
    norms = aggregate(
        points, ["point"], norm=_exact_sum("value * value"), axis="0L", value="0D"
    )
    points = materialize(union_all([points, norms]))
    exponential_draw = (
        f"-ln((xxhash64({seed}, start, cluster, point) / {2.0**64}D + 0.5D))"
    )

    run_ids = f"explode(sequence(1, {num_runs})) AS start"
    seeds = []
    candidates = points.where("axis = 0").selectExpr("point", run_ids, "1 AS distance")
    for cluster in range(num_clusters):
        eligible = candidates.where("distance > 1e-9").selectExpr(
            "point", "start", "distance", f"{cluster} AS cluster"
        )
        seeds.append(
            materialize(
                aggregate(
                    eligible,
                    CENTROID_KEY,
                    point=f"min_by(point, {exponential_draw} / distance)",
                )
            )
        )
        if cluster and seeds[-1].isEmpty():
            break
        candidates = _assign_nearest_centroids(
            points,
            points.join(union_all(seeds), "point").selectExpr(
                *CENTROID_KEY, "axis", "value mean"
            ),
        )

    assignments = materialize(candidates)
    previous_cost = None
    for _ in range(max_iter):
        assignments = materialize(
            _assign_nearest_centroids(points, _compute_centroids(points, assignments))
        )
        costs = aggregate(assignments, ["start"], cost="sum(distance)").select(
            "cost", "start"
        )
        cost, best_run = min(costs.collect(), default=(0, 0))
        if cost == previous_cost:
            break
        previous_cost = cost
    return assignments.where(f"start = {best_run}").select("point", "cluster")


def _exact_sum(expr: str) -> str:
    """Sum as decimals, so the result does not depend on row order or partitioning."""
    return f"sum(CAST({expr} AS DECIMAL(24, 14)))"


def _compute_centroids(points: DataFrame, assignments: DataFrame) -> DataFrame:
    sums = aggregate(
        points.join(assignments, "point"),
        [*CENTROID_KEY, "axis"],
        summed=_exact_sum("value"),
    )
    cluster_stats = join_per_key(
        sums, aggregate(assignments, CENTROID_KEY, size="count(*)"), CENTROID_KEY
    )
    return cluster_stats.selectExpr(
        *CENTROID_KEY, "axis", "double(summed) / size AS mean"
    )


def _assign_nearest_centroids(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return the nearest ``cluster`` and the squared ``distance`` to it for each point and run (``start``)."""
    joined = join_per_key(points, centroids, ["axis"])
    dot_products = aggregate(
        joined,
        ["point", *CENTROID_KEY],
        norm="max(norm)",
        product=_exact_sum("value * mean"),
    )
    pairs = join_per_key(
        dot_products,
        aggregate(centroids, CENTROID_KEY, own=_exact_sum("mean * mean")),
        CENTROID_KEY,
    )
    nearest = aggregate(
        pairs,
        ["point", "start"],
        best="min(struct(norm + own - 2 * product AS distance, cluster))",
    )
    return nearest.select("point", "start", "best.*")
