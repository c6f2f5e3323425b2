"""Skew-resistant joins and window aggregates that stay parallel when one key dominates the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize, task_count

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# Slice boundaries are estimated from a sample, so use several slices per task to balance the load.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over ``keys`` so that AQE skew join optimization can apply.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its keys, so a redundant join key is added to force
    that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(per_key.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


class RunningAggregate(NamedTuple):
    """Defines a running aggregate over a group and how to merge the partial results of its slices."""

    value: Column
    accumulate: Callable[[Column], Column]
    of_slice: Column
    combine: Callable[[Column, Column], Column]
    sort: Callable[[str], Column] = F.asc


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows in the group, giving 0 for the first row."""
    return RunningAggregate(
        value, F.sum, F.sum(value), lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def rows_before() -> RunningAggregate:
    """Count the preceding rows in the group, giving a zero-based row number."""
    return sum_before(F.lit(1))


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows in the group."""
    return _nearest_non_null(value, F.max_by, F.asc)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value from the following rows in the group."""
    return _nearest_non_null(value, F.min_by, F.desc)


def _nearest_non_null(
    value: Column, agg_func: Callable, sort: Callable[[str], Column]
) -> RunningAggregate:
    slice_value = agg_func(value, F.when(value.isNotNull(), F.col("_turn")))
    return RunningAggregate(
        value, partial(F.last, ignorenulls=True), slice_value, F.coalesce, sort
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, like a window partitioned by non-null ``keys`` and ordered by ``order``.

    A plain window would sort a whole group in one task. Instead, large groups are detected by
    sampling and range-partitioned into slices of similar size. Each slice runs its own window,
    seeded with the aggregate of the preceding slices, so the rows are still shuffled only once.
    Sampling affects the slice boundaries but never the result.

    ``order`` holds SQL expressions and should be unique within a group, since ties cannot be split
    across slices. ``rows`` is read several times, so materialize anything costlier than a scan.
    """
    sort_fields = ", ".join(
        f"{expr} AS term_{index}" for index, expr in enumerate(order)
    )
    keyed_rows = rows.selectExpr("*", f"struct({sort_fields}) AS _turn")
    num_tasks = task_count(rows.sparkSession)
    num_slices = num_tasks * SLICES_PER_TASK
    # Both broadcasts below hold about one entry per slice, regardless of the row count.
    boundaries = F.broadcast(_cuts(keyed_rows, keys, num_slices))

    prefix_columns, result_columns = [], []
    for name, spec in aggregates.items():
        across_slices = (
            Window.partitionBy(*keys)
            .orderBy(spec.sort("_slice"))
            .rowsBetween(*PRECEDING_ROWS_FRAME)
        )
        within_slice = Window.partitionBy(*keys, "_slice", "_task").orderBy(
            spec.sort("_turn")
        )
        prefix_columns.append(
            spec.accumulate(F.col(name)).over(across_slices).alias(f"_handed_{name}")
        )
        local_result = spec.accumulate(spec.value).over(
            within_slice.rowsBetween(*PRECEDING_ROWS_FRAME)
        )
        result_columns.append(
            spec.combine(local_result, F.col(f"_handed_{name}")).alias(name)
        )
    prefix_aggregates = (
        with_slice(keyed_rows.join(boundaries, list(keys)), num_slices)
        .groupBy(*keys, "_slice")
        .agg(*(spec.of_slice.alias(name) for name, spec in aggregates.items()))
        .select(*keys, "_slice", *prefix_columns)
    )
    return (
        with_slice(keyed_rows.join(boundaries, list(keys), "left"), num_slices)
        # Assign a group's slices to tasks round-robin; hash collisions would overload some tasks.
        .withColumn(
            "_task",
            F.expr(f"int(pmod(bigint(hash({', '.join(keys)})) + _slice, {num_tasks}))"),
        )
        .repartitionById(num_tasks, "_task")
        .join(F.broadcast(prefix_aggregates), [*keys, "_slice"], "left")
        .select(*rows.columns, *result_columns)
    )


def _cuts(keyed_rows: DataFrame, keys: Sequence[str], num_slices: int) -> DataFrame:
    """Sample the sort key to find ascending slice boundaries for each group larger than one slice."""
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(keyed_rows.count(), 1))
    boundaries_sql = f"filter(sort_array(collect_list(_turn)), (_, i) -> (i + 1) % {SAMPLES_PER_SLICE} = 0)"
    sampled = keyed_rows.select(*keys, "_turn").sample(fraction, seed=0)
    return materialize(
        sampled.groupBy(*keys)
        .agg(F.expr(f"{boundaries_sql} AS _cuts"))
        .where("size(_cuts) > 0")
    )


def with_slice(rows: DataFrame, num_slices: int) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the number of boundaries below ``_turn``, using an unrolled binary search."""
    steps = [2**power for power in range(num_slices.bit_length(), -1, -1)]
    search_exprs = [f"0 AS _at_{steps[0]}"] + [
        f"_at_{prev_step} + if(get(_cuts, _at_{prev_step} + {step - 1}) < _turn, {step}, 0) AS _at_{step}"
        for prev_step, step in pairwise(steps)
    ]
    output_columns = [name for name in rows.columns if name != "_cuts"]
    return rows.selectExpr("*", *search_exprs).selectExpr(
        *output_columns, "_at_1 AS _slice"
    )
