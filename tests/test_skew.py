"""Tests that skewed keys are distributed across tasks without changing the results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import (
    with_running_aggregates,
    first_after,
    join_per_key,
    last_before,
    rows_before,
    sum_before,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where one hot key has half the rows and long runs of null values."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 301)) AS key",
        "xxhash64(id) AS turn",
        "if(id % 700 < 3 OR id % 6 = 1, id - 2000, NULL) AS value",
    )


def test_running_aggregates_match_window_functions(lopsided, as_if_large):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("turn")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = lopsided.withColumns(
        {
            "rank": F.row_number().over(window) - 1,
            "earlier": F.coalesce(F.sum(value).over(preceding), F.lit(0)),
            "previous": F.last(value, ignorenulls=True).over(preceding),
            "next": F.first(value, ignorenulls=True).over(following),
        }
    )
    result_df = with_running_aggregates(
        lopsided,
        ["key"],
        ["turn"],
        rank=rows_before(),
        earlier=sum_before(value),
        previous=last_before(value),
        next=first_after(value),
    )
    assert_rows_equal(result_df, collect_rows(expected_df))


def test_hot_key_is_split_across_partitions(lopsided, as_if_large):
    ranked_df = with_running_aggregates(lopsided, ["key"], ["turn"], rank=rows_before())
    partition_sizes = Counter(
        row.task
        for row in ranked_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 4000 / 4
    plan_above_broadcasts = (
        ranked_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("BroadcastEx")[0]
    )
    assert plan_above_broadcasts.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_splits_skewed_join_with_aggregate(lopsided, as_if_large, settings, how):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_per_key(lopsided, lopsided.groupBy("key").count(), ["key"], how)
    assert len(joined_df.collect()) == 4000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_chains_stars_and_small_graphs(spark):
    rng = random.Random(3)
    chain = [f"c{n:03d}" for n in range(200)]
    components = [
        ("A", chain),
        ("B", chain[:100]),
        ("B", chain[100:]),
        ("A", ["hub", *map(str, range(300))]),
    ]
    components += [
        ("A", [f"s{n}-{k}" for k in range(rng.randrange(2, 5))]) for n in range(30)
    ]
    edges = [("A", "alone", "alone")]
    for vendor, nodes in components:
        src_nodes = ["hub"] * len(nodes) if nodes[0] == "hub" else nodes
        edges += [
            (vendor, *rng.sample(pair, 2))
            for pair in zip(src_nodes, nodes[1:])
            for _ in range(2)
        ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "vendor string, a string, b string"), ["vendor"]
    )
    rows = (
        labels_df.groupBy("vendor", "component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted((row.vendor, sorted(row.nodes)) for row in rows) == sorted(
        (vendor, sorted(nodes)) for vendor, nodes in components
    )
