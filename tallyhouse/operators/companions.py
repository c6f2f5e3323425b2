"""Mine association rules from acknowledged orders and find orders missing a usual companion product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import OA, PRODUCT_KEY
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, join_lines_to_parent
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize, task_count

PRODUCT_PAIR_KEY = [*PRODUCT_KEY, "companion_code"]

# Product codes per block when generating pairs. Blocks spread a large order across tasks.
BLOCK_CODES = 64


def get_ordered_products(tables: Tables) -> DataFrame:
    """Return each acknowledgement's distinct product codes as a materialized DataFrame."""
    product_lines = join_lines_to_parent(tables, OA, "vendor").where(
        "product_code != ''"
    )
    return materialize(product_lines.select("oa_id", *PRODUCT_KEY).distinct())


def mine_association_rules(
    order_products: DataFrame, min_orders: int = 5, min_percent: int = 50
) -> DataFrame:
    """Return product-companion rules that meet ``min_orders`` (support) and ``min_percent`` (confidence).

    Generating all pairs would be quadratic in order size. However, a companion that appears in ``needed``
    of a product's orders still appears in ``needed - spare`` after ``spare`` orders are excluded. Each
    product's largest orders are therefore excluded from candidate generation, and only candidates that
    meet the reduced threshold are looked up in them. The result is exact.
    """
    min_support_expr = (
        f"greatest({min_orders}, (count(*) * {min_percent} + 99) DIV 100)"
    )
    product_counts = aggregate(
        order_products, PRODUCT_KEY, orders="count(*)", needed=min_support_expr
    )
    frequent_items = join_per_key(
        order_products, product_counts.where("orders >= needed"), PRODUCT_KEY
    )
    items = materialize(
        join_per_key(
            frequent_items,
            aggregate(order_products, ["oa_id"], size="count(*)"),
            ["oa_id"],
        )
    )
    items_with_cutoffs = join_per_key(
        items, _compute_large_order_cutoffs(items), PRODUCT_KEY, "left"
    ).fillna({"spare": 0})
    companions = items.selectExpr(
        "oa_id", "size", "product_code AS companion_code", "orders AS its_orders"
    )

    pairs = _within_orders(
        items_with_cutoffs.where("(size >= aside_from) IS NOT TRUE"), companions
    ).where("companion_code != product_code AND its_orders >= needed")
    pair_counts = aggregate(
        pairs,
        [*PRODUCT_PAIR_KEY, "orders", "its_orders", "needed", "spare"],
        found="count(*)",
    )
    candidates = materialize(pair_counts.where("found + spare >= needed"))
    large_order_pairs = (
        items_with_cutoffs.where("size >= aside_from")
        .join(candidates.select(*PRODUCT_PAIR_KEY), PRODUCT_KEY)
        .join(companions, ["oa_id", "companion_code"], "left_semi")
    )
    rules = (
        candidates.join(
            aggregate(large_order_pairs, PRODUCT_PAIR_KEY, found_aside="count(*)"),
            PRODUCT_PAIR_KEY,
            "left",
        )
        .selectExpr("*", "found + coalesce(found_aside, 0) AS orders_with_both")
        .where("orders_with_both >= needed")
    )
    vendor_order_counts = aggregate(
        order_products, ["vendor"], vendor_orders="count(DISTINCT oa_id)"
    )
    return join_per_key(rules, vendor_order_counts, ["vendor"]).selectExpr(
        *PRODUCT_PAIR_KEY,
        "orders_with_both",
        "orders AS orders_with_product",
        "orders_with_both / orders AS confidence",
        "confidence / (its_orders / vendor_orders) AS lift",
    )


def _within_orders(items: DataFrame, companions: DataFrame) -> DataFrame:
    """Join on ``oa_id``, salting ``items`` into a number of blocks proportional to the order's ``size``."""
    num_blocks_expr = f"ceil(size / {BLOCK_CODES})"
    join_keys = ["oa_id", "block"]
    return (
        items.selectExpr(
            "* EXCEPT (size)",
            f"pmod(xxhash64(product_code), {num_blocks_expr}) AS block",
        )
        .repartition(task_count(items.sparkSession), *join_keys)
        .join(
            companions.selectExpr(
                "*", f"explode(sequence(0L, {num_blocks_expr} - 1)) AS block"
            ).hint("merge"),
            join_keys,
        )
    )


def _compute_large_order_cutoffs(items: DataFrame) -> DataFrame:
    """Return each product's order size cutoff and the number of orders it excludes from candidate generation.

    Excluding at most half of ``needed`` (or four orders, if that is more) keeps the candidate set small, so
    the lookups cost no more than candidate generation. Each window partition has one row per order size.
    """
    size_counts = aggregate(items, [*PRODUCT_KEY, "needed", "size"], n="count(*)")
    running_count_expr = "sum(n) OVER (PARTITION BY vendor, product_code ORDER BY size DESC) AS this_long"
    excluded_sizes = size_counts.selectExpr("*", running_count_expr).where(
        "this_long < needed AND this_long <= greatest(needed DIV 2, 4)"
    )
    return aggregate(
        excluded_sizes, PRODUCT_KEY, aside_from="min(size)", spare="sum(n)"
    )


def find_missing_companions(order_products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return orders that contain a rule's product but not its companion."""
    ordered_companions = order_products.selectExpr(
        "oa_id", "product_code AS companion_code"
    )
    return (
        order_products.join(rules, PRODUCT_KEY)
        .join(ordered_companions, ["oa_id", "companion_code"], "left_anti")
        .select("oa_id", *PRODUCT_PAIR_KEY, "confidence")
    )
