"""Match statement lines that bill two or three invoices of one order as a single amount.

The search runs per candidate *pool*: the invoices of one order within the match window of one statement
date. Invoices with equal totals collapse into one entry with a count, so duplicates add no work. Every pool
also gets a zero sentinel entry meaning "no third invoice", so pairs can be handled as triples.

Pools are split into blocks, and pairwise sums are computed once, partitioned by block pair. The
third entry is joined to whichever side of ``a + b + c = amount`` is cheaper: the pairs if the pool is
small relative to its statement, as with a standing order, and otherwise the amounts. The two sides are
then matched with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import PO_KEY
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.statements import STATEMENT_MATCH_WINDOW_DAYS
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize, task_count

STATEMENT_PO_KEY = [*PO_KEY, "statement_date"]
INVOICE_POOL_KEY = [*STATEMENT_PO_KEY, "order_no"]


def match_lump_sums(
    statement_lines: DataFrame,
    invoices: DataFrame,
    window_days: int = STATEMENT_MATCH_WINDOW_DAYS,
    block_size: int = 128,
) -> DataFrame:
    """Match lines with no invoice number to invoice sets by sum, returning the match count and first match.

    ``block_size`` only controls how the work is partitioned; it does not affect the result.
    """
    lines = (
        statement_lines.where("invoice_no IS NULL")
        .selectExpr(
            "statement_line_id",
            *STATEMENT_PO_KEY,
            "amount",
            "bigint(amount * 100) AS cents",
        )
        .dropna()
        .distinct()
    )
    amounts = lines.select(*STATEMENT_PO_KEY, "cents").distinct()
    amount_counts = aggregate(amounts, STATEMENT_PO_KEY, amounts="count(*)")
    blocks = _blocks(
        _aggregate_candidate_invoices(lines, invoices, window_days), block_size
    )
    blocks = materialize(join_per_key(blocks, amount_counts, STATEMENT_PO_KEY))
    # A pool produces about width^3 / 6 triples, versus width remainders per amount.
    is_small_pool = "width * width <= 6 * amounts"
    triples = union_all(
        [
            _combinations(blocks.where(is_small_pool), "abc"),
            _combinations(blocks.where(f"NOT {is_small_pool}"), "ab")
            .selectExpr("*", "a.cents + b.cents AS remainder")
            .join(
                _compute_remainders(
                    blocks.where(f"NOT {is_small_pool}"), amounts, block_size
                ),
                [*INVOICE_POOL_KEY, "remainder"],
            )
            .where("b <= c"),
        ]
    )

    # Equal entries are adjacent in a triple, and each repeat leaves one fewer invoice to choose from.
    # Counting permutations (six per set) avoids fractional intermediate values.
    b_offset = "int(a.cents = b.cents)"
    c_offset = "(int(b.cents = c.cents) + int(a.cents = c.cents))"
    num_orderings = f"decode({b_offset} + {c_offset}, 0, 6, 1, 3, 1)"
    num_choices = f"CAST(a.copies AS DECIMAL(38)) * (b.copies - {b_offset}) * (c.copies - {c_offset})"
    lowest_ids = f"array_compact(array(get(a.ids, 0), get(b.ids, {b_offset}), get(c.ids, {c_offset})))"
    sums = aggregate(
        triples.where(f"b.copies > {b_offset} AND c.copies > {c_offset}").selectExpr(
            *STATEMENT_PO_KEY,
            "a.cents + b.cents + c.cents AS cents",
            f"{num_choices} * {num_orderings} AS arrangements",
            f"sort_array({lowest_ids}) AS ids",
        ),
        [*STATEMENT_PO_KEY, "cents"],
        arrangements="sum(arrangements)",
        ids="min(struct(size(ids), ids)).ids",
    )
    return join_per_key(lines, sums, [*STATEMENT_PO_KEY, "cents"]).selectExpr(
        "statement_line_id",
        *PO_KEY,
        "amount",
        "arrangements DIV 6 AS explanations",
        "ids[0] AS first_invoice_id",
        "ids[1] AS second_invoice_id",
        "get(ids, 2) AS third_invoice_id",
    )


def _aggregate_candidate_invoices(
    lines: DataFrame, invoices: DataFrame, window_days: int
) -> DataFrame:
    """Return the invoice count and the three lowest invoice IDs per pool and total."""
    period_template = f"floor(unix_date({{}}) / {window_days + 1})"
    statement_dates = lines.selectExpr(
        *STATEMENT_PO_KEY, f"{period_template.format('statement_date')} AS period"
    ).distinct()
    invoice_period = period_template.format("invoice_date")
    candidates = (
        invoices.where("order_no IS NOT NULL AND total != 0")
        .selectExpr(
            "*", f"explode(array({invoice_period}, {invoice_period} + 1)) AS period"
        )
        .transform(join_per_key, statement_dates, [*PO_KEY, "period"])
        .where(f"datediff(statement_date, invoice_date) BETWEEN 0 AND {window_days}")
        .selectExpr(*INVOICE_POOL_KEY, "bigint(total * 100) AS cents", "invoice_id")
    )
    entry_key = [*INVOICE_POOL_KEY, "cents"]
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(entry_key)} ORDER BY invoice_id) AS rank"
    top_ranked = candidates.selectExpr("*", rank_expr).where("rank <= 3")
    return aggregate(candidates, entry_key, copies="count(*)").join(
        aggregate(top_ranked, entry_key, ids="sort_array(collect_list(invoice_id))"),
        entry_key,
    )


def _blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Split each pool of two or more invoices, plus its zero sentinel, into arrays of about ``block_size``."""
    entries = materialize(entries)
    pools = aggregate(
        entries, INVOICE_POOL_KEY, width="count(*)", invoices="sum(copies)"
    ).where("invoices > 1")
    sentinels = pools.selectExpr(
        "*", "0L AS cents", "1L AS copies", "CAST(array() AS ARRAY<LONG>) ids"
    )
    bucketed = union_all(
        [join_per_key(entries, pools, INVOICE_POOL_KEY), sentinels]
    ).selectExpr(
        "*",
        f"ceil(width / {block_size}) AS blocks",
        "pmod(xxhash64(cents), blocks) AS block",
    )
    return aggregate(
        bucketed,
        [*INVOICE_POOL_KEY, "width", "blocks", "block"],
        entries="collect_list(struct(block, cents, copies, ids))",
    )


def _combinations(blocks: DataFrame, aliases: str) -> DataFrame:
    """Generate non-decreasing combinations of one entry per alias, partitioned by tile (one block per alias)."""
    tiles = blocks.selectExpr(
        *INVOICE_POOL_KEY, "blocks", "block", f"entries AS {aliases[0]}"
    )
    for alias in aliases[1:]:
        tiles = tiles.selectExpr(
            "* EXCEPT (block)", "explode(sequence(block, blocks - 1)) AS block"
        ).join(
            blocks.selectExpr(*INVOICE_POOL_KEY, "block", f"entries AS {alias}"),
            [*INVOICE_POOL_KEY, "block"],
        )
    tile_expr = f"xxhash64({', '.join([*INVOICE_POOL_KEY, *(f'{alias}[0].block' for alias in aliases)])}) AS tile"
    combinations = tiles.selectExpr(*INVOICE_POOL_KEY, *aliases, tile_expr).repartition(
        task_count(blocks.sparkSession), "tile"
    )
    for prev_alias, alias in zip([None, *aliases], aliases):
        combinations = combinations.selectExpr(
            f"* EXCEPT ({alias})", f"explode({alias}) AS {alias}"
        )
        combinations = (
            combinations.where(f"{prev_alias} <= {alias}")
            if prev_alias
            else combinations
        )
    return combinations.drop("tile")


def _compute_remainders(
    blocks: DataFrame, amounts: DataFrame, block_size: int
) -> DataFrame:
    """Compute the required pair sum, ``amount - c``, for each entry ``c`` and each amount on its statement."""
    num_buckets = f"ceil(amounts / {block_size})"
    amount_counts = aggregate(blocks, STATEMENT_PO_KEY, amounts="first(amounts)")
    bucketed = join_per_key(amounts, amount_counts, STATEMENT_PO_KEY).selectExpr(
        "*", f"pmod(xxhash64(cents), {num_buckets}) AS part"
    )
    amount_buckets = aggregate(
        bucketed, [*STATEMENT_PO_KEY, "part"], stated="collect_list(cents)"
    )
    tiles = (
        blocks.selectExpr(
            *INVOICE_POOL_KEY,
            "block",
            "entries",
            f"explode(sequence(0L, {num_buckets} - 1)) AS part",
        )
        .transform(join_per_key, amount_buckets, [*STATEMENT_PO_KEY, "part"])
        .repartition(
            task_count(blocks.sparkSession), *INVOICE_POOL_KEY, "block", "part"
        )
    )
    # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the pairs.
    return materialize(
        tiles.selectExpr(
            *INVOICE_POOL_KEY, "stated", "explode(entries) AS c"
        ).selectExpr(
            *INVOICE_POOL_KEY,
            "c",
            "explode(transform(stated, cents -> cents - c.cents)) AS remainder",
        )
    )
