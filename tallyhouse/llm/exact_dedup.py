"""Sort-based exact deduplication, using only built-in SQL functions.

Rows are range-partitioned on sampled boundaries, Spark's external sort makes equal texts adjacent
within each partition, and every text is compared in full with the previous one. A hash collision
can therefore never merge two different texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.selection import ROW_KEY_EXPR, filter_by_decisions
from tallyhouse.llm.texts import VALID_TEXT_EXPR
from tallyhouse.operators.skew import with_slice
from tallyhouse.operators.stored import aggregate
from tallyhouse.workspace import materialize, task_count

SAMPLES_PER_RANGE = 200

# The sort key uses a prefix and a hash of the full text to keep range boundaries small. It ends with
# the id, so that a large duplicate group is spread over many partitions instead of causing skew.
_SORT_KEY_EXPR = "struct(substring(content, 1, 16) AS head, xxhash64(content) AS whole, row_key.doc_id) AS _turn"

# On pure ASCII, lower() is equivalent to translate() and much faster.
_NORMALIZED_TEXT_EXPR = f"""CAST(if(length(text) = octet_length(text), lower(text),
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}')) AS binary)"""


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", ranges: int | None = None
) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing, and select one row to keep per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    of the normalized text, and ``row_key``. ``keep`` selects the ``smallest`` or ``largest`` id of a group.

    Null and empty texts form one group, and long texts are compared in full. A null id is kept only if
    its group has no other id. Among duplicate rows, or rows that tie on the id, exactly one is ``kept``.
    Empty input returns no rows, and other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    ranges = ranges or task_count(docs.sparkSession)
    sliced = with_slice(
        _contents(docs).withColumn(
            "_cuts", _compute_range_boundaries(docs, ranges).scalar()
        ),
        ranges,
    )
    # Bitwise NOT reverses the id order, so that the first row of a group is always the one to keep.
    rank_expr = "row_key.doc_id" if keep == "smallest" else "~row_key.doc_id"
    ranked = sliced.selectExpr(
        "*", f"struct({rank_expr} IS NULL AS unnamed, {rank_expr} AS id) AS rank"
    )
    runs = materialize(
        _summarize_duplicate_runs(ranked.repartitionById(ranges, "_slice"))
    )

    # Each partition has at most two boundary runs regardless of the data, which bounds the broadcast below.
    group_window = Window.partitionBy("edge_content")
    rank_window = group_window.orderBy("rank", "_slice")
    boundary_runs = runs.where("edge_content IS NOT NULL").select(
        "_slice",
        "run",
        F.first("row_key.doc_id").over(rank_window).alias("group_keep_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("best_run"),
    )
    return runs.join(F.broadcast(boundary_runs), ["_slice", "run"], "left").selectExpr(
        "row_key.doc_id",
        "coalesce(group_keep_id, run_keep_id) AS keep_id",
        "coalesce(group_size, run_size) AS group_size",
        "opens_run AND coalesce(best_run, true) AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, preserving the input schema."""
    return filter_by_decisions(docs, exact_duplicates(docs, keep))


def _contents(docs: DataFrame) -> DataFrame:
    return (
        docs.selectExpr(f"{ROW_KEY_EXPR} AS row_key", f"{VALID_TEXT_EXPR} AS text")
        .selectExpr("row_key", f"{_NORMALIZED_TEXT_EXPR} AS content")
        .selectExpr("*", _SORT_KEY_EXPR)
    )


def _compute_range_boundaries(docs: DataFrame, ranges: int) -> DataFrame:
    """Return one row of up to ``ranges - 1`` boundaries that balance partition bytes. They never affect results."""
    fraction = min(1.0, ranges * SAMPLES_PER_RANGE / max(docs.count(), 1))
    sampled = _contents(docs.sample(fraction, seed=0)).selectExpr(
        "_turn", "length(content) + 100 AS bytes"
    )
    offset_expr = "sum(bytes) OVER (ORDER BY _turn ROWS UNBOUNDED PRECEDING) - bytes"
    bucketed = sampled.selectExpr(
        "_turn", f"({offset_expr}) * {ranges} DIV sum(bytes) OVER () AS part"
    ).where("part > 0")
    return materialize(
        aggregate(bucketed, ["part"], cut="min(_turn)").selectExpr(
            "sort_array(collect_list(cut)) AS cuts"
        )
    )


def _summarize_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Number the runs of equal content in each partition, and add each run's size and id to keep.

    Only a partition's first and last runs can span partitions, so only they retain their content.
    """
    sort_window = Window.partitionBy("_slice").orderBy(
        "_turn.head", "_turn.whole", "content", "rank", "row_key"
    )
    flagged = partitioned.select(
        *("_slice", "rank", "row_key", "content"),
        (~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))).alias(
            "opens_run"
        ),
        F.lead("content").over(sort_window).isNull().alias("ends_range"),
        F.row_number().over(sort_window).alias("position"),
    )
    hashed = flagged.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.expr("if(position = 1 OR ends_range, content, NULL)"),
        }
    )
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("_slice", "run").orderBy("position")
    run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hashed.withColumn(
        "run", F.count_if("opens_run").over(cumulative_window)
    ).select(
        *("_slice", "run", "opens_run", "rank", "row_key", "text_sha256"),
        F.first("row_key.doc_id").over(run_window).alias("run_keep_id"),
        F.count("*").over(run_window).alias("run_size"),
        F.when(F.col("opens_run"), F.max("content").over(run_window)).alias(
            "edge_content"
        ),
    )
