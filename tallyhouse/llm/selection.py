"""Filter a corpus by row key without shuffling most of its texts.

Bitmaps of hashed keys resolve most rows map-side. They act only as a prefilter: possible matches
go through an exact join, so a saturated bitmap affects performance but never correctness.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.stored import aggregate
from tallyhouse.workspace import materialize

# Identifies documents even when ids are null or duplicated. The cast matches the key's type after it is
# written; otherwise, a join with a materialized key would shuffle the rows a second time.
ROW_KEY_EXPR = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, text_hash: bigint>)"
)

# Bitmaps use one 64-bit word per key, capped at 32 MB to limit the data sent to tasks.
MAX_BITMAP_WORDS = 1 << 22


def might_contain(wanted: DataFrame, key: str) -> Column:
    """Return a predicate testing whether ``key`` is in ``wanted``: no false negatives, about 1/64 false positives."""
    num_words = min(wanted.count() + 1, MAX_BITMAP_WORDS)
    word_index = f"int(pmod(xxhash64({key}), {num_words}))"
    bit_index = f"int(shiftrightunsigned(xxhash64({key}), 58))"
    nonzero_words = aggregate(
        wanted.selectExpr(key, f"{word_index} AS id"),
        ["id"],
        bits=f"bit_or(shiftleft(1L, {bit_index}))",
    )
    bitmap = wanted.sparkSession.range(num_words).join(nonzero_words, "id", "left")
    bitmap = bitmap.selectExpr(
        "sort_array(collect_list(struct(id, coalesce(bits, 0L) AS bits))).bits"
    )
    return F.getbit(F.get(bitmap.scalar(), F.expr(word_index)), F.expr(bit_index)) == 1


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` marked ``kept``.

    ``decisions`` must also include every row's ``group_size`` and mark singletons as kept. Singletons pass
    through and duplicates are dropped without a shuffle, so only about one text per duplicate group is shuffled.
    """
    key = f"key_{uuid.uuid4().hex}"
    decisions = materialize(
        decisions.selectExpr(
            f"row_key AS {key}", "kept", "group_size > 1 AS has_copies"
        )
    )
    may_have_duplicates = might_contain(decisions.where("has_copies"), key)
    retained_keys = materialize(
        decisions.where(F.col("kept") & may_have_duplicates).select(key)
    )
    keyed_docs = docs.select(F.expr(ROW_KEY_EXPR).alias(key), "*")
    candidates = keyed_docs.where(
        may_have_duplicates & might_contain(retained_keys, key)
    ).dropDuplicates([key])
    return (
        keyed_docs.where(~may_have_duplicates)
        .union(candidates.join(retained_keys, key, "left_semi"))
        .drop(key)
    )
