"""Predict product codes from invoice line descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import INVOICE
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, join_lines_to_parent
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize

NGRAM_LENGTHS = (3, 6)

# Match runs of letters or of digits, so that "48x30" and "48 x 30" produce the same tokens.
TOKEN = r"\p{L}+|\p{Nd}+"

DESCRIPTION_HASH_EXPR = "xxhash64(vendor, description) AS wording"


def predict_product_codes(tables: Tables, holdout_start_date: str) -> DataFrame:
    """Predict a product code for each unlabeled line and each labeled line in the holdout set.

    Training maps each n-gram in a vendor's descriptions to its most frequent product code.
    Prediction is a weighted vote over a description's n-grams, with higher weights for longer and
    less ambiguous ones. The model has one row per n-gram, so cost is linear in the text size.
    Identical descriptions are deduplicated per vendor before scoring.
    """
    line_role_expr = f"""CASE
        WHEN coalesce(product_code, '') = '' THEN 'missing'
        WHEN invoice_date >= DATE '{holdout_start_date}' THEN 'held_out'
        ELSE 'training'
    END"""
    lines_df = materialize(
        join_lines_to_parent(tables, INVOICE, "vendor", "invoice_date")
        .where("description != ''")
        .selectExpr(
            "invoice_line_id",
            "vendor",
            f"{line_role_expr} AS line_role",
            "product_code",
            "description",
        )
    )
    training_df = lines_df.where("line_role = 'training'")
    inference_df = lines_df.where("line_role != 'training'")
    description_keys = ["vendor", "description"]

    training_ngrams_df = _explode_ngrams(
        aggregate(training_df, [*description_keys, "product_code"], lines="count(*)")
    )
    model_df = aggregate(
        aggregate(training_ngrams_df, ["phrase", "product_code"], lines="sum(lines)"),
        ["phrase"],
        code="min(struct(-lines, product_code)).product_code",
        certainty="max(lines) / (sum(lines) + 1)",
    )
    descriptions_df = (
        inference_df.select(*description_keys)
        .distinct()
        .selectExpr("*", DESCRIPTION_HASH_EXPR)
    )
    votes_df = aggregate(
        join_per_key(
            _explode_ngrams(descriptions_df).hint("merge"),
            model_df.hint("merge"),
            ["phrase"],
        ),
        ["wording", "code"],
        weight="sum(bigint(1e9 * words * pow(certainty, 2)))",
    )
    predictions_df = aggregate(
        votes_df, ["wording"], predicted_code="min(struct(-weight, code)).code"
    )
    return join_per_key(
        inference_df.selectExpr("*", DESCRIPTION_HASH_EXPR),
        predictions_df,
        ["wording"],
        "left",
    ).select("invoice_line_id", "vendor", "line_role", "product_code", "predicted_code")


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Explode each description into one row per distinct n-gram, hashed with its vendor.

    A description with fewer than n tokens is treated as a single n-gram. Every description also
    gets a zero-weight empty n-gram, which provides the vendor's most frequent code as a fallback.
    """
    ngram_exprs = (
        f"""transform(
            array_distinct(transform(sequence(1, greatest(size(tokens) - {n - 1}, 1)),
                start -> xxhash64(vendor, {n}, slice(tokens, start, {n})))),
            phrase -> named_struct('phrase', phrase, 'words', {n}))"""
        for n in NGRAM_LENGTHS
    )
    empty_ngram_expr = "array(named_struct('phrase', xxhash64(vendor), 'words', 0))"
    return rows.selectExpr(
        "*",
        f"regexp_extract_all(replace(lower(description), '×', 'x'), r'{TOKEN}', 0) AS tokens",
    ).selectExpr(
        "* EXCEPT (tokens)", f"inline({' || '.join([empty_ngram_expr, *ngram_exprs])})"
    )
