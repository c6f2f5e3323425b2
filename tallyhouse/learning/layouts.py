"""Classify document types and cluster vendor layouts using the keys in parser responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.learning.sparse_kmeans import kmeans
from tallyhouse.operators.payloads import key_paths
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate
from tallyhouse.workspace import materialize

PROFILE_KEY = ["vendor", "doc_type"]


def score_document_types(parsed: DataFrame, train_before: str) -> DataFrame:
    """Score how likely each response parsed on or after ``train_before`` is to be an invoice.

    Earlier responses are the training set, labelled by source folder. Naive Bayes on the populated
    keys trains in one pass and is robust to a few mislabelled examples. The model is a table with
    one row per key, so the number of keys is unbounded.
    """
    responses = materialize(
        key_paths(parsed).selectExpr(
            "parse_id",
            *PROFILE_KEY,
            "filled_paths",
            "double(doc_type = 'invoice') AS label",
            f"parsed_at < {utc_midnight(train_before)} AS known",
        )
    )
    train_df = responses.where("known")
    scoring_df = responses.where("NOT known")
    train_keys = train_df.selectExpr(
        "label", "explode(array_append(filled_paths, NULL)) AS key_path"
    )
    counts = materialize(
        aggregate(train_keys, ["key_path"], invoices="sum(label)", oas="sum(1 - label)")
    )
    # The row with a null path holds the response count per class.
    prior, invoice_key_count, oa_key_count = counts.selectExpr(
        "coalesce(max(if(key_path IS NULL, invoices / (invoices + oas), NULL)), 0.5D)",
        *(
            f"coalesce(sum({column} + 1) FILTER (WHERE key_path IS NOT NULL), 1D)"
            for column in ("invoices", "oas")
        ),
    ).first()
    log_likelihood_ratio = (
        f"ln((invoices + 1) / {invoice_key_count}D) - ln((oas + 1) / {oa_key_count}D)"
    )
    weights = counts.selectExpr(
        "key_path", f"CAST({log_likelihood_ratio} AS DECIMAL(18, 12)) AS weight"
    )
    keys = scoring_df.selectExpr(
        "parse_id", *PROFILE_KEY, "explode_outer(filled_paths) AS key_path"
    )
    evidence_df = aggregate(
        keys.join(weights, "key_path", "left"),
        ["parse_id", *PROFILE_KEY],
        evidence="sum(weight)",
    )
    key_probability = "(1 + tanh(coalesce(evidence, 0) / 2)) / 2"
    posterior = (
        f"{prior}D * by_keys / ({prior}D * by_keys + {1 - prior}D * (1 - by_keys))"
    )
    predicted_type = "if(invoice_score >= 0.5, 'invoice', 'oa')"
    return (
        evidence_df.selectExpr("*", f"{key_probability} AS by_keys")
        .selectExpr(
            "parse_id",
            *PROFILE_KEY,
            f"{posterior if 0 < prior < 1 else f'{prior}D'} AS invoice_score",
        )
        .selectExpr(
            "*",
            f"{predicted_type} AS predicted_type",
            f"{predicted_type} != doc_type AS suspect",
        )
    )


def cluster_layouts(
    parsed: DataFrame, num_clusters: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster (vendor, document type) profiles by the fraction of their responses containing each key.

    Each key is a dimension. Vectors are sparse, so a profile's cost depends only on the keys it has,
    including when computing ``distance`` to its cluster centroid.
    """
    keys = key_paths(parsed).selectExpr(
        *PROFILE_KEY, "explode(array_append(key_paths, NULL)) key_path"
    )
    counts = materialize(aggregate(keys, [*PROFILE_KEY, "key_path"], n="count(*)"))
    file_counts = counts.where("key_path IS NULL").selectExpr(
        *PROFILE_KEY, "n AS files"
    )
    # Keep the null-path row with a share of 0, so that a profile with no keys still has a row.
    shares = counts.join(file_counts, PROFILE_KEY).selectExpr(
        "*",
        "struct(vendor, doc_type) AS point",
        "if(key_path IS NULL, 0, n / files) AS share",
    )
    assignments = kmeans(
        shares.selectExpr("point", "xxhash64(key_path) | 1 AS axis", "share AS value"),
        num_clusters,
        seed,
    )
    members = materialize(shares.join(assignments.toDF("point", "layout_id"), "point"))

    layout_key = ["layout_id"]
    coordinate_key = ["layout_id", "key_path"]
    layout_sizes = aggregate(members, layout_key, profiles="count_if(key_path IS NULL)")
    sums = aggregate(members, coordinate_key, summed="sum(share)").join(
        layout_sizes, layout_key
    )
    centroids = sums.selectExpr(*coordinate_key, "summed / profiles AS mean")
    # Decimal sums are exact, so the missing-key term is exactly 0 for a profile with all of its cluster's keys.
    sum_of_squares = "sum(CAST(mean * mean AS DECIMAL(28, 26)))"
    partial_distances = aggregate(
        members.join(centroids, coordinate_key, "left").fillna({"mean": 0}),
        [*PROFILE_KEY, "files", "layout_id"],
        on_own_keys="sum(pow(share - mean, 2))",
        covered=sum_of_squares,
    )
    return join_per_key(
        partial_distances,
        aggregate(centroids, layout_key, whole=sum_of_squares),
        layout_key,
    ).selectExpr(
        *PROFILE_KEY,
        "files",
        "layout_id",
        "sqrt(on_own_keys + greatest(whole - covered, 0)) AS distance",
    )
