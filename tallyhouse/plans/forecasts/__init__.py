"""Jobs that train models on historical documents. Cutoff dates between training and scoring are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import field_mappings, layouts, orders, product_codes
from tallyhouse.plans.inputs import read_parser_responses, read_summaries
from tallyhouse.sources.tables import open_tables


def detect_misfiled_documents(
    spark: SparkSession, source: str, train_before: str = "2026-03-01"
) -> DataFrame:
    """Flag files whose document type, as predicted from the parser response, does not match their folder."""
    return layouts.score_document_types(
        read_parser_responses(spark, source), train_before
    )


def cluster_payload_layouts(
    spark: SparkSession, source: str, groups: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster vendors whose responses have similar keys, so that each cluster can share a mapping."""
    return layouts.cluster_layouts(read_parser_responses(spark, source), groups, seed)


def suggest_field_mappings(spark: SparkSession, source: str) -> DataFrame:
    """Suggest ``field_mappings`` rows for vendors whose responses lack the standard paths."""
    return field_mappings.suggest_mappings(
        read_parser_responses(spark, source), open_tables(spark, source)
    )


def impute_product_codes(
    spark: SparkSession, source: str, hold_out_from: str = "2025-07-01"
) -> DataFrame:
    """Predict a product code from the description where the parser failed to extract one."""
    return product_codes.predict_product_codes(
        open_tables(spark, source), hold_out_from
    )


def predict_billing_lag(
    spark: SparkSession, source: str, train_before: str = "2025-01-01"
) -> DataFrame:
    """Predict the days until an order's first invoice, to identify which unbilled orders are overdue."""
    return orders.billing_lag(*read_summaries(spark, source), train_before)


def predict_mismatch_risk(
    spark: SparkSession, source: str, train_before: str = "2025-01-01"
) -> DataFrame:
    """Score acknowledged POs by their risk of a billing mismatch, to prioritize review."""
    return orders.mismatch_risk(open_tables(spark, source), train_before)
