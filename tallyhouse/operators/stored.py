"""Common views of the four stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import (
    DOCUMENT_TYPES,
    MONEY_SUM_TYPE,
    QUANTITY_SUM_TYPE,
    DocumentType,
)
from tallyhouse.sources.tables import Tables

DOCUMENT_ID = ["doc_type", "doc_id"]

# Metric name -> (SQL aggregate over a document's lines, default for a document without lines).
LINE_METRICS = {
    "line_count": ("count(*)", "0"),
    "line_total": (f"CAST(sum(extension) AS {MONEY_SUM_TYPE})", "0"),
    "qty_sum": (f"CAST(sum(quantity) AS {QUANTITY_SUM_TYPE})", "0"),
    "product_count": ("count(DISTINCT product_code)", "0"),
    "max_net_price": ("max(net_price)", "NULL"),
    "accessory_lines": ("count_if(line_no BETWEEN 900 AND 904)", "0"),
    "zero_lines": ("count_if(extension = 0)", "0"),
    "unpriced_lines": ("count_if(extension IS NULL)", "0"),
    "incomplete_lines": (
        "count_if(coalesce(product_code, '') = '' OR quantity + net_price + extension IS NULL)",
        "0",
    ),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute each SQL aggregate, aliased to its keyword name."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def documents(
    tables: Tables, kinds: Sequence[DocumentType] = DOCUMENT_TYPES
) -> DataFrame:
    """Union the summary tables of the given document types under common column names."""
    return union_all(
        tables.read(doc_type.summary).selectExpr(
            f"'{doc_type.name}' AS doc_type",
            f"{doc_type.doc_id} AS doc_id",
            f"{doc_type.number} AS doc_no",
            f"{doc_type.date} AS doc_date",
            f"* EXCEPT ({doc_type.doc_id})",
        )
        for doc_type in kinds
    )


def lines(tables: Tables, kinds: Sequence[DocumentType] = DOCUMENT_TYPES) -> DataFrame:
    """Union the line tables of the given document types under common column names."""
    return union_all(
        tables.read(doc_type.lines).selectExpr(
            f"'{doc_type.name}' AS doc_type",
            f"{doc_type.line_id} AS line_id",
            f"{doc_type.doc_id} AS doc_id",
            f"{doc_type.quantity} AS quantity",
            f"{doc_type.list_price} AS list_price",
            *(
                "po",
                "line_no",
                "product_code",
                "discount_pct",
                "net_price",
                "extension",
            ),
        )
        for doc_type in kinds
    )


def join_lines_to_parent(
    tables: Tables, doc_type: DocumentType, *parent_columns: str
) -> DataFrame:
    """Join lines to their parent document to add ``parent_columns``. Orphaned lines are dropped."""
    parents = tables.read(doc_type.summary).select(doc_type.doc_id, *parent_columns)
    return tables.read(doc_type.lines).drop("po").join(parents, doc_type.doc_id)


def with_line_metrics(
    docs: DataFrame, doc_lines: DataFrame, *metric_names: str
) -> DataFrame:
    """Add the selected ``LINE_METRICS`` to each document."""
    metrics = aggregate(
        doc_lines, DOCUMENT_ID, **{name: LINE_METRICS[name][0] for name in metric_names}
    )
    filled_columns = {
        name: F.expr(f"coalesce({name}, {LINE_METRICS[name][1]})")
        for name in metric_names
    }
    return docs.join(metrics, DOCUMENT_ID, "left").withColumns(filled_columns)


def read_documents_with_metrics(tables: Tables, *metric_names: str) -> DataFrame:
    """Read all documents with the selected ``LINE_METRICS``."""
    return with_line_metrics(documents(tables), lines(tables), *metric_names)


def sort_by_po(rows: DataFrame) -> DataFrame:
    """Sort each partition by PO so that lookups can skip most Parquet pages using min/max statistics."""
    return rows.sortWithinPartitions("po")
