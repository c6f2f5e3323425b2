"""Export files for the business system, using its column names and decimal scale."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.model import INVOICE_LINES, INVOICE_SUMMARY, OA_SUMMARY
from tallyhouse.operators.reconciliation import get_matched_invoices
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import run_concurrently, materialize

# Mappings from stored column names to the business system's column names.
DOCUMENT_COLUMNS = {
    "vendor": "supplier_name",
    "invoice_no": "document_number",
    "po": "purchase_order",
    "invoice_date": "document_date",
    "currency": "currency_code",
}
HEADER_COLUMNS = {
    **DOCUMENT_COLUMNS,
    "terms": "payment_terms",
    "total": "document_amount",
}
LINE_COLUMNS = {
    "invoice_line_id": "line_ref",
    **DOCUMENT_COLUMNS,
    "product_code": "item_code",
    "description": "item_text",
    "ship_qty": "quantity",
    "net_price": "unit_cost",
    "extension": "line_amount",
}

# CSV follows RFC 4180 and preserves whitespace. Nulls are written as empty fields; empty strings are quoted.
FORMATS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}


def build_export_columns(
    rows: DataFrame, column_mapping: Mapping[str, str], scale: int = 2
) -> list[Column]:
    """Build aliased columns from ``column_mapping``, rounding decimals to at most ``scale`` places (HALF_UP)."""
    column_types = {field.name: field.dataType for field in rows.schema}
    export_columns = []
    for source_name, export_name in column_mapping.items():
        column = F.col(source_name)
        data_type = column_types[source_name]
        if isinstance(data_type, DecimalType) and data_type.scale > scale:
            column = column.cast(DecimalType(data_type.precision, scale))
        export_columns.append(column.alias(export_name))
    return export_columns


def export_matched(
    tables: Tables,
    root: str,
    file_format: str = "csv",
    line_columns: Mapping[str, str] = LINE_COLUMNS,
    header_columns: Mapping[str, str] = HEADER_COLUMNS,
    scale: int = 2,
) -> DataFrame:
    """Export invoice ``headers`` and ``lines`` for matched POs, then read back the exported lines."""
    headers_df = materialize(
        get_matched_invoices(tables.read(INVOICE_SUMMARY), tables.read(OA_SUMMARY))
    )
    line_items_df = tables.read(INVOICE_LINES).drop("po").join(headers_df, "invoice_id")
    datasets = {
        "headers": headers_df.select(
            build_export_columns(headers_df, header_columns, scale)
        ),
        "lines": line_items_df.select(
            build_export_columns(line_items_df, line_columns, scale)
        ),
    }
    export_dir = write_export(root, datasets, file_format)
    # Use a unique nullValue sentinel; otherwise Spark also reads quoted empty strings as null.
    reader = tables.spark.read.options(
        **FORMATS[file_format], nullValue=uuid.uuid4().hex
    )
    return reader.load(f"{export_dir}/lines", file_format, datasets["lines"].schema)


def write_export(
    root: str, datasets: Mapping[str, DataFrame], file_format: str = "csv"
) -> str:
    """Replace the contents of ``<root>/export`` with ``datasets`` and return the directory path.

    Data is written to a staging directory and renamed into place, so readers never see a partial or
    mixed export. The previous export is archived in ``<root>/earlier_exports``.
    """
    spark = next(iter(datasets.values())).sparkSession
    run_id = uuid.uuid4().hex
    staging_dir, export_dir = (
        Location(spark, f"{root}/{name}")
        for name in (f"export_drafts/{run_id}", "export")
    )
    writers = {
        name: df.write.options(**FORMATS[file_format]) for name, df in datasets.items()
    }
    run_concurrently(
        spark,
        (
            partial(w.save, f"{staging_dir}/{name}", file_format)
            for name, w in writers.items()
        ),
    )
    if export_dir.exists():
        Location(spark, f"{root}/earlier_exports").make_folder()
        export_dir.move_to(Location(spark, f"{root}/earlier_exports/{run_id}"))
    staging_dir.move_to(export_dir)
    return str(export_dir)
