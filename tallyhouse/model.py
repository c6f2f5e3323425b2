"""Table schemas and the mapping from parser response paths to columns."""

from __future__ import annotations

from dataclasses import dataclass

ID_TYPE = "bigint"
TEXT_TYPE = "string"
DATE_TYPE = "date"
TIMESTAMP_TYPE = "timestamp"
LINE_NUMBER_TYPE = "int"
MONEY_TYPE = "decimal(12,2)"
QUANTITY_TYPE = "decimal(12,3)"
PRICE_TYPE = "decimal(12,4)"
PERCENT_TYPE = "decimal(6,3)"
MONEY_SUM_TYPE = "decimal(22,2)"
QUANTITY_SUM_TYPE = "decimal(22,3)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``path`` is its dotted JSON path in the standard parser response, if any.

    An ``on_request`` column has no default path and stays null unless a field mapping provides one.
    """

    name: str
    data_type: str
    path: str | None = None
    required: bool = False
    default: str | None = None
    on_request: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema. With an ``upsert_key``, a newer row supersedes older rows with the same key.

    The lookup columns in ``looked_up_by`` are written with Bloom filters.
    """

    name: str
    fields: tuple[Field, ...]
    upsert_key: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, name: str, /, upsert_key: tuple[str, ...] = (), **column_types: str
    ) -> Table:
        """Define a table from column names and data types alone."""
        return cls(
            name, tuple(Field(*column) for column in column_types.items()), upsert_key
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    @property
    def mapped(self) -> list[Field]:
        return [field for field in self.fields if field.path]

    @property
    def on_request(self) -> list[Field]:
        return [field for field in self.fields if field.on_request]


@dataclass(frozen=True)
class DocumentType:
    """A document type's folder, summary and line item tables, and column names for common fields."""

    name: str
    folder: str
    summary: Table
    lines: Table
    doc_id: str
    line_id: str
    number: str
    date: str
    quantity: str
    list_price: str

    @property
    def tables(self) -> tuple[Table, Table]:
        return self.summary, self.lines


# The four document tables. Paths follow the parser's standard layout: header paths are relative to
# the response root, and line item paths to an element of the LINE_ITEMS_PATH array.
LINE_ITEMS_PATH = "lineItems"

INVOICE_SUMMARY = Table(
    "invoice_summary",
    (
        Field("invoice_id", ID_TYPE, required=True),
        Field("vendor", TEXT_TYPE, required=True),
        Field("invoice_no", TEXT_TYPE, "invoice.invoiceNo", required=True),
        Field("order_no", TEXT_TYPE, "invoice.orderNo"),
        Field("po", TEXT_TYPE, "invoice.poNo", required=True),
        Field("account_no", TEXT_TYPE, "customField.accountNo"),
        Field("salesman", TEXT_TYPE, "customField.slm", default="salesman"),
        Field("invoice_date", DATE_TYPE, "invoice.invoiceDate"),
        Field("order_date", DATE_TYPE, "customField.orderDate"),
        Field("terms", TEXT_TYPE, "paymentDetails.paymentTerms"),
        Field("freight_terms", TEXT_TYPE, "customField.freight"),
        Field("subtotal", MONEY_TYPE, "paymentDetails.subtotal"),
        Field("freight", MONEY_TYPE, on_request=True),
        Field("misc", MONEY_TYPE, on_request=True),
        Field("tax", MONEY_TYPE, on_request=True),
        Field("less_prepaid_deposit", MONEY_TYPE, "customField.lessPrepaidDeposit"),
        Field("total", MONEY_TYPE, "paymentDetails.total", required=True),
        Field(
            "currency", TEXT_TYPE, "customField.currency", required=True, default="USD"
        ),
        Field("source_file", TEXT_TYPE),
        Field("ingested_at", TIMESTAMP_TYPE, required=True),
    ),
    looked_up_by=("po", "invoice_id", "invoice_no"),
)

INVOICE_LINES = Table(
    "invoice_line_items",
    (
        Field("invoice_line_id", ID_TYPE, required=True),
        Field("invoice_id", ID_TYPE, required=True),
        Field("po", TEXT_TYPE),
        Field("line_no", LINE_NUMBER_TYPE, "lineNo"),
        Field("ord_qty", QUANTITY_TYPE, "ordQty"),
        Field("ship_qty", QUANTITY_TYPE, "shipQty"),
        Field("bo_qty", QUANTITY_TYPE, "boQty"),
        Field("product_code", TEXT_TYPE, "productCode"),
        Field("description", TEXT_TYPE, "description"),
        Field("price_list", PRICE_TYPE, "priceList"),
        Field("discount_pct", PERCENT_TYPE, "discounts"),
        Field("net_price", PRICE_TYPE, "netPrice"),
        Field("extension", MONEY_TYPE, "extension"),
    ),
    looked_up_by=("po", "invoice_id"),
)

# The parser treats every document as an invoice, so an order acknowledgement's number and date are
# returned under the invoice keys.
OA_SUMMARY = Table(
    "oa_summary",
    (
        Field("oa_id", ID_TYPE, required=True),
        Field("vendor", TEXT_TYPE, required=True),
        Field("order_no", TEXT_TYPE, "invoice.invoiceNo", required=True),
        Field("po", TEXT_TYPE, "invoice.poNo", required=True),
        Field("account_no", TEXT_TYPE, "customField.accountNo"),
        Field("salesman", TEXT_TYPE, "customField.salesman"),
        Field("order_date", DATE_TYPE, "invoice.invoiceDate"),
        Field("ship_date", DATE_TYPE, "invoice.deliveryDate"),
        Field("terms", TEXT_TYPE, "paymentDetails.paymentTerms"),
        Field("reference", TEXT_TYPE, "customField.referenceNo"),
        Field("freight_terms", TEXT_TYPE, "customField.freight"),
        Field("fob", TEXT_TYPE, "customField.fob"),
        Field("subtotal", MONEY_TYPE, "paymentDetails.subtotal"),
        Field("freight", MONEY_TYPE, on_request=True),
        Field("total", MONEY_TYPE, "paymentDetails.total", required=True),
        Field("retail_extension_total", MONEY_TYPE, on_request=True),
        Field("source_file", TEXT_TYPE),
        Field("ingested_at", TIMESTAMP_TYPE, required=True),
    ),
    looked_up_by=("po", "oa_id", "order_no"),
)

OA_LINES = Table(
    "oa_line_items",
    (
        Field("oa_line_id", ID_TYPE, required=True),
        Field("oa_id", ID_TYPE, required=True),
        Field("po", TEXT_TYPE),
        Field("line_no", LINE_NUMBER_TYPE, "line"),
        Field("qty", QUANTITY_TYPE, "qty"),
        Field("product_code", TEXT_TYPE, "productCode"),
        Field("description", TEXT_TYPE, "description"),
        Field("retail_price", PRICE_TYPE, "retailPrice"),
        Field("retail_extension", MONEY_TYPE, "retailExtension"),
        Field("discount_pct", PERCENT_TYPE, "discount"),
        Field("net_price", PRICE_TYPE, "netPrice"),
        Field("extension", MONEY_TYPE, "extension"),
    ),
    looked_up_by=("po", "oa_id"),
)

INVOICE = DocumentType(
    name="invoice",
    folder="invoices",
    summary=INVOICE_SUMMARY,
    lines=INVOICE_LINES,
    doc_id="invoice_id",
    line_id="invoice_line_id",
    number="invoice_no",
    date="invoice_date",
    quantity="ship_qty",
    list_price="price_list",
)

OA = DocumentType(
    name="oa",
    folder="oas",
    summary=OA_SUMMARY,
    lines=OA_LINES,
    doc_id="oa_id",
    line_id="oa_line_id",
    number="order_no",
    date="order_date",
    quantity="qty",
    list_price="retail_price",
)

DOCUMENT_TYPES = (INVOICE, OA)
DOCUMENT_TABLES = (INVOICE_SUMMARY, INVOICE_LINES, OA_SUMMARY, OA_LINES)

# Business keys for a document, a purchase order, a vendor's own order and a product.
DOCUMENT_KEY = ["doc_type", "vendor", "doc_no"]
PO_KEY = ["vendor", "po"]
ORDER_KEY = ["vendor", "order_no"]
PRODUCT_KEY = ["vendor", "product_code"]

# Input tables.
DROP_FILES = Table.of(
    "drop_files", file_path=TEXT_TYPE, modified_at=TIMESTAMP_TYPE, content="binary"
)

PARSED_FILES = Table.of(
    "parsed_files",
    parse_id=ID_TYPE,
    vendor=TEXT_TYPE,
    doc_type=TEXT_TYPE,
    source_file=TEXT_TYPE,
    content_sha256=TEXT_TYPE,
    parsed_at=TIMESTAMP_TYPE,
    wait_seconds="int",
    payload="binary",
    parser_error=TEXT_TYPE,
)

STATEMENT_LINES = Table.of(
    "statement_lines",
    statement_line_id=ID_TYPE,
    vendor=TEXT_TYPE,
    statement_no=TEXT_TYPE,
    statement_date=DATE_TYPE,
    po=TEXT_TYPE,
    invoice_no=TEXT_TYPE,
    amount=MONEY_TYPE,
    received_at=TIMESTAMP_TYPE,
)

DELETE_REQUESTS = Table.of(
    "delete_requests",
    request_id=ID_TYPE,
    vendor=TEXT_TYPE,
    doc_type=TEXT_TYPE,
    doc_no=TEXT_TYPE,
    requested_at=TIMESTAMP_TYPE,
)

PO_REQUESTS = Table.of(
    "po_requests", request_id=ID_TYPE, po=TEXT_TYPE, requested_at=TIMESTAMP_TYPE
)

FIELD_MAPPINGS = Table.of(
    "field_mappings",
    vendor=TEXT_TYPE,
    doc_type=TEXT_TYPE,
    grain=TEXT_TYPE,
    target_column=TEXT_TYPE,
    json_path=TEXT_TYPE,
)
