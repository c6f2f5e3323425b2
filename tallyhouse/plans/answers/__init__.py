"""Jobs that inspect parser responses and preview how they would be loaded."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    DATE_TYPE,
    DOCUMENT_KEY,
    FIELD_MAPPINGS,
    ID_TYPE,
    TEXT_TYPE,
    Table,
)
from tallyhouse.operators import misreadings, outcomes, payloads
from tallyhouse.operators.documents import validate_documents, extract_field_values
from tallyhouse.operators.stored import aggregate, documents
from tallyhouse.plans.inputs import read_vendor_mappings, read_parser_responses
from tallyhouse.sources.tables import TableStore, open_tables
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

FILE_COLUMNS = {
    "parse_id": ID_TYPE,
    "vendor": TEXT_TYPE,
    "doc_type": TEXT_TYPE,
    "source_file": TEXT_TYPE,
}

FILE_OUTCOMES = Table.of(
    "file_outcomes",
    **FILE_COLUMNS,
    doc_no=TEXT_TYPE,
    status=TEXT_TYPE,
    reason=TEXT_TYPE,
    lines_seen="int",
    lines_stored="int",
)

QUARANTINE = Table.of(
    "quarantine",
    **FILE_COLUMNS,
    status=TEXT_TYPE,
    reason=TEXT_TYPE,
    missing_fields=TEXT_TYPE,
    bad_fields=TEXT_TYPE,
    first_bad_line="int",
)

ANSWER_ARCHIVE = Table.of(
    "answer_archive",
    parse_id=ID_TYPE,
    had_banking="boolean",
    kept_leaves="int",
    dropped_leaves="int",
    archived=TEXT_TYPE,
)


def decode_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each parser response decodes as JSON, with the reason for any failure."""
    return payloads.describe_decoding(read_parser_responses(spark, source))


def clean_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Parse every amount, quantity, price and line number as a load would, marking each ok, missing or bad."""
    responses = read_parser_responses(spark, source)
    return extract_field_values(
        responses,
        lambda field: field.data_type not in (TEXT_TYPE, DATE_TYPE),
        "decimal(14,4)",
    )


def clean_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse every date as a load would, distinguishing unknown formats from invalid dates."""
    responses = read_parser_responses(spark, source)
    return extract_field_values(
        responses, lambda field: field.data_type == DATE_TYPE, DATE_TYPE
    ).drop("line_pos")


def extract_text_fields(spark: SparkSession, source: str) -> DataFrame:
    """Extract every identifier, term and description as a load would, including defaults."""
    return extract_field_values(
        read_parser_responses(spark, source),
        lambda field: field.data_type == TEXT_TYPE,
        TEXT_TYPE,
    )


def payload_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the keys in each vendor's responses and when they first appeared, to detect schema drift."""
    return payloads.profile_key_paths(read_parser_responses(spark, source))


def field_coverage_drops(
    spark: SparkSession, source: str, min_files: int = 5
) -> DataFrame:
    """Flag mapped keys that a vendor's responses no longer populate, e.g. after an unannounced rename."""
    tables = open_tables(spark, source)
    mappings = tables.read(FIELD_MAPPINGS) if tables.has(FIELD_MAPPINGS) else None
    return misreadings.find_coverage_drops(
        read_parser_responses(spark, source), mappings, min_files
    )


def misread_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Flag amounts that load with the wrong sign or magnitude, such as "(100.00)" or "1.234,56"."""
    return misreadings.find_misread_amounts(read_parser_responses(spark, source))


def exclude_banking_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive only the mapped fields of each response, so that no bank details are retained."""
    archive = payloads.prune_to_mapped_fields(read_parser_responses(spark, source))
    return TableStore(spark, output).save(ANSWER_ARCHIVE, archive)


def ingest_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Record whether a load stores, skips or rejects each file, and log the counts per status."""
    validated = _materialize_checked_files(spark, source, mappings=mappings)
    existing_docs = documents(open_tables(spark, source))
    file_outcomes = TableStore(spark, output).save(
        FILE_OUTCOMES, outcomes.assign_load_status(validated, existing_docs)
    )
    log.info("files per status: %s", outcomes.count_by_status(file_outcomes))
    return file_outcomes


def load_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count a load's files and lines by vendor and outcome, to identify vendors with data quality issues."""
    file_outcomes = outcomes.assign_load_status(
        _materialize_checked_files(spark, source), documents(open_tables(spark, source))
    )
    return aggregate(
        file_outcomes,
        ["vendor", "doc_type", "status", "reason"],
        files="count(*)",
        lines_seen="sum(lines_seen)",
        lines_stored="sum(lines_stored)",
    )


def quarantine_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mappings: str | None = None,
) -> DataFrame:
    """Quarantine rejected files, listing the fields that need manual correction."""
    validated = _materialize_checked_files(
        spark,
        source,
        "missing_fields",
        "bad_fields",
        "first_bad_line",
        mappings=mappings,
    )
    file_outcomes = outcomes.assign_load_status(
        validated, documents(open_tables(spark, source))
    )
    return TableStore(spark, output).save(
        QUARANTINE, outcomes.get_rejected_files(file_outcomes)
    )


def conflicting_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicates whose PO or total differs from the retained document, as they may be corrections."""
    validated = _materialize_checked_files(spark, source, "po", "total")
    return outcomes.find_conflicting_duplicates(
        validated, documents(open_tables(spark, source))
    )


def dropped_duplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """List the lines and amounts that a load drops when deduplicating by line number."""
    affected_lines_sql = "if(size(repeated_lines) > 0, lines, NULL) AS lines"
    validated = _materialize_checked_files(
        spark, source, affected_lines_sql, "repeated_lines"
    )
    file_outcomes = outcomes.assign_load_status(
        validated, documents(open_tables(spark, source))
    )
    return outcomes.find_dropped_lines(validated, file_outcomes)


def _materialize_checked_files(
    spark: SparkSession, source: str, *extra_columns: str, mappings: str | None = None
) -> DataFrame:
    """Validate the files and materialize only the columns needed to assign a load status, plus ``extra_columns``."""
    required_columns = (
        "parse_id",
        "source_file",
        *DOCUMENT_KEY,
        "verdict",
        "lines_seen",
        "lines_stored",
    )
    validated = validate_documents(
        read_parser_responses(spark, source),
        mappings=read_vendor_mappings(spark, mappings),
    )
    return materialize(validated.selectExpr(*required_columns, *extra_columns))
