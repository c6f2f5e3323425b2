"""Deduplicate files by document key and assign each file a load status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.model import DOCUMENT_KEY
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, union_all

STATUSES = ("stored", "duplicate", "skipped", "error")

HAS_VALID_HEADER = "verdict IN ('valid', 'bad_lines')"

# Sort keys that define the load order. The last column uniquely identifies a file.
ORDER_BY_NAME = ("source_file", "parse_id")
ORDER_BY_PATH = ("source_file", "file_path")
ORDER_BY_ARRIVAL = ("parsed_at", "parse_id")


def assign_load_status(
    checked_files: DataFrame,
    stored_docs: DataFrame,
    order: Sequence[str] = ORDER_BY_NAME,
    kept_columns: Sequence[str] = (),
) -> DataFrame:
    """Assign each checked file the ``status`` and ``reason`` it would get in a sequential load.

    For each key, the stored document is kept if there is one, otherwise the first valid file.
    Any later file with a valid header is a duplicate, even if its lines are invalid; a failed
    file does not block later ones. The kept records are found in one aggregation with map-side
    combining, so heavily duplicated keys are safe. Repeated rows for a file are deduplicated.

    The added ``holder`` struct contains the kept record's ``in_batch`` flag and ``kept_columns``.
    ``checked_files`` is read several times and should be materialized.
    """
    sort_key = f"struct({', '.join(order)})"
    # For small batches, Spark broadcasts the keys and avoids shuffling the stored documents.
    batch_keys = checked_files.where(HAS_VALID_HEADER).select(*DOCUMENT_KEY).distinct()
    existing_docs = stored_docs.join(batch_keys, DOCUMENT_KEY, "left_semi")
    candidates = union_all(
        [
            checked_files.where("verdict = 'valid'").selectExpr(
                *DOCUMENT_KEY, *kept_columns, "true AS in_batch", f"{sort_key} AS turn"
            ),
            existing_docs.selectExpr(*DOCUMENT_KEY, *kept_columns, "false AS in_batch"),
        ]
    )
    holder_sql = f"min(struct({', '.join(['in_batch', 'turn', *kept_columns])}))"
    status_sql = f"""CASE
        WHEN {HAS_VALID_HEADER} AND (NOT holder.in_batch OR holder.turn < {sort_key}) THEN 'duplicate'
        WHEN verdict = 'valid' THEN 'stored'
        WHEN verdict = 'missing_field' THEN 'skipped'
        ELSE 'error'
    END"""
    reason_sql = "CASE status WHEN 'stored' THEN NULL WHEN 'duplicate' THEN 'known_key' ELSE verdict END"
    return (
        join_per_key(
            checked_files,
            aggregate(candidates, DOCUMENT_KEY, holder=holder_sql),
            DOCUMENT_KEY,
            "left",
        )
        .dropDuplicates([order[-1]])
        .selectExpr("*", f"{status_sql} AS status")
        .selectExpr(
            "* EXCEPT (lines_seen, lines_stored)",
            f"{reason_sql} AS reason",
            "if(status = 'stored', lines_seen, NULL) AS lines_seen",
            "if(status = 'stored', lines_stored, NULL) AS lines_stored",
        )
    )


def count_by_status(outcomes: DataFrame) -> dict[str, int]:
    """Return the number of files with each load status."""
    counts = (f"count_if(status = '{status}') AS `{status}`" for status in STATUSES)
    return outcomes.selectExpr(*counts).first().asDict()


def get_rejected_files(outcomes: DataFrame) -> DataFrame:
    """Return the failed and skipped files, which need manual review."""
    return outcomes.where("status IN ('error', 'skipped')")


def find_conflicting_duplicates(
    checked_files: DataFrame, stored_docs: DataFrame
) -> DataFrame:
    """Return duplicates whose PO or total differs from the kept document's. These may be corrections."""
    return (
        assign_load_status(checked_files, stored_docs, kept_columns=("po", "total"))
        .where("status = 'duplicate' AND (po != holder.po OR total != holder.total)")
        .selectExpr(
            "parse_id",
            *DOCUMENT_KEY,
            "if(holder.in_batch, 'batch', 'table') AS kept_from",
            "po",
            "holder.po AS kept_po",
            "total",
            "holder.total AS kept_total",
            "total - holder.total AS difference",
        )
    )


def find_dropped_lines(checked_files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return lines dropped from stored files for a duplicate line number, each paired with the kept line."""
    affected_files = (
        checked_files.where("size(repeated_lines) > 0")
        .dropDuplicates(["parse_id"])
        .join(
            outcomes.where("status = 'stored'").select("parse_id"),
            "parse_id",
            "left_semi",
        )
    )
    line_window = "OVER (PARTITION BY parse_id, line_no ORDER BY line_pos)"
    return (
        affected_files.selectExpr(
            "parse_id", *DOCUMENT_KEY, "inline(lines || repeated_lines)"
        )
        .where("line_no IS NOT NULL")
        .selectExpr(
            "parse_id",
            "line_pos",
            *DOCUMENT_KEY,
            "line_no",
            f"first(line_pos) {line_window} AS kept_pos",
            "product_code",
            "extension",
            f"first(extension) {line_window} AS kept_extension",
        )
        .where("line_pos != kept_pos")
    )
