"""Detect data quality issues that pass load validation: misread amounts and drops in field coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import utc_date
from tallyhouse.model import Field
from tallyhouse.operators.documents import clean_fields
from tallyhouse.operators.layout import (
    HEADER,
    LINE,
    get_target_columns,
    with_loaded_paths,
)
from tallyhouse.operators.payloads import PLACEHOLDERS, key_paths
from tallyhouse.operators.stored import aggregate

# Matches a number with regular digit grouping, an optional sign and an optional currency or unit.
WELL_FORMED_AMOUNT_PATTERN = (
    r"(?U)\A\s*[-+]?[\p{L}\p{Sc}\s#]*[-+]?"
    r"(?:[0-9]*|[1-9][0-9]{0,2}(?:,[0-9]{2})*(?:[,\s\x27’][0-9]{3})++)(?:\.[0-9]*)?"
    r"[\p{L}\p{Sc}\s%/]*\z"
)

# Number formats whose meaning is lost when cleaning keeps only digits, '.' and '-'.
LOSSY_AMOUNT_PATTERNS = {
    "negative_in_brackets": r"\(.*[0-9].*\)",
    "credit_mark": r"(?i)(?<!\p{L})(?:CR|credit)(?!\p{L})",
    "typographic_minus": r"[−–—]\D*[0-9]",
    "abbreviation_point": r"\p{L}\.\s*[0-9]",
    "decimal_comma": r"[0-9],(?:[0-9]{1,2}|[0-9]{4,})\D*$|\.[0-9]{3},[0-9]",
    "digits_run_together": r"[0-9]\s*[A-Za-z/+]+\s*[0-9]",
    "scale_suffix": r"(?i)[0-9]\s*(?:k|m|mio|bn|thousand|million)(?!\p{L})",
}


def find_misread_amounts(parsed: DataFrame) -> DataFrame:
    """Find amounts that pass cleaning but whose raw text may imply a different sign or magnitude.

    ``form`` is a key of ``LOSSY_AMOUNT_PATTERNS``, or ``irregular`` for any other malformed amount.
    """

    def is_amount(field: Field) -> bool:
        return field.data_type.startswith("decimal")

    def build_candidates_expr(
        position: str, cleaned_struct: str, text_exprs: dict[str, str]
    ) -> str:
        candidate_exprs = (
            f"""if({cleaned_struct}.{name} IS NOT NULL AND {text} RLIKE r'[^0-9.]' AND NOT {PLACEHOLDERS.is_number(text)},
                named_struct('line_pos', {position}, 'column_name', '{name}', 'printed', {PLACEHOLDERS.string(text)},
                'clean_value', CAST({cleaned_struct}.{name} AS DECIMAL(14, 4))), NULL)"""
            for name, text in text_exprs.items()
        )
        return f"array_compact(array({', '.join(candidate_exprs)}))"

    header_columns, line_columns = (
        [t for t in get_target_columns(grain) if is_amount(t.field)]
        for grain in (HEADER, LINE)
    )
    header_candidates = build_candidates_expr(
        "0", "header", {t.name: f"printed.{t.name}" for t in header_columns}
    )
    line_candidates = build_candidates_expr(
        "index + 1",
        "lines[index]",
        {t.name: t.standard("item.{}") for t in line_columns},
    )
    branches = " ".join(
        f"WHEN printed RLIKE r'{pattern}' THEN '{name}'"
        for name, pattern in LOSSY_AMOUNT_PATTERNS.items()
    )
    branches += (
        f" WHEN printed NOT RLIKE r'{WELL_FORMED_AMOUNT_PATTERN}' THEN 'irregular'"
    )
    return (
        clean_fields(parsed, wanted=is_amount)
        .selectExpr(
            *("parse_id", "vendor", "doc_type", "source_file"),
            f"""inline({header_candidates}
                || flatten(transform(coalesce(items, array()), (item, index) -> {line_candidates})))""",
        )
        .selectExpr("* EXCEPT (printed)", f"CASE {branches} END AS form")
        .where("form IS NOT NULL")
        .distinct()
    )


def find_coverage_drops(
    parsed: DataFrame,
    mappings: DataFrame | None = None,
    min_files: int = 5,
    min_drop: float = 0.6,
    lookback_months: int = 6,
) -> DataFrame:
    """Find the first month of each sharp drop in a loaded key's fill rate in a vendor's responses.

    Each month is compared with the highest rate in the previous ``lookback_months`` months with responses,
    so a drop spread over two months is detected. A month with fewer than ``min_files`` responses is pooled
    with earlier months to reach that minimum. Window partitions hold one row per month.
    """
    expected_paths = with_loaded_paths(key_paths(parsed), mappings).selectExpr(
        "*",
        f"trunc({utc_date('parsed_at')}, 'month') AS month_start",
        "explode(loaded_paths) AS key_path",
    )
    group_key = ["vendor", "doc_type", "key_path"]
    monthly_counts = aggregate(
        expected_paths,
        [*group_key, "month_start"],
        own="count(*)",
        filled="count_if(array_contains(filled_paths, key_path))",
    )
    partition_clause = f"PARTITION BY {', '.join(group_key)}"
    month_window = f"{partition_clause} ORDER BY month_start"
    pooling_window = (
        f"{partition_clause} ORDER BY so_far RANGE {max(min_files - 1, 0)} PRECEDING"
    )
    lookback_window = (
        f"{month_window} ROWS BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING"
    )
    return (
        monthly_counts.selectExpr("*", f"sum(own) OVER ({month_window}) AS so_far")
        .selectExpr(
            "*",
            f"sum(own) OVER ({pooling_window}) AS files",
            f"sum(filled) OVER ({pooling_window}) AS pooled",
        )
        .selectExpr(
            *group_key, "month_start", "files", "pooled / files AS filled_share"
        )
        .selectExpr(
            "*",
            f"max(if(files >= {min_files}, filled_share, NULL)) OVER ({lookback_window}) AS previous_share",
        )
        .selectExpr(
            "*",
            f"(round(previous_share - filled_share, 9) >= {float(min_drop)}D) IS TRUE AS low",
        )
        .selectExpr("*", f"lag(low, 1, false) OVER ({month_window}) AS was_low")
        .where("low AND NOT was_low")
        .drop("low", "was_low")
    )
