"""Suggest field mappings for vendors whose parser responses do not follow the standard layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.cleaning import DATE_PATTERN, NON_NUMERIC_PATTERN
from tallyhouse.functions.variants import flatten_leaves
from tallyhouse.model import (
    DATE_TYPE,
    DOCUMENT_TYPES,
    LINE_ITEMS_PATH,
    TEXT_TYPE,
    Field,
)
from tallyhouse.operators.layout import (
    HEADER,
    LINE,
    LINE_ITEMS_TARGET,
    standard_paths_expr,
)
from tallyhouse.operators.payloads import PLACEHOLDERS, decode, deduplicate_calls
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize

PROFILE_KEY = ["vendor", "doc_type"]
COLUMN_KEY = ["doc_type", "grain", "target_column"]

# Paths that are never suggested, regardless of their values.
BANKING_PATH_PATTERN = r"(^|\.)(bankingInformation|remitTo)($|[.\[])"

# A number surrounded only by an optional sign, currency symbol or spaces.
FORMATTED_NUMBER_PATTERN = (
    r"\A[^\p{L}0-9.]{0,3}[0-9][0-9,]*(\.[0-9]+)?[^\p{L}0-9.-]{0,3}\z"
)


def suggest_mappings(
    parsed: DataFrame, tables: Tables, min_score: float = 0.1
) -> DataFrame:
    """Suggest rows for the mapping table, each with a ``score`` from 0 to 1 and the path's ``coverage``.

    A column needs a mapping when most of a vendor's responses lack its standard path. Candidates are the
    vendor's unmapped paths, however rare, that most other vendors do not have. Values are reduced to format
    signatures, such as "letters, dash, digits" or "hundreds, with cents". A path's score is the Bhattacharyya
    coefficient between its signature distribution and the stored column's, times the square root of its
    coverage. Only mutual best matches between columns and paths are suggested. Raw values are never
    written or returned.
    """
    signatures = materialize(_count_response_signatures(parsed))
    file_counts = signatures.where("key_path IS NULL").selectExpr(
        *PROFILE_KEY, "n AS files"
    )
    paths = materialize(_get_mappable_paths(signatures, file_counts))

    path_key = ["doc_type", "grain", "json_path"]
    layout = _get_standard_layout(tables)
    frequent_paths = paths.where("coverage >= 0.5")
    unmapped_columns = file_counts.join(layout, "doc_type").join(
        frequent_paths, ["vendor", *path_key], "left_anti"
    )
    cross_vendor_paths = (
        aggregate(paths, path_key, carriers="count(*)")
        .join(aggregate(file_counts, ["doc_type"], vendors="count(*)"), "doc_type")
        .where("carriers > greatest(vendors / 2, 2)")
    )
    # Every value has exactly one text signature, so summing their counts gives the path's value count.
    value_count = "sum(if(look LIKE 'text%', n, 0)) OVER (PARTITION BY vendor, doc_type, key_path)"
    candidates = (
        paths.join(union_all([layout, cross_vendor_paths]), path_key, "left_anti")
        .join(signatures.where("look IS NOT NULL"), [*PROFILE_KEY, "key_path"])
        .selectExpr("*", f"n / {value_count} AS share")
    )
    scores = aggregate(
        unmapped_columns.drop("json_path")
        .join(candidates, [*PROFILE_KEY, "grain"])
        .join(_compute_column_signature_shares(tables), [*COLUMN_KEY, "look"]),
        ["vendor", *COLUMN_KEY, "json_path", "coverage"],
        score="round(sum(sqrt(share * stored_share * coverage)), 4)",
    )
    line_array_mappings = paths.where(
        f"list.list_path != '{LINE_ITEMS_PATH}'"
    ).selectExpr(
        *PROFILE_KEY,
        f"'{HEADER}' AS grain",
        f"'{LINE_ITEMS_TARGET}' AS target_column",
        "list.list_path AS json_path",
        "list.coverage",
        "round(sqrt(list.coverage), 4) AS score",
    )
    suggestions = union_all(
        [_filter_mutual_best_matches(scores), line_array_mappings.distinct()]
    ).where(f"score >= {min_score}")
    return suggestions.select("vendor", *COLUMN_KEY, "json_path", "score", "coverage")


def _get_mappable_paths(signatures: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Return each profile's header and line paths. Mappings cannot reference other or nested arrays.

    The line-item array (``list``) is the standard one if most responses have it, else the one with the most values.
    """
    paths = (
        signatures.where("key_path IS NOT NULL AND look IS NULL")
        .join(file_counts, PROFILE_KEY)
        .selectExpr(
            *PROFILE_KEY,
            "key_path",
            "n / files AS coverage",
            r"split(key_path, r'\[\]\.?') AS steps",
        )
        .where("size(steps) <= 2 AND element_at(steps, -1) != ''")
        .where(f"key_path NOT RLIKE r'{BANKING_PATH_PATTERN}'")
    )
    arrays = aggregate(
        paths.where("size(steps) = 2").selectExpr("*", "steps[0] AS list_path"),
        [*PROFILE_KEY, "list_path"],
        keys="sum(coverage)",
        coverage="max(coverage)",
    )
    best_array = f"max(struct(list_path = '{LINE_ITEMS_PATH}' AND coverage >= 0.5, keys, list_path, coverage))"
    return (
        paths.join(aggregate(arrays, PROFILE_KEY, list=best_array), PROFILE_KEY, "left")
        .where("size(steps) = 1 OR steps[0] = list.list_path")
        .selectExpr(
            "* EXCEPT (steps)",
            f"if(size(steps) = 1, '{HEADER}', '{LINE}') AS grain",
            "element_at(steps, -1) AS json_path",
        )
    )


def _filter_mutual_best_matches(scores: DataFrame) -> DataFrame:
    top_rank_template = "row_number() OVER (PARTITION BY vendor, doc_type, grain, {} ORDER BY -score, {}) = 1"
    match_columns = ("target_column", "json_path")
    is_mutual = f"{top_rank_template.format(*match_columns)} AND {top_rank_template.format(*reversed(match_columns))}"
    return scores.selectExpr("*", f"{is_mutual} AS mutual").where("mutual")


def _text_signature(value: str) -> str:
    char_classes = (
        rf"regexp_replace(regexp_replace({value}, r'\p{{L}}+', 'a'), '[0-9]+', '9')"
    )
    # Bucket pattern and text lengths on a log scale, so that long texts share signatures.
    pattern_bucket = f"floor(log2(length({char_classes}) + 1))"
    length_bucket = f"floor(8 * ln(length({value}) + 1))"
    return f"'text ' || left({char_classes}, 4) || ' ' || {pattern_bucket} || ' ' || {length_bucket}"


def _number_signature(number: str) -> str:
    magnitude = f"floor(2 * log10(abs(double({number})) + 1))"
    scaled = f"bigint(rint(double({number}) * 10000))"
    precision_class = (
        f"if({scaled} % 10000 = 0, 'whole', if({scaled} % 100 = 0, 'cents', 'finer'))"
    )
    return f"'number ' || {magnitude} || ' ' || {precision_class}"


def _count_response_signatures(parsed: DataFrame) -> DataFrame:
    """Count values (``n``) per profile, unmapped path and signature (``look``).

    Rows with a null signature count the files containing the path; rows with a null path count all files.
    """
    is_unmapped = f"leaf.text != '' AND NOT array_contains({standard_paths_expr()}, leaf.key_path)"
    observations = f"""filter(leaves, leaf -> {is_unmapped}) || transform(
        array_append(array_distinct(leaves.key_path), NULL),
        path -> named_struct('key_path', path, 'text', string(NULL)))"""
    responses = (
        decode(parsed)
        .selectExpr(
            "parse_id",
            *PROFILE_KEY,
            f"{flatten_leaves('answer', PLACEHOLDERS)} AS leaves",
        )
        .selectExpr("parse_id", *PROFILE_KEY, f"{observations} AS sightings")
    )
    digits = f"if(text RLIKE r'{FORMATTED_NUMBER_PATTERN}', regexp_replace(text, '{NON_NUMERIC_PATTERN}', ''), NULL)"
    date_signature = f"if(text RLIKE r'{DATE_PATTERN}', 'date', NULL)"
    signature_array = f"array_compact(array({_text_signature('text')}, {_number_signature('number')}, {date_signature}))"
    signatures = (
        deduplicate_calls(responses)
        .selectExpr(*PROFILE_KEY, "inline(sightings)")
        .selectExpr("*", f"try_cast({digits} AS DECIMAL(18, 4)) AS number")
        .selectExpr(
            *PROFILE_KEY, "key_path", f"explode_outer({signature_array}) AS look"
        )
    )
    return aggregate(signatures, [*PROFILE_KEY, "key_path", "look"], n="count(*)")


def _compute_column_signature_shares(tables: Tables) -> DataFrame:
    """Compute the relative frequency of each signature within each stored column."""

    def build_signature(field: Field) -> str:
        if field.data_type == DATE_TYPE:
            return f"nvl2({field.name}, 'date', NULL)"
        return (_text_signature if field.data_type == TEXT_TYPE else _number_signature)(
            field.name
        )

    signature_dfs = []
    for doc_type in DOCUMENT_TYPES:
        for grain, table in zip((HEADER, LINE), doc_type.tables):
            stack_args = ", ".join(
                f"'{field.name}', {build_signature(field)}" for field in table.mapped
            )
            signature_dfs.append(
                tables.read(table).selectExpr(
                    f"'{doc_type.name}' AS doc_type",
                    f"'{grain}' AS grain",
                    f"stack({len(table.mapped)}, {stack_args}) AS (target_column, look)",
                )
            )
    counts = aggregate(
        union_all(signature_dfs).where("look IS NOT NULL"),
        [*COLUMN_KEY, "look"],
        n="count(*)",
    )
    share = f"n / sum(n) OVER (PARTITION BY {', '.join(COLUMN_KEY)}) AS stored_share"
    return counts.selectExpr(*COLUMN_KEY, "look", share)


def _get_standard_layout(tables: Tables) -> DataFrame:
    rows = ", ".join(
        repr((doc_type.name, grain, field.name, field.path))
        for doc_type in DOCUMENT_TYPES
        for grain, table in zip((HEADER, LINE), doc_type.tables)
        for field in table.mapped
    )
    return tables.spark.sql(
        f"VALUES {rows} AS layout(doc_type, grain, target_column, json_path)"
    )
