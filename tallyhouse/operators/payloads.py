"""Decode raw parser responses, profile their key paths and prune them to the mapped fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.variants import (
    JSON_STRING_PATTERN,
    Placeholders,
    is_container,
    is_object,
    json_type,
    flatten_leaves,
    let,
    extract_long_strings,
    placeholder_marker,
    preserve_number_literals,
    replace_lone_surrogates,
)
from tallyhouse.model import DOCUMENT_TYPES, LINE_ITEMS_PATH, DocumentType
from tallyhouse.operators.layout import standard_paths_expr
from tallyhouse.operators.stored import aggregate

HAS_RESPONSE = "(parser_error IS NULL AND payload IS NOT NULL)"
BYTE_ORDER_MARK = "X'EFBBBF'"

# Regexes for compact JSON. The first matches keys that hold bank details; the second matches any
# leaf value after keys have been removed and strings emptied.
BANKING_KEY_PATTERN = r'[{,]"(?:bankingInformation|remitTo)":'
JSON_LEAF_PATTERN = r"[^\[\]{},]+"

# Columns added by ``decode`` that are needed to resolve the placeholders in a response.
PLACEHOLDERS = Placeholders("mark", "long_strings")


def decode(responses: DataFrame, numbers_as_printed: bool = False) -> DataFrame:
    """Replace ``payload`` and ``parser_error`` with ``had_bom``, ``answer``, ``decode_status`` and ``PLACEHOLDERS``.

    ``answer`` is the parsed JSON if the status is ``ok``, otherwise null. Malformed input never fails
    a task. For duplicate object keys the last value is used, which requires setting a session config.
    Long strings are moved to a separate column and replaced with short placeholders. With
    ``numbers_as_printed``, numbers are also replaced with string placeholders.
    """
    return parse_bodies(with_json_body(responses, numbers_as_printed))


def with_json_body(responses: DataFrame, numbers_as_printed: bool) -> DataFrame:
    """Convert each payload to JSON text in ``body``, with placeholders inserted. First step of ``decode``."""
    had_bom = f"coalesce(substring(payload, 1, 3) = {BYTE_ORDER_MARK}, false)"
    text = f"try_validate_utf8(CAST(if({had_bom}, substring(payload, 4), payload) AS STRING))"
    body = "coalesce(lifted.text, mended)"
    body = preserve_number_literals(body, "mark") if numbers_as_printed else body
    return (
        responses.selectExpr(
            "* EXCEPT (payload, parser_error)",
            f"{HAS_RESPONSE} AS answered",
            f"{had_bom} AS had_bom",
            f"{text} AS text",
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"{replace_lone_surrogates('text')} AS mended",
            f"{placeholder_marker('text')} AS mark",
        )
        .selectExpr("*", f"{extract_long_strings('mended', 'mark')} AS lifted")
        .selectExpr(
            "* EXCEPT (lifted)", "lifted.strings AS long_strings", f"{body} AS body"
        )
    )


def parse_bodies(bodies: DataFrame, predicate: str = "true") -> DataFrame:
    """Parse ``body`` into ``answer`` and ``decode_status``. Second step of ``decode``.

    Both columns are null for rows where ``predicate`` is false.
    """
    bodies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops reading after the first JSON value and would accept '{} junk'. To detect this, parse
    # [text, sentinel]. The sentinel is derived from the text's own hash, so the text cannot contain it.
    parse_sql = f"""if({predicate}, try_parse_json('[' || body || ',"' || mark || '"]'), NULL)"""
    is_valid = "answered AND try_variant_get(sealed, '$[1]', 'string') = mark"
    return (
        bodies.selectExpr("* EXCEPT (body)", f"{parse_sql} AS sealed")
        .selectExpr(
            "* EXCEPT (sealed)",
            f"if({is_valid}, variant_get(sealed, '$[0]'), NULL) AS answer",
        )
        .selectExpr(
            "* EXCEPT (answered, mended)",
            f"""CASE
                WHEN NOT ({predicate}) THEN NULL
                WHEN NOT answered THEN 'parser_failed'
                WHEN mended IS NULL THEN 'bad_utf8'
                WHEN answer IS NULL THEN 'bad_json'
                ELSE 'ok'
            END AS decode_status""",
        )
    )


def with_parsed_struct(
    bodies: DataFrame, fields_ddl: str, predicate: str = "true"
) -> DataFrame:
    """Parse ``body`` into a ``fitted`` struct with schema ``fields_ddl`` for rows matching ``predicate``.

    ``fitted`` is null unless the body is a single JSON object that conforms to the schema. All other
    fields are skipped, which is much cheaper than building and querying a VARIANT.
    """
    sentinel = """'{"_seal":"' || mark || '"}'"""
    # The sentinels end up in the same array, with one element between them, only if the body is a single JSON value.
    wrapped_json = (
        f"""'{{"parts":[' || {sentinel} || ',' || body || ',' || {sentinel} || ']}}'"""
    )
    schema = f"parts array<struct<_seal: string, {fields_ddl}>>, misfit string"
    options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit'"
    parse_sql = f"from_json(if(answered AND {predicate}, {wrapped_json}, NULL), '{schema}', map({options}))"
    is_valid = "read.misfit IS NULL AND get(read.parts, 0)._seal = mark AND get(read.parts, 2)._seal = mark"
    return bodies.selectExpr("*", f"{parse_sql} AS read").selectExpr(
        "* EXCEPT (read)", f"if({is_valid}, get(read.parts, 1), NULL) AS fitted"
    )


def describe_decoding(responses: DataFrame) -> DataFrame:
    """Return the decode status, BOM flag, root JSON type and root key count for each parser call."""
    return (
        decode(responses)
        .selectExpr(
            "parse_id",
            "decode_status AS status",
            "had_bom",
            f"{json_type('answer')} AS root_type",
            "array_size(map_keys(try_cast(answer AS MAP<STRING, STRUCT<>>))) AS root_keys",
        )
        .dropDuplicates(["parse_id"])
    )


def key_paths(responses: DataFrame) -> DataFrame:
    """Return the distinct ``key_paths`` and ``filled_paths`` for each call whose response is a JSON object."""
    paths = (
        decode(responses)
        .selectExpr(
            "parse_id",
            "vendor",
            "doc_type",
            "parsed_at",
            f"{flatten_leaves('answer', PLACEHOLDERS)} AS leaves",
        )
        .selectExpr(
            "* EXCEPT (leaves)",
            "array_distinct(leaves.key_path) AS key_paths",
            "array_distinct(filter(leaves, leaf -> leaf.text != '').key_path) AS filled_paths",
        )
    )
    return deduplicate_calls(paths).where("key_paths IS NOT NULL")


def deduplicate_calls(rows: DataFrame) -> DataFrame:
    """Keep one row per ``parse_id``. Call this after decoding to avoid shuffling payloads."""
    aggs = {name: f"first({name})" for name in rows.columns if name != "parse_id"}
    return aggregate(rows, ["parse_id"], **aggs)


def profile_key_paths(responses: DataFrame) -> DataFrame:
    """Profile each key path by vendor and document type.

    Reports how many responses contain and populate the path, and when it was first and last seen.
    """
    occurrences = key_paths(responses).selectExpr(
        "vendor",
        "doc_type",
        "parsed_at",
        """inline(transform(filled_paths, path -> struct(path, true))
            || transform(array_except(key_paths, filled_paths), path -> struct(path, false)))
            AS (key_path, filled)""",
    )
    return aggregate(
        occurrences,
        ["vendor", "doc_type", "key_path"],
        files="count(*)",
        filled_files="count_if(filled)",
        first_seen="min(parsed_at)",
        last_seen="max(parsed_at)",
    ).selectExpr("*", f"array_contains({standard_paths_expr()}, key_path) AS mapped")


def prune_to_mapped_fields(responses: DataFrame) -> DataFrame:
    """Rebuild each JSON object response with only its mapped leaves, and count the leaves dropped.

    The mapped fields act as an allowlist, so bank details are excluded whichever key they appear under.
    """
    cases = " ".join(
        f"WHEN '{doc_type.name}' THEN {_archive_json_sql(doc_type)}"
        for doc_type in DOCUMENT_TYPES
    )
    pruned = (
        decode(responses)
        .selectExpr(
            "parse_id",
            PLACEHOLDERS.long_strings,
            f"if({is_object('answer')}, to_json(answer), NULL) AS whole",
            f"CASE doc_type {cases} END AS archived",
        )
        .selectExpr(
            "parse_id",
            f"whole RLIKE r'{BANKING_KEY_PATTERN}' AS had_banking",
            f"{_leaf_count_sql('archived')} AS kept_leaves",
            f"{_leaf_count_sql('whole')} AS all_leaves",
            f"{PLACEHOLDERS.in_json('archived')} AS archived",
        )
    )
    return (
        deduplicate_calls(pruned)
        .where("all_leaves IS NOT NULL")
        .selectExpr(
            "* EXCEPT (all_leaves)", "all_leaves - kept_leaves AS dropped_leaves"
        )
    )


def _leaf_count_sql(compact_json: str) -> str:
    without_keys = f"""replace(regexp_replace({compact_json}, r'{JSON_STRING_PATTERN}', '""'), '"":', '')"""
    return f"regexp_count({without_keys}, r'{JSON_LEAF_PATTERN}')"


def _archive_json_sql(doc_type: DocumentType) -> str:
    line_args = _struct_args_sql(
        "item", [field.path.split(".") for field in doc_type.lines.mapped]
    )
    items = f"try_variant_get(answer, '$.{LINE_ITEMS_PATH}', 'array<variant>')"
    header_args = _struct_args_sql(
        "answer", [field.path.split(".") for field in doc_type.summary.mapped]
    )
    pruned = f"named_struct({header_args}, '{LINE_ITEMS_PATH}', transform({items}, item -> named_struct({line_args})))"
    return f"to_json({pruned}, map('ignoreNullFields', 'true'))"


def _struct_args_sql(node: str, paths: list[list[str]], prefix: str = "$") -> str:
    """Return the ``named_struct`` arguments that rebuild ``paths``, omitting non-scalar values."""
    args = []
    for key in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == key and path[1:]]
        if child_paths:
            value = f"named_struct({_struct_args_sql(node, child_paths, f'{prefix}.{key}')})"
        else:
            lookup_sql = f"try_variant_get({node}, '{prefix}.{key}')"
            value = let(
                "found", lookup_sql, f"if({is_container('found')}, NULL, found)"
            )
        args.append(f"'{key}', {value}")
    return ", ".join(args)
