"""Convert parser responses into one typed, validated row per file without shuffling the payloads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.cleaning import CleanedValue
from tallyhouse.functions.variants import let
from tallyhouse.model import DOCUMENT_TYPES, LINE_ITEMS_PATH, DocumentType, Field
from tallyhouse.operators.layout import (
    HEADER,
    LINE,
    LINE_ITEMS_TARGET,
    TargetColumn,
    case_by_doc_type,
    quoted,
    get_target_columns,
    with_path_overrides,
)
from tallyhouse.operators.payloads import (
    PLACEHOLDERS,
    deduplicate_calls,
    parse_bodies,
    with_json_body,
    with_parsed_struct,
)


def validate_documents(
    responses: DataFrame,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    mappings: DataFrame | None = None,
) -> DataFrame:
    """Validate each file independently and cast its values to their target types.

    ``responses`` must have ``vendor``, ``doc_type``, ``payload`` and ``parser_error``; other columns
    pass through. Only mapped fields are extracted. The output columns are:

    - ``verdict``: the first of unreadable, bad_total, missing_field, bad_header and bad_lines
      that applies, otherwise valid;
    - ``doc_no`` and the header columns, with defaults applied;
    - ``lines``: the first line per line number, plus all unnumbered lines;
    - ``repeated_lines``: the duplicates dropped from ``lines``;
    - ``lines_seen`` and ``lines_stored``;
    - ``missing_fields``, ``bad_fields`` and ``first_bad_line``, which never include field values.
    """
    missing_exprs = {
        kind.name: _matching_names_expr(
            {
                field.name: f"header.{field.name} IS NULL"
                for field in kind.summary.mapped
                if field.required and not field.default
            }
        )
        for kind in kinds
    }
    header = get_target_columns(HEADER, kinds, remapped=mappings is not None)
    line_numbers = "array_compact(lines.line_no)"
    # Lines are sorted by number and position, so duplicate line numbers are adjacent.
    is_duplicate = "coalesce(line.line_no = get(clashing, index - 1).line_no, false)"
    bad_fields_expr = (
        f"bad_header || bad_lines || array(if(bad_list, '{LINE_ITEMS_TARGET}', NULL))"
    )
    return (
        clean_fields(responses, kinds, mappings)
        .selectExpr(
            "*",
            f"array_except({case_by_doc_type(missing_exprs)}, bad_header) AS missing",
            "array_remove(line_faults, '') AS bad_lines",
            f"if({line_numbers} != array_distinct({line_numbers}), sort_array(lines), NULL) AS clashing",
        )
        .selectExpr(
            *(
                name
                for name in responses.columns
                if name not in ("payload", "parser_error")
            ),
            *(f"coalesce(header.{t.name}, {t.default}) AS {t.name}" for t in header),
            f"{document_number(kinds)} AS doc_no",
            """CASE
                WHEN NOT readable THEN 'unreadable'
                WHEN array_contains(bad_header, 'total') THEN 'bad_total'
                WHEN size(missing) > 0 THEN 'missing_field'
                WHEN size(bad_header) > 0 THEN 'bad_header'
                WHEN bad_list OR size(bad_lines) > 0 THEN 'bad_lines'
                ELSE 'valid'
            END AS verdict""",
            f"coalesce(filter(clashing, (line, index) -> NOT {is_duplicate}), lines) AS lines",
            f"coalesce(filter(clashing, (line, index) -> {is_duplicate}), array()) AS repeated_lines",
            "size(line_faults) AS lines_seen",
            f"if(readable, {_sorted_distinct_names_expr('missing')}, NULL) AS missing_fields",
            f"if(readable, {_sorted_distinct_names_expr(bad_fields_expr)}, NULL) AS bad_fields",
            "int(array_position(line_faults, get(bad_lines, 0))) AS first_bad_line",
        )
        .selectExpr("*", "size(lines) AS lines_stored")
    )


def clean_fields(
    responses: DataFrame,
    kinds: Sequence[DocumentType] = DOCUMENT_TYPES,
    mappings: DataFrame | None = None,
    wanted: Callable[[Field], bool] = lambda field: True,
) -> DataFrame:
    """Parse responses and clean the mapped fields selected by ``wanted``, for all document types in one pass.

    ``mappings`` rows override the standard paths for individual vendors. The payload is replaced by:

    - ``readable``: whether the payload could be parsed;
    - ``printed`` and ``items``: the header and line values as raw strings, along with their ``PLACEHOLDERS``;
    - ``header``: a struct of cleaned values, null where missing or invalid;
    - ``bad_header``: an array of the invalid header column names;
    - ``lines``: one struct of cleaned values per line item, including ``line_pos``;
    - ``line_faults``: each line item's invalid columns, comma-separated, or 'lines' if it is not an object;
    - ``bad_list``: true if the line list is present but is not an array, {} or "".
    """
    passthrough_cols = [
        name for name in responses.columns if name not in ("payload", "parser_error")
    ]
    resolver = _PathResolver(remapped=mappings is not None)
    header, line = (
        [t for t in get_target_columns(g, kinds, resolver.remapped) if wanted(t.field)]
        for g in (HEADER, LINE)
    )
    responses = responses.where(f"doc_type IN ({quoted(kind.name for kind in kinds)})")
    if mappings is not None:
        responses = with_path_overrides(responses, mappings)

    cleaned_header = {
        t.name: t.clean(f"printed.{t.name}", resolver.raw(t), PLACEHOLDERS)
        for t in header
    }
    # Spark interprets lambda bodies, so branch on document type once per response rather than once per value.
    lines_expr = case_by_doc_type(
        {kind.name: _line_values_expr(kind, line, resolver) for kind in kinds}
    )
    line_errors_expr = case_by_doc_type(
        {kind.name: _line_errors_expr(kind, line, resolver) for kind in kinds}
    )
    bad_header_conditions = {
        name: f"header.{name} IS NULL AND {c.printed}"
        for name, c in cleaned_header.items()
    }
    items_json_expr = (
        f"coalesce(to_json(try_variant_get(answer, {resolver.list_path})), '{{}}')"
    )
    return (
        _with_raw_fields(responses, header, line, resolver)
        .selectExpr(
            "*",
            f"{_struct_expr({name: cleaned.value for name, cleaned in cleaned_header.items()})} AS header",
            f"{_bind_root(lines_expr)} AS lines",
        )
        .selectExpr(
            *passthrough_cols,
            *("readable", "printed", "items", *PLACEHOLDERS, "header"),
            f"{_matching_names_expr(bad_header_conditions)} AS bad_header",
            "lines",
            f"{_bind_root(line_errors_expr)} AS line_faults",
            f"""items IS NULL AND {items_json_expr} NOT IN ('{{}}', '""') AS bad_list""",
        )
    )


def extract_field_values(
    responses: DataFrame, wanted: Callable[[Field], bool], data_type: str
) -> DataFrame:
    """Return cleaned values, one row per parser call, line position (0 for the header) and selected column."""

    def build_field_structs(grain: str, struct_col: str) -> list[str]:
        return [
            f"""struct(
                '{t.name}' AS column_name,
                CAST({struct_col}.{t.name} AS {data_type}) AS value,
                CAST({t.default} AS {data_type}) AS fallback,
                {t.applies} AS applies)"""
            for t in get_target_columns(grain)
            if wanted(t.field)
        ]

    header_structs, line_structs = (
        ", ".join(build_field_structs(*args))
        for args in ((HEADER, "header"), (LINE, "line"))
    )
    return (
        deduplicate_calls(clean_fields(responses, wanted=wanted))
        .where("readable")
        .selectExpr(
            "*",
            "array(NULL) || lines AS line",
            "array(array_join(bad_header, ',')) || line_faults AS faults",
        )
        .selectExpr(
            "parse_id", "doc_type", "header", "inline(arrays_zip(line, faults))"
        )
        .where(f"faults != '{LINE_ITEMS_TARGET}'")
        .selectExpr("*", "coalesce(line.line_pos, 0) AS line_pos")
        .selectExpr(
            "*",
            f"inline(if(line_pos = 0, array({header_structs}), array({line_structs})))",
        )
        .where("applies")
        .selectExpr(
            "parse_id",
            "line_pos",
            "column_name",
            """CASE
                WHEN value IS NOT NULL THEN 'ok'
                WHEN find_in_set(column_name, faults) > 0 THEN 'bad'
                ELSE 'missing'
            END AS state""",
            "if(state = 'missing', fallback, value) AS clean_value",
        )
    )


def document_number(kinds: Sequence[DocumentType]) -> str:
    """Return SQL for the document number in the ``header`` struct produced by ``clean_fields``."""
    return case_by_doc_type({kind.name: f"header.{kind.number}" for kind in kinds})


def _with_raw_fields(
    responses: DataFrame,
    header: Sequence[TargetColumn],
    line: Sequence[TargetColumn],
    resolver: _PathResolver,
) -> DataFrame:
    """Parse responses and add ``readable``, ``printed`` and ``items``.

    Most responses take the ``plain`` fast path: they have the standard layout, a line list, and nothing
    resembling an object or array where a scalar is expected. Their string values are sufficient, so only
    the remaining responses are parsed into the ``answer`` VARIANT.
    """
    paths = list(
        dict.fromkeys(
            f.path for t in header for f in t.per_type.values() if f and f.path
        )
    )
    schema_fields = ", ".join(
        [*_build_struct_fields(paths), f"{LINE_ITEMS_PATH}: {_line_items_schema(line)}"]
    )
    value_exprs = [f"fitted.{path}" for path in paths] + [
        f"fitted.{LINE_ITEMS_PATH}.{key}" for key in _line_targets_by_path(line)
    ]
    concat_expr = f"concat_ws('|', {', '.join([quoted(['']), *value_exprs])})"
    has_only_scalars = f"NOT contains(replace({concat_expr}, '|[', '|{{'), '|{{')"
    bodies = with_json_body(responses, numbers_as_printed=True)
    classified = with_parsed_struct(
        bodies, schema_fields, "own_paths IS NULL" if resolver.remapped else "true"
    ).selectExpr(
        "*", f"fitted.{LINE_ITEMS_PATH} IS NOT NULL AND {has_only_scalars} AS plain"
    )
    plain_header_expr = _struct_expr(
        {t.name: f"string({t.standard('fitted.{}')})" for t in header}
    )
    return parse_bodies(classified, "NOT plain").selectExpr(
        "* EXCEPT (fitted, plain)",
        "plain OR answer IS NOT NULL AS readable",
        f"if(plain, {plain_header_expr}, {resolver.header_texts(header)}) AS printed",
        f"if(plain, fitted.{LINE_ITEMS_PATH}, {resolver.items(line)}) AS items",
    )


def _build_struct_fields(paths: Sequence[str]) -> list[str]:
    """Return the DDL fields of a nested struct with a string at each dotted path."""
    subpaths: dict[str, list[str]] = {}
    for key, _, rest in (path.partition(".") for path in paths):
        subpaths.setdefault(key, []).extend([rest] if rest else [])
    return [
        f"{key}: "
        + (f"struct<{', '.join(_build_struct_fields(rest))}>" if rest else "string")
        for key, rest in subpaths.items()
    ]


def _line_targets_by_path(line: Sequence[TargetColumn]) -> dict[str, TargetColumn]:
    return {field.path: t for t in line for field in t.per_type.values() if field}


def _line_items_schema(line: Sequence[TargetColumn]) -> str:
    return f"array<struct<{', '.join(f'{key}: string' for key in _line_targets_by_path(line))}>>"


class _PathResolver:
    """Builds SQL that extracts values from ``answer``, applying the row's ``own_paths`` overrides if remapped."""

    def __init__(self, remapped: bool):
        self.remapped = remapped
        self.list_path = "'$' || " + self._steps(
            HEADER, LINE_ITEMS_TARGET, f"'.{LINE_ITEMS_PATH}'"
        )

    def raw(self, target: TargetColumn) -> str:
        """Return SQL for a VARIANT that shows whether the target's value was a JSON string.

        In a ``plain`` response, any ambiguous value was a string.
        """
        return f"coalesce({self._value(target, 'variant')}, CAST('' AS VARIANT))"

    def header_texts(self, header: Sequence[TargetColumn]) -> str:
        """Return SQL for a struct of the header values as strings."""
        standard_template = "try_variant_get(root, '$.{}', 'string')"
        return _bind_root(
            _struct_expr(
                {t.name: self._text(t, t.standard(standard_template)) for t in header}
            )
        )

    def items(self, line: Sequence[TargetColumn]) -> str:
        """Return SQL that converts the line list to structs of strings in a single cast.

        The structs use the standard keys. The result is null if the line list is not an array.
        """
        targets_by_path = _line_targets_by_path(line)
        data_type = f"'{_line_items_schema(line)}'"
        standard_expr = f"try_variant_get(answer, '$.{LINE_ITEMS_PATH}', {data_type})"
        if not self.remapped:
            return standard_expr
        item_expr = _struct_expr(
            {key: self._text(t, f"item.{key}") for key, t in targets_by_path.items()}
        )
        remapped_items_expr = f"try_variant_get(root, {self.list_path}, {data_type})"
        override_expr = _bind_root(
            f"transform({remapped_items_expr}, (item, index) -> if(item IS NULL, NULL, {item_expr}))"
        )
        return f"if(own_paths IS NULL, {standard_expr}, {override_expr})"

    def _text(self, target: TargetColumn, standard_expr: str) -> str:
        """Return SQL for the target's value as a string.

        A path that varies by row is re-parsed for every value, so dynamic paths are used only for overrides.
        """
        if not self.remapped:
            return standard_expr
        override_path = f"own_paths['{target.grain}.{target.name}']"
        return f"if({override_path} IS NULL, {standard_expr}, {self._value(target, 'string')})"

    def _value(self, target: TargetColumn, data_type: str) -> str:
        """Return SQL for the target's value. Line columns require ``_bind_root`` and the line's ``index`` in scope."""
        path_expr = self._steps(target.grain, target.name, target.standard("'.{}'"))
        if target.grain == HEADER:
            return f"try_variant_get(answer, '$' || {path_expr}, '{data_type}')"
        return f"try_variant_get(root, {self.list_path} || '[' || index || ']' || {path_expr}, '{data_type}')"

    def _steps(self, grain: str, name: str, standard_path: str) -> str:
        return (
            f"coalesce(own_paths['{grain}.{name}'], {standard_path})"
            if self.remapped
            else standard_path
        )


def _line_values_expr(
    kind: DocumentType, line: Sequence[TargetColumn], resolver: _PathResolver
) -> str:
    """Return SQL for the cleaned ``items`` of one document type. Columns of other document types are null."""
    values = {"line_no": "int(NULL)", "line_pos": "index + 1"}
    values |= {t.name: f"CAST(NULL AS {t.field.data_type})" for t in line}
    values |= {
        name: cleaned.value
        for name, cleaned in _clean_line_item(kind, line, resolver, "item").items()
    }
    return (
        f"transform(coalesce(items, array()), (item, index) -> {_struct_expr(values)})"
    )


def _line_errors_expr(
    kind: DocumentType, line: Sequence[TargetColumn], resolver: _PathResolver
) -> str:
    """Return SQL listing each line's invalid columns. Raw text is rechecked only where the cleaned value is null."""
    error_exprs = [f"if(items[index] IS NULL, '{LINE_ITEMS_TARGET}', NULL)"] + [
        f"if(line.{name} IS NULL AND {cleaned.printed}, '{name}', NULL)"
        for name, cleaned in _clean_line_item(
            kind, line, resolver, "items[index]"
        ).items()
    ]
    return (
        f"transform(lines, (line, index) -> concat_ws(',', {', '.join(error_exprs)}))"
    )


def _clean_line_item(
    kind: DocumentType, line: Sequence[TargetColumn], resolver: _PathResolver, item: str
) -> dict[str, CleanedValue]:
    fields = ((t, t.per_type[kind.name]) for t in line)
    return {
        t.name: t.clean(f"{item}.{field.path}", resolver.raw(t), PLACEHOLDERS)
        for t, field in fields
        if field
    }


def _bind_root(expr: str) -> str:
    """Wrap ``expr`` so that it can reference the whole ``answer`` as ``root``.

    Each direct reference to the ``answer`` column would copy it, which is quadratic in document length.
    """
    return let("root", "answer", expr)


def _struct_expr(members: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in members.items())})"
    )


def _matching_names_expr(conditions: Mapping[str, str]) -> str:
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({names}))"


def _sorted_distinct_names_expr(names_expr: str) -> str:
    """Return SQL that joins an array of names, or of comma-separated names, into one sorted, deduplicated string."""
    return f"array_join(sort_array(array_distinct(split(array_join({names_expr}, ','), ','))), ',')"
