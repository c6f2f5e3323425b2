"""SQL expression builders that locate, extract and replace text spans using only built-in functions.

Positions are zero-based code point offsets. ``substring`` scans from the start of a text and appending
to an array copies it, so both are done in blocks to keep runtime near linear on large texts with many spans.
"""

from __future__ import annotations

_BLOCK_CHARS = 1024
_BLOCK_ITEMS = 256


def let(body: str, /, **bindings: str) -> str:
    """Bind names to SQL expressions for use in ``body``, in order, evaluating each only once."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, op_template: str) -> str:
    """Build SQL for a prefix scan of an int array: 0, followed by the running result after each element.

    ``op_template`` is an associative operation with two placeholders, such as ``{} + {}``.
    """
    append_expr = (
        f"array_append(_so_far, {op_template.format('element_at(_so_far, -1)', '_x')})"
    )

    def build_scan(items: str) -> str:
        return f"aggregate({items}, array(0), (_so_far, _x) -> {append_expr})"

    indices = (
        f"sequence(_first, least(_first + {_BLOCK_ITEMS - 1}, size({array_name})))"
    )
    block = f"transform({indices}, _i -> coalesce(get({array_name}, _i), 0))"
    block_index = f"int(_i DIV {_BLOCK_ITEMS})"
    result = op_template.format(
        f"_before[{block_index}]", f"_within[{block_index}][_i % {_BLOCK_ITEMS}]"
    )
    return let(
        f"transform(sequence(0, size({array_name})), _i -> {result})",
        _within=f"transform(sequence(0, size({array_name}), {_BLOCK_ITEMS}), _first -> {build_scan(block)})",
        _before=build_scan("transform(_within, _block -> element_at(_block, -1))"),
    )


def matches(text: str, pattern: str, predicate: str) -> str:
    """Build SQL for the leftmost non-overlapping matches whose ``value`` satisfies ``predicate``.

    Each match is a (``start``, ``end``, ``value``) struct.
    """
    span = "named_struct('start', _ends[_i + 1] - length(_v), 'end', _ends[_i + 1], 'value', _v)"
    all_spans = let(
        f"transform(_values, (_v, _i) -> {span})",
        _between=f"split({text}, r'{pattern}')",
        _strides="transform(_values, (_v, _i) -> length(_between[_i]) + length(_v))",
        _ends=prefix_scan("_strides", "{} + {}"),
    )
    valid_spans = (
        f"filter({all_spans}, _match -> {let(predicate, value='_match.value')})"
    )
    return let(
        f"if(exists(_values, value -> {predicate}), {valid_spans}, array())",
        _values=f"regexp_extract_all({text}, r'{pattern}', 0)",
    )


def split_into_blocks(text: str) -> str:
    """Build SQL that splits the text into an array of blocks for ``substring_from_blocks``."""
    return f"regexp_extract_all({text}, '(?s).{{1,{_BLOCK_CHARS}}}+', 0)"


def substring_from_blocks(blocks: str, start: str, end: str) -> str:
    """Build SQL that extracts [``start``, ``end``) from the array ``blocks``. ``end`` may exceed the text length."""
    block_indices = (
        f"sequence(({start}) DIV {_BLOCK_CHARS}, ({end}) DIV {_BLOCK_CHARS})"
    )
    joined = f"array_join(transform({block_indices}, _k -> get({blocks}, int(_k))), '')"
    return f"substring({joined}, ({start}) % {_BLOCK_CHARS} + 1, ({end}) - ({start}))"


def mask_spans(text: str, spans: str) -> str:
    """Build SQL that masks each (``start``, ``end``, ``mask``) span. Overlapping spans use the first span's mask."""
    masked_segment = f"if(_span.start >= _done[_i], concat({substring_from_blocks('_blocks', '_done[_i]', '_span.start')}, _span.mask), '')"
    suffix = f"substring({text}, element_at(_done, -1) + 1)"
    sort_key = "named_struct('start', _s.start, 'back', -_s.end, 'mask', _s.mask)"
    return let(
        f"concat(array_join(transform(_spans, (_span, _i) -> {masked_segment}), ''), {suffix})",
        _spans=f"sort_array(transform({spans}, _s -> {sort_key}))",
        _span_ends="transform(_spans, _s -> -_s.back)",
        _done=prefix_scan("_span_ends", "greatest({}, {})"),
        _blocks=split_into_blocks(text),
    )
