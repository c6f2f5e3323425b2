"""SQL expressions that inspect parsed JSON (Spark's VARIANT type) without raising errors."""

from typing import NamedTuple

# Spark's JSON reader rejects keys longer than this many characters; the limit for other strings is in the millions.
LONG_STRING_BYTES = 50_000

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_MARKER_LENGTH = 17
_LONG_PREFIX = "~0"


class Placeholders(NamedTuple):
    """SQL expressions that detect and resolve the placeholder strings in one parsed JSON document.

    A string prefixed with ``mark`` holds an original number literal, and ``long_strings`` maps other placeholders
    to the strings that were too long to parse. Both derive from a hash of the whole document, so its
    content cannot spoof them. The default is no placeholders.
    """

    mark: str = "string(NULL)"
    long_strings: str = "CAST(NULL AS MAP<STRING, STRING>)"

    def is_number(self, text: str) -> str:
        return f"startswith({text}, {self.mark})"

    def number(self, text: str) -> str:
        return f"substring({text}, {_MARKER_LENGTH + 1})"

    def string(self, text: str) -> str:
        return f"coalesce({self.long_strings}[{text}], {text})"

    def original(self, text: str) -> str:
        return f"if({self.is_number(text)}, {self.number(text)}, {self.string(text)})"

    def in_json(self, json_text: str) -> str:
        """Replace long-string placeholders in JSON text with the original strings."""
        placeholder_length = len(_LONG_PREFIX) + 64
        escaped = let(
            "listed",
            "to_json(array(found))",
            "substring(listed, 3, length(listed) - 4)",
        )
        restored = f"if(found IS NULL, part, {escaped} || substring(part, {placeholder_length + 1}))"
        part = let(
            "found", f"{self.long_strings}[left(part, {placeholder_length})]", restored
        )
        parts = f"transform(split({json_text}, '(?={_LONG_PREFIX})'), part -> {part})"
        return f"if({self.long_strings} IS NULL, {json_text}, array_join({parts}, ''))"


def placeholder_marker(json_text: str) -> str:
    return f"lpad(hex(xxhash64({json_text})), {_MARKER_LENGTH}, '#')"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def replace_lone_surrogates(json_text: str) -> str:
    """Replace unpaired surrogates in JSON text with the Unicode replacement character.

    Spark would convert them to '?' only after sorting an object's keys, causing a failure later on.
    """
    high = r"\\u[dD][89abAB]\p{XDigit}{2}"
    low = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
    # Rewrite escaped backslashes first, so that every remaining backslash starts an escape sequence.
    normalized = rf"replace({json_text}, r'\\', r'\u005c')"
    sanitized = rf"regexp_replace({normalized}, r'{high}(?!{low})|(?<!{high}){low}', r'\\ufffd')"
    may_have_surrogates = (
        rf"contains({json_text}, r'\ud') OR contains({json_text}, r'\uD')"
    )
    return f"if({may_have_surrogates}, {sanitized}, {json_text})"


def preserve_number_literals(json_text: str, marker: str) -> str:
    """Quote numeric JSON member values, except plain integers, as ``marker`` followed by the original literal.

    Parsing would lose the difference between ``4711.10`` and ``4711.1``. Invalid JSON stays invalid.
    """
    skip_pattern = rf'(?:{JSON_STRING_PATTERN}|[^"0-9-]++|(?:0|-?[1-9][0-9]{{0,17}}+)(?![0-9.eE]))*+'
    number_pattern = (
        r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+(?:[,\]}]|\z))"
    )
    quoted = rf"""regexp_replace({json_text}, r'\G({skip_pattern})({number_pattern})', '$1"' || {marker} || '$2"')"""
    # Most parser responses encode amounts as strings, and checking after each colon is far cheaper than rewriting.
    return rf"if({json_text} RLIKE r':\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{{19}})', {quoted}, {json_text})"


def extract_long_strings(json_text: str, marker: str) -> str:
    """Replace long strings and keys with placeholders, returning a struct of ``text`` and a ``strings`` lookup map.

    The result is null if there are no long strings. Malformed strings are left in place, so invalid JSON stays invalid.
    """
    # Unterminated strings also match, which keeps the search linear.
    token_pattern = f"r'(?s){JSON_STRING_PATTERN}?'"
    is_long = f"octet_length(token) > {LONG_STRING_BYTES}"
    value = f"from_json('[' || token || ']', 'array<string>', map('maxStringLen', '{2**31 - 1}'))"

    def make_placeholder(string: str) -> str:
        return f"'{_LONG_PREFIX}' || sha2({marker} || {string}, 256)"

    replacement = f"""coalesce('"' || {make_placeholder("get(strings, i)")} || '"', get(tokens, i), '')"""
    extracted = f"""struct(
        array_join(transform(split({json_text}, {token_pattern}), (gap, i) -> gap || {replacement}), '') AS text,
        map_from_entries(transform(array_distinct(array_compact(strings)), one -> struct({make_placeholder("one")}, one)))
            AS strings)"""
    extracted = let(
        "strings",
        f"transform(tokens, token -> if({is_long}, get({value}, 0), NULL))",
        extracted,
    )
    tokens = f"regexp_extract_all({json_text}, {token_pattern}, 0)"
    extracted_or_null = let(
        "tokens", tokens, f"if(exists(tokens, token -> {is_long}), {extracted}, NULL)"
    )
    return f"if(octet_length({json_text}) > {LONG_STRING_BYTES}, {extracted_or_null}, NULL)"


def path_steps(dotted: str) -> str:
    """Convert the dotted path ``a.b[c]`` to JSON path segments like ``.a["b[c]"]``; keys need not be identifiers.

    Segments do not support escaping, so a key with both quote types and a bracket gets one that matches nothing.
    """
    segment = f"""CASE
        WHEN NOT contains(key, '"') THEN '["' || key || '"]'
        WHEN NOT contains(key, '\\'') THEN '[\\'' || key || '\\']'
        WHEN NOT contains(key, '[') THEN '.' || key
        ELSE '[{2**31 - 1}]'
    END"""
    return f"array_join(transform(split({dotted}, '[.]'), key -> {segment}), '')"


def is_string(value: str) -> str:
    """Check for a JSON string, the only JSON type that can be cast to binary."""
    return f"(try_cast({value} AS BINARY) IS NOT NULL)"


def is_object(value: str) -> str:
    return f"(try_variant_get({value}, '$', 'struct<>') IS NOT NULL)"


def is_array(value: str) -> str:
    return f"(try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL)"


def is_container(value: str) -> str:
    return f"({is_object(value)} OR {is_array(value)})"


def json_type(value: str) -> str:
    """Return the JSON type name (object, array, string, number, boolean or null), or SQL NULL if absent."""
    return f"""CASE
        WHEN {is_object(value)} THEN 'object'
        WHEN {is_array(value)} THEN 'array'
        WHEN is_variant_null({value}) THEN 'null'
        WHEN {is_string(value)} THEN 'string'
        WHEN CAST({value} AS STRING) IN ('true', 'false') THEN 'boolean'
        WHEN {value} IS NOT NULL THEN 'number'
    END"""


def flatten_leaves(value: str, placeholders: Placeholders) -> str:
    """Flatten an object's scalars into ``array<struct<key_path, text>>``; return null for non-objects.

    A key path joins keys with '.' and adds '[]' per array, as in ``lineItems[].qty``. Traversal is
    breadth-first, one level per step. Steps run in batches of increasing size, and remaining batches are
    skipped once the tree is fully expanded. The total exceeds 1,000 steps, Spark's maximum nesting depth.
    """

    def make_node(key_path: str, content: str) -> str:
        return f"struct({key_path} key_path, {content} content, {is_container(content)} has_more)"

    def expand_object(content: str, prefix: str) -> str:
        entries = f"map_entries(try_cast({content} AS MAP<STRING, VARIANT>))"
        key_path = f"{prefix} || {placeholders.string('entry.key')}"
        return f"transform({entries}, entry -> {make_node(key_path, 'entry.value')})"

    object_children = expand_object("parent.content", "parent.key_path || '.'")
    element = make_node("parent.key_path || '[]'", "item")
    array_children = (
        f"transform(try_cast(parent.content AS ARRAY<VARIANT>), item -> {element})"
    )
    children = f"flatten(transform(tree.open, parent -> coalesce({object_children}, {array_children})))"
    state_template = """named_struct(
        'open', filter(found, one -> one.has_more),
        'done', {} filter(found, one -> NOT one.has_more))"""
    initial_state = let("found", expand_object(value, "''"), state_template.format(""))
    next_state = let("found", children, state_template.format("tree.done ||"))

    loop_template = (
        "aggregate({}, {}, (tree, steps) -> if(array_size(tree.open) > 0, {}, tree))"
    )
    batch = loop_template.format("sequence(1, steps)", "tree", next_state)
    final_state = loop_template.format("array(2, 6, 30, 1000)", initial_state, batch)
    text = placeholders.string("string(leaf.content)")
    return (
        f"transform({final_state}.done, leaf -> struct(leaf.key_path, {text} AS text))"
    )
