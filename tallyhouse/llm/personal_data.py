"""Detect and mask PII and the terms that disclose it, using only built-in SQL functions.

Masking an address is not enough if a rare word that always co-occurs with it remains. Following Sánchez
and Batet (2016), an entity has information content ``-log p(entity)``, of which a term discloses the pointwise
mutual information ``log(p(entity | term) / p(entity))``. Both are estimated from the whole corpus. A term that
discloses nearly all of an entity's information is generalised or removed wherever it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.selection import might_contain
from tallyhouse.llm.spans import (
    substring_from_blocks,
    split_into_blocks,
    let,
    mask_spans,
    matches,
    prefix_scan,
)
from tallyhouse.llm.texts import VALID_TEXT_EXPR
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, union_all
from tallyhouse.workspace import materialize


class EntityPattern(NamedTuple):
    """Regex and validation for one entity kind. ``sign`` is a cheap prefilter with no false negatives."""

    sign: str
    pattern: str
    check: str = "true"


_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_LUHN_EXPR = f"""aggregate(
    transform(split(reverse({_DIGITS_EXPR}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, doubled) -> total + doubled - if(doubled > 9, 9, 0)) % 10 = 0"""

# Lookbehinds and possessive quantifiers do not change the matches, but prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": EntityPattern(
        "has_digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": EntityPattern(
        "has_digit",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({_DIGITS_EXPR}) IN (16, 17, 18, 19) AND {_LUHN_EXPR}",
    ),
    "phone": EntityPattern(
        "has_digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS_EXPR}) IN (8, 9, 10, 11, 12, 13, 14, 15)",
    ),
}
BASE_KINDS = tuple(ENTITY_PATTERNS)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"

# Placeholder that replaces a generalised term.
_TERM_MASK_EXPR = r"""CASE WHEN found.value RLIKE r'\A\p{N}+\z' THEN '[NUMBER]'
    WHEN found.value RLIKE r'\A\p{Lu}' THEN '[NAME]' ELSE '[WORD]' END"""


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    A term co-occurs with an entity if it is within ``window`` terms on either side, at any character distance.
    Duplicate texts and contexts count once, and an entity-term pair needs ``min_contexts`` of both. A term is
    generalised once it discloses ``generalise_at`` of an entity's information, and removed at ``remove_at``.
    """

    window: int = 8
    min_contexts: int = 3
    generalise_at: float = 0.95
    remove_at: float = 0.999


def sanitise(docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """Add ``findings``, the (``kind``, ``start``, ``end``, ``mask``) spans, and the ``sanitised`` text.

    Findings are ordered by kind (``ENTITY_PATTERNS`` order, then ``term``) and then by start. Spans of different
    kinds may overlap, in which case they share the mask of the earliest span, with ties going to the longer one.

    Null and empty texts have no findings and are unchanged. Long texts are scanned in full. Disclosure
    thresholds are inclusive. Duplicate rows get identical findings and do not affect the estimates.
    Empty input gives empty output. Other columns are preserved unless their names clash with the two outputs.
    """
    # Hash collisions are harmless: they only cause a text to be searched for terms it may not contain.
    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        F.expr(f"{VALID_TEXT_EXPR} AS text"),
        F.expr("xxhash64(text) AS text_hash"),
    )
    disclosing_terms = materialize(
        find_disclosing_terms(docs, rule).selectExpr(
            "term", f"disclosure >= {rule.remove_at}D AS removed"
        )
    )
    terms_by_text = materialize(
        aggregate(
            _explode_terms(hashed_docs, disclosing_terms, "text_hash").join(
                disclosing_terms, "term"
            ),
            ["text_hash"],
            risky="collect_set(term)",
            removed="collect_set(if(removed, term, NULL))",
        )
    )
    span_template = (
        "named_struct('kind', {}, 'start', found.start, 'end', found.end, 'mask', {})"
    )
    entity_span = span_template.format(
        "found.kind", "concat('[', upper(found.kind), ']')"
    )
    term_span = span_template.format(
        "'term'",
        f"if(array_contains(removed, lower(found.value)), '[REMOVED]', {_TERM_MASK_EXPR})",
    )
    term_matches = matches("text", TERM_PATTERN, "array_contains(risky, lower(value))")
    is_candidate = might_contain(terms_by_text, "text_hash")
    with_findings = union_all(
        [
            hashed_docs.where(~is_candidate),
            hashed_docs.where(is_candidate).join(terms_by_text, "text_hash", "left"),
        ]
    ).selectExpr(
        "row",
        "text AS whole",
        f"""concat(transform({_entity_spans_expr()}, found -> {entity_span}),
            if(risky IS NULL, array(), transform({term_matches}, found -> {term_span}))) AS findings""",
    )
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("findings", "sanitised")
    )
    sanitised = F.expr(
        f"if(size(findings) = 0, row.text, {mask_spans('whole', 'findings')}) AS sanitised"
    )
    return with_findings.select(*passthrough_columns, "findings", sanitised)


def find_disclosing_terms(
    docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each lowercase ``term`` to mask and its ``disclosure``, the largest fraction of any entity it reveals."""
    texts = docs.selectExpr(f"{VALID_TEXT_EXPR} AS text").selectExpr(
        "text", "xxhash64(text) AS document"
    )
    text_counts = materialize(aggregate(texts, ["document"], copies="count(*)"))
    mentions = materialize(_extract_mentions(texts, rule.window))
    count_aggregations = {
        "documents": "count(DISTINCT document)",
        "contexts": "count(DISTINCT context_hash)",
    }
    support_expr = "least(documents, contexts)"
    pairs = (
        aggregate(
            mentions.selectExpr("*", "explode(context) AS term"),
            ["entity", "term"],
            **count_aggregations,
        )
        .selectExpr(
            "entity", "term", "documents AS together", f"{support_expr} AS support"
        )
        .where(f"support >= {rule.min_contexts}")
    )
    prior_expr = f"{support_expr} / {text_counts.count() + 1} AS prior"
    entities = aggregate(mentions, ["entity"], **count_aggregations).selectExpr(
        "entity", prior_expr
    )
    # Dropping the entity leaves few distinct rows, even for a term that co-occurs with every address.
    candidates = materialize(
        join_per_key(pairs, entities, ["entity"]).drop("entity").distinct()
    )
    joined = candidates.join(
        _compute_document_frequencies(
            texts, candidates, text_counts.where("copies > 1")
        ),
        "term",
    )
    posterior_expr = "support / (support + greatest(frequency - together, 0))"
    return aggregate(
        joined, ["term"], disclosure=f"max(1 - ln({posterior_expr}) / ln(prior))"
    ).where(f"disclosure >= {rule.generalise_at}D")


def _entity_spans_expr() -> str:
    """Return SQL for the (``kind``, ``start``, ``end``, ``value``) of all entities in ``text``."""
    kind_exprs = (
        f"""if({spec.sign}, transform({matches("text", spec.pattern, spec.check)},
            m -> named_struct('kind', '{kind}', 'start', m.start, 'end', m.end, 'value', m.value)), array())"""
        for kind, spec in ENTITY_PATTERNS.items()
    )
    return let(f"concat({', '.join(kind_exprs)})", has_digit="text RLIKE '[0-9]'")


def _terms_expr(text: str) -> str:
    return f"regexp_extract_all(lower({text}), r'{TERM_PATTERN}', 0)"


def _explode_terms(texts: DataFrame, wanted: DataFrame, *kept: str) -> DataFrame:
    """Return one row per text and distinct ``term``, prefiltered to terms that may be in ``wanted``."""
    terms = texts.selectExpr(
        *kept, f"explode(array_distinct({_terms_expr('text')})) AS term"
    )
    return terms.where(might_contain(wanted, "term"))


def _compute_document_frequencies(
    texts: DataFrame, wanted: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Count the distinct texts containing each ``wanted`` term. Only possible duplicates need grouping by hash."""
    keyed_texts = texts.withColumn(
        "document", F.when(might_contain(duplicates, "document"), F.col("document"))
    )
    term_counts = aggregate(
        _explode_terms(keyed_texts, wanted, "document"),
        ["term", "document"],
        rows="count(*)",
    )
    return aggregate(
        term_counts, ["term"], frequency="sum(if(document IS NULL, rows, 1))"
    )


def _extract_mentions(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per mention of an ``entity``, identified only by its digest, with the surrounding terms.

    Each text is split at its entity boundaries. A prefix sum of the segments' term counts then gives the term
    offset of each boundary.
    """

    def window_terms_expr(start: str) -> str:
        return f"transform(sequence({start}, {start} + {window - 1}), place -> get(terms, place))"

    context_expr = f"concat({window_terms_expr(f'passed[2 * i] - {window}')}, {window_terms_expr('passed[2 * i + 1]')})"
    canonical_value_expr = "if(found.kind IN ('card', 'phone'), regexp_replace(found.value, '[^0-9]', ''), lower(found.value))"
    mention_expr = f"named_struct('entity', unhex(sha2({canonical_value_expr}, 256)), 'context', array_compact({context_expr}))"
    boundaries_expr = "array(struct(found.start AS at, 2 * i AS number), struct(found.end AS at, 2 * i + 1 AS number))"
    text_end_expr = "struct(length(text) AS at, 2 * size(entities) AS number)"
    segment_expr = substring_from_blocks(
        "blocks", "coalesce(get(borders, i - 1).at, 0)", "border.at"
    )
    mentions_expr = let(
        f"transform(entities, (found, i) -> {mention_expr})",
        blocks=split_into_blocks("text"),
        borders=f"sort_array(array_append(flatten(transform(entities, (found, i) -> {boundaries_expr})), {text_end_expr}))",
        parts=f"transform(borders, (border, i) -> {_terms_expr(segment_expr)})",
        terms="flatten(parts)",
        sizes="transform(parts, part -> size(part))",
        so_far=prefix_scan("sizes", "{} + {}"),
        passed="sort_array(transform(borders, (border, i) -> struct(border.number, so_far[i + 1] AS count))).count",
    )
    nullable_mentions_expr = let(
        f"if(size(entities) = 0, NULL, {mentions_expr})", entities=_entity_spans_expr()
    )
    return texts.selectExpr("document", f"inline({nullable_mentions_expr})").selectExpr(
        "*", "xxhash64(context) AS context_hash"
    )
