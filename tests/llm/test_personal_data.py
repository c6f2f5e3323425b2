"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import math
import random
import re

import pytest

from tallyhouse.llm import personal_data, queries
from tallyhouse.llm.personal_data import (
    DisclosureConfig,
    find_disclosing_terms,
    sanitise,
)
from tallyhouse.workspace import materialize
from tests.llm.corpus import documents, prose, read_corpus, write_corpus
from tests.support import assert_rows_equal, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_base_report(doc_id, text):
    text = text or ""
    spans = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        if kind != "email" or "@" in text
    }
    serialized = ",".join(span for kind_spans in spans.values() for span in kind_spans)
    counts = {f"n_{kind}": len(spans.get(kind, [])) for kind in PII_PATTERNS}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "spans": serialized,
    }


def strip_term_spans(df):
    return [
        row | {"spans": re.sub(",?term:.*", "", row["spans"])}
        for row in collect_rows(df)
    ]


@pytest.fixture(scope="module")
def letters():
    """Return documents in which two terms are correlated with one email address.

    Quillfeather always co-occurs with it and Brackwater almost always does. Other terms are common across the corpus.
    """
    with_email = [
        f"{prose(i, 30)} ask Quillfeather of Brackwater at q@example.org {prose(-i, 30)}"
        for i in range(1, 10)
    ]
    without_pii = [f"{prose(i, 300)} ask of at" for i in range(100, 190)]
    return list(
        enumerate([*with_email, "\U0001f30a greetings from BRACKWATER!", *without_pii])
    )


def test_report_matches_base_spans_and_rarely_flags_clean_documents(spark, corpus):
    result = queries.personal_data(spark, corpus)
    assert_rows_equal(
        strip_term_spans(result),
        (expected_base_report(*row) for row in read_corpus(corpus)),
    )
    assert result.where("spans LIKE 'term%'").count() <= 1


def test_base_spans_match_reference_on_near_miss_inputs(spark, tmp_path):
    fragments = [
        *"0019.. -+()@_a\U0001f600\n",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 (555) 01",
        "b@c.d",
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=3000 if i == 0 else 80)))
        for i in range(300)
    ]
    result = strip_term_spans(
        queries.personal_data(spark, write_corpus(tmp_path, rows))
    )
    assert_rows_equal(result, (expected_base_report(*row) for row in rows))
    assert all(sum(row[f"n_{kind}"] for row in result) > 10 for kind in PII_PATTERNS)


def test_disclosure_is_pmi_divided_by_entity_information_content(spark, letters):
    prior = 9 / 101
    expected = [
        ("quillfeather", 1.0),
        ("brackwater", math.log(0.9 / prior) / -math.log(prior)),
    ]
    assert_rows_equal(
        find_disclosing_terms(documents(spark, letters)),
        ({"term": t, "disclosure": d} for t, d in expected),
    )
    strict_terms_df = find_disclosing_terms(
        documents(spark, letters), DisclosureConfig(generalise_at=1.0)
    )
    assert [row.term for row in strict_terms_df.collect()] == ["quillfeather"]


def test_redacts_disclosing_terms_even_when_entity_is_absent(
    spark, letters, as_if_large
):
    result = {row.doc_id: row for row in sanitise(documents(spark, letters)).collect()}
    assert (
        result[0].sanitised
        == f"{prose(1, 30)} ask [REMOVED] of [NAME] at [EMAIL] {prose(-1, 30)}"
    )
    assert result[9].sanitised == "\U0001f30a greetings from [NAME]!"
    assert [tuple(span) for span in result[9].findings] == [("term", 17, 27, "[NAME]")]
    assert all(result[i].sanitised == text for i, text in letters[10:])


def test_duplicate_documents_do_not_produce_disclosing_terms(spark, letters):
    assert find_disclosing_terms(
        documents(spark, [(i, letters[0][1]) for i in range(50)] + letters[10:])
    ).isEmpty()


def test_handles_overlapping_spans_nulls_and_large_texts(spark):
    long_runs = "7" * 300_000 + " " + "a" * 300_000
    cases = [
        (None, None),
        ("", ""),
        ("root@10.0.0.1 +4111 1111 111", "[EMAIL] [PHONE]"),
        (f"{long_runs} x@{'y.' * 50_000}z", f"{long_runs} [EMAIL]"),
        (
            ", ".join(f"10.0.{i // 256}.{i % 256}" for i in range(20_000)),
            ", ".join(["[IP]"] * 20_000),
        ),
    ]
    result = sanitise(documents(spark, enumerate(text for text, _ in cases))).sort(
        "doc_id"
    )
    assert [row.sanitised for row in result.select("sanitised").collect()] == [
        expected for _, expected in cases
    ]


def test_plans_have_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, sample, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        personal_data,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    captured_dfs.append(queries.personal_data(spark, sample))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
