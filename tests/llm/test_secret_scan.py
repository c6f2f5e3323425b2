"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import random
import re
from string import ascii_letters, digits

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import documents, prose, read_corpus, write_corpus
from tests.support import assert_rows_equal, collect_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_base_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    counts = {
        f"n_{kind}": sum(span[3] == kind for span in spans) for kind in SECRET_PATTERNS
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "spans": serialized,
    }


def random_key(seed, size):
    return "".join(random.Random(seed).choices(ascii_letters + digits, k=size))


def find_novel_secrets(spark, texts):
    rows = find_secrets(documents(spark, enumerate(texts))).sort("doc_id").collect()
    return [
        [row.text[s.start : s.end] for s in row.secrets if s.kind == "novel"]
        for row in rows
    ]


def test_report_contains_exactly_the_expected_base_spans(spark, corpus):
    assert_rows_equal(
        queries.secret_scan(spark, corpus),
        (expected_base_report(*row) for row in read_corpus(corpus)),
    )


def test_base_spans_match_reference_on_near_miss_inputs(spark, tmp_path):
    fragments = [
        "token",
        "ApiKey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f511",
    ]
    fragments += ["AKIA", "ABCD2345", "0af3" * 3]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=80))) for i in range(400)]
    result = collect_rows(queries.secret_scan(spark, write_corpus(tmp_path, rows)))
    for row in result:
        row["spans"] = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("novel")
        )
    assert_rows_equal(result, (expected_base_report(*row) for row in rows))
    assert all(sum(row[f"n_{kind}"] for row in result) > 10 for kind in SECRET_PATTERNS)


def test_detects_high_entropy_strings_in_sensitive_context(spark):
    templates = [
        "Authorization: Bearer {}",
        "client.setSigningKey('{}')",
        "pwd {0} and again pwd2 {0}",
    ]
    keys = [random_key(seed, size) for seed in range(10) for size in (16, 32, 200)]
    detected = find_novel_secrets(
        spark, [templates[i % 3].format(key) for i, key in enumerate(keys)]
    )
    assert [set(values) for values in detected] == [{key} for key in keys]


def test_detects_every_line_of_pem_key_block(spark):
    key_body = base64.encodebytes(random.Random(0).randbytes(570)).decode()
    assert find_novel_secrets(
        spark, [f"-----BEGIN MADE-UP KEY-----\n{key_body}-----END-----"]
    ) == [key_body.split()]


def test_ignores_identifiers_and_strings_outside_sensitive_context(spark):
    texts = [
        "auth -> getDefaultAccountSettings2()",
        "if key: raise TOMLDecodeError(self.__class__)",
        "the key is your_api_key_here_1",
        "key aaaaaaaaaaaaaaaa1111111111111111",
        f"build number {random_key(0, 32)}",
        f"the author {random_key(1, 32)}",
    ]
    assert find_novel_secrets(spark, texts) == [[]] * len(texts)


def test_ignores_identifier_whose_parts_appear_in_surrounding_code(spark):
    snippet = "key(qzvWombat9Juxtrelk7Fyp)"
    with_context = f"def qzvWombat9(): pass\ndef newJuxtrelk7Fyp(): pass\n{snippet}"
    assert find_novel_secrets(spark, [snippet, with_context]) == [
        ["qzvWombat9Juxtrelk7Fyp"],
        [],
    ]


def test_redaction_masks_each_value_once_and_leaves_no_secrets(spark):
    long_text = prose(0, 50_000)
    rows = [
        (0, f'{long_text} token = "{"0af3" * 10}", bearer {random_key(0, 30)}.'),
        (1, None),
        (2, "clean"),
    ]
    redacted_df = redact_secrets(documents(spark, rows), length_column="n_chars")
    masked = f'{long_text} token = "[REDACTED]", bearer [REDACTED].'
    assert {(r.text, r.n_chars) for r in redacted_df.collect()} == {
        (masked, len(masked)),
        (None, None),
        ("clean", 5),
    }
    assert find_secrets(redacted_df).where("size(secrets) > 0").isEmpty()
