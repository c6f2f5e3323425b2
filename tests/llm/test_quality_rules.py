import base64
import random
import re
from collections import Counter

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import (
    QualityThresholds,
    drop_low_quality,
    judge_quality,
)
from tests.llm.corpus import documents, prose, read_corpus
from tests.support import assert_rows_equal, collect_rows


def expected_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    line_counts = Counter(
        line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(count - 1 for count in line_counts.values()),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def get_rejection_reasons(spark, texts):
    return [
        row.reason
        for row in judge_quality(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    ]


def test_metrics_match_reference_implementation(spark, corpus):
    expected = [expected_quality_metrics(*row) for row in read_corpus(corpus)]
    result = collect_rows(queries.quality_rules(spark, corpus))
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in result)


def test_compression_rules_reject_text_that_passes_word_count_rules(spark):
    # Synthetic text that is intentionally low quality.
    rng = random.Random(0)
    boilerplate = "\n".join(
        f"{n} item of the long catalogue is unavailable" for n in range(300)
    )
    encoded = base64.encodebytes(rng.randbytes(6000)).decode()
    texts = [
        prose(1, 2000),
        boilerplate,
        encoded,
        f"{prose(2, 2500)} {boilerplate}",
        f"{prose(3, 1400)} {encoded}",
    ]
    assert get_rejection_reasons(spark, texts) == [
        None,
        "repetitive",
        "incompressible",
        "repetitive_chunks",
        "incompressible_chunks",
    ]


def test_values_at_threshold_pass(spark):
    phrase = prose(1, 9)
    at_limit, over_limit = (
        f"{phrase} {prose(2, n_filler_words)} {phrase}" for n_filler_words in (42, 41)
    )
    assert get_rejection_reasons(
        spark, [prose(0, 20), prose(0, 19), at_limit, over_limit, None]
    ) == [
        None,
        "too_short",
        None,
        "repeated_words",
        "too_short",
    ]


def test_compression_ratio_bounds_decrease_with_length():
    short_bounds, medium_bounds, long_bounds = (
        QualityThresholds().band(size) for size in (200, 3000, 10**9)
    )
    assert all(a > b > c for a, b, c in zip(short_bounds, medium_bounds, long_bounds))


def test_retains_high_quality_documents_of_sufficient_length(spark, large):
    labels_df = spark.read.parquet(f"{large}/labels.parquet").where("quality = 1")
    high_quality_df = (
        queries.read_documents(spark, large)
        .join(labels_df, "doc_id")
        .where("n_chars > 300")
    )
    assert drop_low_quality(high_quality_df).count() >= 0.995 * high_quality_df.count()
